"""Point-in-box spatial joins. Points have `latitude` and `longitude`; bounds are inclusive, and boxes may overlap."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.airports import BoundingBox
from skyledger.functions.geo import is_in_box
from skyledger.runtime.sizing import broadcast_if_small, row_bytes

# Candidate cell sizes in degrees, finest first, and the maximum acceptable mean number of cells per box.
_CELL_DEGREES = (0.25, 1.0, 4.0, 16.0, 64.0)
_CELLS_PER_BOX = 32
_CELLS_PER_GRID_ROW = 4096


def match_fixed_boxes(
    points: DataFrame, boxes: Mapping[str, BoundingBox], label_col: str
) -> DataFrame:
    """Return one row per point and containing box, with the box's name in `label_col`.

    A small set of boxes needs no join: it compiles to a projection and a filter that is pushed down to the scan.
    """
    predicates = {name: is_in_box(box) for name, box in boxes.items()}
    box_names = F.array(
        *[F.when(predicate, name) for name, predicate in predicates.items()]
    )
    matched_points = points.filter(reduce(operator.or_, predicates.values()))
    return matched_points.withColumn(label_col, F.explode(box_names)).filter(
        F.col(label_col).isNotNull()
    )


def join_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each point to every row of `boxes` that contains it, adding that row's columns except the bounds.

    Boxes are indexed by every grid cell they overlap. A point lies in one cell, so it matches a box at most once and
    is only tested against nearby boxes. One aggregation over `boxes` determines the cell size and whether to broadcast.
    """
    costs = [
        F.struct(F.avg(_cell_count(size)), F.sum(_cell_count(size) * row_bytes(boxes)))
        for size in _CELL_DEGREES
    ]
    extent = F.array(
        F.min("lat_min"), F.max("lat_max"), F.min("lon_min"), F.max("lon_max")
    )
    bounds, *grid_stats = boxes.agg(extent, *costs).first()
    options = [
        (size, cells or 0, size_bytes or 0)
        for size, (cells, size_bytes) in zip(_CELL_DEGREES, grid_stats)
    ]
    size, _, size_bytes = next(
        (option for option in options if option[1] <= _CELLS_PER_BOX), options[-1]
    )

    cells = (
        boxes.withColumn(
            "_row",
            F.explode(F.sequence(_index("lat_min", size), _index("lat_max", size))),
        )
        .withColumn(
            "_column",
            F.explode(F.sequence(_index("lon_min", size), _index("lon_max", size))),
        )
        .select(
            *boxes.columns, _cell_id(F.col("_row"), F.col("_column")).alias("_cell")
        )
    )
    indexed_points = points.filter(is_in_box(BoundingBox(*bounds))).withColumn(
        "_cell", _cell_id(_index("latitude", size), _index("longitude", size))
    )
    candidates = indexed_points.join(broadcast_if_small(cells, size_bytes), "_cell")
    return candidates.filter(
        is_in_box(BoundingBox(*map(F.col, BoundingBox._fields)))
    ).drop("_cell", *BoundingBox._fields)


def _index(coordinate_col: str, cell_size: float) -> Column:
    return F.floor(F.col(coordinate_col) / cell_size)


def _cell_id(row: Column, column: Column) -> Column:
    return row * _CELLS_PER_GRID_ROW + column


def _cell_count(cell_size: float) -> Column:
    num_rows = _index("lat_max", cell_size) - _index("lat_min", cell_size) + 1
    return num_rows * (_index("lon_max", cell_size) - _index("lon_min", cell_size) + 1)
