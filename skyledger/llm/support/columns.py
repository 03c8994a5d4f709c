"""Adding results to a caller's rows, whatever other columns those have."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.functions.columns import ColumnOrName, as_column
from skyledger.llm.support.texts import Texts, release_memory, iter_text_slices
from skyledger.runtime.shipping import ship_package

Arrays = Mapping[str, pa.Array | np.ndarray | list]


def unique_column_name(rows: DataFrame, stem: str) -> str:
    """A name for a working column that clashes with none of the rows' own."""
    taken = {name.lower() for name in rows.columns}
    return next(
        name
        for name in (f"_{stem}_{number}" for number in count())
        if name not in taken
    )


def pack_rows(rows: DataFrame) -> DataFrame:
    """Each row as the one struct `row`. Nothing that is added clashes with it, and `row.*` gives it back unchanged."""
    return rows.select(F.struct("*").alias("row"))


def text_or_empty(text: ColumnOrName) -> Column:
    """The text, with null as the empty text and bytes that aren't UTF-8 as U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def attach(
    rows: DataFrame, key: ColumnOrName, table: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """The rows with the other columns of the `table` rows whose `on` equals their `key`. Null equals null."""
    names = [name for name in table.columns if name != on]
    match = unique_column_name(rows, "match")
    result = unique_column_name(rows, "result")
    side = table.select(F.col(on).alias(match), F.struct(*names).alias(result))
    return _spread(
        rows.join(side, as_column(key).eqNullSafe(F.col(match)), how).drop(match),
        result,
        names,
    )


def map_column(
    rows: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[Iterator[pa.Array]], Iterable[Arrays]],
) -> DataFrame:
    """The rows with the columns of `schema`. `compute` turns a task's values of `source` into as many results.

    Only `source` goes to Python, and the results may come back in smaller batches than it arrived in.
    """
    ship_package(rows.sparkSession)
    layout = StructType.fromDDL(schema)
    fields = to_arrow_schema(layout)

    @F.arrow_udf(layout)
    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            batch.to_struct_array()
            for batch in _to_record_batches(compute(batches), fields)
        )

    # Without the explode, Catalyst would copy the call into any later filter on a result and run it twice.
    result = unique_column_name(rows, "result")
    return _spread(
        rows.withColumn(result, F.explode(F.array(computed(source)))),
        result,
        layout.names,
    )


def map_texts(
    rows: DataFrame, text: ColumnOrName, schema: str, compute: Callable[[Texts], Arrays]
) -> DataFrame:
    """The rows with the columns of `schema`, which `compute` derives from a few whole texts at a time."""

    def by_slice(batches: Iterator[pa.Array]) -> Iterator[Arrays]:
        return (
            compute(texts) for batch in batches for _, texts in iter_text_slices(batch)
        )

    return map_column(rows, text_or_empty(text), schema, by_slice)


def map_batches(
    rows: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Arrays]],
) -> DataFrame:
    """Any number of new rows of `schema` from each task's batches, such as partial counts."""
    ship_package(rows.sparkSession)
    layout = StructType.fromDDL(schema)
    fields = to_arrow_schema(layout)
    return rows.mapInArrow(
        lambda batches: _to_record_batches(compute(batches), fields), layout
    )


def _to_record_batches(
    results: Iterable[Arrays], fields: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for arrays in results:
        yield pa.RecordBatch.from_arrays(
            [arrays[name] for name in fields.names], schema=fields
        )
    release_memory()


def _spread(rows: DataFrame, result: str, names: list[str]) -> DataFrame:
    return rows.withColumns({name: F.col(result)[name] for name in names}).drop(result)
