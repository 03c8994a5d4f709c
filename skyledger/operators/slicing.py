"""Partition rows into time slices small enough for a single task to sort one key's rows in a slice."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName
from skyledger.functions.times import floor_to
from skyledger.runtime.checkpoints import materialize_with_stats
from skyledger.runtime.sizing import input_splits, rows_per_task

# Count keys in hash buckets so that map-side aggregation reduces the shuffle even when every key is unique.
_KEY_BUCKETS = 2**14
# Scans with at most this many input splits are too small to be worth checking for skew.
_FEW_SPLITS = 16


@dataclass(frozen=True)
class TimeSlicing:
    """Time slices of length `seconds`, subdivided wherever `crowded` marks a slice as skewed on the column `key`."""

    seconds: int
    key: str | None = None
    crowded: DataFrame | None = None

    @classmethod
    def fitted(
        cls, scan: DataFrame, key: str, time: ColumnOrName, seconds: int
    ) -> Self:
        """Count the scan's rows by key and slice, reading only `key` and `time`, and subdivide the skewed slices."""
        if input_splits(scan) <= _FEW_SPLITS:
            return cls(seconds)
        max_rows = rows_per_task(scan.sparkSession)
        counts = (
            scan.groupBy(_cell_id(key, time, seconds).alias("_cell"))
            .count()
            .filter(F.col("count") > max_rows)
        )
        subslice_seconds = F.ceil(seconds * max_rows / F.col("count"))
        skewed_slices = materialize_with_stats(
            counts.select("_cell", subslice_seconds.alias("_seconds"))
        )
        return (
            cls(seconds, key, skewed_slices.join_side())
            if skewed_slices.count
            else cls(seconds)
        )

    def with_slice(self, df: DataFrame, time_col: str, output_col: str) -> DataFrame:
        """Add `output_col` with the start of the slice containing the row's `time_col`, in epoch seconds."""
        slice_start = floor_to(time_col, self.seconds)
        if self.crowded is None:
            return df.withColumn(output_col, slice_start)
        joined = df.withColumn(
            "_cell", _cell_id(self.key, time_col, self.seconds)
        ).join(self.crowded, "_cell", "left")
        subslice_start = F.col(time_col) - F.pmod(
            F.col(time_col) - slice_start, "_seconds"
        )
        return joined.select(
            *df.columns, F.coalesce(subslice_start, slice_start).alias(output_col)
        )


def _cell_id(key: str, time: ColumnOrName, seconds: int) -> Column:
    return F.xxhash64(
        F.pmod(F.xxhash64(key), F.lit(_KEY_BUCKETS)), floor_to(time, seconds)
    )
