"""Size-based heuristics for broadcast joins and partition counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from skyledger.functions.columns import zero_if_null

BROADCAST_LIMIT_SETTING = "spark.skyledger.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

ROWS_PER_TASK_SETTING = "spark.skyledger.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000

_WORD_BYTES = 8
# Maximum factor by which a partition is split to make use of idle cores.
_MAX_PARTS = 16
# Above this many tasks per stage, scheduling overhead outweighs the benefit of smaller tasks.
_MAX_TASKS = 200_000


def row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size: one word per value, plus string, binary and nested data."""
    size = F.lit(_WORD_BYTES * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += zero_if_null(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            size += zero_if_null(F.octet_length(F.to_json(field.name)))
    return size


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether the measured size is within the broadcast threshold."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if the measured size allows, otherwise a sort-merge join, which supports skew handling."""
    return (
        F.broadcast(df)
        if fits_broadcast(df.sparkSession, size_bytes)
        else df.hint("merge")
    )


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or emit."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks for `row_count` rows, based on `rows_per_task` and the available cores."""
    target_rows = rows_per_task(spark)
    min_parallelism = min(
        spark.sparkContext.defaultParallelism, row_count * _MAX_PARTS // target_rows
    )
    return max(1, min_parallelism, min(row_count // target_rows, _MAX_TASKS))


def input_splits(df: DataFrame) -> int:
    """Return the partition count of a file scan or checkpoint. Triggers no job unless the plan has a shuffle."""
    return df.rdd.getNumPartitions()


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small scan before work that costs far more per row than a shuffle, such as parsing.

    A Parquet row group is read by one task, so a few files leave most cores idle. Larger scans aren't shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = input_splits(df)
    return (
        df.repartition(min(num_cores, num_splits * _MAX_PARTS))
        if 0 < num_splits <= num_cores
        else df
    )
