"""As-of join: match each row to the version of its key that was valid at the row's timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column
from skyledger.functions.times import (
    MICROS_PER_SECOND,
    period_number,
    periods_between,
    to_epoch_micros,
)

BUCKET_SECONDS = 1800


class AsOfLookup:
    """A point-in-time lookup where each version is valid until its key's next one, for at most `tolerance_seconds`.

    `versions` has one row per `key` and `time`, a timestamp without time zone. Validity intervals are split into short
    time buckets, so a lookup is an equi-join on key and bucket with at most one match. The probe side is never sorted
    by key or grouped, and Spark is free to broadcast the intervals or split a skewed bucket.
    """

    def __init__(
        self,
        versions: DataFrame,
        key: str,
        time: str,
        tolerance_seconds: int,
        bucket_seconds: int = BUCKET_SECONDS,
    ):
        self._bucket = bucket_seconds * MICROS_PER_SECOND
        tolerance_micros = tolerance_seconds * MICROS_PER_SECOND
        # Find the next version within a time span rather than over a key's full history. Each version is replicated
        # to every span it can overlap, and its validity interval is clipped to that span.
        span_micros = max(4 * tolerance_micros, self._bucket)
        valid_from = F.col("_since")
        span_start = F.col("_span") * span_micros
        versions_by_span = versions.select(
            F.col(key).alias("_key"),
            to_epoch_micros(time).alias("_since"),
            F.struct("*").alias("_version"),
        ).withColumn(
            "_span",
            F.explode(
                periods_between(valid_from, valid_from + tolerance_micros, span_micros)
            ),
        )
        next_valid_from = F.lead(valid_from).over(
            Window.partitionBy("_key", "_span").orderBy(valid_from)
        )
        self._periods = versions_by_span.select(
            "_key",
            "_version",
            F.greatest(valid_from, span_start).alias("_first"),
            F.least(
                next_valid_from - 1,
                valid_from + tolerance_micros,
                span_start + span_micros - 1,
            ).alias("_last"),
        ).withColumn(
            "_bucket", F.explode(periods_between("_first", "_last", self._bucket))
        )

    def attach(
        self, df: DataFrame, key: ColumnOrName, time: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Add the struct column `output_col` with the version valid for the row's key and time, or null if none is."""
        event_time = F.col("_moment")
        join_condition: Column = (
            (as_column(key) == F.col("_key"))
            & (period_number(event_time, self._bucket) == F.col("_bucket"))
            & event_time.between(F.col("_first"), F.col("_last"))
        )
        joined = df.withColumn("_moment", to_epoch_micros(time)).join(
            self._periods, join_condition, "left"
        )
        return joined.select(*df.columns, F.col("_version").alias(output_col))
