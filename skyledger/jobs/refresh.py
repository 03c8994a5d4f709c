"""Refresh all models and the streaming congestion table from the raw store, and report data freshness."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import zero_if_null
from skyledger.jobs import build
from skyledger.jobs.lakehouse import Lakehouse
from skyledger.plans import pairing
from skyledger.plans.models import FLIGHTS_WITH_WEATHER
from skyledger.runtime.concurrency import side_by_side
from skyledger.sources.feeds import POSITIONS
from skyledger.sources.streams import FileStream
from skyledger.streaming.positions import HourlyCongestion

# Candidate event time columns. The first one present in a dataset is used.
_TIME_COLUMNS = ("obs_timestamp", "position_timestamp", "hour_window", "flight_date")


def refresh_store(lake: Lakehouse) -> DataFrame:
    """Rebuild the marts and process the congestion stream's backlog, regardless of raw file layout.

    Returns each dataset's row count, distinct event time count and latest event time. The stream treats every new
    file as new data, so use this only on stores whose position files aren't compacted.
    """

    def refresh_models() -> dict[str, DataFrame]:
        models = build.stage(lake.raw)
        pairs = pairing.counted_pairs(models.flights, models.weather, ["flight_date"])
        return {
            **models.staged(),
            FLIGHTS_WITH_WEATHER: pairs,
            **build.write_marts(models, lake.mart_root),
        }

    def refresh_stream() -> dict[str, DataFrame]:
        positions = lake.raw.table(POSITIONS)
        job = HourlyCongestion(lake.spark, lake.path("streams/congestion"))
        if positions.days():
            job.drain(FileStream(lake.spark, positions.path, POSITIONS.raw_schema))
        return {"stream_congestion": job.read()}

    refreshed = side_by_side(
        lake.spark, lambda step: step(), [refresh_models, refresh_stream]
    ).values()
    return reduce(
        DataFrame.union,
        [
            _compute_freshness(*item)
            for datasets in refreshed
            for item in datasets.items()
        ],
    )


def _compute_freshness(dataset: str, df: DataFrame) -> DataFrame:
    event_time = F.col(next(name for name in _TIME_COLUMNS if name in df.columns)).cast(
        "timestamp_ntz"
    )
    counts_by_time = df.groupBy(event_time.alias("time")).agg(
        F.sum(pairing.copies(df)).alias("rows")
    )
    return counts_by_time.agg(
        F.lit(dataset).alias("dataset"),
        zero_if_null(F.sum("rows")).alias("row_count"),
        F.count("time").alias("distinct_times"),
        F.max("time").alias("last_time"),
    )
