"""Build the models from the raw feeds and write the marts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans import pairing
from skyledger.plans.marts import MARTS
from skyledger.plans.models import FLIGHTS_WITH_WEATHER, Models
from skyledger.runtime.concurrency import side_by_side
from skyledger.runtime.frames import create_summary_df
from skyledger.sources.feeds import FEEDS, Feed
from skyledger.sources.tables import TableReader
from skyledger.storage.folders import (
    IncompleteFolderError,
    BlueGreenFolder,
    read_folder,
    replace_folder,
)
from skyledger.storage.raw_store import RawStore

# Raw data is stored either in date partitions or in one flat table per feed.
RawSource = RawStore | TableReader


def mart_path(base_path: str, mart: str) -> str:
    return f"{base_path.rstrip('/')}/{mart.removeprefix('mart_')}"


def stage(*sources: RawSource) -> Models:
    """Build the staging models from the union of the given sources."""

    def read_feed(feed: Feed) -> DataFrame:
        return reduce(DataFrame.unionByName, [source.read(feed) for source in sources])

    return Models.from_raw(*side_by_side(sources[0].spark, read_feed, FEEDS).values())


def write_marts(models: Models, mart_root: str) -> dict[str, DataFrame]:
    """Write a new version of the four marts and return them as read back from storage.

    `read_marts` continues to return the previous build until all four are written.
    """
    spark = models.flights.sparkSession
    with BlueGreenFolder(spark, mart_root).next_version() as version_path:
        return side_by_side(
            spark,
            lambda mart: replace_folder(
                models.mart(mart), mart_path(version_path, mart)
            ),
            MARTS,
        )


def get_mart_folders(spark: SparkSession, mart_root: str) -> dict[str, str]:
    """Return the paths of the four marts in the latest completed build. Raise if no build has completed."""
    version_path = BlueGreenFolder(spark, mart_root).current_path()
    if version_path is None:
        raise IncompleteFolderError(f"{mart_root} holds no finished build")
    return {mart: mart_path(version_path, mart) for mart in MARTS}


def read_marts(spark: SparkSession, mart_root: str) -> dict[str, DataFrame]:
    """Read the four marts from the latest completed build. Raise if no build has completed or a mart is missing."""
    mart_paths = get_mart_folders(spark, mart_root)
    return side_by_side(spark, lambda mart: read_folder(spark, mart_paths[mart]), MARTS)


def create_views(models: Models) -> None:
    """Register each staging and intermediate model as a temporary view of the same name. Triggers no Spark job."""
    joined_df = models.flights.join(
        pairing.arrival_weather(models.weather), "arr_iata", "left"
    )
    for name, df in {
        **models.staged(),
        FLIGHTS_WITH_WEATHER: joined_df.select(*pairing.PAIR_COLUMNS),
    }.items():
        df.createOrReplaceTempView(name)


def build_models(source: RawSource, mart_root: str) -> DataFrame:
    """Run the full transformation: create the views, write the marts, and return each model's row count."""
    models = stage(source)
    create_views(models)
    layers = {
        "staging": models.staged(),
        "intermediate": {
            FLIGHTS_WITH_WEATHER: pairing.counted_pairs(
                models.flights, models.weather, []
            )
        },
        "marts": write_marts(models, mart_root),
    }
    model_dfs = {
        (model, layer): df
        for layer, layer_models in layers.items()
        for model, df in layer_models.items()
    }
    row_counts = side_by_side(
        source.spark, lambda key: _count_rows(model_dfs[key]), model_dfs
    )
    summary_rows = [(*key, count) for key, count in row_counts.items()]
    return create_summary_df(
        source.spark, "model string, layer string, row_count bigint", summary_rows
    )


def _count_rows(rows: DataFrame) -> int:
    return rows.agg(pairing.count_where(rows, F.lit(True))).first()[0]
