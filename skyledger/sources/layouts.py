"""Group Parquet files by compatible schema using Spark's schema inference, on any file system Spark supports.

The executors merge the footers of a whole directory. The directory is split only if they report a type conflict, so
its file listing stays in the JVM unless the schemas are incompatible.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from skyledger.runtime.concurrency import side_by_side
from skyledger.runtime.files import Location, literal_path

log = logging.getLogger(__name__)

# Paths with conflicting schemas are split into up to this many batches, recursively until no conflicts remain.
_NUM_SPLITS = 16


@dataclass(frozen=True)
class SchemaGroup:
    """Files or directories that can all be read with the same schema."""

    schema: StructType
    paths: tuple[str, ...]


def strict_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that fails on corrupt or missing files, regardless of the session config."""
    return spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)


def find_layouts(spark: SparkSession, paths: Sequence[str]) -> list[SchemaGroup]:
    """Group all files under `paths` by compatible schema. Return an empty list if there are no files."""
    if not paths:
        return []
    try:
        reader = strict_reader(spark).options(
            mergeSchema=True, recursiveFileLookup=True
        )
        return [
            SchemaGroup(reader.parquet(*map(literal_path, paths)).schema, tuple(paths))
        ]
    except (PySparkException, Py4JJavaError) as error:
        if "[UNABLE_TO_INFER_SCHEMA]" in str(error):
            return []
        if "[CANNOT_MERGE_SCHEMAS]" not in str(error):
            raise
    if len(paths) == 1:
        paths = [
            f"{paths[0]}/{name}" for name in Location(spark, paths[0]).data_names()
        ]
    batches = batched(paths, -(-len(paths) // _NUM_SPLITS))
    groups_by_batch = side_by_side(
        spark, lambda batch: find_layouts(spark, batch), batches
    )
    return [group for groups in groups_by_batch.values() for group in groups]


def get_cached_schema_groups(spark: SparkSession, path: str) -> list[SchemaGroup]:
    """Return the schema groups for `path`, cached in memory until its contents change."""
    return _get_schema_groups_for_state(spark, path, Location(spark, path).state())


def get_persisted_schema_groups(
    directory: Location, cache_dir: Location
) -> list[SchemaGroup]:
    """Return a directory's schema groups, cached in `cache_dir` so later runs skip inference if it is unchanged."""
    fingerprint = directory.state()
    cache_file = cache_dir / fingerprint
    if cache_file.exists():
        return [
            SchemaGroup(
                StructType.fromJson(schema),
                tuple(directory.path + path for path in paths),
            )
            for schema, paths in json.loads(cache_file.read_text())
        ]
    groups = find_layouts(directory.spark, [directory.path])
    if directory.state() == fingerprint:
        entries = [
            (
                group.schema.jsonValue(),
                [path.removeprefix(directory.path) for path in group.paths],
            )
            for group in groups
        ]
        try:
            cache_file.publish_text(json.dumps(entries))
        except Py4JJavaError as error:
            # Readers may lack write access. Without the cache file, the next reader just repeats schema inference.
            log.warning(
                "can't note the layouts of %s: %s", directory.path, error.java_exception
            )
    return groups


@lru_cache(maxsize=256)
def _get_schema_groups_for_state(
    spark: SparkSession, path: str, state: str
) -> list[SchemaGroup]:
    return find_layouts(spark, [path])
