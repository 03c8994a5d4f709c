"""Stream Parquet files with support for schema drift."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.runtime.files import Location, literal_path
from skyledger.sources.drift import conform_to_schema, read_schema_groups
from skyledger.sources.layouts import find_layouts

FILES_PER_BATCH = 500

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class FileStream:
    """A streaming source for the file or directory at `path`, conformed to the declared `schema`.

    Spark's Parquet streaming source fails on the first file with a mismatched column type. This source streams file
    paths instead, at most `files_per_batch` at a time, and each micro-batch reads its files with their own schemas.
    """

    spark: SparkSession
    path: str
    schema: StructType
    files_per_batch: int = FILES_PER_BATCH

    def arrivals(self) -> DataFrame:
        """Return a stream of each new file's `path`. Files are included regardless of age, so none are missed."""
        location = Location(self.spark, self.path)
        if not location.exists():
            raise FileNotFoundError(self.path)
        # A streaming path must be a directory or a glob; a glob with one alternative also matches a single file.
        parent, _, name = (
            literal_path(location.absolute()).replace(",", "\\,").rpartition("/")
        )
        options = {
            "maxFileAge": "36500d",
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
        }
        return self.spark.readStream.load(
            f"{parent}/{{{name}}}", "binaryFile", _FILE_SCHEMA, **options
        ).select("path")

    def read(self, file_paths: Sequence[str]) -> DataFrame:
        """Read the given files and conform them to the declared schema."""
        df = read_schema_groups(
            self.spark,
            find_layouts(self.spark, sorted(file_paths)),
            self.path,
            self.schema,
        )
        return conform_to_schema(df, self.schema)
