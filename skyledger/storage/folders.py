"""Parquet directories that are overwritten in full."""

import os
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from skyledger.runtime.files import Location
from skyledger.runtime.frames import create_empty_df, create_summary_df


class IncompleteFolderError(FileNotFoundError):
    """The directory is missing, or the job that wrote it didn't finish."""


class RowCountMismatchError(RuntimeError):
    """The row count of a copy doesn't match its source."""


def replace_folder(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the directory with `df` and return a DataFrame that reads the written files."""
    df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def copy_files(source: Location, target: Location) -> None:
    """Copy data files from `source` to `target` on the executors. Both must have a `mounted_path`."""
    source_path = source.mounted_path()
    target_path = target.mounted_path()

    def copy_file(row: Row) -> None:
        # Readers skip the hidden temp file, so a killed or retried task leaves no partial or duplicate rows.
        temp_path = shutil.copyfile(
            f"{source_path}/{row.name}", f"{target_path}/.{uuid.uuid4().hex}"
        )
        os.replace(temp_path, f"{target_path}/{row.name}")

    create_summary_df(source.spark, "name string", zip(source.data_names())).foreach(
        copy_file
    )


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset written by `replace_folder`, rejecting incomplete writes that lack a `_SUCCESS` marker."""
    if not Location(spark, f"{path}/_SUCCESS").exists():
        raise IncompleteFolderError(f"{path} holds no finished dataset")
    return spark.read.parquet(path)


class BlueGreenFolder:
    """A versioned directory where readers always see a complete version, even during a write or after a failed one.

    Versions alternate between the `blue` and `green` subdirectories. The marker file in `_current` is named after the
    current version number, so a single rename switches readers over. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")
        self._markers = Location(spark, f"{self._path}/_current")

    def current_path(self) -> str | None:
        """Return the path of the current version, or None if no version exists yet."""
        version = self._version()
        return self._path_of(version) if version else None

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield the output path for the next version, which becomes current if the block succeeds."""
        version = self._version()
        yield self._path_of(version + 1)
        marker = self._markers / str(version + 1)
        if version:
            (self._markers / str(version)).move_to(marker)
        else:
            marker.write_text("")

    def replace(self, df: DataFrame) -> None:
        """Write `df` as a new version and make it current."""
        with self.next_version() as path:
            df.write.mode("overwrite").parquet(path)

    def read(self, schema: StructType) -> DataFrame:
        """Read the current version, or return an empty DataFrame if no version exists yet."""
        path = self.current_path()
        return (
            self._spark.read.schema(schema).parquet(path)
            if path
            else create_empty_df(self._spark, schema)
        )

    def _version(self) -> int:
        return max(map(int, self._markers.names()), default=0)

    def _path_of(self, version: int) -> str:
        return f"{self._path}/{'blue' if version % 2 else 'green'}"
