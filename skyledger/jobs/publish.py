"""Publish the mart folders as catalog tables.

The tables are backed by copies, so they are unaffected when the next build overwrites the mart folders or fails its
tests. All four copies are written and their row counts validated before any table is updated.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.jobs.build import get_mart_folders
from skyledger.jobs.lakehouse import Lakehouse
from skyledger.plans.marts import MARTS
from skyledger.runtime.concurrency import side_by_side
from skyledger.runtime.files import Location
from skyledger.runtime.frames import create_empty_df, create_summary_df
from skyledger.storage.folders import (
    BlueGreenFolder,
    RowCountMismatchError,
    copy_files,
    read_folder,
    replace_folder,
)


class PublishCounts(NamedTuple):
    """Row counts for a mart's source folder and its published table."""

    source_rows: int
    table_rows: int


def publish_marts(lake: Lakehouse) -> dict[str, PublishCounts]:
    """Create or replace one table per mart, allowing schema changes. If any mart fails to load, no table changes."""
    spark = lake.spark
    folders = get_mart_folders(spark, lake.mart_root)
    source_dfs = side_by_side(
        spark, lambda mart: read_folder(spark, folders[mart]), MARTS
    )
    attach(lake)
    with BlueGreenFolder(spark, lake.table_root).next_version() as version_path:

        def copy_and_validate(mart: str) -> int:
            expected = source_dfs[mart].count()
            actual = _copy_mart(
                source_dfs[mart], folders[mart], f"{version_path}/{mart}"
            ).count()
            if actual != expected:
                raise RowCountMismatchError(
                    f"the copy of {mart} has {actual} rows instead of {expected}"
                )
            return expected

        source_counts = side_by_side(spark, copy_and_validate, MARTS)
    attach(lake)
    table_counts = side_by_side(
        spark, lambda mart: spark.table(lake.table_name(mart)).count(), MARTS
    )
    return {
        mart: PublishCounts(source_counts[mart], table_counts[mart]) for mart in MARTS
    }


def publish_and_report(lake: Lakehouse) -> DataFrame:
    """Publish the marts and return each table's reconciled row counts."""
    summary_rows = [(mart, *counts) for mart, counts in publish_marts(lake).items()]
    return create_summary_df(
        lake.spark,
        "table_name string, source_rows bigint, table_rows bigint",
        summary_rows,
    )


def attach(lake: Lakehouse) -> None:
    """Point the catalog tables at the latest published version, if there is one.

    This completes a publish interrupted before the catalog update, and registers the tables in sessions without a
    persistent metastore.
    """
    spark = lake.spark
    # Use an absolute path because the catalog resolves relative paths against its warehouse directory.
    table_root = Location(spark, lake.table_root).absolute()
    version_path = BlueGreenFolder(spark, table_root).current_path()
    if version_path is None:
        return
    location = _quote_sql_string(table_root)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION {location}",
        {"name": lake.database},
    )

    def register_table(mart: str) -> None:
        table = lake.table_name(mart)
        folder = f"{version_path}/{mart}"
        schema = spark.read.parquet(folder).schema
        # If the schema is unchanged, update only the location so that readers never see a missing table.
        if spark.catalog.tableExists(table) and spark.table(table).schema == schema:
            spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {_quote_sql_string(folder)}",
                {"name": table},
            )
            spark.catalog.refreshTable(table)
        else:
            spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": table})
            spark.catalog.createTable(table, folder, "parquet", schema)

    side_by_side(spark, register_table, MARTS)


def _copy_mart(rows: DataFrame, source_path: str, path: str) -> DataFrame:
    """Overwrite `path` with the mart read from `source_path`, and return a DataFrame over the copy.

    Re-encoding the rows is as expensive as building them, so files are copied directly when tasks can access them.
    """
    spark = rows.sparkSession
    source = Location(spark, source_path)
    target = Location(spark, path)
    if not (source.mounted_path() and target.mounted_path()):
        return replace_folder(rows, path)
    replace_folder(create_empty_df(spark, rows.schema), path)
    copy_files(source, target)
    return read_folder(spark, path)


def _quote_sql_string(text: str) -> str:
    """Escape and quote `text` as a string literal, for Spark SQL clauses that don't support parameter markers."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
