from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger.runtime.files import Location
from skyledger.storage.partitioned import PartitionedTable
from tests.support.faults import stopped_at
from tests.support.rows import table, values

SCHEMA = "key string, total bigint, part string"
INITIAL_ROWS = [("a", 1, "007"), ("a", 1, "2024-02-29"), (None, 1, "2024-02-29")]
CHANGES = [("a", 10, "2024-02-29"), ("b", 10, "undated-1")]
MERGED_ROWS = [
    ("a", 1, "007"),
    ("a", 11, "2024-02-29"),
    ("b", 10, "undated-1"),
    (None, 1, "2024-02-29"),
]


@pytest.fixture
def totals(spark, tmp_path) -> PartitionedTable:
    totals_table = PartitionedTable(spark, str(tmp_path / "totals"))
    totals_table.replace(table(spark, SCHEMA, INITIAL_ROWS), [])
    return totals_table


def apply_changes(totals: PartitionedTable, change_id: str = "first"):
    def sum_totals(df):
        return df.groupBy("key", "part").agg(F.sum("total").alias("total"))

    return totals.merge(table(totals.spark, SCHEMA, CHANGES), sum_totals, change_id)


def list_parquet_files(totals: PartitionedTable) -> set[Path]:
    return set(Path(totals.path).rglob("*.parquet"))


def test_merge_writes_only_affected_partitions_once(totals):
    files_before = list_parquet_files(totals)
    assert apply_changes(totals) == ["2024-02-29", "undated-1"]
    assert values(totals.read(SCHEMA)) == MERGED_ROWS
    assert (
        files_before < list_parquet_files(totals)
        and len(list_parquet_files(totals) - files_before) == 2
    )


def test_merge_preserves_reader_snapshot_and_cleans_up_stale_files(totals):
    snapshot_df = totals.read(SCHEMA)
    apply_changes(totals)
    assert values(snapshot_df) == INITIAL_ROWS
    for change_id in ("second", "third"):
        apply_changes(totals, change_id)
    assert values(totals.read(SCHEMA, ["undated-1", "absent"])) == [
        ("b", 30, "undated-1")
    ]
    assert len(list_parquet_files(totals)) == 5


def test_merge_is_idempotent_per_change_id(totals):
    assert apply_changes(totals) == apply_changes(totals)
    assert values(totals.read(SCHEMA)) == MERGED_ROWS


@pytest.mark.parametrize(
    "step, after, meanwhile",
    [
        ("write_text", False, INITIAL_ROWS),
        ("write_text", True, INITIAL_ROWS),
        ("move_to", True, MERGED_ROWS),
    ],
    ids=["after the rows are written", "before the commit", "after the commit"],
)
def test_interrupted_merge_is_atomic_and_completes_on_retry(
    totals, step, after, meanwhile
):
    with stopped_at(Location, step, after=after):
        apply_changes(totals)
    assert values(totals.read(SCHEMA)) == meanwhile
    apply_changes(totals)
    assert values(totals.read(SCHEMA)) == MERGED_ROWS


def test_replace_drops_partition_with_no_replacement_rows(totals):
    totals.replace(table(totals.spark, SCHEMA, CHANGES), ["007"])
    assert values(totals.read(SCHEMA)) == CHANGES
