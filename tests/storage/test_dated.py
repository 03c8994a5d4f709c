from pathlib import Path

import pytest

from skyledger.runtime.files import Location
from skyledger.storage.dated import DatePartitionedTable
from skyledger.storage.folders import IncompleteFolderError
from tests.support.faults import stopped_at
from tests.support.rows import day, table, values

SCHEMA = "key string, total bigint, day date"
INITIAL_ROWS = [("a", 1, day(0)), ("a", 1, day(1)), (None, 1, day(1))]
CHANGES = [("a", 10, day(1)), ("b", 10, day(2))]
MERGED_ROWS = [
    ("a", 1, day(0)),
    ("a", 11, day(1)),
    ("b", 10, day(2)),
    (None, 1, day(1)),
]


@pytest.fixture
def totals(spark, tmp_path) -> DatePartitionedTable:
    totals_table = DatePartitionedTable(spark, str(tmp_path / "totals"), "day")
    totals_table.append(table(spark, SCHEMA, INITIAL_ROWS))
    return totals_table


def apply_changes(totals: DatePartitionedTable) -> None:
    totals.rewrite(
        table(totals.spark, SCHEMA, MERGED_ROWS[1:]), [day(1)], change_id="first"
    )


def test_rewrite_replaces_only_affected_partitions(totals):
    unaffected_files = set(Path(totals.day_path(day(0))).iterdir())
    apply_changes(totals)
    assert values(totals.read(SCHEMA)) == MERGED_ROWS
    assert set(Path(totals.day_path(day(0))).iterdir()) == unaffected_files
    assert values(totals.spark.read.parquet(totals.path)) == MERGED_ROWS


def test_rewrite_copies_new_partitions_without_atomic_rename(totals, monkeypatch):
    monkeypatch.setattr(Location, "renames_atomically", lambda location: False)
    apply_changes(totals)
    assert values(totals.read(SCHEMA)) == MERGED_ROWS


def test_rewrite_is_idempotent_per_change_id(totals):
    apply_changes(totals)
    totals.rewrite(table(totals.spark, SCHEMA, CHANGES), [day(1)], change_id="first")
    assert values(totals.read(SCHEMA)) == MERGED_ROWS


@pytest.mark.parametrize(
    "owner, step, after",
    [
        (Location, "write_text", False),
        (Location, "move_to", True),
        (DatePartitionedTable, "overwrite", True),
    ],
    ids=["before the commit", "after the commit", "after the days are replaced"],
)
def test_interrupted_rewrite_completes_on_retry(totals, owner, step, after):
    with stopped_at(owner, step, after=after):
        apply_changes(totals)
    apply_changes(totals)
    assert values(totals.read(SCHEMA)) == MERGED_ROWS


def test_read_raises_on_partially_applied_rewrite(totals):
    with stopped_at(DatePartitionedTable, "overwrite"):
        apply_changes(totals)
    with pytest.raises(IncompleteFolderError):
        totals.read(SCHEMA)


def test_listing_is_retried_after_concurrent_modification(totals):
    listings = []

    def list_partitions() -> list:
        listings.append(totals.days())
        apply_changes(totals)
        return listings[-1]

    assert (
        totals.between_changes(list_partitions) == [day(0), day(1), day(2)]
        and len(listings) == 2
    )


def test_failed_validation_leaves_table_unchanged(totals):
    changes_df = table(totals.spark, SCHEMA, CHANGES)
    with pytest.raises(ValueError, match="2 rows"), totals.rewriting(
        [day(0), day(1)], changes_df.schema
    ) as staged:
        staged.append(changes_df)
        raise ValueError(f"{staged.read(SCHEMA).count()} rows")
    totals.recover()
    assert values(totals.read(SCHEMA)) == INITIAL_ROWS


def test_rewrite_clears_partition_with_no_replacement_rows(totals):
    totals.rewrite(table(totals.spark, SCHEMA, CHANGES), [day(0), day(1)])
    assert values(totals.read(SCHEMA)) == CHANGES


def test_unseen_matches_on_key_and_date_with_null_safe_equality(totals):
    incoming_df = table(
        totals.spark, SCHEMA, [*INITIAL_ROWS, ("a", 5, day(2)), (None, 5, day(0))]
    )
    assert values(totals.unseen(incoming_df, ["key"])) == [
        ("a", 5, day(2)),
        (None, 5, day(0)),
    ]
