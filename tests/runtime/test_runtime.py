import pytest
from pyspark.sql import functions as F

from skyledger.runtime import sizing
from skyledger.runtime.checkpoints import (
    CHECKPOINT_SETTING,
    materialize_with_stats,
    new_folder,
    shared_folder,
)
from skyledger.runtime.concurrency import side_by_side
from skyledger.runtime.files import Location
from tests.support.plans import explain_plan


def test_materialize_with_stats_counts_rows_and_bytes_and_truncates_lineage(spark):
    materialized = materialize_with_stats(
        spark.range(10).withColumn("text", F.lit("abcd")), top=F.max("id")
    )
    assert (materialized.count, materialized.size_bytes, materialized.metrics) == (
        10,
        10 * (3 * 8 + 4),
        {"top": 9},
    )
    assert "Range" not in explain_plan(materialized.rows)


def test_join_side_is_broadcast_only_within_limit(spark, configure):
    materialized = materialize_with_stats(spark.range(100))
    assert "BroadcastHashJoin" in explain_plan(
        spark.range(10).join(materialized.join_side(), "id")
    )
    configure(sizing.BROADCAST_LIMIT_SETTING, materialized.size_bytes - 1)
    assert "Broadcast" not in explain_plan(
        spark.range(10).join(materialized.join_side(), "id")
    )


def test_scratch_folders_are_unique_and_under_checkpoint_root(spark):
    root = spark.conf.get(CHECKPOINT_SETTING, None) or shared_folder(spark)
    assert new_folder(spark, "trial").startswith(root)
    assert new_folder(spark, "trial") != new_folder(spark, "trial")


def test_task_count_scales_with_row_count(spark):
    assert sizing.task_count(spark, 0) == sizing.task_count(spark, 1_000) == 1
    assert sizing.task_count(spark, 5_000 * sizing.DEFAULT_ROWS_PER_TASK) == 5_000


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" in explain_plan(
        sizing.repartition_for_parallelism(spark.range(100, numPartitions=1))
    )
    assert "Exchange" not in explain_plan(
        sizing.repartition_for_parallelism(spark.range(100, numPartitions=cores + 1))
    )


@pytest.mark.parametrize(
    "names", [[], ["only"], ["_pending", "a, b", "date=2024-02-28", "é %20"]]
)
def test_location_lists_directory_entries(spark, tmp_path, names):
    for name in names:
        (tmp_path / name).mkdir()
    assert Location(spark, str(tmp_path)).names() == names
    assert Location(spark, str(tmp_path / "missing")).names() == []


def test_concurrent_tasks_finish_before_error_is_raised(spark):
    results = []

    def run_task(divisor: int) -> None:
        results.append(6 // divisor)

    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, run_task, [0, 2, 3])
    assert sorted(results) == [2, 3]
