from collections import Counter

import pytest

from skyledger.llm.support.sieve import semi_filtered_join, bloom_prefilter
from skyledger.runtime.sizing import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-100_000, 100_000)
    keys = spark.range(-100_000, 100_000, 10).selectExpr("int(id) AS id")
    counts = dict(
        bloom_prefilter(df, keys, "id")
        .selectExpr("id % 10 = 0 AS selected")
        .groupBy("selected")
        .count()
        .collect()
    )
    assert counts[True] == 20_000 and counts.get(False, 0) < 100


@pytest.mark.parametrize(
    "limit", [DEFAULT_BROADCAST_LIMIT, -1], ids=["broadcast", "filtered"]
)
def test_join_handles_null_duplicate_and_unmatched_keys_and_empty_selection(
    spark, configure, limit
):
    configure(BROADCAST_LIMIT_SETTING, limit)
    df = spark.sql("VALUES (1, 'a'), (1, 'a'), (2, 'b'), (3, NULL), (NULL, 'c')").toDF(
        "id", "_word_0"
    )
    labels = spark.sql("VALUES (1L, 0), (3L, 0), (3L, 1), (4L, 1), (NULL, 1)").toDF(
        "id", "label"
    )
    actual = Counter(map(tuple, semi_filtered_join(df, labels, "id").collect()))
    assert actual == {(1, "a", 0): 2, (3, None, 0): 1, (3, None, 1): 1}
    assert semi_filtered_join(df, labels.filter("label > 1"), "id").count() == 0


@pytest.mark.parametrize(
    ("step", "reads_table"), [(100, False), (2, True)], ids=["sparse", "dense"]
)
def test_join_rescans_source_table_only_for_dense_selection(
    spark, tmp_path, step, reads_table
):
    spark.range(1000).selectExpr("id", "string(id) AS text").write.parquet(
        str(tmp_path / "table")
    )
    table = spark.read.parquet(str(tmp_path / "table"))
    joined = semi_filtered_join(table, spark.range(0, 1000, step), "id")
    assert sorted(joined.collect()) == [
        (row_id, str(row_id)) for row_id in range(0, 1000, step)
    ]
    assert bool(set(joined.inputFiles()) & set(table.inputFiles())) == reads_table
