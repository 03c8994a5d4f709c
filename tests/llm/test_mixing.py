import math
from collections import Counter

import pytest

from skyledger.llm.mixing import MixtureConfig, mix_sources, source_weights, word_count
from skyledger.runtime.sizing import BROADCAST_LIMIT_SETTING
from tests.llm.plain import collect_by_id, split_words
from tests.support.plans import explain_plan

SOURCE_TOTALS = {"web": 90_000, "books": 9_000, "code": 1_000}


def compute_weights(spark, config: MixtureConfig) -> dict:
    totals = spark.createDataFrame(
        [*SOURCE_TOTALS.items(), ("blank", 0)], "source string, tokens bigint"
    )
    return collect_by_id(source_weights(totals, config), "source")


def entropy(weights: dict) -> float:
    return -sum(
        row.weight * math.log(row.weight, len(weights)) for row in weights.values()
    )


def test_exponent_meets_target_entropy_within_tolerance(spark):
    weights = compute_weights(spark, MixtureConfig(target_entropy=0.8, max_epochs=100))
    unnormalized = {
        source: tokens ** weights["web"].exponent
        for source, tokens in SOURCE_TOTALS.items()
    }
    assert {
        source: row.weight * sum(unnormalized.values())
        for source, row in weights.items()
    } == pytest.approx(unnormalized)
    assert 0.8 <= entropy(weights) < 0.80001


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    weights = compute_weights(spark, MixtureConfig(target_entropy=1, max_epochs=4))
    assert (
        weights["code"].budget == 4000
        and weights["code"].weight <= 0.04
        and entropy(weights) < 0.7
    )


def test_handles_entropy_extremes_and_rejects_infeasible_budget(spark):
    assert {
        source: row.budget
        for source, row in compute_weights(
            spark, MixtureConfig(target_entropy=0.1)
        ).items()
    } == SOURCE_TOTALS
    uniform_weights = compute_weights(
        spark, MixtureConfig(target_entropy=1, max_epochs=1, budget_tokens=900)
    )
    assert [row.budget for row in uniform_weights.values()] == [300] * 3
    with pytest.raises(ValueError, match="can't fill"):
        compute_weights(spark, MixtureConfig(max_epochs=1, budget_tokens=100_001))


def test_mixture_fills_each_token_budget_epoch_by_epoch(spark, configure):
    source_expr = "CASE WHEN id < 9000 THEN 'web' WHEN id < 9900 THEN 'books' ELSE 'code' END AS source"
    docs = spark.range(10_000).selectExpr(
        "id AS doc_id", source_expr, "6 + 2 * (id % 5) AS tokens"
    )
    config = MixtureConfig(target_entropy=1, max_epochs=3.5, block_tokens=300)
    mixed_df = mix_sources(docs, "tokens", config)
    assert "Python" not in explain_plan(mixed_df)
    rows = mixed_df.collect()
    for source, allocation in compute_weights(spark, config).items():
        source_rows = [row for row in rows if row.source == source]
        assert abs(sum(row.tokens for row in source_rows) - allocation.budget) <= 7
        assert sum(
            row.tokens for row in source_rows if row.mix_position < 0.5
        ) == pytest.approx(allocation.budget / 2, abs=300)
        full_epochs = allocation.budget // allocation.tokens
        assert set(Counter(row.doc_id for row in source_rows).values()) <= {
            full_epochs,
            full_epochs + 1,
        }
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    sorted_rows = sorted(rows, key=lambda row: row.mix_position)
    first_epoch_blocks, second_epoch_blocks = (
        list(
            dict.fromkeys(
                row.block for row in sorted_rows if (row.source, row.epoch) == key
            )
        )
        for key in (("books", 0), ("books", 1))
    )
    assert first_epoch_blocks[: len(second_epoch_blocks)] != second_epoch_blocks

    configure(BROADCAST_LIMIT_SETTING, 0)
    repartitioned_rows = (
        mix_sources(docs.repartition(3), "tokens", config)
        .select("doc_id", "epoch", "mix_position")
        .collect()
    )
    assert set(repartitioned_rows) == {
        (row.doc_id, row.epoch, row.mix_position) for row in rows
    }


def test_preserves_edge_case_rows_when_no_resampling_is_needed(spark, odd_texts):
    rows = [
        (i % 5 or None, [None, "a"][i % 2], text, "mine")
        for i, text in enumerate(odd_texts)
    ]
    schema = "doc_id int, source string, text string, size string"
    docs = spark.createDataFrame([*rows, *rows, (1, "blank", "", "")], schema)
    word_counts_df = docs.withColumn("epoch", word_count("text"))
    assert [row.epoch for row in word_counts_df.take(len(rows))] == [
        len(split_words(text)) for text in odd_texts
    ]
    mixed_df = mix_sources(
        word_counts_df, "epoch", MixtureConfig(target_entropy=0)
    ).select(*docs.columns, "epoch")
    assert Counter(map(tuple, mixed_df.collect())) == Counter(
        (*row, 0) for row in rows * 2
    )


def test_handles_empty_input(spark):
    assert (
        mix_sources(
            spark.createDataFrame([], "doc_id int, source string, tokens int"), "tokens"
        ).count()
        == 0
    )


def test_source_with_null_ids_is_downsampled_to_budget(spark):
    columns = (
        "IF(id < 900, NULL, id) AS doc_id",
        "IF(id < 900, 'large', 'small') AS source",
        "100 + id % 900 AS tokens",
    )
    docs = spark.range(1200).selectExpr(*columns)
    total_tokens = docs.groupBy().sum("tokens").first()[0]
    source_totals = (
        mix_sources(docs, "tokens", MixtureConfig(block_tokens=20_000))
        .groupBy("source", "weight")
        .sum("tokens")
        .collect()
    )
    assert len(source_totals) == 2 and all(
        abs(tokens - weight * total_tokens) <= 500
        for _, weight, tokens in source_totals
    )
