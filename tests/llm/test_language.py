from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import language
from skyledger.llm.ftrl import FtrlLearner, FtrlParams, fit_temperature, softmax
from skyledger.llm.language import TrainingConfig, fit_language_model, identify_language
from skyledger.llm.support.texts import Texts
from tests.llm.plain import LANGUAGES, collect_by_id, generate_text

DOCUMENT_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 60, lang), lang)
        for lang, count in zip(LANGUAGES, (400, 60, 20))
        for seed in range(count)
    ]
    return spark.createDataFrame(
        [*rows, *rows[:1] * 200, (None, "xx"), ("123", "yy"), ("text", None)],
        DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, training=TrainingConfig(max_examples=240))


def test_ngram_counts_match_brute_force():
    texts = ["", "Ab, ab", "", "漢字é", "a"]
    ngrams = language._count_ngrams(Texts(pa.array(texts)))
    for i, text in enumerate(texts):
        padded = f" {text.lower().replace(',', ' ')} "
        expected = Counter(
            padded[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(padded) - size + 1)
        )
        assert sorted(ngrams.counts[ngrams.owner == i]) == sorted(expected.values())


def test_first_ftrl_update_matches_expected_weights_with_l1_sparsity():
    learner = FtrlLearner(
        features=2, classes=2, penalties=FtrlParams(l1=0.1, l2=1.0, alpha=0.5, beta=1.0)
    )
    learner.learn(np.array([0, 1]), np.array([1.0, 0.1]), label=0)
    assert learner.weights() == pytest.approx(np.array([[0.1, -0.1], [0, 0]]))


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3)) * 2
    labels = (softmax(logits).cumsum(axis=1) < rng.random((5000, 1))).sum(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_model_is_sparse_and_accurate_on_held_out_texts(spark, model):
    rows = [
        (generate_text(seed, num_words, lang), lang)
        for lang in LANGUAGES
        for seed in range(1000, 1040)
        for num_words in (6, 100)
    ]
    predictions = identify_language(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), model
    ).collect()
    assert model.languages == ["de", "en", "fr"]
    assert np.mean([row.lang_pred == row.lang for row in predictions]) >= 0.99
    assert 0.85 < np.mean([row.score for row in predictions]) < 1
    assert np.mean(model.weights == 0) > 0.1


def test_model_is_independent_of_partitioning(labelled, model):
    repartitioned_model = fit_language_model(
        labelled.repartition(3), training=TrainingConfig(max_examples=240)
    )
    assert (
        np.array_equal(repartitioned_model.weights, model.weights)
        and repartitioned_model.temperature == model.temperature
    )


def test_handles_edge_case_texts_without_truncation(spark, model, odd_texts):
    texts = [
        *odd_texts,
        f"{generate_text(1, 500)} {'12 ' * 300_000} {generate_text(1, 60_000, 'de')}",
    ]
    docs = spark.createDataFrame(
        [(*item, "old") for item in enumerate(texts)],
        "doc_id int, text string, score string",
    )
    predictions = collect_by_id(identify_language(docs, model))
    undetermined = {
        doc_id: row.score
        for doc_id, row in predictions.items()
        if row.lang_pred == "und"
    }
    assert undetermined == dict.fromkeys([0, 1, 2, 8], 0)
    assert all(0 <= row.score <= 1 for row in predictions.values())
    assert predictions[9].score == predictions[10].score
    assert [predictions[doc_id].lang_pred for doc_id in (12, 13)] == ["en", "de"]


def test_predicts_dominant_language_of_mixed_text(spark, model):
    rows = [
        (
            f"{generate_text(1, 2000, other_lang)} {generate_text(2, 20_000, main_lang)}",
            main_lang,
        )
        for main_lang, other_lang in permutations(LANGUAGES, 2)
    ]
    assert (
        identify_language(spark.createDataFrame(rows, DOCUMENT_SCHEMA), model)
        .filter("lang_pred != lang")
        .count()
        == 0
    )


def test_handles_zero_or_one_language_and_rejects_too_many(spark, labelled, model):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    docs = spark.createDataFrame([("word", "en")], DOCUMENT_SCHEMA)
    assert identify_language(empty_df, model).count() == 0
    assert identify_language(docs, fit_language_model(empty_df)).first()[2:] == (
        "und",
        0,
    )
    assert identify_language(docs, fit_language_model(docs)).first()[2:] == ("en", 1)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(labelled, training=TrainingConfig(max_languages=2))
