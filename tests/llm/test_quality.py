import numpy as np
import pytest

from skyledger.llm.quality import (
    QualityThresholds,
    fit_language_profiles,
    jensen_shannon_distance,
    score_quality,
    filter_by_quality,
)
from tests.llm.plain import (
    LANGUAGES,
    base_counts,
    collect_by_id,
    make_near_duplicates,
    generate_text,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic low-quality texts that are neither short nor repetitive, so they pass the base rules.
LOW_QUALITY_TEXTS = {
    "symbols": generate_text(100).replace(" ", "$$$ "),
    "shouting": generate_text(101).upper().replace(" ", "!! "),
    "keywords": " ".join(
        word for word in generate_text(102, 900).split() if len(word) > 5
    ),
    "numbers": " ".join(str(i * 7919) for i in range(200)),
}


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (0, generate_text(seed, lang=lang), lang)
        for lang in LANGUAGES
        for seed in range(30)
    ]
    rows += [(0, text, "en") for text in LOW_QUALITY_TEXTS.values()]
    return spark.createDataFrame(
        [*rows, (0, None, "en"), (0, "x", None)], DOCUMENT_SCHEMA
    )


@pytest.fixture(scope="module")
def references(corpus):
    return fit_language_profiles(corpus)


def test_jensen_shannon_distance_matches_known_values():
    distributions = np.array([[1.0, 0.0], [0.0, 1.0], [0.5, 0.5]])
    assert jensen_shannon_distance(
        distributions, np.array([1.0, 0.0])
    ) == pytest.approx([0, 1, 0.311278**0.5], abs=1e-6)


def test_profiles_contain_common_words_and_are_independent_of_partitioning(
    corpus, references
):
    assert [(profile.lang, profile.words[0]) for profile in references] == [
        ("de", "der"),
        ("en", "the"),
        ("fr", "de"),
    ]
    for actual, expected in zip(
        fit_language_profiles(corpus.coalesce(1)), references, strict=True
    ):
        assert actual.words == expected.words
        assert np.array_equal(actual.class_shares, expected.class_shares)


def test_counts_match_brute_force_on_edge_case_texts(spark, references, odd_texts):
    rows = [(*item, "old") for item in enumerate(odd_texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, kept string")
    actual = collect_by_id(score_quality(docs, references))
    for doc_id, text in enumerate(odd_texts):
        row = actual[doc_id]
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == base_counts(text)
    assert [doc_id for doc_id, row in actual.items() if row.kept] == [9, 10, 12]
    assert (
        actual[0].base_failed,
        actual[0].reference_lang,
        actual[0].class_distance,
    ) == (True, None, None)


def test_base_rules_at_threshold_boundaries(spark):
    def make_distinct_words(count: int) -> list[str]:
        return [f"w{i}" for i in range(count)]

    word_lists = [
        make_distinct_words(49),
        make_distinct_words(50),
        ["a"] * 25 + make_distinct_words(25),
        ["a"] * 26 + make_distinct_words(25),
    ]
    docs = spark.createDataFrame(
        [(" ".join(words),) for words in word_lists], "text string"
    )
    actual = [(row.base_failed, row.kept) for row in score_quality(docs, []).collect()]
    assert actual == [(True, False), (False, True), (False, True), (True, False)]


def test_rejects_low_quality_and_keeps_clean_text_regardless_of_language_label(
    spark, references
):
    clean_texts = [
        (lang, generate_text(seed, num_words, lang))
        for lang in LANGUAGES
        for seed in range(50, 70)
        for num_words in (50, 600)
    ]
    rows = [(*item, "wrong") for item in [*LOW_QUALITY_TEXTS.items(), *clean_texts]]
    docs = spark.createDataFrame(rows, "kind string, text string, lang string")
    scored_rows = score_quality(docs, references).collect()
    assert not any(row.base_failed for row in scored_rows)
    assert {row.kind for row in scored_rows if not row.kept} == set(LOW_QUALITY_TEXTS)
    assert all(row.reference_lang == row.kind for row in scored_rows if row.kept)


def test_majority_of_low_quality_near_duplicates_does_not_skew_language_profile(
    spark, corpus
):
    duplicates_df = spark.createDataFrame(
        [
            (1, text, "fr")
            for text in make_near_duplicates(LOW_QUALITY_TEXTS["keywords"], 150)
        ],
        DOCUMENT_SCHEMA,
    )
    french_df = corpus.union(duplicates_df).filter("lang = 'fr'")
    scored_df = score_quality(
        french_df, fit_language_profiles(corpus.union(duplicates_df))
    )
    assert set(scored_df.select("doc_id", "kept").collect()) == {(0, True), (1, False)}


def test_fits_profile_for_rarest_of_hundreds_of_languages(spark):
    english_texts = [generate_text(seed, 60) for seed in range(12)]
    rows = [(0, text, f"dialect-{i}") for i in range(520) for text in english_texts]
    docs = spark.createDataFrame(
        [*rows, *((1, generate_text(seed, lang="fr"), "fr") for seed in range(10))],
        DOCUMENT_SCHEMA,
    )
    profiles = fit_language_profiles(docs)
    scored_rows = score_quality(docs.filter("doc_id = 1"), profiles).collect()
    assert (len(profiles), sum(row.kept for row in scored_rows)) == (521, 10)
    assert {row.reference_lang for row in scored_rows} == {"fr"}


def test_skips_distribution_check_for_small_samples(spark, references):
    docs = spark.createDataFrame(
        [("WOW!! 42",), (LOW_QUALITY_TEXTS["shouting"],)], "text string"
    )
    assert [
        row.kept
        for row in score_quality(
            docs, references, limits=QualityThresholds(min_words=1)
        ).collect()
    ] == [True, False]


def test_filter_preserves_columns_with_conflicting_names(spark, references):
    docs = spark.createDataFrame(
        [(generate_text(7), "mine", 1), (None, "mine", 2)],
        "text string, kept string, `a.b` int",
    )
    assert filter_by_quality(docs, references).collect() == docs.take(1)


def test_handles_empty_input_and_null_language_labels(spark):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert fit_language_profiles(empty_df) == []
    assert score_quality(empty_df, []).count() == 0
    unlabelled_df = spark.createDataFrame(
        [(None, generate_text(seed), None) for seed in range(10)], DOCUMENT_SCHEMA
    )
    assert [
        row.kept
        for row in score_quality(
            unlabelled_df, fit_language_profiles(unlabelled_df)
        ).collect()
    ] == [True] * 10
