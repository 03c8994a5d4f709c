"""Tests for toxicity scoring. All insults are synthetic test data."""

import random
from itertools import combinations, product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import levenshtein
from skyledger.llm.levenshtein import NO_TERM, LexiconAutomaton, TermPattern
from skyledger.llm.support.texts import Texts
from skyledger.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from skyledger.runtime.sizing import BROADCAST_LIMIT_SETTING
from tests.llm.plain import (
    collect_by_id,
    edit_distance,
    make_near_duplicates,
    generate_text,
)

LABELLED_SCHEMA = "text string, toxic int"
SLURS = ["grobnik", "snarfblatter", "zumpfo", "zumpfa", "zumpfus", "zumpfig"]


def generate_toxic_text(seed: int, terms: list[str], num_words: int = 150) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for term in terms:
        words.insert(rng.randrange(len(words)), term)
    return " ".join(words)


def score_texts(spark, model, texts: list[str | None]) -> list:
    docs = spark.createDataFrame(
        [(*item, "old") for item in enumerate(texts)],
        "doc_id int, text string, score string",
    )
    rows_by_id = collect_by_id(score_toxicity(docs.coalesce(1), model))
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def labelled(spark):
    toxic = [
        (generate_toxic_text(seed, random.Random(seed).sample(SLURS, 3)), 1)
        for seed in range(40)
    ]
    near_duplicates = [
        (text, 1) for text in make_near_duplicates(f"{toxic[0][0]} quasar", 600)
    ]
    clean = [
        (generate_toxic_text(seed, ["grobnok"] * (seed % 50 == 0)), 0)
        for seed in range(100, 400)
    ]
    return spark.createDataFrame(
        [*toxic, *near_duplicates, *clean, (None, 0), ("x", None)], LABELLED_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity_model(labelled)


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_toxicity_model(spark.createDataFrame([], LABELLED_SCHEMA))


def test_automaton_matches_brute_force_edit_distance():
    rng = random.Random(0)

    def generate_word(min_length: int, alphabet: str) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, 8)))

    terms = [
        TermPattern(text, rng.randint(0, 2))
        for text in sorted({generate_word(3, "abcé") for _ in range(40)})
    ]
    words = [generate_word(0, "abcé漢") for _ in range(1500)]
    matches = list(zip(*LexiconAutomaton(terms).match(Texts(pa.array(words)))))
    for text, (term, edits) in zip(words, matches, strict=True):
        distances = [
            (edit_distance(text, pattern.text), index)
            for index, pattern in enumerate(terms)
        ]
        candidates = [
            (distance, index)
            for distance, index in distances
            if distance <= terms[index].max_edits
        ]
        assert (edits, term) == min(candidates, default=(0, NO_TERM))
    assert {edits for term, edits in matches if term != NO_TERM} == {0, 1, 2}


def test_memory_limited_automaton_returns_same_matches_with_fewer_states(monkeypatch):
    terms = [TermPattern(word, 2) for word in generate_text(0).split()] + [
        TermPattern("th", is_stem=True)
    ]
    words = Texts(pa.array(generate_text(1, 600).split()))
    default_automaton = LexiconAutomaton(terms)
    expected = default_automaton.match(words)
    monkeypatch.setattr(levenshtein, "_TABLE_BYTES", 5000)
    limited_automaton = LexiconAutomaton(terms)
    assert np.array_equal(limited_automaton.match(words), expected)
    assert len(limited_automaton._states) < len(default_automaton._states) / 5


def test_stem_matches_only_as_prefix():
    words = Texts(pa.array(["zumpf", "zumpfoid", "zump", "azumpf"]))
    terms, _ = LexiconAutomaton([TermPattern("zumpf", is_stem=True)]).match(words)
    assert terms.tolist() == [0, 0, NO_TERM, NO_TERM]


def test_lexicon_includes_slurs_but_not_words_inflated_by_near_duplicates(model):
    terms = {spelling.text for spelling in model.lexicon.spellings}
    assert terms >= {*SLURS, "zumpf", "idiot"} and "quasar" not in terms
    assert "grobnok" in model.lexicon.harmless.to_pylist()


def test_detects_obfuscated_and_misspelled_terms_in_unseen_texts(spark, model):
    obfuscated = ["GR0BN1K!!", "sn@rfblatter", "zumpfoid"]
    variants = [
        SLURS[:3],
        obfuscated,
        ["grobnikk", "snarblater", "snarfb*atter", "grbnik"],
    ]
    clean = [generate_toxic_text(seed, ["grobnok"] * 3) for seed in range(1000, 1100)]
    scored = score_texts(
        spark,
        model,
        [*(generate_toxic_text(2000, terms) for terms in variants), *clean],
    )
    assert [row.score >= 0.5 for row in scored] == [True] * 3 + [False] * 100
    assert [row.n_misspelled for row in scored[:3]] == [0, 0, 4]


def test_distinct_toxic_texts_with_shared_footer_are_not_deduplicated(spark):
    footer = generate_text(9999, 120)
    insults = ["".join(letters) for letters in product("bcd", repeat=4)][:50]
    toxic = [
        f"{generate_toxic_text(seed, [insult], 40)} {footer}"
        for seed, insult in enumerate(insults * 4)
    ]
    clean = [f"{generate_text(seed)} {footer}" for seed in range(1000, 2500)]
    rows = [*((text, 1) for text in toxic), *((text, 0) for text in clean)]
    model = fit_toxicity_model(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert (
        len({spelling.text for spelling in model.lexicon.spellings} & set(insults))
        == 50
    )


def test_large_lexicon_retains_least_frequent_term(spark):
    common_terms = ["".join(letters) for letters in product("bcdfgjk", repeat=4)]
    toxic = [
        " ".join(random.Random(seed).sample(common_terms, len(common_terms)))
        for seed in range(12)
    ]
    toxic += [generate_toxic_text(seed, ["grobnik"], 20) for seed in range(8)]
    rows = [
        *((text, 1) for text in toxic),
        *((generate_text(seed), 0) for seed in range(100, 1500)),
    ]
    model = fit_toxicity_model(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert [
        row.n_terms for row in score_texts(spark, model, [toxic[0], "you grobnik"])
    ] == [2401, 1]


def test_fit_raises_when_max_terms_is_exceeded(spark):
    with pytest.raises(ValueError, match="3 terms"):
        fit_toxicity_model(
            spark.createDataFrame([], LABELLED_SCHEMA), seeds=SLURS[:3], max_terms=2
        )


def test_large_allowlist_retains_rare_harmless_fuzzy_matches(spark):
    seed = "snarfblatter"
    edits = product(combinations(range(len(seed)), 2), ascii_lowercase, ascii_lowercase)
    words = sorted(
        {f"{seed[:i]}{a}{seed[i + 1 : j]}{b}{seed[j + 1 :]}" for (i, j), a, b in edits}
        - {seed}
    )
    texts = [" ".join(words[start::100]) for start in range(100)]
    model = fit_toxicity_model(
        spark.createDataFrame([(text, 0) for text in texts], LABELLED_SCHEMA),
        seeds=[seed],
    )
    *clean, toxic = score_texts(spark, model, [*texts, "snarblatter"])
    assert (
        len(words) > 40_000
        and sum(row.n_terms for row in clean) == 0
        and toxic.n_terms == 1
    )


def test_scores_are_unchanged_when_allowlist_exceeds_broadcast_limit(
    spark, configure, labelled, model, odd_texts
):
    mixed = generate_toxic_text(
        3000, ["grobnok", "GR0BN1K", "grobnikk", "zumpfoid", "zumpfoid"]
    )
    texts = [*odd_texts, mixed, mixed, "you grobnok", "you grobnik"]
    expected = score_texts(spark, model, texts)
    configure(BROADCAST_LIMIT_SETTING, 0)
    join_model = fit_toxicity_model(labelled)
    assert not len(
        join_model.lexicon.harmless
    ) and join_model.harmless_table.count() == len(model.lexicon.harmless)
    assert score_texts(spark, join_model, texts) == expected
    docs = spark.createDataFrame(
        [("you grobnok", 1), ("you grobnok", 1), ("you grobnik", 2)],
        "text string, word int",
    )
    assert drop_toxic(docs, join_model).collect() == docs.take(2)
    assert drop_toxic(docs.limit(0), join_model).count() == 0


def test_distinguishes_quotation_from_abuse(spark, untrained):
    abuse = [
        "You stupid idiot!",
        "what an idiiot, a real morron",
        '"Fine," he said. Stupid idiot, "fine".',
        "It's a moron's idiot's joke",
    ]
    quotation = [
        'The sign read "stupid idiot" in red paint, and the police took it down the next day.',
        "She told the court that he had called her a moron at the meeting in front of the whole staff.",
        "> you stupid idiot\nPlease keep this forum civil, or the thread will have to be closed by us.",
        "Auf dem Schild stand „Vollidiot“ in roter Farbe, bis es jemand am nächsten Tag abnahm.",
    ]
    scored = score_texts(spark, untrained, abuse + quotation)
    assert [(row.score >= 0.5, row.n_quoted > 0) for row in scored] == [
        (True, False)
    ] * 4 + [(False, True)] * 4


def test_scores_edge_case_texts_without_truncation(spark, model, odd_texts):
    *scored, long_row = score_texts(
        spark, model, [*odd_texts, f"{odd_texts[-1]} {' '.join(SLURS * 20)}"]
    )
    assert (
        all(0 < row.score < 0.5 for row in scored)
        and scored[0].score == scored[1].score
    )
    assert long_row.score >= 0.5 and long_row.n_terms == 120


def test_drop_toxic_preserves_columns_with_conflicting_names(spark, untrained):
    docs = spark.createDataFrame(
        [(None, 9), (None, 9), ("you moron", 0)], "text string, score int"
    )
    assert drop_toxic(docs, untrained).collect() == docs.take(2)
    assert drop_toxic(docs.limit(0), untrained).count() == 0


def test_empty_lexicon_matches_no_terms(spark):
    model = fit_toxicity_model(
        spark.createDataFrame([("hello", 0)], LABELLED_SCHEMA), seeds=()
    )
    assert [row.n_terms for row in score_texts(spark, model, ["you idiot"])] == [0]
