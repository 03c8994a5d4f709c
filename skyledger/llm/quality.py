"""Filter out documents whose character and word distributions don't match prose in any language of the corpus.

A language's reference profile has two histograms: character classes, and common short words plus one bin for all other
words. Both are Hellinger means over all its documents (the squared mean of the square roots of relative frequencies).
These are robust to outliers, so fitting needs no clean sample. To limit the effect of duplicates, documents are
bucketed by MinHash and the buckets are weighted equally. Each document is scored by Jensen-Shannon distance to its
nearest profile. Fitting shuffles only per-task partial sums, and scoring needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, groupby, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from skyledger.llm.support.columns import (
    Arrays,
    map_batches,
    map_texts,
    pack_rows,
    text_or_empty,
)
from skyledger.llm.support.texts import (
    CharClass,
    Texts,
    Words,
    dictionary_encode,
    iter_text_slices,
    combine_partial_counts,
)
from skyledger.runtime.checkpoints import materialize, materialize_with_stats

_QUALITY_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, reference_lang string, class_distance double, word_distance double
"""
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
# Function words are short. Longer words always go into the "other" bin.
_COMMON_WORD_LETTERS = 5
_HASH_BUCKETS = 16
# Number of profiles whose common words are counted per batch. Bounds task memory without affecting results.
_REFERENCE_BLOCK = 64
# Square roots are summed as fixed-point integers, so the result doesn't depend on summation order.
_FIXED_POINT_SCALE = 2**20
# Values of the `part` column in the aggregated sums. For `_CLASS` rows, `item` is a `CharClass` value.
_DOCUMENTS, _CLASS, _WORD = range(3)


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of a language's character classes and common words, with a final bin for all other words."""

    lang: str | None
    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document.

    The Euclidean norm of the class and word distances, each from 0 to 1, is compared with `max_distance`. Short texts
    deviate from their profile by chance, so the squared threshold is raised by `noise_allowance` times the divergence
    expected from sampling noise. Histograms with fewer than `min_class_sample` characters or `min_word_sample` words
    aren't tested.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_distance: float = 0.2
    noise_allowance: float = 2.0
    min_class_sample: int = 100
    min_word_sample: int = 40


def fit_language_profiles(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    common_words: int = 16,
    min_words: int = QualityThresholds.min_word_sample,
    min_buckets: int = 4,
) -> list[LanguageProfile]:
    """Fit a profile for each language on all its documents with at least `min_words` words, including duplicates.

    A language needs such documents in `min_buckets` hash buckets, which takes about five distinct documents. Those
    with a null `lang` produce a profile only if no language does. Ties in word frequency are broken alphabetically.
    """
    inputs = docs.select(
        F.col(lang).cast("string").alias("lang"), text_or_empty(text).alias("text")
    )
    keys = ["lang", "lot", "part", "item"]
    schema = "lang string, lot bigint, part int, item string, total bigint"
    partial_sums = map_batches(
        inputs,
        schema,
        lambda batches: combine_partial_counts(
            _sum_sqrt_frequencies(batches, max(min_words, 1)), keys
        ),
    )
    sums = materialize(partial_sums.groupBy(*keys).agg(F.sum("total").alias("total")))
    # Wrap the language in a struct to get a null-safe join key.
    sums = sums.withColumn("language", F.struct("lang"))

    buckets = sums.where(F.col("part") == _DOCUMENTS).select(
        "language", "lot", (F.col("total") / _FIXED_POINT_SCALE).alias("documents")
    )
    eligible_langs = (
        buckets.groupBy("language").count().where(F.col("count") >= min_buckets)
    )
    bucket_sums = sums.join(
        materialize_with_stats(
            buckets.join(eligible_langs, "language", "semi")
        ).join_side(),
        ["language", "lot"],
    )
    totals = bucket_sums.groupBy("lang", "part", "item").agg(
        F.sum(F.floor(F.expr("total / documents"))).alias("total")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang", "part").orderBy(F.desc("total"), "item")
    )
    rows = (
        totals.withColumn("place", rank)
        .where(F.col("place") <= max(common_words, len(CharClass)))
        .collect()
    )
    rows.sort(key=lambda row: (row.lang is None, row.lang, row.place))
    profiles = [
        _build_profile(name, list(lang_rows), common_words)
        for name, lang_rows in groupby(rows, lambda row: row.lang)
    ]
    return [profile for profile in profiles if profile.lang is not None] or profiles


def score_quality(
    docs: DataFrame,
    references: Sequence[LanguageProfile],
    text: str = "text",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add text statistics, distances to the nearest reference profile and a `kept` flag to every row.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points, `n_symbols` the characters
    `#*$%&|<>`, `n_dup_lines` the non-blank lines that duplicate an earlier line, and `n_repeat_words` the words in
    repeated trigrams. `base_failed` flags texts that are too short or too repetitive; the rest are kept unless they
    exceed the distance threshold. A document's own language label is ignored.

    Null text is treated as empty and fails as too short. Texts are never truncated, duplicate rows get the same scores,
    and ties between profiles go to the first. If `references` is empty, the distances are null and only the count-based
    checks apply. Empty input yields empty output.
    """
    return map_texts(
        docs,
        text,
        _QUALITY_SCHEMA,
        partial(_score_texts, references=references, limits=limits),
    )


def filter_by_quality(
    docs: DataFrame,
    references: Sequence[LanguageProfile],
    text: str = "text",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, with their columns unchanged."""
    scored = score_quality(pack_rows(docs), references, f"row.{text}", limits)
    return scored.where("kept").select("row.*")


def jensen_shannon_distance(
    distributions: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Compute the base-2 Jensen-Shannon distance between each row of `distributions` and `reference`."""

    def entropy(values: np.ndarray) -> np.ndarray:
        return -np.sum(values * np.log2(np.where(values > 0, values, 1)), axis=-1)

    return np.sqrt(
        np.clip(
            entropy((distributions + reference) / 2)
            - (entropy(distributions) + entropy(reference)) / 2,
            0,
            1,
        )
    )


def _letter_words(texts: Texts) -> Words:
    return texts.words(texts.per_byte(texts.kinds <= CharClass.MARK))


def _encode_lowercase(words: Words) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the lowercased words, returning the word ids and the vocabulary."""
    cased_ids, cased_vocabulary = dictionary_encode(words.strings)
    lowercase_ids, vocabulary = dictionary_encode(pc.utf8_lower(cased_vocabulary))
    return lowercase_ids[cased_ids], vocabulary


def _sum_sqrt_frequencies(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.Table]:
    """Yield document counts and summed square roots of class and word frequencies per language, bucket and slice."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            lang_ids, langs = dictionary_encode(batch["lang"][rows])
            words = _letter_words(texts)
            group_ids = (
                lang_ids * _HASH_BUCKETS + texts.min_hashes(words) % _HASH_BUCKETS
            )
            for part, items, text_ids, item_ids, frequencies in _relative_frequencies(
                texts, words, min_words
            ):
                key_ids, keys = dictionary_encode(
                    group_ids[text_ids] * len(items) + item_ids
                )
                groups, item_ids = np.divmod(keys.to_numpy(), max(len(items), 1))
                yield pa.table(
                    {
                        "lang": langs.take(groups // _HASH_BUCKETS),
                        "lot": groups % _HASH_BUCKETS,
                        "part": np.full(len(keys), part, np.int32),
                        "item": items.take(item_ids),
                        "total": np.bincount(
                            key_ids, np.rint(np.sqrt(frequencies) * _FIXED_POINT_SCALE)
                        ).astype(np.int64),
                    }
                )


def _relative_frequencies(
    texts: Texts, words: Words, min_words: int
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sparse per-text frequencies for each profile part, as (part, items, text ids, item ids, frequencies)."""
    word_ids, vocabulary = _encode_lowercase(words)
    is_long_enough = words.per_text >= min_words
    eligible_ids = np.flatnonzero(is_long_enough)
    yield _DOCUMENTS, pa.array([""], pa.large_string()), eligible_ids, np.zeros_like(
        eligible_ids
    ), np.ones(len(eligible_ids))

    counts = texts.kind_counts()[eligible_ids]
    rows, class_ids = np.nonzero(counts)
    class_labels = pa.array(
        [str(char_class.value) for char_class in CharClass], pa.large_string()
    )
    yield _CLASS, class_labels, eligible_ids[rows], class_ids, counts[
        rows, class_ids
    ] / counts.sum(axis=1)[rows]

    is_candidate = (pc.utf8_length(vocabulary).to_numpy() <= _COMMON_WORD_LETTERS)[
        word_ids
    ] & is_long_enough[words.owner]
    keys, counts = np.unique(
        word_ids[is_candidate] * len(texts) + words.owner[is_candidate],
        return_counts=True,
    )
    item_ids, text_ids = np.divmod(keys, len(texts))
    yield _WORD, vocabulary, text_ids, item_ids, counts / words.per_text[text_ids]


def _build_profile(
    lang: str | None, sums: list[Row], common_words: int
) -> LanguageProfile:
    normaliser = next(row.total for row in sums if row.part == _DOCUMENTS)
    share_by_class = {
        int(row.item): (row.total / normaliser) ** 2
        for row in sums
        if row.part == _CLASS
    }
    class_shares = np.array(
        [share_by_class.get(char_class, 0) for char_class in CharClass]
    )
    top_words = [row for row in sums if row.part == _WORD][:common_words]
    top_shares = [(row.total / normaliser) ** 2 for row in top_words]
    word_shares = np.array([*top_shares, max(0, 1 - sum(top_shares))])
    return LanguageProfile(
        lang,
        class_shares / class_shares.sum(),
        [row.item for row in top_words],
        word_shares,
    )


def _score_texts(
    texts: Texts, references: Sequence[LanguageProfile], limits: QualityThresholds
) -> Arrays:
    counts = _base_counts(texts)
    too_repetitive = (
        100 * counts["n_repeat_words"] > limits.max_repeat_percent * counts["n_words"]
    )
    failed = (counts["n_words"] < limits.min_words) | too_repetitive
    if not references:
        null_columns = dict.fromkeys(
            ("reference_lang", "class_distance", "word_distance"), [None] * len(texts)
        )
        return {**counts, **null_columns, "base_failed": failed, "kept": ~failed}

    def compare_histograms(
        histograms: np.ndarray, shares: np.ndarray, min_sample: int
    ) -> np.ndarray:
        """Return each text's distance, and its divergence in excess of the noise allowance for its length."""
        sample_size = histograms.sum(axis=1)
        distance = jensen_shannon_distance(
            histograms / np.maximum(sample_size, 1)[:, None], shares
        )
        noise = (len(shares) - 1) / (8 * np.log(2) * np.maximum(sample_size, 1))
        excess = distance**2 - limits.noise_allowance * noise
        return np.stack(
            [
                np.where(sample_size > 0, distance, np.nan),
                np.where(sample_size >= min_sample, excess, 0),
            ]
        )

    def score_against_profile(index: int, word_counts: np.ndarray) -> np.ndarray:
        class_scores = compare_histograms(
            class_counts, references[index].class_shares, limits.min_class_sample
        )
        word_scores = compare_histograms(
            word_counts, references[index].word_shares, limits.min_word_sample
        )
        is_outlier = class_scores[1] + word_scores[1] > limits.max_distance**2
        distance = np.hypot(class_scores[0], np.nan_to_num(word_scores[0]))
        return np.stack(
            [
                is_outlier,
                distance,
                np.full(len(texts), index),
                class_scores[0],
                word_scores[0],
            ]
        )

    def select_best_match(best: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Prefer a profile for which the text is within the threshold, then the smaller distance."""
        return np.where(
            (other[0] < best[0]) | ((other[0] == best[0]) & (other[1] < best[1])),
            other,
            best,
        )

    class_counts = texts.kind_counts()
    histograms = enumerate(_word_histograms(texts, references))
    is_outlier, _, nearest, class_distance, word_distance = reduce(
        select_best_match, starmap(score_against_profile, histograms)
    )
    langs = pa.array([profile.lang for profile in references], pa.string())
    return {
        **counts,
        "base_failed": failed,
        "kept": ~failed & (is_outlier == 0),
        "reference_lang": langs.take(
            pa.array(nearest.astype(np.int64), mask=counts["n_words"] == 0)
        ),
        "class_distance": pa.array(class_distance, from_pandas=True),
        "word_distance": pa.array(word_distance, from_pandas=True),
    }


def _word_histograms(
    texts: Texts, references: Sequence[LanguageProfile]
) -> Iterator[np.ndarray]:
    """For each profile, yield per-text counts of its common words, with a final column for all other words."""
    words = _letter_words(texts)
    word_ids, vocabulary = _encode_lowercase(words)
    for batch in batched(references, _REFERENCE_BLOCK):
        word_to_bin = {
            word: i
            for i, word in enumerate(
                sorted({word for profile in batch for word in profile.words})
            )
        }
        bin_ids = (
            pc.index_in(vocabulary, pa.array(list(word_to_bin), pa.large_string()))
            .fill_null(len(word_to_bin))
            .to_numpy()
        )
        num_bins = len(word_to_bin) + 1
        counts = np.bincount(
            words.owner * num_bins + bin_ids[word_ids], minlength=len(texts) * num_bins
        ).reshape(-1, num_bins)
        for profile in batch:
            common_counts = counts[:, [word_to_bin[word] for word in profile.words]]
            yield np.column_stack(
                [common_counts, words.per_text - common_counts.sum(axis=1)]
            )


def _base_counts(texts: Texts) -> dict[str, np.ndarray]:
    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), texts.offsets))

    words = texts.words()
    return {
        "n_words": words.per_text,
        "word_chars": np.diff(texts.char_offsets) - count_per_text(texts.is_blank()),
        "n_symbols": count_per_text(
            np.isin(np.arange(256), list(_SYMBOLS)).take(texts.data)
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(texts: Texts) -> np.ndarray:
    lines = pc.split_pattern(texts.strings, "\n")
    line_ids, unique_lines = dictionary_encode(lines.flatten())
    has_word = pc.match_substring_regex(unique_lines, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )[line_ids]
    keys = np.sort(
        (line_ids * len(texts) + pc.list_parent_indices(lines).to_numpy())[has_word]
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] % len(texts), minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count each text's words in repeated n-grams, extending prefixes one word at a time and pruning unique ones."""
    word_ids, vocabulary = dictionary_encode(words.strings)
    text_end = np.cumsum(words.per_text)[words.owner]
    starts = np.flatnonzero(np.arange(len(word_ids)) + _REPEAT_WINDOW <= text_end)
    ngram_ids = words.owner[starts]
    for step in range(_REPEAT_WINDOW):
        ngram_ids, _ = dictionary_encode(
            ngram_ids * len(vocabulary) + word_ids[starts + step]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(word_ids), bool)
    covered[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return np.bincount(words.owner[covered], minlength=len(words.per_text))
