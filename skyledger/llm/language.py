"""Identify languages by sparse multinomial logistic regression on TF-IDF character n-grams.

Spark computes document frequencies over all labelled documents, and n-gram counts for a bounded sample of them. The
weights are fitted on that sample by FTRL with elastic-net penalties, and the temperature is calibrated on a holdout
set. Prediction is a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.ftrl import FtrlLearner, FtrlParams, fit_temperature, softmax
from skyledger.llm.support.columns import Arrays, map_batches, map_texts, text_or_empty
from skyledger.llm.support.texts import (
    CharClass,
    Texts,
    lengths_to_offsets,
    group_indices,
    iter_text_slices,
)

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_NUM_FEATURES = 2**_FEATURE_BITS
# Fibonacci hashing: an odd multiplier near 2**32 divided by the golden ratio mixes the input into the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Every nth example of each language is held out for calibration.
_CALIBRATION_STEP = 5
# Each example is augmented with a copy downsampled to about this many n-grams, so the model learns short texts too.
_DOWNSAMPLED_NGRAMS = 40


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Weights are fitted on at most `max_examples` distinct texts, split evenly across languages."""

    max_examples: int = 6000
    max_languages: int = 256
    epochs: int = 2
    penalties: FtrlParams = FtrlParams()
    seed: int = 0


@dataclass(frozen=True)
class _NgramCounts:
    """Hashed n-gram counts in CSR layout: `offsets` delimits each text's distinct `features` and their `counts`."""

    features: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @cached_property
    def owner(self) -> np.ndarray:
        return group_indices(np.diff(self.offsets))

    def tf_idf(self, idf: np.ndarray) -> np.ndarray:
        """Return square-root term frequency times inverse document frequency, L2-normalized per text.

        Unlike log scaling, square roots keep a foreign passage from gaining weight as the surrounding text grows.
        """
        values = np.sqrt(self.counts, dtype=np.float32) * idf.take(self.features)
        return (
            values
            / np.sqrt(np.bincount(self.owner, values**2)).astype(np.float32)[self.owner]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Sparse classifier. `weights` has one row per feature with a nonzero weight; `rows` maps feature to row, or -1."""

    languages: list[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, ngrams: _NgramCounts) -> np.ndarray:
        rows = self.rows.take(ngrams.features)
        active = np.flatnonzero(rows >= 0)
        values, rows, bounds = (
            ngrams.tf_idf(self.idf)[active],
            rows[active],
            np.searchsorted(active, ngrams.offsets),
        )
        logits = [
            values[span] @ self.weights.take(rows[span], axis=0)
            for span in map(slice, bounds[:-1], bounds[1:])
        ]
        return np.array(logits, np.float64)


def fit_language_model(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Fit a model on rows with a non-null `lang` and a letter in `text`. With no such rows, it has no languages.

    Sampling is by text hash, so duplicates count once and the result is independent of partitioning. Raises
    `ValueError` if there are more than `max_languages` distinct labels.
    """
    df = labelled.select(
        F.col(lang).cast("string").alias("lang"), text_or_empty(text).alias("text")
    )
    df = df.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    text_hash = F.xxhash64(F.lit(training.seed), "text")
    lang_counts = dict(
        df.groupBy("lang")
        .agg(F.count_distinct(text_hash))
        .limit(training.max_languages + 1)
        .collect()
    )
    if len(lang_counts) > training.max_languages:
        raise ValueError(
            f"{lang} has more than {training.max_languages} different values"
        )
    if not lang_counts:
        return LanguageModel(
            [],
            np.ones(_NUM_FEATURES, np.float32),
            np.full(_NUM_FEATURES, -1, np.int32),
            np.zeros((0, 0)),
        )

    # Approximate each text's rank within its language by scaling its hash to that language's distinct text count.
    stratum_size = F.create_map(
        *[F.lit(value) for item in lang_counts.items() for value in item]
    )[F.col("lang")]
    ranked = df.withColumn("place", (text_hash / 2.0**64 + 0.5) * stratum_size)
    sample = ranked.filter(
        F.col("place") <= training.max_examples / len(lang_counts)
    ).distinct()
    ngrams = map_texts(
        sample, "text", "features array<int>, counts array<int>", _count_ngrams_as_lists
    ).drop("text")
    examples = ngrams.orderBy("place", "lang").limit(training.max_examples).toArrow()
    return _fit(
        examples, sorted(lang_counts), _compute_idf(df.select("text")), training
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its calibrated probability, `score`, to each row. Only the text column is read.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages. Texts
    are never truncated, ties are broken alphabetically by language, duplicate rows get the same result, and empty
    input returns an empty DataFrame.
    """
    return map_texts(
        docs, text, "lang_pred string, score double", partial(_predict, model=model)
    )


def _count_ngrams(texts: Texts) -> _NgramCounts:
    """Count hashed n-grams after lowercasing, replacing non-word characters with spaces and space-padding each text."""
    lower = Texts(pc.utf8_lower(texts.strings))
    letters = np.where(
        lower.kinds <= CharClass.MARK, lower.code_points, np.uint32(0x20)
    )
    padded = np.insert(letters, np.repeat(lower.char_offsets, 2)[1:-1], 0x20)
    lengths = np.diff(lower.char_offsets) + 2
    # A slice has few enough texts to pack the text index and feature into a 32-bit key, which sorts fastest.
    base_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    key_prefixes = np.repeat(base_keys[:-1], lengths)
    ends = np.cumsum(lengths)
    hashes = np.zeros(len(padded), np.uint32)
    keys = []
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15))[: len(padded) - shift] + padded[shift:]
        ) * _HASH_MULTIPLIER
        keys.append(key_prefixes[: len(hashes)] | (hashes >> (32 - _FEATURE_BITS)))
        # Longer n-grams starting here would cross into the next text, so exclude them with a sentinel prefix.
        key_prefixes[ends - np.minimum(shift + 1, lengths)] = base_keys[-1]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.searchsorted(keys, base_keys)
    return _NgramCounts(
        (keys[: offsets[-1]] % _NUM_FEATURES).astype(np.int32),
        counts[: offsets[-1]],
        offsets,
    )


def _count_ngrams_as_lists(texts: Texts) -> Arrays:
    ngrams = _count_ngrams(texts)
    offsets = pa.array(ngrams.offsets, pa.int32())
    return {
        name: pa.ListArray.from_arrays(offsets, getattr(ngrams, name))
        for name in ("features", "counts")
    }


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        """Yield the partition's document frequencies, with its total document count at index `_NUM_FEATURES`."""
        totals = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            totals[_NUM_FEATURES] += len(batch)
            for _, text_slice in iter_text_slices(batch["text"]):
                np.add.at(totals, _count_ngrams(text_slice).features, 1)
        yield {"feature": np.flatnonzero(totals), "documents": totals[totals > 0]}

    sums = (
        map_batches(texts, "feature bigint, documents bigint", count_documents)
        .groupBy("feature")
        .sum("documents")
    )
    features, doc_counts = (column.to_numpy() for column in sums.toArrow().columns)
    totals = np.bincount(features, doc_counts, _NUM_FEATURES + 1)
    return (
        1 + np.log((1 + totals[_NUM_FEATURES]) / (1 + totals[:_NUM_FEATURES]))
    ).astype(np.float32)


def _fit(
    sample: pa.Table, languages: list[str], idf: np.ndarray, training: TrainingConfig
) -> LanguageModel:
    def to_ngram_counts(features: np.ndarray, counts: np.ndarray) -> _NgramCounts:
        return _NgramCounts(
            features[counts > 0],
            counts[counts > 0],
            lengths_to_offsets([np.count_nonzero(counts)]),
        )

    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    examples = list(zip(*(sample[name].to_numpy() for name in ("features", "counts"))))
    is_holdout = np.zeros(len(labels), bool)
    is_observed = np.zeros(_NUM_FEATURES, bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[_CALIBRATION_STEP - 1 :: _CALIBRATION_STEP]
        ] = True
    for features, _ in examples:
        is_observed[features] = True

    dense_indices = np.cumsum(is_observed) - 1
    learner = FtrlLearner(is_observed.sum(), len(languages), training.penalties)
    rng = np.random.default_rng(training.seed)
    for _ in range(training.epochs):
        for i in rng.permutation(np.flatnonzero(~is_holdout)):
            features, counts = examples[i]
            for train_counts in (
                counts,
                rng.binomial(counts, min(1, _DOWNSAMPLED_NGRAMS / counts.sum())),
            ):
                ngrams = to_ngram_counts(features, train_counts)
                learner.learn(
                    dense_indices[ngrams.features], ngrams.tf_idf(idf), labels[i]
                )

    weights = learner.weights()
    is_nonzero = weights.any(axis=1)
    rows = np.full(_NUM_FEATURES, -1, np.int32)
    rows[np.flatnonzero(is_observed)[is_nonzero]] = np.arange(is_nonzero.sum())
    model = LanguageModel(languages, idf, rows, weights[is_nonzero])
    logits = np.array(
        [
            model.logits(to_ngram_counts(*examples[i]))[0]
            for i in np.flatnonzero(is_holdout)
        ]
    )
    return replace(model, temperature=fit_temperature(logits, labels[is_holdout]))


def _predict(texts: Texts, model: LanguageModel) -> Arrays:
    if not model.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    probabilities = softmax(model.logits(_count_ngrams(texts)) / model.temperature)
    has_letter = pc.match_substring_regex(texts.strings, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    predictions = np.where(
        has_letter, probabilities.argmax(axis=1), len(model.languages)
    )
    labels = pa.array([*model.languages, UNDETERMINED])
    return {
        "lang_pred": labels.take(predictions),
        "score": probabilities.max(axis=1) * has_letter,
    }
