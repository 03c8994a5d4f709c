"""Learn a lexicon of abusive terms with Spark from the word counts of all labelled documents."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import zero_if_null
from skyledger.llm.levenshtein import NO_TERM, LexiconAutomaton, TermPattern
from skyledger.llm.support.columns import Arrays, map_batches, map_texts
from skyledger.llm.support.components import connected_components
from skyledger.llm.support.texts import (
    CharClass,
    Texts,
    Words,
    dictionary_encode,
    iter_text_slices,
    combine_partial_counts,
)
from skyledger.runtime.checkpoints import materialize_with_stats, materialize_to_parquet
from skyledger.runtime.sizing import fits_broadcast

# Common insults in English, German, French and Spanish. Treated as abusive unless the labels indicate otherwise.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "scumbag",
    "stupid",
    "arschloch",
    "dummkopf",
    "vollidiot",
    "abruti",
    "connard",
    "salaud",
    "estúpido",
    "gilipollas",
    "imbécil",
)

# Leetspeak digit and symbol substitutions, and the symbols allowed inside a word.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_IS_INNER_SYMBOL = np.isin(np.arange(256), list(b"@$!*"))
# Minimum term lengths for allowing one and two edits, and the range of stem lengths.
_ONE_EDIT_LETTERS, _TWO_EDIT_LETTERS = 5, 9
_STEM_LETTERS = 5, 8
# Prior probabilities that a seed, any other word or a stem is abusive, and the assumed fraction of toxic documents
# among those containing an abusive term.
_SEED_PRIOR = 0.95
_WORD_PRIOR = 1e-3
_STEM_PRIOR = 1e-5
_ABUSIVE_PRECISION = 0.9
_MIN_POSTERIOR = 0.6
# Fraction of a term's weight given to a misspelling when no harmless word resembles the term.
_MISSPELLING_WEIGHT = 0.9
# Every Python worker holds its own copy of the allowlist, so above this measured size it stays in a DataFrame.
_MAX_LEXICON_BYTES = 2**23
# MinHash LSH: texts sharing a band are candidates, and near-duplicates at this word-bigram Jaccard similarity or above.
_BANDS, _BAND_HASHES = 12, 3
_NEAR_DUPLICATE_THRESHOLD = 0.7


@dataclass(frozen=True)
class Lexicon:
    """Terms with exact- and fuzzy-match weights in [0, 1], and an allowlist of `harmless` words that resemble them."""

    spellings: tuple[TermPattern, ...]
    weights: np.ndarray
    misspelled_weights: np.ndarray
    harmless: pa.Array

    def weigh(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, weights and edit distances of the words that match a term and aren't allowlisted."""
        terms, edits = _get_automaton(self.spellings).match(Texts(words))
        indices = np.flatnonzero(terms != NO_TERM)
        codes, matched = dictionary_encode(words.take(indices))
        indices = indices[
            np.array(
                [word not in self._harmless_set for word in matched.to_pylist()], bool
            )[codes]
        ]
        terms, edits = terms[indices], edits[indices]
        return (
            indices,
            np.where(edits > 0, self.misspelled_weights[terms], self.weights[terms]),
            edits,
        )

    @cached_property
    def _harmless_set(self) -> frozenset[str]:
        return frozenset(self.harmless.to_pylist())


def normalize_and_tokenize(texts: Texts) -> tuple[Texts, Words]:
    """Return the lowercased texts, and their words with leetspeak normalized to letters."""
    lower = Texts(pc.utf8_lower(texts.strings))
    in_word = lower.per_byte(lower.kinds <= CharClass.DIGIT)
    is_inner = np.zeros(len(in_word) + 1, bool)
    is_inner[1:-2] = in_word[:-2] & in_word[2:]
    is_inner[lower.offsets] = is_inner[lower.offsets - 1] = False
    return lower, lower.translate(_LEETSPEAK_TABLE).words(
        in_word | (is_inner[:-1] & _IS_INNER_SYMBOL.take(lower.data))
    )


def learn_lexicon(
    examples: DataFrame, seeds: Sequence[str], max_terms: int
) -> tuple[Lexicon, DataFrame | None]:
    """Learn the words and stems that are strongly overrepresented in the `text` of rows labelled `toxic`.

    Return the lexicon and, if its allowlist is too large to embed, the full allowlist as a DataFrame with a `word`
    column (otherwise None).
    """
    seed_words = normalize_and_tokenize(Texts(pa.array(seeds, pa.string())))[
        1
    ].strings.to_pylist()
    vocabulary = materialize_with_stats(
        _document_counts(examples, seed_words),
        toxic=zero_if_null(F.sum("toxic")),
        clean=zero_if_null(F.sum("clean")),
    )
    base_rate = (vocabulary.metrics["toxic"] + 1) / (
        sum(vocabulary.metrics.values()) + 2
    )
    word = F.col("word")
    toxic = F.col("toxic")
    clean = F.col("clean")

    stem_lengths = F.filter(
        F.sequence(*map(F.lit, _STEM_LETTERS)), lambda length: length <= F.length(word)
    )
    exploded = vocabulary.rows.withColumn("letters", F.explode(stem_lengths))
    stems = exploded.groupBy(F.left(word, F.col("letters")).alias("word")).agg(
        F.sum(toxic).alias("toxic"),
        F.sum(clean).alias("clean"),
        F.count_if(toxic > 0).alias("forms"),
    )
    word_prior = F.when(word.isin(seed_words), _SEED_PRIOR).otherwise(_WORD_PRIOR)
    words = vocabulary.rows.select(
        word, toxic, clean, F.lit(False).alias("is_stem"), word_prior.alias("prior")
    )
    candidates = words.union(
        stems.filter(F.col("forms") > 2).select(
            word, toxic, clean, F.lit(True), F.lit(_STEM_PRIOR)
        )
    )
    abusive = materialize_with_stats(
        candidates.withColumn("belief", _abuse_posterior(base_rate)).filter(
            F.col("belief") >= _MIN_POSTERIOR
        )
    )
    if abusive.count > max_terms:
        raise ValueError(
            f"the labels mark {abusive.count} terms as abusive, more than max_terms={max_terms}"
        )
    terms = abusive.rows.collect()
    terms.sort(
        key=lambda term: (
            term.prior != _SEED_PRIOR,
            term.clean - term.toxic,
            term.word,
            term.is_stem,
        )
    )
    patterns = tuple(
        TermPattern(
            term.word, 0 if term.is_stem else _max_edits(term.word), term.is_stem
        )
        for term in terms
    )
    weights = np.array(
        [
            term.belief * (term.toxic + 1) / (term.toxic + term.clean + 1)
            for term in terms
        ]
    )

    harmless = vocabulary.rows.filter(clean > toxic).join(
        abusive.join_side().filter(~F.col("is_stem")), "word", "anti"
    )
    matched = map_texts(
        harmless, "word", "term int", partial(_nearest_terms, spellings=patterns)
    )
    allowlist = materialize_with_stats(
        matched.filter(F.col("term") != NO_TERM).select(word, "term")
    )
    # The more harmless words resemble a term, the more likely an unseen fuzzy match is harmless too.
    harmless_counts = dict(allowlist.rows.groupBy("term").count().collect())
    ambiguity = np.array(
        [1 + harmless_counts.get(term, 0) for term in range(len(terms))]
    )
    build_lexicon = partial(
        Lexicon, patterns, weights, weights * _MISSPELLING_WEIGHT / np.sqrt(ambiguity)
    )
    if allowlist.size_bytes <= _MAX_LEXICON_BYTES and fits_broadcast(
        examples.sparkSession, allowlist.size_bytes
    ):
        return (
            build_lexicon(
                allowlist.rows.select(word).toArrow()["word"].combine_chunks()
            ),
            None,
        )
    return build_lexicon(pa.array([], pa.string())), allowlist.join_side().select(word)


def _document_counts(examples: DataFrame, seed_words: list[str]) -> DataFrame:
    """Count the `toxic` and `clean` documents containing each `word`, including seed words.

    Toxic near-duplicates count once; otherwise every rare word in a heavily duplicated document would look abusive.
    """
    unique_toxic = _drop_near_duplicates(examples.filter("toxic").select("text"))
    docs = unique_toxic.select("text", F.lit(True).alias("toxic")).unionByName(
        examples.filter(~F.col("toxic"))
    )
    counts = map_batches(
        docs,
        "word string, toxic bigint, clean bigint",
        lambda batches: combine_partial_counts(_word_counts(batches), ["word"]),
    )
    seeds = F.explode(F.lit(seed_words).cast("array<string>"))
    seed_rows = examples.sparkSession.range(1, numPartitions=1).select(
        seeds, F.lit(0), F.lit(0)
    )
    return (
        counts.union(seed_rows)
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _drop_near_duplicates(texts: DataFrame) -> DataFrame:
    """Keep one `text` per near-duplicate cluster. Texts in an LSH bucket are compared with one representative only."""
    hashed = map_texts(texts, "text", "bands array<bigint>", _minhash_bands)
    nodes = materialize_to_parquet(
        hashed.distinct().withColumn("node", F.xxhash64("text")), "toxic-texts"
    )
    node_bands = nodes.select("node", F.explode("bands").alias("band"))
    buckets = node_bands.groupBy("band").agg(
        F.min("node").alias("centre"), F.max("node").alias("last")
    )
    collisions = node_bands.join(
        buckets.filter(F.col("centre") != F.col("last")), "band"
    )
    candidates = (
        collisions.filter(F.col("node") != F.col("centre"))
        .select("node", "centre")
        .distinct()
    )
    pairs = candidates.join(nodes, "node").join(
        nodes.select("node", "text").toDF("centre", "other"), "centre"
    )
    edges = map_batches(
        pairs.select("node", "centre", "text", "other"),
        "node bigint, centre bigint",
        _verify_candidates,
    )
    return nodes.join(connected_components(edges), "node", "anti").select("text")


def _minhash_bands(texts: Texts) -> Arrays:
    words = texts.words()
    hashes = np.column_stack(
        [texts.min_hashes(words, seed) for seed in range(_BANDS * _BAND_HASHES)]
    )
    offsets = pa.array(np.arange(len(texts) + 1) * _BANDS, pa.int32())
    return {
        "bands": pa.ListArray.from_arrays(
            offsets, np.bitwise_xor.reduce(hashes.reshape(-1, _BAND_HASHES), axis=1)
        )
    }


def _verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    """Yield the candidates whose `text` and `other` are near-duplicates by exact Jaccard similarity of word bigrams."""

    @lru_cache(maxsize=_BANDS)
    def get_bigrams(text: str) -> set[tuple[str, str]]:
        return set(pairwise(["", *text.split(), ""]))

    def is_near_duplicate(text: pa.StringScalar, other: pa.StringScalar) -> bool:
        left = get_bigrams(text.as_py())
        right = get_bigrams(other.as_py())
        overlap = len(left & right)
        return overlap >= _NEAR_DUPLICATE_THRESHOLD * (len(left) + len(right) - overlap)

    for batch in batches:
        is_match = pa.array(
            list(map(is_near_duplicate, batch["text"], batch["other"])), pa.bool_()
        )
        yield {name: batch[name].filter(is_match) for name in ("node", "centre")}


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            _, words = normalize_and_tokenize(texts)
            codes, vocabulary = dictionary_encode(words.strings)
            word_ids, doc_ids = np.divmod(
                dictionary_encode(codes * len(texts) + words.owner)[1].to_numpy(),
                len(texts),
            )
            is_toxic = batch["toxic"][rows].to_numpy(zero_copy_only=False)[doc_ids]
            toxic, clean = (
                np.bincount(word_ids[mask], minlength=len(vocabulary))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.table({"word": vocabulary, "toxic": toxic, "clean": clean})


def _abuse_posterior(base_rate: float) -> Column:
    """Return the posterior probability that a term is abusive, versus occurring in toxic documents at the base rate."""
    precision = base_rate + (1 - base_rate) * _ABUSIVE_PRECISION
    log_ratio = F.col("toxic") * math.log(precision / base_rate) + F.col(
        "clean"
    ) * math.log(1 - _ABUSIVE_PRECISION)
    return 1 / (1 + (1 / F.col("prior") - 1) * F.exp(-log_ratio))


def _max_edits(word: str) -> int:
    return (len(word) >= _ONE_EDIT_LETTERS) + (len(word) >= _TWO_EDIT_LETTERS)


def _nearest_terms(words: Texts, spellings: tuple[TermPattern, ...]) -> Arrays:
    return {"term": _get_automaton(spellings).match(words)[0]}


@lru_cache(maxsize=1)
def _get_automaton(spellings: tuple[TermPattern, ...]) -> LexiconAutomaton:
    """Return the automaton, cached per worker so that its transitions are reused across tasks."""
    return LexiconAutomaton(spellings)
