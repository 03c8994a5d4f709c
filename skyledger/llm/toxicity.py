"""Score documents for toxicity by the abusive terms in them, however misspelled, and the context of each.

Every word runs through a Levenshtein automaton over the lexicon's trie. A match is weighed by the window of words
around it: it counts less where it is quoted or reported, and more where someone is addressed. A logistic curve over the
summed weights and their density, fitted to the labels, gives the score. Scoring is one pass without a shuffle, unless
the harmless words that resemble a term are too many to ship: then a first pass joins each text's matches to them.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.lexicon import (
    SEED_TERMS,
    Lexicon,
    learn_lexicon,
    normalize_and_tokenize,
)
from skyledger.llm.support.columns import (
    Arrays,
    attach,
    map_column,
    map_texts,
    pack_rows,
    text_or_empty,
    unique_column_name,
)
from skyledger.llm.support.texts import (
    Texts,
    dictionary_encode,
    lengths_to_offsets,
    iter_text_slices,
)
from skyledger.runtime.checkpoints import materialize_with_stats

_SCORE_SCHEMA = "score double, abuse double, abuse_density double, n_terms bigint, n_misspelled bigint, n_quoted bigint"

_WINDOW_WORDS = 8
# What a match counts for inside quotation marks, after a word that reports or mentions, and beside an address.
_QUOTED, _REPORTED, _ADDRESSED = 0.25, 0.4, 1.5
# The cues for those, in English, German, French and Spanish.
_OPEN_QUOTE = re.compile(
    r"""(?:(?<!\w)["'](?!\s)|[“„‘«»])(?:[^"'“”„‘’«»\n]|(?<=\w)['’](?=\w))*\Z"""
)
_CLOSE_QUOTE = re.compile(r"""[^\n]*?(?:(?<!\s)["'’](?!\w)|[”“«»])""")
_QUOTED_LINE = re.compile(r"\n>[^\n]*\Z")
_REPORTED_SPEECH = re.compile(
    r"\b(?:said|says|wrote|called|calling|quoted?|word|term|insult|slur|sagte|nannte|wort|dit|traité|mot|dijo|llamó"
    r"|palabra)\b[^.!?\n]*\Z"
)
_SECOND_PERSON = re.compile(
    r"\b(?:you|your|yourself|dich|dein|bist|tu|toi|vous|tú|eres|usted)\b"
)

# The curve before any label is seen: an intercept, and slopes for the logarithms of 1 + abuse and 1 + abuse density.
# Labels move it, against a ridge penalty of this strength.
_PRIOR_CURVE = (-5.0, 4.0, 1.2)
_PRIOR_STRENGTH = 2.0
_CURVE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ToxicityModel:
    """`harmless_table` has each harmless `word` if the lexicon can't hold them, and lasts as long as its session."""

    lexicon: Lexicon
    curve: tuple[float, float, float] = _PRIOR_CURVE
    harmless_table: DataFrame | None = None


def fit_toxicity_model(
    labelled: DataFrame,
    text: str = "text",
    toxic: str = "toxic",
    seeds: Sequence[str] = SEED_TERMS,
    max_terms: int = 250_000,
) -> ToxicityModel:
    """Learn the lexicon and the curve from all rows whose label, a boolean or 0 and 1, isn't null.

    The model holds every term that the labels support and every harmless word that only resembles one. Each worker
    holds all terms, so more than `max_terms` are an error. Without labelled rows the model knows the seeds alone, and
    unless both labels occur the curve keeps its default.
    """
    examples = labelled.select(
        text_or_empty(text).alias("text"), F.col(toxic).cast("boolean").alias("toxic")
    )
    examples = examples.filter(F.col("toxic").isNotNull())
    lexicon, harmless_table = learn_lexicon(examples, seeds, max_terms)
    model = ToxicityModel(lexicon, harmless_table=harmless_table)
    # Both inputs of the curve are logarithms, so all examples fit into a few thousand cells of a grid.
    inputs = [F.round(F.log1p(name), 1) for name in ("abuse", "abuse_density")]
    cells = (
        score_toxicity(examples, model)
        .groupBy(*inputs)
        .agg(F.count("*"), F.count_if("toxic"))
    )
    return replace(
        model, curve=_fit_curve(np.array(sorted(cells.collect())).reshape(-1, 4))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Every row with `score`, from 0 to 1, and what it rests on. Only the text is read.

    `abuse` is the sum of the matches' weights in context, and `abuse_density` that sum per hundred words. `n_terms`
    counts the matches, of which `n_misspelled` needed an edit and `n_quoted` were quoted or reported.

    Null and empty texts get the low score of a text without matches. Texts of any length are read whole, a word that is
    equally near to two terms counts for the better attested, repeated rows get the same score, and an empty table
    gives an empty one.
    """
    if model.harmless_table is None:
        return map_texts(docs, text, _SCORE_SCHEMA, partial(_score_texts, model=model))

    digest = F.unhex(F.sha2(text_or_empty(text), 256))
    abusive = unique_column_name(docs, "abusive")
    texts = docs.select(digest.alias("digest"), text_or_empty(text).alias("text"))
    matched = map_texts(
        texts,
        "text",
        "words array<string>",
        partial(_matched_words, lexicon=model.lexicon),
    )
    remaining = matched.select("digest", F.explode("words").alias("word")).join(
        model.harmless_table, "word", "anti"
    )
    by_text = materialize_with_stats(
        remaining.groupBy("digest").agg(F.collect_set("word").alias(abusive))
    )
    joined = attach(docs, digest, by_text.join_side(), "digest", "left")
    source = F.struct(
        text_or_empty(text).alias("text"), F.col(abusive).alias("abusive")
    )
    compute = partial(
        _score_with_abusive_words, model=replace(model, harmless_table=None)
    )
    return map_column(joined, source, _SCORE_SCHEMA, compute).drop(abusive)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """The rows that score below the threshold, with their columns unchanged."""
    scored = score_toxicity(pack_rows(docs), model, f"row.{text}")
    return scored.filter(F.col("score") < threshold).select("row.*")


def context_weight(before: str, after: str) -> float:
    """What a term counts for between these stretches of lower-case text; 1 if they hold no cue."""
    is_quoted = (
        _OPEN_QUOTE.search(before) and _CLOSE_QUOTE.match(after)
    ) or _QUOTED_LINE.search(before)
    weight = (_QUOTED if is_quoted else 1) * (
        _REPORTED if _REPORTED_SPEECH.search(before) else 1
    )
    return (
        _ADDRESSED
        if weight == 1 and _SECOND_PERSON.search(f"{before} {after}")
        else weight
    )


def _matched_words(texts: Texts, lexicon: Lexicon) -> Arrays:
    """Each text's distinct words that match a term."""
    _, words = normalize_and_tokenize(texts)
    places, _, _ = lexicon.weigh(words.strings)
    numbers, matched = dictionary_encode(words.strings.take(places))
    owner, number = np.divmod(
        np.unique(words.owner[places] * len(matched) + numbers), max(len(matched), 1)
    )
    offsets = pa.array(
        lengths_to_offsets(np.bincount(owner, minlength=len(texts))), pa.int32()
    )
    return {
        "words": pa.ListArray.from_arrays(
            offsets, matched.take(number).cast(pa.string())
        )
    }


def _score_with_abusive_words(
    batches: Iterator[pa.StructArray], model: ToxicityModel
) -> Iterator[Arrays]:
    """A word is harmless in all texts or in none, so the texts of a slice can pool their lists of `abusive` words."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch.field("text")):
            yield _score_texts(texts, model, batch.field("abusive")[rows].flatten())


def _score_texts(
    texts: Texts, model: ToxicityModel, abusive: pa.Array | None = None
) -> Arrays:
    lower, words = normalize_and_tokenize(texts)
    places, weights, edits = model.lexicon.weigh(words.strings)
    if abusive is not None:
        is_listed = pc.is_in(words.strings.take(places), abusive).to_numpy(
            zero_copy_only=False
        )
        places, weights, edits = places[is_listed], weights[is_listed], edits[is_listed]
    bounds = lengths_to_offsets(words.per_text)
    owner = np.searchsorted(bounds, places, "right") - 1
    # A window that would reach into another text ends with its own.
    first = places - _WINDOW_WORDS
    last = places + _WINDOW_WORDS
    opens_text = first < bounds[owner]
    starts = np.where(
        opens_text, lower.offsets[owner], words.starts.take(first, mode="clip")
    )
    ends = np.where(
        last >= bounds[owner + 1],
        lower.offsets[owner + 1],
        words.ends.take(last, mode="clip"),
    )
    content = lower.data.tobytes()
    windows = zip(
        *(
            values.tolist()
            for values in (
                opens_text,
                starts,
                words.starts[places],
                words.ends[places],
                ends,
            )
        )
    )
    context = np.array(
        [
            context_weight(
                "\n" * opens + content[start:left].decode(), content[right:end].decode()
            )
            for opens, start, left, right, end in windows
        ]
    )

    # The n uses of one word count as 1 + ln n, so that a doubtful match doesn't become certain by being repeated.
    same_word, _ = dictionary_encode(
        dictionary_encode(words.strings.take(places))[0] * len(texts) + owner
    )
    uses = np.bincount(same_word)[same_word]
    abuse = np.bincount(
        owner, weights * context * (1 + np.log(uses)) / uses, len(texts)
    ).astype(np.float64)
    density = 100 * abuse / np.maximum(words.per_text, 1)
    return {
        "score": _logistic(
            model.curve[0]
            + model.curve[1] * np.log1p(abuse)
            + model.curve[2] * np.log1p(density)
        ),
        "abuse": abuse,
        "abuse_density": density,
        "n_terms": np.bincount(owner, minlength=len(texts)),
        "n_misspelled": np.bincount(owner[edits > 0], minlength=len(texts)),
        "n_quoted": np.bincount(owner[context < 1], minlength=len(texts)),
    }


def _fit_curve(cells: np.ndarray) -> tuple[float, float, float]:
    """Newton's method with step halving, on rows of the two inputs, their documents and their toxic documents."""
    inputs = np.column_stack([np.ones(len(cells)), cells[:, :2]])
    documents = cells[:, 2]
    toxic = cells[:, 3]
    if toxic.sum() in (0, documents.sum()):
        return _PRIOR_CURVE

    def loss(curve: np.ndarray) -> float:
        odds = inputs @ curve
        penalty = _PRIOR_STRENGTH * np.sum((curve - _PRIOR_CURVE) ** 2) / 2
        return documents @ np.logaddexp(0, odds) - toxic @ odds + penalty

    curve, step = np.array(_PRIOR_CURVE), np.ones(3)
    while np.abs(step).max() > _CURVE_TOLERANCE:
        chances = _logistic(inputs @ curve)
        gradient = inputs.T @ (documents * chances - toxic) + _PRIOR_STRENGTH * (
            curve - _PRIOR_CURVE
        )
        curvature = inputs.T * (
            documents * chances * (1 - chances)
        ) @ inputs + _PRIOR_STRENGTH * np.eye(3)
        step = np.linalg.solve(curvature, gradient)
        while (
            loss(curve - step) >= loss(curve) and np.abs(step).max() > _CURVE_TOLERANCE
        ):
            step /= 2
        curve -= step
    return tuple(curve.tolist())


def _logistic(odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -odds))
