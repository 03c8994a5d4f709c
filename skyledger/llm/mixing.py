"""Temperature-based source mixing: a source's weight is its token share raised to an exponent, then normalised.

An exponent of 1 preserves the corpus distribution, and 0 gives uniform weights. The exponent is lowered by bisection
until the weights reach a target entropy, or until a small source would exceed the epoch limit. Each source's documents
are then hashed into blocks. Every epoch reads a new permutation of the blocks, until the source's token budget is used.

Uses only built-in expressions. The schedule is computed per block, so no source is ever sorted or collected in a
single task, and it is applied to the documents in one join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column, zero_if_null
from skyledger.llm.support.columns import attach, unique_column_name
from skyledger.llm.support.offsets import with_offset
from skyledger.runtime.checkpoints import materialize, materialize_with_stats

# One aggregation evaluates every midpoint reachable in this many bisection steps. Three jobs narrow [0, 1] to 2^-21.
_HALVINGS_PER_JOB, _JOBS = 7, 3
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for source mixing.

    `target_entropy` is a fraction of the entropy of uniform weights. `max_epochs` caps the passes over a source and
    takes precedence over the entropy target. `budget_tokens` is the mixture size and defaults to the corpus size.
    """

    target_entropy: float = 0.95
    max_epochs: float = 2.0
    budget_tokens: int | None = None
    block_tokens: int = 2**18
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 <= self.target_entropy <= 1
            or self.max_epochs <= 0
            or self.block_tokens < 1
        ):
            raise ValueError(
                "the entropy is a fraction from 0 to 1, and epochs and block size are positive"
            )


def word_count(text: ColumnOrName) -> Column:
    """Count words delimited by ASCII whitespace, as a proxy for the token count before tokenization."""
    return zero_if_null(
        F.regexp_count(as_column(text), F.lit(r"[^\x20\x09-\x0D]+"))
    ).cast("bigint")


def source_weights(
    totals: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add `exponent`, `weight` and `budget` to the (`source`, `tokens`) rows, dropping sources without tokens.

    Raises ValueError if the corpus has tokens and the budget exceeds `max_epochs` times its size.
    """
    sources = materialize_with_stats(
        totals.filter(F.col("tokens") > 0), tokens=zero_if_null(F.sum("tokens"))
    )
    corpus_tokens = sources.metrics["tokens"]
    budget = corpus_tokens if config.budget_tokens is None else config.budget_tokens
    if corpus_tokens and budget > config.max_epochs * corpus_tokens:
        raise ValueError(
            f"{config.max_epochs} epochs of {corpus_tokens} tokens can't fill a budget of {budget}"
        )
    share = F.col("tokens") / max(corpus_tokens, 1)
    exponent, normaliser = 1.0, 1.0
    if sources.count > 1:
        target_entropy = config.target_entropy * math.log(sources.count)
        max_upsampling = config.max_epochs * corpus_tokens / max(budget, 1)
        exponent, normaliser = _bisect_exponent(
            sources.rows.select(share.alias("share")), target_entropy, max_upsampling
        )
    weight = F.pow(share, exponent) / normaliser
    source_budget = F.least(
        F.round(weight * budget), F.floor(F.col("tokens") * config.max_epochs)
    ).cast("bigint")
    return sources.rows.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": source_budget}
    )


def mix_sources(
    docs: DataFrame,
    tokens: ColumnOrName,
    config: MixtureConfig = MixtureConfig(),
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Resample the corpus, returning each row once per `epoch` that samples it (zero or more times).

    Also adds the source's `weight`, the row's `block` and the block's `mix_position`, from 0 to 1. Ordering by position
    interleaves the sources by weight. A source's token count is within half a document of its budget, since only its
    last block is truncated. The result is deterministic for a given `seed`, regardless of partitioning.

    A null source is treated as a separate source. Null or negative `tokens` count as 0; such rows are sampled with
    their block, and a source or table without any tokens yields no rows. Within a source, rows with the same id are
    sampled together, as are rows with a null id and the same token count. Documents are never truncated.
    """
    source_key = F.struct(F.col(source).alias("name"))
    size = F.greatest(as_column(tokens).cast("bigint"), F.lit(0))
    doc_hash = F.xxhash64(
        F.lit(config.seed), doc_id, F.when(F.col(doc_id).isNull(), size.cast("string"))
    )
    doc_sizes = materialize(
        docs.select(
            source_key.alias("source"), doc_hash.alias("draw"), size.alias("size")
        )
    )
    weights = source_weights(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("tokens")), config
    )
    sources = materialize_with_stats(
        weights.withColumn("blocks", F.ceil(F.col("tokens") / config.block_tokens))
    ).join_side()
    schedule = materialize_with_stats(
        _build_schedule(
            doc_sizes.join(sources, "source").withColumn(
                "block", F.pmod("draw", "blocks")
            ),
            config,
        )
    )

    key_col = unique_column_name(docs, "source")
    blocks_col = unique_column_name(docs, "blocks")
    joined = docs.join(
        sources.select(
            F.col("source").alias(key_col), F.col("blocks").alias(blocks_col)
        ),
        source_key == F.col(key_col),
    )
    cutoff_col = unique_column_name(joined, "last_draw")
    block_key = F.struct(
        F.col(key_col).alias("source"),
        F.pmod(doc_hash, F.col(blocks_col)).alias("block"),
    )
    scheduled = attach(
        joined,
        block_key,
        schedule.join_side().withColumnRenamed("last_draw", cutoff_col),
        "place",
    )
    return scheduled.filter(doc_hash <= F.col(cutoff_col)).drop(
        key_col, blocks_col, cutoff_col
    )


def _bisect_exponent(
    shares: DataFrame, target_entropy: float, max_upsampling: float
) -> tuple[float, float]:
    """Find the largest exponent that meets the entropy target, or else the smallest that respects `max_upsampling`.

    Entropy and the upsampling factor both decrease as the exponent increases. Returns the exponent and its normaliser,
    the sum of the exponentiated shares.
    """
    share = F.col("share")
    exponent = F.col("exponent")
    normaliser = F.sum(F.pow(share, exponent))
    entropy = (
        F.log(normaliser)
        - exponent * F.sum(F.pow(share, exponent) * F.log(share)) / normaliser
    )
    aggregations = (
        normaliser.alias("normaliser"),
        (entropy >= target_entropy - _ROUNDING_TOLERANCE).alias("even_enough"),
        (
            F.max(F.pow(share, exponent - 1)) / normaliser
            > max_upsampling + _ROUNDING_TOLERANCE
        ).alias("repeats_too_much"),
    )

    def evaluate_grid(low: float, high: float) -> list[Row]:
        steps = 2**_HALVINGS_PER_JOB
        points = F.transform(
            F.sequence(F.lit(0), F.lit(steps)),
            lambda step: low + step * ((high - low) / steps),
        )
        return sorted(
            shares.withColumn("exponent", F.explode(points))
            .groupBy("exponent")
            .agg(*aggregations)
            .collect()
        )

    bounds = 0.0, 1.0
    for _ in range(_JOBS):
        points = evaluate_grid(*bounds)
        while len(points) > 2:
            middle = len(points) // 2
            search_upper_half = (
                points[middle].even_enough or points[middle].repeats_too_much
            )
            points = points[middle:] if search_upper_half else points[: middle + 1]
        low, high = points
        bounds = low.exponent, high.exponent
        if high.even_enough:
            break
    best = high if high.even_enough or low.repeats_too_much else low
    return best.exponent, best.normaliser


def _build_schedule(doc_blocks: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one row per scheduled block and epoch, with `last_draw` as the inclusive cutoff on document hashes."""
    size = F.col("size")
    budget = F.col("budget")
    start = F.col("start")
    by_block = doc_blocks.filter(budget > 0).groupBy(
        "source", "block", "tokens", "weight", "budget"
    )
    blocks = by_block.agg(F.sum(size).alias("size"))
    epochs = F.sequence(F.lit(0), F.expr("CAST((budget - 1) DIV tokens AS int)"))
    permutation_key = F.struct(F.lit(config.seed), "source", "epoch", "block")
    ordered = with_offset(
        blocks.withColumn("epoch", F.explode(epochs)),
        "size",
        permutation_key,
        ["source", "epoch"],
    )
    fits_budget = start + size <= budget
    scheduled_blocks = materialize(
        ordered.withColumn("start", F.expr("epoch * tokens + offset")).filter(
            fits_budget | (start < budget)
        )
    )

    partial_blocks = scheduled_blocks.filter(~fits_budget).select(
        "source", "block", "epoch", (budget - start).alias("left")
    )
    candidates = (
        doc_blocks.join(partial_blocks, ["source", "block"])
        .groupBy(*partial_blocks.columns, "draw")
        .agg(F.sum(size).alias("size"))
    )
    midpoint = F.sum(size).over(Window.partitionBy("source").orderBy("draw")) - size / 2
    sampled = candidates.withColumn("middle", midpoint).filter(
        F.col("middle") <= F.col("left")
    )
    cutoffs = sampled.groupBy("source", "block", "epoch").agg(
        F.max("draw").alias("cutoff")
    )
    return scheduled_blocks.join(cutoffs, ["source", "block", "epoch"], "left").select(
        F.struct("source", "block").alias("place"),
        "weight",
        "epoch",
        "block",
        ((start + F.least(start + size, budget)) / 2 / budget).alias("mix_position"),
        F.when(fits_budget, 2**63 - 1).otherwise(F.col("cutoff")).alias("last_draw"),
    )
