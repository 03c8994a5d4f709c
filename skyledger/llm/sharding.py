"""Co-locate linked documents in evenly sized shards using balanced label propagation (Ugander and Backstrom 2013).

Linked documents start out evenly distributed. In each round, a document proposes a move to the shard with most of its
neighbours, and moves are accepted in order of gain, subject to each shard's inbound and outbound quotas. Adjacent
documents never move in the same round, so every round reduces the edge cut. Unlinked documents are assigned at the end,
small ones last, to balance the shards.

Uses only built-in expressions over ids and sizes. Only one number per shard is ever collected to the driver.
"""

from dataclasses import dataclass
from itertools import accumulate, count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column, zero_if_null
from skyledger.llm.support.columns import attach, unique_column_name
from skyledger.llm.support.offsets import with_offset
from skyledger.runtime.checkpoints import (
    materialize,
    materialize_with_stats,
    materialize_to_parquet,
)

# An id with more than _MAX_ROWS_OF_ID rows is a hot key, and is salted into groups of about _PIECE_ROWS rows.
_MAX_ROWS_OF_ID, _PIECE_ROWS = 64, 16


@dataclass(frozen=True)
class ShardingConfig:
    """The number of shards, and the relative deviation from the mean shard size (`slack`) that moves may cause.

    Label propagation runs to convergence unless `max_rounds` is set, which may leave more groups split across shards.
    """

    shards: int
    slack: float = 0.02
    max_rounds: int | None = None

    def __post_init__(self) -> None:
        if self.shards < 1 or self.slack < 0:
            raise ValueError(
                "there must be at least one shard, and the slack can't be negative"
            )


def equal_value_links(
    docs: DataFrame, value: ColumnOrName, doc_id: str = "doc_id"
) -> DataFrame:
    """Link each document to the smallest id with the same `value`, giving a star graph per group instead of all pairs."""
    members = docs.select(F.col(doc_id).alias("node"), as_column(value).alias("value"))
    groups = members.groupBy("value").agg(
        F.min("node").alias("neighbour"), F.max("node").alias("last")
    )
    centres = materialize(groups.filter(F.col("neighbour") != F.col("last")))
    return (
        members.join(centres, "value")
        .filter(F.col("node") != F.col("neighbour"))
        .select("node", "neighbour")
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    config: ShardingConfig,
    size: ColumnOrName,
    doc_id: str = "doc_id",
) -> DataFrame:
    """Assign every row a `shard` and a consecutive `slot` within it, both zero-based. `links` has two id columns.

    Each shard's total `size` is within the slack of the mean, plus or minus one document. A group of linked documents
    stays split if its target shard reaches capacity. Ties are broken by hashing the ids, so the result is
    deterministic.

    A null or negative size counts as 0. Up to 64 rows with the same id, including null, go to one shard and get a slot
    each. Ids with more rows are salted into small groups by input position; each group counts as a document, and the
    first inherits the id's links. Links are deduplicated, and self-loops and links to null or unknown ids are ignored.
    Empty input yields empty output.
    """
    doc_sizes = docs.select(
        doc_id, F.greatest(as_column(size).cast("bigint"), F.lit(0))
    ).toDF("node", "size")
    edges = materialize(_symmetrize_edges(links))
    endpoints = edges.select("node", F.lit(True).alias("linked")).distinct()
    nodes = materialize_with_stats(
        doc_sizes.groupBy("node")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        .join(endpoints, "node", "left"),
        total=zero_if_null(F.sum("size")),
        linked=zero_if_null(F.sum(F.when(F.col("linked"), F.col("size")))),
        most_rows=zero_if_null(F.max("rows")),
    )
    if nodes.metrics["most_rows"] > _MAX_ROWS_OF_ID:
        salted_col = unique_column_name(docs, "piece")
        salted_links = edges.select(
            _piece_id("node", F.lit(0)), _piece_id("neighbour", F.lit(0))
        )
        return assign_shards(
            _in_pieces(docs, doc_id, nodes.rows, salted_col),
            salted_links,
            config,
            size,
            salted_col,
        ).drop(salted_col)

    total_size = nodes.metrics["total"]
    linked_size = nodes.metrics["linked"]
    initial_assignments = _fill_smallest_shards(
        nodes.rows.filter("linked"), linked_size, [0] * config.shards
    )
    linked_assignments, loads = _propagate_labels(
        initial_assignments, edges, total_size, config
    )

    unlinked = nodes.rows.filter(F.col("linked").isNull())
    is_large = F.col("size") > total_size / max(nodes.count, 1)
    large_size = unlinked.filter(is_large).agg(zero_if_null(F.sum("size"))).first()[0]
    large_assignments = _fill_smallest_shards(
        unlinked.filter(is_large), large_size, loads
    )
    loads = [
        load + added
        for load, added in zip(
            loads, _shard_sizes(large_assignments, "shard", config.shards)
        )
    ]
    small_assignments = _fill_smallest_shards(
        unlinked.filter(~is_large), total_size - sum(loads), loads
    )

    offsets = with_offset(
        linked_assignments.union(large_assignments).union(small_assignments),
        "rows",
        F.struct(F.lit("slot"), "node"),
        within=["shard"],
    )
    sharded = attach(
        docs,
        doc_id,
        offsets.select("node", "shard", F.col("offset").alias("slot")),
        "node",
    )
    if nodes.metrics["most_rows"] <= 1:
        return sharded
    return sharded.withColumn(
        "slot",
        F.col("slot")
        + F.row_number().over(Window.partitionBy(doc_id).orderBy(size))
        - 1,
    )


def _in_pieces(
    docs: DataFrame, doc_id: str, nodes: DataFrame, salted_col: str
) -> DataFrame:
    """Add a salted id in `salted_col`. Only rows with hot keys are materialized, which keeps their salt stable."""
    hot_keys = nodes.filter(F.col("rows") > _MAX_ROWS_OF_ID)
    salt_counts = materialize_with_stats(
        hot_keys.select("node", F.ceil(F.col("rows") / _PIECE_ROWS).alias(salted_col))
    )
    joined = attach(docs, doc_id, salt_counts.join_side(), "node", "left")
    num_salts = F.col(salted_col)
    # Salt by row id rather than content hash, so identical rows are spread out too.
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), num_salts)
    salted = materialize(
        joined.filter(num_salts.isNotNull()).withColumn(
            salted_col, _piece_id(doc_id, salt)
        )
    )
    return (
        joined.filter(num_salts.isNull())
        .withColumn(salted_col, _piece_id(doc_id, F.lit(0)))
        .union(salted)
    )


def _piece_id(doc_id: str, salt: Column) -> Column:
    return F.struct(F.col(doc_id).alias("id"), salt.cast("bigint").alias("number"))


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    pairs = links.toDF("node", "neighbour").filter(F.col("node") != F.col("neighbour"))
    reverse = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return pairs.select(
        F.inline(F.array(F.struct("node", "neighbour"), reverse))
    ).distinct()


def _shard_sizes(nodes: DataFrame, shard_col: str, num_shards: int) -> list[int]:
    totals = dict(nodes.groupBy(shard_col).sum("size").collect())
    return [totals.get(shard, 0) for shard in range(num_shards)]


def _double_array(values: list[float]) -> Column:
    return F.expr(
        f"CAST(array({', '.join(f'{float(value)!r}D' for value in values)}) AS array<double>)"
    )


def _fill_smallest_shards(
    nodes: DataFrame, total_size: int, loads: list[int]
) -> DataFrame:
    """Assign nodes, whose sizes sum to `total_size`, to the least-loaded shards so those reach an equal load."""
    target_load = min(
        (total_size + cumulative_load) / num_shards
        for num_shards, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    boundaries = _double_array(
        list(accumulate(max(0, target_load - load) for load in loads[:-1]))
    )
    midpoint = F.col("offset") + F.col("size") / 2
    shard = F.size(F.filter(boundaries, lambda boundary: boundary <= midpoint))
    return materialize(
        with_offset(nodes, "size", F.col("node")).select(
            "node", "size", "rows", shard.alias("shard")
        )
    )


def _propagate_labels(
    assignments: DataFrame, edges: DataFrame, total_size: int, config: ShardingConfig
) -> tuple[DataFrame, list[int]]:
    """Run label propagation until convergence or `max_rounds`, and return the node assignments and shard loads.

    Termination is guaranteed: each proposed move fits its quotas on its own, so any round with proposals accepts at
    least one and reduces the edge cut.
    """
    loads = _shard_sizes(assignments, "shard", config.shards)
    for _ in islice(count(), config.max_rounds):
        inbound_quotas, outbound_quotas = _move_quotas(loads, total_size, config.slack)
        proposals = materialize_with_stats(
            _propose_moves(assignments, edges, inbound_quotas, outbound_quotas)
        )
        if not proposals.count:
            break
        non_conflicting = materialize(_drop_conflicting_moves(proposals.rows, edges))
        accepted = _filter_within_quota(
            _filter_within_quota(non_conflicting, "shard", outbound_quotas),
            "target",
            inbound_quotas,
        )
        moves = materialize_with_stats(accepted.select("node", "target"))
        with_targets = assignments.join(moves.join_side(), "node", "left")
        assignments = materialize_to_parquet(
            with_targets.select(
                "node", "size", "rows", F.coalesce("target", "shard").alias("shard")
            ),
            "shards",
        )
        loads = _shard_sizes(assignments, "shard", config.shards)
    return assignments, loads


def _move_quotas(
    loads: list[int], total_size: int, slack: float
) -> tuple[list[float], list[float]]:
    """Return each shard's inbound and outbound quotas for a round. `total_size` includes nodes to be assigned later."""
    mean = total_size / len(loads)
    unassigned_size = total_size - sum(loads)
    inbound_quotas = [mean * (1 + slack) - load for load in loads]
    # In this case at most half the shards can end above the mean, and their excess fits within the others' slack.
    if 2 * unassigned_size >= total_size:
        return inbound_quotas, loads
    min_load = mean * (1 - slack)
    surplus = unassigned_size - sum(max(0, min_load - load) for load in loads)
    return inbound_quotas, [
        max(0, load - min_load) + max(0, surplus) / len(loads) for load in loads
    ]


def _propose_moves(
    assignments: DataFrame,
    edges: DataFrame,
    inbound_quotas: list[float],
    outbound_quotas: list[float],
) -> DataFrame:
    """Propose each node's best `target` shard within quota, if it has more neighbours there than in its current shard.

    `rank` is the negated gain, where gain is the reduction in the edge cut.
    """
    neighbour_shards = assignments.select(
        F.col("node").alias("neighbour"), F.col("shard").alias("target")
    )
    neighbour_counts = (
        edges.join(neighbour_shards, "neighbour")
        .groupBy("node", "target")
        .agg(F.count("*").alias("pull"))
    )
    size = F.col("size")
    num_neighbours = F.col("pull")
    is_current_shard = F.col("target") == F.col("shard")
    fits_quotas = (size <= _double_array(inbound_quotas)[F.col("target")]) & (
        size <= _double_array(outbound_quotas)[F.col("shard")]
    )
    candidate = F.struct(num_neighbours, F.xxhash64("node", "target"), "target")
    best_targets = (
        neighbour_counts.join(assignments, "node")
        .groupBy("node", "size", "shard")
        .agg(
            F.max(F.when(fits_quotas & ~is_current_shard, candidate)).alias("best"),
            zero_if_null(F.max(F.when(is_current_shard, num_neighbours))).alias("held"),
        )
    )
    rank = F.col("held") - F.col("best.pull")
    return best_targets.filter(rank < 0).select(
        "node", "size", "shard", "best.target", rank.alias("rank")
    )


def _drop_conflicting_moves(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep only proposals that outrank those of all adjacent nodes, so two neighbours can't swap shards indefinitely."""
    priorities = proposals.select(
        "node", F.struct("rank", F.xxhash64("node"), "node").alias("claim")
    )
    neighbour_priorities = edges.join(
        priorities.toDF("neighbour", "rival"), "neighbour"
    )
    best_neighbour_priorities = neighbour_priorities.groupBy("node").agg(
        F.min("rival").alias("rival")
    )
    outranked = priorities.join(best_neighbour_priorities, "node").filter(
        F.col("rival") < F.col("claim")
    )
    return proposals.join(outranked, "node", "anti")


def _filter_within_quota(
    proposals: DataFrame, shard_col: str, quotas: list[float]
) -> DataFrame:
    """For each shard in `shard_col`, keep the top-ranked proposals whose cumulative size fits its quota."""
    if all(
        requested <= max(quota, 0)
        for requested, quota in zip(
            _shard_sizes(proposals, shard_col, len(quotas)), quotas
        )
    ):
        return proposals
    ranked = with_offset(
        proposals,
        "size",
        F.struct(F.lit(shard_col), "node"),
        within=[shard_col],
        first_by=["rank"],
    )
    return materialize(
        ranked.filter(
            F.col("offset") + F.col("size") <= _double_array(quotas)[F.col(shard_col)]
        ).drop("offset")
    )
