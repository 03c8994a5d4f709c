import random
from collections import Counter, defaultdict

from pyspark.sql import Row

from skyledger.llm.sharding import ShardingConfig, assign_shards, equal_value_links


def check_slots_and_get_shard_loads(rows: list[Row]) -> list[int]:
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += row.size or 0
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [loads[shard] for shard in sorted(loads)]


def test_oversized_group_fills_one_shard_and_groups_on_other_shards_are_not_split(
    spark,
):
    group_expr = (
        "CASE WHEN id < 600 THEN -1 WHEN id < 800 THEN id DIV 4 ELSE id END AS text"
    )
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", group_expr, "10 + id % 7 AS size"
    )
    links = equal_value_links(docs, "text")
    assert links.count() == 599 + 50 * 3
    rows = assign_shards(docs, links, ShardingConfig(6), "size").collect()
    loads = check_slots_and_get_shard_loads(rows)
    assert len(rows) == 2000 and len(loads) == 6
    assert all(
        abs(load - sum(loads) / 6) <= 0.02 * sum(loads) / 6 + 16 for load in loads
    )
    [(full_shard, num_colocated)] = Counter(
        row.shard for row in rows if row.text == -1
    ).most_common(1)
    assert num_colocated > 270
    shards_per_group = [
        {row.shard for row in rows if row.text == text} for text in range(150, 200)
    ]
    assert all(len(shards) == 1 or full_shard in shards for shards in shards_per_group)


def test_colocates_communities_when_every_document_is_linked(spark):
    rng = random.Random(3)
    pairs = [
        (node, node // 20 * 20 + offset)
        for node in range(400)
        for offset in rng.sample(range(20), 3)
    ]
    docs = spark.range(400).selectExpr("id AS doc_id", "1 AS size")
    links = spark.createDataFrame(pairs, "a bigint, b bigint")

    def compute_edge_cut(rounds: int) -> int:
        rows = assign_shards(
            docs, links, ShardingConfig(4, slack=0.1, max_rounds=rounds), "size"
        ).collect()
        assert all(90 <= load <= 110 for load in check_slots_and_get_shard_loads(rows))
        shard_by_id = {row.doc_id: row.shard for row in rows}
        return sum(shard_by_id[left] != shard_by_id[right] for left, right in pairs)

    assert compute_edge_cut(rounds=7) < 0.5 * compute_edge_cut(rounds=0)


def test_applies_all_feasible_moves_under_tight_quotas(spark):
    docs = spark.range(300, numPartitions=1).selectExpr(
        "id AS doc_id", "id DIV 3 AS text", "1 AS size"
    )
    rows = assign_shards(
        docs, equal_value_links(docs, "text"), ShardingConfig(2, slack=0.01), "size"
    ).collect()
    loads = check_slots_and_get_shard_loads(rows)
    shard_by_id = {row.doc_id: row.shard for row in rows}
    assert all(149 <= load <= 151 for load in loads)
    target_shards = [
        shard_by_id[node // 3 * 3]
        for node in shard_by_id
        if shard_by_id[node] != shard_by_id[node // 3 * 3]
    ]
    assert sum(loads[target] < 151 for target in target_shards) == 0


def test_sharding_of_edge_case_rows_and_links_is_independent_of_partitioning(spark):
    rows = [
        (None, 5),
        (None, 5),
        (1, None),
        (2, 10**12),
        (2, 10**12),
        (3, 0),
        (4, 7),
        (5, 7),
    ]
    schema = "doc_id bigint, size bigint, shard string, node int"
    docs = spark.createDataFrame([(*row, "old", 0) for row in rows], schema)
    links = spark.createDataFrame(
        [(4, 5), (5, 4), (4, 4), (None, 1), (3, 99)], "a bigint, b bigint"
    )
    actual, repartitioned_rows = (
        assign_shards(
            docs.repartition(num_partitions), links, ShardingConfig(3), "size"
        ).collect()
        for num_partitions in (1, 5)
    )
    assert Counter(actual) == Counter(repartitioned_rows)
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in actual}) == 6 and {
        row.shard for row in actual
    } <= {0, 1, 2}
    check_slots_and_get_shard_loads(actual)


def test_skewed_ids_are_spread_across_balanced_shards(spark):
    doc_id_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id END AS doc_id"
    docs = spark.range(6000).selectExpr(doc_id_expr, "10 AS size", "'mine' AS _piece_0")
    links = spark.createDataFrame([(2, 5), (8, 7), (None, 11)], "a int, b int")
    sharded_df = assign_shards(docs, links, ShardingConfig(6), "size")
    rows = sharded_df.collect()
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert Counter(row[:3] for row in rows) == Counter(map(tuple, docs.collect()))
    assert all(
        abs(load - 10_000) <= 400 for load in check_slots_and_get_shard_loads(rows)
    )
    assert len({row.shard for row in rows if row.doc_id in (2, 5)}) == 1


def test_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], "doc_id bigint, text string, size bigint")
    assert (
        assign_shards(
            empty_df, equal_value_links(empty_df, "text"), ShardingConfig(1), "size"
        ).count()
        == 0
    )
