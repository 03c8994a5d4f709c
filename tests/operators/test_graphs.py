from itertools import pairwise
from random import Random

import pytest

from skyledger.operators.components import connected_components
from skyledger.operators.pagerank import pagerank
from tests.support.exact import reference_pagerank
from tests.support.rows import table


def test_connected_components_on_long_shuffled_chain_star_and_cycle(spark):
    chain = Random(4).sample(range(300), 300)
    star = [(1999, leaf) for leaf in range(1000, 1100)]
    cycle = [(501, 502), (502, 503), (503, 501), (502, 501), (503, 503)]
    edges = table(spark, "node int, neighbour int", [*pairwise(chain), *star, *cycle])
    components = {0: chain, 1000: [*range(1000, 1100), 1999], 501: [501, 502, 503]}
    expected = [
        (node, min_node) for min_node, nodes in components.items() for node in nodes
    ]
    assert sorted(connected_components(edges).collect()) == sorted(expected)


def test_pagerank_matches_reference_with_hub_dangling_nodes_and_rank_sink(spark):
    star = [edge for leaf in range(1, 40) for edge in [(0, leaf, leaf), (leaf, 0, 1)]]
    chain = [(source, target, 1) for source, target in pairwise(range(100, 120))]
    edges = [*star, *chain, (5, 50, 1), (6, 60, 1), (60, 61, 9), (61, 60, 1)]
    ranks = dict(
        pagerank(table(spark, "source int, target int, weight int", edges)).collect()
    )
    assert ranks == pytest.approx(reference_pagerank(edges), rel=1e-3)
    assert sum(ranks.values()) == pytest.approx(1)


def test_pagerank_rejects_damping_factor_of_one(spark):
    with pytest.raises(ValueError):
        pagerank(
            table(spark, "source int, target int, weight int", [(1, 2, 1)]), damping=1
        )
