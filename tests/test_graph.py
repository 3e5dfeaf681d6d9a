import random

import pytest
from pyspark.sql.functions import col

from jobwharf.operators import graph, grouping
from tests.support import assert_rows_equal, count_spark_jobs, frame, records


def test_connected_components_of_chain_star_and_ring(spark, monkeypatch):
    """Early iterations use salted joins; later iterations use broadcast joins."""
    monkeypatch.setattr(grouping, "BROADCAST_ROWS", 2_000)
    chain = [f"c{number}" for number in random.Random(1).sample(range(2_000), 2_000)]
    star = [f"s{number}" for number in range(300)]
    ring = [("x", "y"), ("y", "z"), ("z", "x"), ("y", "x")]
    edges = [*zip(chain, chain[1:]), *((leaf, star[0]) for leaf in star), *ring]

    nodes_by_component = {}
    for row in records(
        graph.connected_components(frame(spark, "node string, neighbour string", edges))
    ):
        nodes_by_component.setdefault(row["component"], []).append(row["node"])
    assert sorted(map(sorted, nodes_by_component.values())) == [
        sorted(chain),
        sorted(star),
        ["x", "y", "z"],
    ]


def test_connected_components_is_empty_without_edges(spark):
    assert_rows_equal(
        graph.connected_components(frame(spark, "node string, neighbour string", [])),
        [],
    )


@pytest.mark.parametrize("broadcast_rows", [0, grouping.BROADCAST_ROWS])
def test_pointer_resolution_respects_max_hops_and_scope(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(grouping, "BROADCAST_ROWS", broadcast_rows)
    pointers = [
        (1, node, target)
        for node, target in ("ab", "bc", "cd", "de", "ef", "xy", "yx", "wx")
    ]
    pointers.append((2, "a", "b"))
    resolved_df = graph.resolve_pointer_chains(
        frame(spark, "run int, node string, target string", pointers),
        ["run"],
        max_hops=4,
    )
    expected_resolved = [
        (1, "b", "f", 4),
        (1, "c", "f", 3),
        (1, "d", "f", 2),
        (1, "e", "f", 1),
        (2, "a", "b", 1),
    ]
    assert_rows_equal(
        resolved_df, expected_resolved + [(1, node, None, None) for node in "axyw"]
    )


def build_chain_graph(run_id, length):
    """Return the nodes and expected depths of a chain graph with one unreachable node.

    Each node in the chain links to the next node, the root and a nonexistent node.
    """
    nodes = [
        (run_id, str(page), [str(page + 1), "0", "elsewhere"]) for page in range(length)
    ] + [(run_id, "island", ["0"])]
    return nodes, [(run_id, str(page), page) for page in range(length)] + [
        (run_id, "island", None)
    ]


def compute_depths(spark, nodes):
    nodes_df = frame(spark, "run int, node string, targets array<string>", nodes)
    return graph.shortest_depths(nodes_df, ["run"], col("node") == "0")


def test_depth_has_no_limit(spark):
    nodes, expected = build_chain_graph(1, 3_000)
    assert_rows_equal(
        compute_depths(spark, [*nodes, (2, "1", [])]), [*expected, (2, "1", None)]
    )


def test_bidirectional_links_require_few_spark_jobs(spark):
    chain = [
        (1, str(page), [str(page - 1), str(page + 1), "0", "about"])
        for page in range(1_000)
    ] + [(1, "about", [])]
    ring = [
        (2, str(page), [str((page + step) % 500) for step in (-1, 1)])
        for page in range(500)
    ]
    unreachable = [
        (3, node, [other for other in "abc" if other != node]) for node in "abc"
    ]
    expected = [(1, str(page), page) for page in range(1_000)] + [(1, "about", 1)]
    expected += [(2, str(page), min(page, 500 - page)) for page in range(500)] + [
        (3, page, None) for page in "abc"
    ]
    assert (
        count_spark_jobs(
            spark,
            lambda: assert_rows_equal(
                compute_depths(spark, chain + ring + unreachable), expected
            ),
        )
        < 150
    )


def test_depths_match_reference_bfs_on_random_graphs(spark):
    rng, nodes, expected = random.Random(1), [], []
    for run_id in range(40):
        adjacency = {
            str(page): [str(rng.randrange(45)) for _ in range(rng.randrange(4))]
            for page in range(40)
        }
        for page in range(40) if run_id % 2 else ():
            neighbours = [str(page + step) for step in (-1, 1) if rng.random() < 0.9]
            adjacency[str(page)] = neighbours + adjacency[str(page)][2:]
        depths, queue = {"0": 0}, ["0"]
        for page in queue:
            unvisited = set(adjacency.get(page, ())) - depths.keys()
            depths |= dict.fromkeys(unvisited, depths[page] + 1)
            queue += unvisited
        nodes += [(run_id, page, links) for page, links in adjacency.items()]
        expected += [(run_id, page, depths.get(page)) for page in adjacency]
    assert_rows_equal(compute_depths(spark, nodes), expected)
