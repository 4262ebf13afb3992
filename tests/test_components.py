import random

import pytest

from offercast.operators.components import connected_components
from tests.support import make_df, rows, settings


def reference_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        smaller, larger = sorted((components[a], components[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def make_shuffled_edges():
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(1500)]
    edges += [(5000, n) for n in range(5001, 6500)]
    edges += [
        (rng.randrange(9000, 10_000), rng.randrange(9000, 10_000)) for _ in range(700)
    ]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-9, -9), (2**63 - 1, -(2**63))] * 3
    return rng.sample(edges, len(edges))


@pytest.mark.parametrize("links_per_chunk", [50, 1_000_000])
def test_components_match_reference_for_paths_stars_and_cycles(spark, links_per_chunk):
    edges = make_shuffled_edges()
    edges_df = make_df(spark, "x bigint, y bigint", [*edges, (1, None)])
    multi_task_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        "spark.sql.adaptive.coalescePartitions.enabled": links_per_chunk > 50,
    }
    with settings(spark, multi_task_conf):
        components_df = connected_components(edges_df, "x", "y", links_per_chunk)
        assert rows(components_df) == reference_components(edges)


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(
        make_df(spark, "x bigint, y bigint", []), "x", "y"
    ).isEmpty()
