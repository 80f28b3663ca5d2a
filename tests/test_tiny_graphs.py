import pytest

from tests.conftest import make_edges
from tests.graphs import TINY
from wedgeworks.operators import filter_max_id, two_hop_paths, two_hop_walks
from wedgeworks.plans.counters import count_closed_paths, count_closed_walks, count_triangles
from wedgeworks.operators.walks import closed_paths


@pytest.mark.parametrize("name", sorted(TINY))
def test_tiny_graph_counts(spark, name):
    pairs, f1, j1, j2, t1, t2, t3 = TINY[name]
    edges = filter_max_id(make_edges(spark, pairs), 50000)
    assert edges.count() == f1
    assert two_hop_walks(edges).count() == j1
    assert two_hop_walks(edges, strategy="broadcast").count() == j1
    assert two_hop_paths(edges).count() == j2
    assert count_closed_paths(edges).first()["n_closed"] == t1
    assert closed_paths(edges).count() == t1
    assert count_closed_walks(edges).first()["n_closed"] == t2
    assert count_closed_walks(edges, max_bytes=0).first()["n_closed"] == t2
    assert count_triangles(edges).first()["n_triangles"] == t3


def test_heavily_copied_edge_is_listed_in_full_across_tasks(spark):
    from pyspark.sql import functions as F

    from wedgeworks.operators.filters import expand_copies

    weighted = spark.createDataFrame([(1, 2, 3, 25), (4, 5, 6, 1), (7, 8, 9, 0)], "src long, mid long, dst long, w long")
    rows = expand_copies(weighted, max_weight=25, chunk=4)
    assert rows.count() == 26
    assert rows.where(F.col("src") == 1).select(F.spark_partition_id()).distinct().count() > 1
    assert expand_copies(weighted, max_weight=25, chunk=100).count() == 26


def test_neighbour_lists_keep_copies_and_loops(spark):
    from wedgeworks.operators import adjacency_lists, vertex_degrees, vertex_neighborhoods

    edges = filter_max_id(make_edges(spark, [(1, 1), (1, 2), (1, 2), (3, 1), (60000, 1)]), 50000)
    adjacency = {r.src: sorted(r.neighbors) for r in adjacency_lists(edges).collect()}
    assert adjacency == {1: [1, 2, 2], 3: [1]}
    hoods = {r.vertex: (sorted(r.in_neighbors), sorted(r.out_neighbors)) for r in vertex_neighborhoods(edges).collect()}
    assert hoods == {1: ([1, 3], [1, 2, 2]), 2: ([1, 1], []), 3: ([], [1])}
    degrees = {r.vertex: (r.in_degree, r.out_degree) for r in vertex_degrees(edges).collect()}
    assert degrees == {1: (2, 3), 2: (2, 0), 3: (0, 1)}
