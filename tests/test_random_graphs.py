import random
from collections import Counter

import pytest

from tests import brute
from tests.conftest import make_edges
from wedgeworks.operators import two_hop_paths, two_hop_walks
from wedgeworks.operators.walks import closed_paths
from wedgeworks.plans import counters


def random_graph(seed, n_ids=14, n_edges=70):
    rng = random.Random(seed)
    ids = list(range(-1, n_ids - 1))
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(n_edges)]
    edges += rng.sample(edges, 8)            # repeated rows
    edges += [(v, v) for v in rng.sample(ids, 3)]  # self-loops
    return edges


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_simple_graph_counters_agree(spark):
    pairs = sorted(brute.simple(random_graph(9, n_ids=25, n_edges=200)))
    edges = make_edges(spark, pairs)
    n_tri = counters.count_triangles(edges).first()[0]
    assert n_tri > 0
    assert counters.count_closed_paths(edges).first()[0] == 3 * n_tri
    assert counters.count_closed_walks(edges).first()[0] == 3 * n_tri


def test_counter_bounds_and_listed_paths(spark):
    pairs = random_graph(12, n_ids=30, n_edges=200)
    edges = make_edges(spark, pairs)
    bounded = [(s, d) for s, d in pairs if s <= 15 and d <= 15]
    t1, t2 = brute.counters(bounded)
    assert counters.count_closed_paths(edges, max_id=15).first()[0] == t1
    assert counters.count_closed_walks(edges, max_id=15).first()[0] == t2
    assert counters.count_triangles(edges, max_id=15).first()[0] == len(brute.triangles(bounded))
    from_listing = counters.closing_pair_counts(edges, paths=two_hop_paths(edges))
    assert sorted(map(tuple, from_listing.collect())) == sorted(map(tuple, counters.closing_pair_counts(edges).collect()))


def test_walks_with_a_separate_lookup(spark):
    from collections import Counter as Bag

    from wedgeworks.operators.walks import closed_walks

    probe_pairs = random_graph(21, n_ids=12, n_edges=40)
    lookup_pairs = random_graph(22, n_ids=12, n_edges=60)
    probe, lookup = make_edges(spark, probe_pairs), make_edges(spark, lookup_pairs)
    expected = Bag((a, b, d) for a, b in probe_pairs for c, d in lookup_pairs if b == c)
    for strategy in ("broadcast", "shuffle"):
        walks = two_hop_walks(probe, lookup, strategy=strategy)
        assert bag(walks) == expected
        closing = set(lookup_pairs)
        assert bag(closed_walks(walks, lookup, strategy=strategy)) == Bag(
            {w: n for w, n in expected.items() if (w[2], w[0]) in closing})
    n_closed = sum(n for w, n in expected.items() if (w[2], w[0]) in set(lookup_pairs))
    assert counters.count_closed_walks(probe, lookup).first()[0] == n_closed
    assert counters.count_closed_walks(probe, lookup, max_bytes=0).first()[0] == n_closed
