"""Disk use of jobs that go over a graph in many rounds."""

import os

import pytest

from tests.conftest import make_edges
from wedgeworks.operators.messages import along, dealt_edges
from wedgeworks.session import shared_dir


def stored(spark):
    """Files of all tables and checkpoints below the shared folder."""
    root = shared_dir(spark).removeprefix("file:")
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.startswith("part-")}


def test_a_piece_of_edges_is_one_row(spark):
    pairs = [(1, i) for i in range(2, 52)] + [(2, 1)]
    dealt, degrees = dealt_edges(make_edges(spark, pairs), "src", "dst", piece_edges=10)
    assert dealt.count() <= 5 + 1
    degree = {1: 50, 2: 1}
    assert sorted(map(tuple, along(dealt, degrees, "degree").collect())) == sorted((dst, degree[src]) for src, dst in pairs)
    dealt.unpersist()
