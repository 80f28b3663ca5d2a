"""DataFrame-to-DataFrame building blocks for graph queries."""

from wedgeworks.operators.filters import expand_copies, filter_max_id, simple_edges, weighted_edges
from wedgeworks.operators.neighbors import (
    adjacency_lists,
    degree_distribution,
    mutual_pairs,
    vertex_degrees,
    vertex_neighborhoods,
)
from wedgeworks.operators.skew import split_skewed_join
from wedgeworks.operators.walks import (
    close_paths,
    closed_paths,
    closed_walks,
    two_hop_paths,
    two_hop_walks,
    weighted_paths,
    weighted_walks,
)
from wedgeworks.operators.wedges import (
    directed_triangles,
    oriented_pairs,
    undirected_pairs,
    weighted_triangles,
)

__all__ = [
    "expand_copies", "filter_max_id", "simple_edges", "weighted_edges",
    "adjacency_lists", "degree_distribution", "mutual_pairs", "vertex_degrees", "vertex_neighborhoods",
    "split_skewed_join",
    "close_paths", "closed_paths", "closed_walks", "two_hop_paths", "two_hop_walks",
    "weighted_paths", "weighted_walks",
    "directed_triangles", "oriented_pairs", "undirected_pairs", "weighted_triangles",
]
