"""Typed readers and writers for edge and path text files, and the raw-line validator."""

from wedgeworks.sources.edge_text import read_edges, read_paths, write_edges, write_paths

__all__ = [
    "read_edges",
    "read_paths",
    "write_edges",
    "write_paths",
]
