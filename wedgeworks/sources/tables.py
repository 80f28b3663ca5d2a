"""The stored follower-graph tables, one Parquet dataset each below a folder.

- ``follow_edges (src, dst)``: the edge list, one row per stored follow;
- ``follow_batch (src, dst)``: newly observed follows, ``dst`` null when unresolved;
- ``launch_follows (src, dst)``: the edge list of a newly launched network with one huge hub;
- ``edge_lines (file, line_no, line, modified_at)``: raw lines of exported edge files.

Only the needed columns are selected, so the scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def follow_edges(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "follow_edges").select("src", "dst")


def follow_batch(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "follow_batch").select("src", "dst")


def launch_follows(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "launch_follows").select("src", "dst")


def edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "edge_lines").select("file", "line_no", "line", "modified_at")
