"""Merging a batch of newly observed follows into the edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def follow_batch_merge(edges: DataFrame, batch: DataFrame) -> DataFrame:
    """``(src, dst, source)``: one clean row per follow in either table.

    ``source`` is ``existing`` when the pair is stored in ``edges``, else ``new``. Loops
    and batch rows with a null target are left out; copies collapse. Both inputs meet in
    one aggregation keyed by the pair, so merging the same batch twice gives the same rows.
    """
    tagged = edges.select("src", "dst", F.lit(1).alias("_old")).unionByName(
        batch.where(F.col("dst").isNotNull()).select("src", "dst", F.lit(0).alias("_old")))
    merged = tagged.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.max("_old").alias("_old"))
    return merged.select(
        "src", "dst", F.when(F.col("_old") == 1, F.lit("existing")).otherwise(F.lit("new")).alias("source"))


def unresolved_follows(batch: DataFrame) -> DataFrame:
    """Batch rows that cannot be merged because the followed account is unknown."""
    return batch.where(F.col("dst").isNull())


def write_merged_edges(edges: DataFrame, batch: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the merged edge table and the quarantined batch rows.

    Both writes replace their target, so rerunning with the same inputs leaves the
    tables unchanged.
    """
    follow_batch_merge(edges, batch).write.mode("overwrite").parquet(table_path)
    unresolved_follows(batch).write.mode("overwrite").parquet(quarantine_path)
