"""Joins that stay balanced when one key holds a large share of the rows.

Follower graphs are skewed by nature: one default-followed account can be the target of
a tenth of all follows, and a join on the middle vertex of a two-hop walk then puts
``in(v) * out(v)`` output rows on one key. Spark's adaptive skew handling splits a
partition by its *input* bytes, which misses a key whose input is small but whose output
is huge. ``split_skewed_join`` measures each key's load from both sides and spreads the
heavy keys itself.

``fits_broadcast`` counts a side against a byte budget before a plan copies it to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default budget for a replicated side: rows * row_bytes must stay below this.
DEFAULT_BROADCAST_BYTES = 512 * 1024 * 1024


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count: the number of tasks a shuffle targets."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame, row_bytes: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_bytes / row_bytes`` rows.

    The size is measured with one count of ``df``, so the decision rests on the data,
    not on an estimate. Callers count the raw edge rows of a side, an upper bound on the
    distinct pairs they replicate, so the count is a filtered scan with no shuffle.
    ``row_bytes`` is the in-memory width of one replicated row with hash-table overhead.
    """
    return df.count() * row_bytes <= max_bytes


def split_skewed_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                      max_split: int | None = None) -> DataFrame:
    """Inner equi-join ``left[left_key] == right[right_key]`` that spreads heavy keys.

    Column names of the two sides must not overlap. For each key, ``nl`` and ``nr`` rows
    meet in ``nl * nr`` output rows; its load is ``nl * nr + nl + nr``. A key is heavy when
    its load exceeds half a task's fair share ``total / P`` (P = shuffle partitions).
    Fewer than 2P keys can exceed it, so the heavy-key table has a proven bound of 2P rows
    and is broadcast. For a heavy key the side with more rows is split into ``s`` buckets by a
    hash of the row, the other side is copied ``s`` times, and the join runs on
    ``(key, bucket)``; light keys keep bucket 0. Each bucket carries at most half a fair
    share, ``s = ceil(2 * load / (total / P))``, so hash collisions of buckets on tasks
    stay mild; ``s`` is at most the larger side's rows and ``max_split`` (default 4P).
    Rows are hashed whole, so inputs should hold distinct rows (copy-weighted edges do).

    The heavy-key table is computed once from the per-key counts and stored in the shared
    checkpoint folder; when it is empty the result is the plain shuffle join.
    """
    parts = shuffle_partitions(left)
    cap = max_split if max_split is not None else 4 * parts
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    keys = left.select(F.col(left_key).alias("_hk"), one.alias("_l"), zero.alias("_r")).unionByName(
        right.select(F.col(right_key).alias("_hk"), zero.alias("_l"), one.alias("_r")))
    stats = (
        keys.groupBy("_hk").agg(F.sum("_l").alias("_nl"), F.sum("_r").alias("_nr"))
        .where((F.col("_nl") > 0) & (F.col("_nr") > 0))
        .withColumn("_load", F.col("_nl") * F.col("_nr") + F.col("_nl") + F.col("_nr"))
    )
    # The per-key table (one row per key, far smaller than the inputs) is kept for the two
    # short jobs below and released; a lost executor recomputes its part from lineage.
    stats = stats.persist()
    try:
        total = float(stats.agg(F.sum(F.col("_load").cast("double"))).first()[0] or 0.0)
        share = F.col("_load").cast("double") * F.lit(float(parts) / max(total, 1.0))
        # Fewer than 2P rows: stored in the shared checkpoint folder, reused by both sides.
        heavy = stats.select(
            "_hk", share.alias("_share"), F.greatest("_nl", "_nr").alias("_most"),
            (F.col("_nl") >= F.col("_nr")).alias("_split_left"),
        ).where(F.col("_share") > 0.5).select(
            "_hk",
            F.least(F.ceil(F.col("_share") * 2), F.col("_most"), F.lit(cap)).cast("int").alias("_s"),
            "_split_left",
        ).checkpoint()
    finally:
        stats.unpersist()
    if heavy.isEmpty():
        return left.join(right, left[left_key] == right[right_key])
    hb = F.broadcast(heavy)

    def bucketed(side: DataFrame, key: str, split_when, name: str) -> DataFrame:
        row_hash = F.xxhash64(*[F.col(c) for c in side.columns])
        buckets = (
            F.when(F.col("_hk").isNull(), F.array(F.lit(0)))
            .when(split_when, F.array(F.pmod(row_hash, F.col("_s").cast("bigint")).cast("int")))
            .otherwise(F.sequence(F.lit(0), F.col("_s") - 1))
        )
        return (
            side.join(hb, side[key] == hb["_hk"], "left")
            .select(*side.columns, F.explode(buckets).alias(name))
        )

    # Explicit partition counts: a heavy key's buckets may be small on input but large on
    # output, and adaptive execution must not coalesce them back into one task. The join
    # reuses this partitioning, so it adds no shuffle.
    lb = bucketed(left, left_key, F.col("_split_left"), "_lb").repartition(parts, left_key, "_lb")
    rb = bucketed(right, right_key, ~F.col("_split_left"), "_rb").repartition(parts, right_key, "_rb")
    joined = lb.join(rb, (lb[left_key] == rb[right_key]) & (lb["_lb"] == rb["_rb"]))
    return joined.drop("_lb", "_rb")
