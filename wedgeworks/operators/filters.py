"""Edge-list filters and the copy-weighted and simple forms of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgeworks import DEFAULT_MAX_ID
from wedgeworks.functions.ids import within_bound


def filter_max_id(edges: DataFrame, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Induced subgraph on ids up to ``max_id``: keep an edge when both ids are <= max_id.

    Inclusive, no lower bound (negative ids pass), copies and self-loops kept.
    ``None`` keeps everything. A plain predicate, so Spark pushes it into the scan.
    """
    return edges.where(within_bound(max_id))


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Collapse stored copies: one row per ordered pair with ``w`` = number of copies.

    This is the form every join runs on. The aggregation is partial before the shuffle,
    so a pair stored millions of times costs one row per map task, and no join ever
    sees a group of copies. Edges that are weighted already are returned as they are.
    """
    if "w" in edges.columns:
        return edges
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def stored_weights(edges: DataFrame) -> DataFrame:
    """``weighted_edges`` written once to the shared checkpoint folder.

    A query that needs sizes, key statistics and joins of one edge list takes them all from
    here, so its source is read once.
    """
    return edges if "w" in edges.columns else weighted_edges(edges).checkpoint()


def simple_edges(edges: DataFrame, max_id: int | None = None) -> DataFrame:
    """Simple directed graph: no self-loops, one row per ordered pair ``(src, dst)``."""
    return (
        edges.where(within_bound(max_id))
        .where(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .distinct()
    )


# Copies one task expands from one weighted row before the row is split across tasks.
COPIES_PER_TASK = 1_000_000


def max_copies(weighted: DataFrame, weight: str = "w") -> int:
    """The largest weight in ``weighted`` (0 when empty): one aggregate, read back as a number."""
    value = weighted.agg(F.max(weight)).first()[0]
    return int(value or 0)


def expand_copies(df: DataFrame, weight: str = "w", max_weight: int | None = None,
                  chunk: int = COPIES_PER_TASK) -> DataFrame:
    """Turn a weighted row back into ``weight`` identical rows, dropping the weight.

    Used last, after every join has run on weighted rows, by the listing operators whose
    result must repeat copies. When ``max_weight`` (an upper bound of the weights) is at
    most ``chunk``, the expansion is a narrow generator with no shuffle. Otherwise each row
    is first cut into pieces of at most ``chunk`` copies, the pieces are spread over tasks
    by a hash of the row and piece number, and each task expands its pieces, so one
    heavily copied row never lands on a single task.
    """
    keep = [c for c in df.columns if c != weight]
    one = F.lit(1).cast("bigint")
    df = df.where(F.col(weight) > 0)
    if max_weight is not None and max_weight <= chunk:
        return df.select(*keep, F.explode(F.sequence(one, F.col(weight))).alias("_copy")).drop("_copy")
    size = F.lit(chunk).cast("bigint")
    pieces = df.select(
        *keep, F.col(weight), F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col(weight) / size) - 1)).alias("_piece"))
    pieces = pieces.select(*keep, "_piece", F.least(size, F.col(weight) - F.col("_piece") * size).alias("_n"))
    # An explicit partition count: the pieces are tiny rows whose output is huge, so
    # adaptive execution must not coalesce them back into a few tasks.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = pieces.repartition(tasks, *[F.col(c) for c in keep], F.col("_piece"))
    return spread.select(*keep, F.explode(F.sequence(one, F.col("_n"))).alias("_copy")).drop("_copy")
