"""Headerless comma-separated edge and path files.

Edge files hold one ``src,dst`` line per stored follow; path files one ``src,mid,dst``
line per two-hop path. Both are read from any file system Spark can reach (the URI scheme
picks it: local, HDFS, S3, ...), and a malformed line fails the job. Edge lines follow the
validator's rules (``edge_lines``). Path files are written by this library and read with a
declared schema in FAILFAST mode; that reader takes an empty field for a null, so a row filter
raises on nulls. Neither check can be pruned away: even a bare ``count()`` reads every line.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgeworks.schemas import PATH_SCHEMA
from wedgeworks.sources.edge_lines import REJECTED, VALID, classify_lines


def _fail_on_null(columns: list[str], what: str) -> Column:
    missing = F.lit(False)
    for name in columns:
        missing = missing | F.col(name).isNull()
    message = F.concat(F.lit(f"malformed {what} line: a field is empty or missing: "),
                       F.to_json(F.struct(*[F.col(c) for c in columns])))
    return F.when(missing, F.raise_error(message)).otherwise(F.lit(True))


def _reader(spark: SparkSession, schema: str, recursive: bool):
    reader = (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("header", False)
        .option("enforceSchema", True)
    )
    if recursive:
        # Every file below the root; folder names like dt=... are not read as columns.
        reader = reader.option("recursiveFileLookup", True)
    return reader


def _require_files(spark: SparkSession, path: str) -> None:
    """Fail when ``path`` does not exist or holds no data file at any depth.

    Lists the files with the binary-file source, selecting only their paths (no content
    is read) and stopping at the first one. Hidden files (``_``, ``.``) do not count,
    as Spark's readers skip them.
    """
    try:
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    except AnalysisException as missing:
        raise FileNotFoundError(f"edge location does not exist: {path}") from missing
    if listing.select("path").limit(1).count() == 0:
        raise FileNotFoundError(f"edge location holds no file: {path}")


def read_edges(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Read headerless ``src,dst`` lines as ``(src bigint, dst bigint)``.

    ``recursive=True`` reads every file below ``path`` at any depth as one edge list and
    fails when there is none. Lines follow the rules of ``edge_lines``: blank ones are skipped,
    and any other that is not an edge fails the job when it runs.
    """
    return checked_edge_lines(spark, path, recursive).select("src", "dst")


def checked_edge_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """``(line, src, dst)`` for every edge line below ``path``; a malformed line fails the job."""
    if recursive:
        _require_files(spark, path)
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    lines = classify_lines(reader.text(path).select(F.col("value").alias("line")))
    message = F.concat(F.lit("malformed edge line ("), F.col("reason"), F.lit("): "), F.col("line"))
    sound = F.when(F.col("status") == REJECTED, F.raise_error(message)).otherwise(F.col("status") == VALID)
    return lines.where(sound).select("line", "src", "dst")


def read_paths(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Read headerless ``src,mid,dst`` lines as ``(src, mid, dst)``, all bigint."""
    if recursive:
        _require_files(spark, path)
    df = _reader(spark, PATH_SCHEMA, recursive).csv(path)
    return df.where(_fail_on_null(["src", "mid", "dst"], "path"))


def write_edges(edges: DataFrame, path: str) -> None:
    """Write ``(src, dst)`` as headerless decimal text lines into the folder ``path``.

    Refuses an existing folder (Spark's default save mode), so a finished result is never
    overwritten by accident.
    """
    edges.select("src", "dst").write.mode("errorifexists").option("header", False).csv(path)


def write_paths(paths: DataFrame, path: str) -> None:
    """Write ``(src, mid, dst)`` as headerless ``a,b,c`` lines into the folder ``path``."""
    paths.select("src", "mid", "dst").write.mode("errorifexists").option("header", False).csv(path)
