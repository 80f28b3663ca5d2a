"""Loading crawled edge files into one follow table that can be loaded again without harm.

Below the table's folder lie

- ``lines/load=<id>/status=valid`` and ``.../status=rejected``: the checked lines of one load, split in one pass;
- ``files``: one row per loaded file, with its load. Written last, so a load that breaks off leaves no trace here;
- ``follows/load=<id>``: the follow table as of that load.

A file is known by its path and modification time. Files that are known already are skipped, so
loading them again changes nothing. A file that comes with a later time replaces its earlier version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wedgeworks.sources.edge_lines import VALID, read_split, write_split

_FILES = "file string, modified_at timestamp, load string, at bigint"


def _loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that complete loads brought; none if the folder is new."""
    try:
        return spark.read.schema(_FILES).parquet(f"{folder}/files")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _FILES)


def _current(files: DataFrame) -> DataFrame:
    """The latest version of each file."""
    newest = F.row_number().over(Window.partitionBy("file").orderBy(F.desc("modified_at"), "load"))
    return files.withColumn("_n", newest).where("_n = 1").drop("_n")


def load_follow_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Load raw edge ``lines`` (file, line_no, line, modified_at) and return the follow table.

    Only lines of files that are new to ``folder`` are checked and stored. Without new files nothing
    is written.
    """
    spark = lines.sparkSession
    known = _loaded_files(spark, folder)
    arrived = lines.groupBy("file").agg(F.max("modified_at").alias("modified_at"))
    fresh = arrived.join(known, ["file", "modified_at"], "left_anti").checkpoint()
    if fresh.isEmpty():
        return follow_table(spark, folder)
    load = uuid.uuid4().hex
    write_split(lines.join(fresh, "file", "left_semi"), f"{folder}/lines/load={load}")
    last = known.agg(F.coalesce(F.max("at"), F.lit(0))).first()[0]
    added = fresh.select("file", "modified_at", F.lit(load).alias("load"), F.lit(last + 1).cast("bigint").alias("at"))
    _follows(spark, folder, known.unionByName(added)).write.parquet(f"{folder}/follows/load={load}")
    added.write.mode("append").parquet(f"{folder}/files")
    return follow_table(spark, folder)


def _follows(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """One row per distinct follow on the valid lines of the latest version of each file.

    Lines are counted per file first, so a follow's files are counted without a distinct.
    """
    valid = read_split(spark, f"{folder}/lines", VALID).where("src != dst")
    per_file = valid.groupBy("load", "file", "src", "dst").agg(
        F.count(F.lit(1)).alias("n"), F.min("modified_at").alias("first"), F.max("modified_at").alias("last"))
    return (per_file.join(_current(files), ["load", "file"], "left_semi").groupBy("src", "dst").agg(
        F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_files"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen")))


def follow_table(spark: SparkSession, folder: str) -> DataFrame:
    """``(src, dst, n_lines, n_files, first_seen, last_seen)`` as of the last complete load."""
    last = _loaded_files(spark, folder).agg(F.max_by("load", "at")).first()[0]
    schema = "src bigint, dst bigint, n_lines bigint, n_files bigint, first_seen timestamp, last_seen timestamp"
    return spark.read.schema(schema).parquet(f"{folder}/follows/load={last}") if last else spark.createDataFrame([], schema)


def follower_growth_by_day(follows: DataFrame) -> DataFrame:
    """``(vertex, day, n_new, n_followers)``: followers that each account gained per UTC day, and had by then.

    ``follows`` is a follow table. Days are summed before the running total, so even the most followed
    account brings one row per day to it.
    """
    # Days since 1970 from the time's seconds do not depend on the session's time zone.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("first_seen") / 86400).cast("int"))
    gained = follows.groupBy(F.col("dst").alias("vertex"), day.alias("day")).agg(F.count(F.lit(1)).alias("n_new"))
    return gained.withColumn("n_followers", F.sum("n_new").over(Window.partitionBy("vertex").orderBy("day")))
