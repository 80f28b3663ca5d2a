"""The whole triangle programs: text edge files in, a raw counter out.

Each job takes an input folder holding ``edges.csv`` (headerless ``src,dst`` lines) and an
output folder, prints ``TRIANGLE:<n>`` on standard output and returns the counter as a
one-row DataFrame. A failing stage raises; nothing is only logged.

- ``reduce_side_triangle_job``: the path stage writes the two-hop paths of the bounded
  graph to ``<output>/Temp``; the closing stage, started only after the path stage
  committed, reads them back and closes them against the edges.
- ``closing_stage_restart``: runs only the closing stage over a committed ``Temp``.
- ``replicated_triangle_job``: probes the input edges against a replicated lookup edge
  set read from every file below a lookup folder.
- ``filtered_export_job``: writes the input lines whose ids are within the bound,
  unchanged, to ``<output>/Temp``.

Run from the command line with ``python -m wedgeworks.plans.jobs <job> <input> <output>``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgeworks import DEFAULT_MAX_ID
from wedgeworks.functions.ids import within_bound
from wedgeworks.operators.filters import filter_max_id, stored_weights, weighted_edges
from wedgeworks.operators.walks import two_hop_paths
from wedgeworks.plans.counters import count_closed_walks
from wedgeworks.session import start_session
from wedgeworks.sources.edge_text import checked_edge_lines, read_edges, read_paths, write_paths


def _join(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def _report(spark: SparkSession, counter: DataFrame, output: str | None) -> DataFrame:
    """Run the counter once, print it, store it in ``<output>/Final`` and return it."""
    value = counter.first()["n_closed"]
    print(f"TRIANGLE:{value}", flush=True)
    result = spark.createDataFrame([(value,)], "n_closed bigint")
    if output is not None:
        result.coalesce(1).write.mode("errorifexists").option("header", True).csv(_join(output, "Final"))
    return result


def _marker(folder: str) -> str:
    return f"{folder.rstrip('/')}.complete"


def _part_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(part, length)`` of every stored file of ``folder``; their content is not read."""
    files = spark.read.format("binaryFile").load(folder)
    return files.select(F.substring_index("path", "/", -1).alias("part"), "length")


def _mark_committed(spark: SparkSession, folder: str, max_id: int | None) -> None:
    """List the files of a completely written ``folder``, and its id bound, in a table beside it.

    Written only after the folder's own write has committed.
    """
    parts = _part_files(spark, folder).withColumn("max_id", F.lit(max_id).cast("bigint"))
    parts.write.mode("errorifexists").parquet(_marker(folder))


def _require_committed(spark: SparkSession, folder: str, max_id: int | None) -> None:
    """Fail unless ``folder`` holds just the files that the path stage wrote for this id bound."""
    try:
        written = spark.read.parquet(_marker(folder))
        found = _part_files(spark, folder).withColumn("max_id", F.lit(max_id).cast("bigint"))
        same = written.exceptAll(found).isEmpty() and found.exceptAll(written).isEmpty()
    except AnalysisException as missing:
        raise FileNotFoundError(f"stored paths are missing: {folder}") from missing
    if not same:
        raise FileNotFoundError(f"stored paths are incomplete, changed, or of another id bound: {folder}")


def close_stored_paths(spark: SparkSession, paths_folder: str, edges: DataFrame,
                       max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Closing stage: ``n_closed`` = for each stored path, the copies of its closing edge.

    Stored paths are counted per endpoint pair first (partial aggregation on the map
    side), then joined to the copy-weighted edges on the reversed pair.
    """
    _require_committed(spark, paths_folder, max_id)
    per_pair = read_paths(spark, paths_folder).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    closing = weighted_edges(edges).select(F.col("src").alias("_cs"), F.col("dst").alias("_cd"), "w")
    joined = per_pair.join(closing, (per_pair["dst"] == closing["_cs"]) & (per_pair["src"] == closing["_cd"]))
    return joined.agg(F.coalesce(F.sum(F.col("n") * F.col("w")), F.lit(0).cast("bigint")).alias("n_closed"))


def reduce_side_triangle_job(spark: SparkSession, input_dir: str, output_dir: str,
                             max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Path stage to ``<output>/Temp``, then the closing stage over the stored paths."""
    edges = path_stage(spark, input_dir, output_dir, max_id)
    return _report(spark, close_stored_paths(spark, _join(output_dir, "Temp"), edges, max_id), output_dir)


def path_stage(spark: SparkSession, input_dir: str, output_dir: str,
               max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Write the two-hop paths of the bounded ``<input>/edges.csv`` to ``<output>/Temp``.

    Returns the bounded edges, copy-weighted and stored, for the closing stage, which requires
    the list of files that is written to ``<output>/Temp.complete`` after the paths.
    """
    edges = stored_weights(filter_max_id(read_edges(spark, _join(input_dir, "edges.csv")), max_id))
    temp = _join(output_dir, "Temp")
    write_paths(two_hop_paths(edges), temp)
    _mark_committed(spark, temp, max_id)
    return edges


def closing_stage_restart(spark: SparkSession, input_dir: str, output_dir: str,
                          max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Finish a reduce-side run from the paths its path stage already stored."""
    edges = filter_max_id(read_edges(spark, _join(input_dir, "edges.csv")), max_id)
    return _report(spark, close_stored_paths(spark, _join(output_dir, "Temp"), edges, max_id), None)


def replicated_triangle_job(spark: SparkSession, input_dir: str, output_dir: str,
                            lookup_dir: str | None = None, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Probe ``<input>/edges.csv`` against the lookup edges found below ``lookup_dir``.

    ``lookup_dir`` defaults to the input folder. Both sides are bounded before the lookup
    is sized and replicated.
    """
    probe = filter_max_id(read_edges(spark, _join(input_dir, "edges.csv")), max_id)
    lookup = filter_max_id(read_edges(spark, lookup_dir or input_dir, recursive=True), max_id)
    return _report(spark, count_closed_walks(probe, lookup), output_dir)


def filtered_export_job(spark: SparkSession, input_dir: str, output_dir: str,
                        max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Write the lines of ``<input>/edges.csv`` within the bound, unchanged, to ``<output>/Temp``.

    A malformed line fails the job. Returns the written folder read back as typed edges.
    """
    lines = checked_edge_lines(spark, _join(input_dir, "edges.csv"))
    kept = lines.where(within_bound(max_id)).select("line")
    temp = _join(output_dir, "Temp")
    kept.write.mode("errorifexists").text(temp)
    return read_edges(spark, temp)


JOBS = {
    "reduce-side": reduce_side_triangle_job,
    "replicated": replicated_triangle_job,
    "restart": closing_stage_restart,
    "export": filtered_export_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Directed-triangle programs over text edge files.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--max-id", type=int, default=DEFAULT_MAX_ID)
    parser.add_argument("--lookup", help="folder of the replicated job's lookup edges (default: the input folder)")
    parser.add_argument("--checkpoint-dir", help="shared folder for intermediate data, unless spark.checkpoint.dir is set")
    args = parser.parse_args(argv)
    more = {}
    if args.lookup:
        if args.job != "replicated":
            parser.error("only the replicated job takes --lookup")
        more["lookup_dir"] = args.lookup
    spark = start_session(f"wedgeworks-{args.job}", args.checkpoint_dir)
    JOBS[args.job](spark, args.input, args.output, max_id=args.max_id, **more)
    return 0


if __name__ == "__main__":
    sys.exit(main())
