"""Run one query over a folder of follower-graph tables and store its result as Parquet.

    python -m wedgeworks triangle_count /data/graph /out/triangle_count --max-id 50000
    python -m wedgeworks follow_suggestions /data/graph /out/suggestions
    python -m wedgeworks --list

The query names are the functions of ``wedgeworks.plans.queries``. ``--max-id`` is passed
to queries that take a bound; the result folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wedgeworks.plans import queries
from wedgeworks.session import start_session


def available() -> dict:
    """Query name -> function, for every public query over a table folder."""
    return {
        name: fn for name, fn in vars(queries).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == queries.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wedgeworks", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding follow_edges.parquet and the other tables")
    parser.add_argument("out", nargs="?", help="Parquet folder for the result (must not exist)")
    parser.add_argument("--max-id", type=int, default=None, help="id bound for queries that take one")
    parser.add_argument("--checkpoint-dir", help="shared folder for intermediate data, unless spark.checkpoint.dir is set")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    args = parser.parse_args(argv)
    names = available()
    if args.list:
        for name, fn in sorted(names.items()):
            print(f"{name}: {inspect.getdoc(fn).splitlines()[0]}")
        return 0
    if not (args.query and args.folder and args.out):
        parser.error("query, folder and out are required")
    if args.query not in names:
        parser.error(f"unknown query {args.query!r}; see --list")
    fn = names[args.query]
    kwargs = {}
    if args.max_id is not None:
        if "max_id" not in inspect.signature(fn).parameters:
            parser.error(f"{args.query} takes no id bound")
        kwargs["max_id"] = args.max_id
    spark = start_session(f"wedgeworks-{args.query}", args.checkpoint_dir)
    fn(spark, args.folder, **kwargs).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
