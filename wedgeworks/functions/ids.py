"""Id predicates and the strict decimal id parser, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is an id when it is an optional sign followed by ASCII digits, nothing else.
# \A and \z anchor at the absolute ends, so a trailing carriage return never matches.
ID_SYNTAX = r"\A[+-]?[0-9]+\z"
def within_bound(max_id: int | None, src: str = "src", dst: str = "dst") -> Column:
    """True when both ids are at most ``max_id`` (inclusive, no lower bound).

    ``None`` means no bound. Written as two plain comparisons so the predicate is pushed
    to the Parquet scan.
    """
    if max_id is None:
        return F.lit(True)
    return (F.col(src) <= F.lit(max_id)) & (F.col(dst) <= F.lit(max_id))


def unquote(field: Column) -> Column:
    """Remove one pair of enclosing double quotes, if present (plain string functions)."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.when(quoted, field.substr(F.lit(2), F.length(field) - 2)).otherwise(field)

