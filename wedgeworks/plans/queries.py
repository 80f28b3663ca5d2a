"""Ready-to-run queries over a folder of follower-graph tables.

Each function takes a ``SparkSession`` and the folder holding ``follow_edges``,
``follow_batch`` and ``edge_lines`` (see ``sources.tables``) and returns a lazy
DataFrame with the query's documented columns. Bounded queries keep only edges whose two
ids are at most ``max_id`` (inclusive, no lower bound); ``None`` means the whole graph.

Queries that store a result (cleaned edges, merged edges, typed edge lines) write it below
``out`` (default: a fresh folder under the session's ``spark.checkpoint.dir``) and return
the stored table read back.

Each ``*_SQL`` constant states in DuckDB SQL what the query next to it returns, over the
same tables registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgeworks import DEFAULT_MAX_ID
from wedgeworks.operators import filters, neighbors, walks
from wedgeworks.plans import batch as batch_plans
from wedgeworks.plans import counters, crawl, quality
from wedgeworks.session import fresh_path
from wedgeworks.sources import edge_text as text_sources
from wedgeworks.sources import tables


def _bounded(spark: SparkSession, folder: str, max_id: int | None) -> DataFrame:
    return filters.filter_max_id(tables.follow_edges(spark, folder), max_id)


# Shared SQL prelude: the bounded edge list and its walks, paths and closings.
_BOUNDED = f"""
WITH e AS (SELECT src, dst FROM follow_edges WHERE src <= {DEFAULT_MAX_ID} AND dst <= {DEFAULT_MAX_ID}),
walks AS (SELECT a.src, a.dst AS mid, b.dst FROM e a JOIN e b ON a.dst = b.src),
paths AS (SELECT * FROM walks WHERE src <> dst),
closed_paths AS (SELECT p.* FROM paths p JOIN e c ON c.src = p.dst AND c.dst = p.src),
closed_walks AS (SELECT * FROM walks w WHERE EXISTS (SELECT 1 FROM e c WHERE c.src = w.dst AND c.dst = w.src))
"""

# The simple graph of the whole edge list and its directed triangles.
_SIMPLE = """
WITH s AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst),
tri AS (
  SELECT a.src AS v1, a.dst AS v2, b.dst AS v3
  FROM s a JOIN s b ON a.dst = b.src JOIN s c ON c.src = b.dst AND c.dst = a.src
  WHERE a.src < a.dst AND a.src < b.dst)
"""


# ---- edge-list scans and filters -------------------------------------------------

def edges_max_id_filter(spark: SparkSession, folder: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Edges with both ids within the bound, copies and loops kept."""
    return _bounded(spark, folder, max_id)


EDGES_MAX_ID_FILTER_SQL = _BOUNDED + "SELECT src, dst FROM e"


# ---- two-hop joins -----------------------------------------------------------------

def two_hop_walks_shuffle(spark: SparkSession, folder: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Every walk a -> b -> c, joined on the middle vertex with a shuffle."""
    return walks.two_hop_walks(_bounded(spark, folder, max_id), strategy="shuffle")


TWO_HOP_WALKS_SQL = _BOUNDED + "SELECT src, mid, dst FROM walks"


def two_hop_walks_broadcast(spark: SparkSession, folder: str, max_id: int | None = DEFAULT_MAX_ID,
                            lookup_folder: str | None = None) -> DataFrame:
    """Walks formed by probe edges and a replicated lookup edge set (default: the same table)."""
    probe = _bounded(spark, folder, max_id)
    lookup = _bounded(spark, lookup_folder, max_id) if lookup_folder else probe
    return walks.two_hop_walks(probe, lookup, strategy="broadcast")


def two_hop_paths(spark: SparkSession, folder: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Walks whose start and end differ."""
    return walks.two_hop_paths(_bounded(spark, folder, max_id))


TWO_HOP_PATHS_SQL = _BOUNDED + "SELECT src, mid, dst FROM paths"


def skewed_hub_two_hop_paths(spark: SparkSession, folder: str, max_id: int | None = None) -> DataFrame:
    """Two-hop paths of a young network whose welcome account is followed by a third of all rows."""
    return walks.two_hop_paths(filters.filter_max_id(tables.launch_follows(spark, folder), max_id))


SKEWED_HUB_TWO_HOP_PATHS_SQL = """
SELECT a.src, a.dst AS mid, b.dst FROM launch_follows a JOIN launch_follows b ON a.dst = b.src WHERE a.src <> b.dst"""


def paths_csv_export(spark: SparkSession, folder: str, max_id: int | None = DEFAULT_MAX_ID,
                     out: str | None = None) -> DataFrame:
    """Write the two-hop paths as headerless ``a,b,c`` lines and return them read back."""
    out = out or fresh_path(spark, "paths")
    text_sources.write_paths(walks.two_hop_paths(_bounded(spark, folder, max_id)), out)
    return text_sources.read_paths(spark, out)


def closed_paths_shuffle(spark: SparkSession, folder: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Paths closed by an edge back to their start, once per copy of that edge."""
    return walks.closed_paths(_bounded(spark, folder, max_id))


CLOSED_PATHS_SQL = _BOUNDED + "SELECT src, mid, dst FROM closed_paths"


def closed_walks_semi(spark: SparkSession, folder: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Walks whose closing edge exists, each kept once however many copies it has."""
    return walks.closed_walks_of(_bounded(spark, folder, max_id))


CLOSED_WALKS_SQL = _BOUNDED + "SELECT src, mid, dst FROM closed_walks"


# ---- neighbour lists -------------------------------------------------------------

def adjacency_lists(spark: SparkSession, folder: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Out-neighbour list per vertex, copies kept, elements sorted."""
    lists = neighbors.adjacency_lists(_bounded(spark, folder, max_id))
    return lists.select("src", F.sort_array("neighbors").alias("neighbors"))


ADJACENCY_LISTS_SQL = _BOUNDED + "SELECT src, list_sort(list(dst)) AS neighbors FROM e GROUP BY src"


def vertex_neighborhoods(spark: SparkSession, folder: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """In- and out-neighbour lists per vertex, copies kept, elements sorted."""
    lists = neighbors.vertex_neighborhoods(_bounded(spark, folder, max_id))
    return lists.select(
        "vertex", F.sort_array("in_neighbors").alias("in_neighbors"), F.sort_array("out_neighbors").alias("out_neighbors"))


VERTEX_NEIGHBORHOODS_SQL = _BOUNDED + """
SELECT vertex,
  coalesce(list_sort(list(i) FILTER (WHERE i IS NOT NULL)), []::BIGINT[]) AS in_neighbors,
  coalesce(list_sort(list(o) FILTER (WHERE o IS NOT NULL)), []::BIGINT[]) AS out_neighbors
FROM (SELECT dst AS vertex, src AS i, NULL::BIGINT AS o FROM e
      UNION ALL SELECT src, NULL::BIGINT, dst FROM e)
GROUP BY vertex"""


# ---- counters --------------------------------------------------------------------

def closing_pair_counts(spark: SparkSession, folder: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Per endpoint pair: paths, closing-edge copies and their product."""
    return counters.closing_pair_counts(_bounded(spark, folder, max_id))


CLOSING_PAIR_COUNTS_SQL = _BOUNDED + """
SELECT p.src, p.dst, p.n_paths, c.n_edges, p.n_paths * c.n_edges AS n_closed
FROM (SELECT src, dst, count(*) AS n_paths FROM paths GROUP BY src, dst) p
JOIN (SELECT src, dst, count(*) AS n_edges FROM e GROUP BY src, dst) c ON c.src = p.dst AND c.dst = p.src"""


def triangle_count_shuffle(spark: SparkSession, folder: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Reduce-side raw counter: closed paths weighted by closing-edge copies."""
    return counters.count_closed_paths(_bounded(spark, folder, max_id))


TRIANGLE_COUNT_SHUFFLE_SQL = _BOUNDED + "SELECT count(*)::BIGINT AS n_closed FROM closed_paths"


def triangle_count_broadcast(spark: SparkSession, folder: str, max_id: int | None = DEFAULT_MAX_ID,
                             lookup_folder: str | None = None) -> DataFrame:
    """Replicated raw counter: walks whose closing edge exists in the lookup set."""
    probe = _bounded(spark, folder, max_id)
    lookup = _bounded(spark, lookup_folder, max_id) if lookup_folder else None
    return counters.count_closed_walks(probe, lookup)


TRIANGLE_COUNT_BROADCAST_SQL = _BOUNDED + "SELECT count(*)::BIGINT AS n_closed FROM closed_walks"


def triangle_count(spark: SparkSession, folder: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Directed triangles of the bounded simple graph."""
    return counters.count_triangles(_bounded(spark, folder, max_id))


TRIANGLE_COUNT_SQL = _BOUNDED + """,
s AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst)
SELECT count(*)::BIGINT AS n_triangles
FROM s a JOIN s b ON a.dst = b.src JOIN s c ON c.src = b.dst AND c.dst = a.src
WHERE a.src < a.dst AND a.src < b.dst"""


def graph_size_stats(spark: SparkSession, folder: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Edges, vertices, walks, paths and distinct path endpoint pairs of the bounded graph."""
    return counters.graph_size_stats(_bounded(spark, folder, max_id))


GRAPH_SIZE_STATS_SQL = _BOUNDED + """
SELECT (SELECT count(*) FROM e)::BIGINT AS n_edges,
  (SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e))::BIGINT AS n_vertices,
  (SELECT count(*) FROM walks)::BIGINT AS n_walks,
  (SELECT count(*) FROM paths)::BIGINT AS n_paths,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM paths))::BIGINT AS n_path_pairs"""


def path_load_per_vertex(spark: SparkSession, folder: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Per middle vertex: degrees, walks and paths through it."""
    return counters.path_load_per_vertex(_bounded(spark, folder, max_id))


PATH_LOAD_PER_VERTEX_SQL = _BOUNDED + """,
i AS (SELECT dst AS vertex, count(*) AS in_degree FROM e GROUP BY dst),
o AS (SELECT src AS vertex, count(*) AS out_degree FROM e GROUP BY src),
p AS (SELECT mid AS vertex, count(*) AS n_paths FROM paths GROUP BY mid)
SELECT vertex, in_degree, out_degree, (in_degree * out_degree)::BIGINT AS n_walks,
  coalesce(p.n_paths, 0)::BIGINT AS n_paths
FROM i JOIN o USING (vertex) LEFT JOIN p USING (vertex)"""


def top_path_hubs(spark: SparkSession, folder: str, max_id: int | None = DEFAULT_MAX_ID, k: int = 20) -> DataFrame:
    """The k middle vertices with the most walks, with their share of all walks."""
    return counters.top_path_hubs(_bounded(spark, folder, max_id), k)


TOP_PATH_HUBS_SQL = _BOUNDED + """,
load AS (SELECT mid AS vertex, count(*) AS n_walks FROM walks GROUP BY mid)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n_walks DESC, vertex)::BIGINT AS rank, vertex, n_walks::BIGINT AS n_walks,
    n_walks / sum(n_walks) OVER () AS share
  FROM load) WHERE rank <= 20"""


def endpoint_pair_path_counts(spark: SparkSession, folder: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Paths and distinct middle vertices per ordered endpoint pair."""
    return counters.endpoint_pair_path_counts(_bounded(spark, folder, max_id))


ENDPOINT_PAIR_PATH_COUNTS_SQL = _BOUNDED + """
SELECT src, dst, count(*)::BIGINT AS n_paths, count(DISTINCT mid)::BIGINT AS n_mids FROM paths GROUP BY src, dst"""


# ---- edge-list quality -----------------------------------------------------------

def edge_multiplicity_report(spark: SparkSession, folder: str, max_id: int | None = None) -> DataFrame:
    """Rows, distinct edges, extra copies, loops, vertices and negative-id rows."""
    return quality.edge_multiplicity_report(_bounded(spark, folder, max_id))


EDGE_MULTIPLICITY_REPORT_SQL = """
SELECT count(*)::BIGINT AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM follow_edges))::BIGINT AS n_distinct_edges,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM follow_edges)))::BIGINT AS n_extra_copies,
  count(*) FILTER (WHERE src = dst)::BIGINT AS n_self_loop_rows,
  (SELECT count(*) FROM (SELECT src FROM follow_edges UNION SELECT dst FROM follow_edges))::BIGINT AS n_vertices,
  count(*) FILTER (WHERE src < 0 OR dst < 0)::BIGINT AS n_negative_id_rows
FROM follow_edges"""


def duplicate_edges(spark: SparkSession, folder: str, max_id: int | None = None) -> DataFrame:
    """Ordered pairs stored more than once, with their number of copies."""
    return quality.duplicate_edges(_bounded(spark, folder, max_id))


DUPLICATE_EDGES_SQL = """
SELECT src, dst, count(*)::BIGINT AS n_copies FROM follow_edges GROUP BY src, dst HAVING count(*) > 1"""


def simple_edges(spark: SparkSession, folder: str, max_id: int | None = None, out: str | None = None) -> DataFrame:
    """Write the simple graph (no loops, one row per ordered pair) and return it."""
    out = out or fresh_path(spark, "simple_edges")
    filters.simple_edges(tables.follow_edges(spark, folder), max_id).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


SIMPLE_EDGES_SQL = "SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst"


def vertex_degrees(spark: SparkSession, folder: str, max_id: int | None = None) -> DataFrame:
    """In- and out-degree of every vertex, copies counted."""
    return neighbors.vertex_degrees(_bounded(spark, folder, max_id))


VERTEX_DEGREES_SQL = """
SELECT vertex, count(*) FILTER (WHERE side = 'in')::BIGINT AS in_degree,
  count(*) FILTER (WHERE side = 'out')::BIGINT AS out_degree
FROM (SELECT dst AS vertex, 'in' AS side FROM follow_edges UNION ALL SELECT src, 'out' FROM follow_edges)
GROUP BY vertex"""


def degree_distribution(spark: SparkSession, folder: str, max_id: int | None = None) -> DataFrame:
    """Number of vertices per in-degree and per out-degree."""
    return neighbors.degree_distribution(neighbors.vertex_degrees(_bounded(spark, folder, max_id)))


DEGREE_DISTRIBUTION_SQL = f"""
WITH d AS ({VERTEX_DEGREES_SQL})
SELECT 'in' AS direction, in_degree AS degree, count(*)::BIGINT AS n_vertices FROM d GROUP BY in_degree
UNION ALL
SELECT 'out', out_degree, count(*)::BIGINT FROM d GROUP BY out_degree"""


def mutual_follow_pairs(spark: SparkSession, folder: str, max_id: int | None = None) -> DataFrame:
    """Pairs of distinct accounts that follow each other."""
    return neighbors.mutual_pairs(_bounded(spark, folder, max_id))


MUTUAL_FOLLOW_PAIRS_SQL = """
SELECT DISTINCT a.src AS low_id, a.dst AS high_id
FROM follow_edges a JOIN follow_edges b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst"""


def reciprocity_rate(spark: SparkSession, folder: str, max_id: int | None = None) -> DataFrame:
    """Share of simple edges whose reverse edge also exists."""
    return quality.reciprocity_rate(_bounded(spark, folder, max_id))


RECIPROCITY_RATE_SQL = """
WITH s AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst),
r AS (SELECT count(*) AS n FROM s a WHERE EXISTS (SELECT 1 FROM s b WHERE b.src = a.dst AND b.dst = a.src))
SELECT (SELECT count(*) FROM s)::BIGINT AS n_edges, (SELECT n FROM r)::BIGINT AS n_reciprocated,
  CASE WHEN (SELECT count(*) FROM s) = 0 THEN NULL ELSE (SELECT n FROM r) / (SELECT count(*) FROM s) END AS rate"""


# ---- triangles over the simple graph ---------------------------------------------


TRIANGLE_LISTING_SQL = _SIMPLE + "SELECT v1, v2, v3 FROM tri"


TRIANGLES_PER_VERTEX_SQL = _SIMPLE + """
SELECT vertex, count(*)::BIGINT AS n_triangles
FROM (SELECT v1 AS vertex FROM tri UNION ALL SELECT v2 FROM tri UNION ALL SELECT v3 FROM tri) GROUP BY vertex"""


TRIANGLES_PER_EDGE_SQL = _SIMPLE + """
SELECT src, dst, count(*)::BIGINT AS n_triangles
FROM (SELECT v1 AS src, v2 AS dst FROM tri UNION ALL SELECT v2, v3 FROM tri UNION ALL SELECT v3, v1 FROM tri)
GROUP BY src, dst"""


CYCLE_CLUSTERING_COEFFICIENT_SQL = _SIMPLE + """,
v AS (SELECT src AS vertex FROM s UNION SELECT dst FROM s),
i AS (SELECT dst AS vertex, count(*) AS n FROM s GROUP BY dst),
o AS (SELECT src AS vertex, count(*) AS n FROM s GROUP BY src),
m AS (SELECT a.src AS vertex, count(*) AS n FROM s a JOIN s b ON a.src = b.dst AND a.dst = b.src GROUP BY a.src),
c AS (SELECT vertex, count(*) AS n FROM (SELECT v1 AS vertex FROM tri UNION ALL SELECT v2 FROM tri
      UNION ALL SELECT v3 FROM tri) GROUP BY vertex)
SELECT v.vertex, coalesce(i.n, 0)::BIGINT AS in_degree, coalesce(o.n, 0)::BIGINT AS out_degree,
  coalesce(m.n, 0)::BIGINT AS n_mutual, coalesce(c.n, 0)::BIGINT AS n_cycles,
  CASE WHEN coalesce(i.n, 0) * coalesce(o.n, 0) - coalesce(m.n, 0) = 0 THEN NULL
       ELSE coalesce(c.n, 0) / (coalesce(i.n, 0) * coalesce(o.n, 0) - coalesce(m.n, 0)) END AS coefficient
FROM v LEFT JOIN i USING (vertex) LEFT JOIN o USING (vertex) LEFT JOIN m USING (vertex) LEFT JOIN c USING (vertex)"""


TRIANGLE_COUNT_BY_MAX_ID_SQL = _SIMPLE + """
SELECT b.max_id::BIGINT AS max_id, count(t.v1)::BIGINT AS n_triangles
FROM (VALUES (1000), (5000), (10000), (50000)) b(max_id)
LEFT JOIN tri t ON greatest(t.v1, t.v2, t.v3) <= b.max_id GROUP BY b.max_id"""


TRANSITIVE_TRIAD_COUNT_SQL = """
WITH s AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst)
SELECT count(*)::BIGINT AS n_transitive
FROM s ab JOIN s bc ON ab.dst = bc.src JOIN s ac ON ac.src = ab.src AND ac.dst = bc.dst
WHERE ab.src <> bc.dst"""


# ---- new follows -----------------------------------------------------------------

def new_follow_closed_walks(spark: SparkSession, folder: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Replicated counter with the batch of new follows as probe and the stored edges as lookup."""
    probe = filters.filter_max_id(tables.follow_batch(spark, folder).where(F.col("dst").isNotNull()), max_id)
    return counters.count_closed_walks(probe, _bounded(spark, folder, max_id))


NEW_FOLLOW_CLOSED_WALKS_SQL = f"""
WITH p AS (SELECT src, dst FROM follow_batch WHERE dst IS NOT NULL AND src <= {DEFAULT_MAX_ID} AND dst <= {DEFAULT_MAX_ID}),
l AS (SELECT src, dst FROM follow_edges WHERE src <= {DEFAULT_MAX_ID} AND dst <= {DEFAULT_MAX_ID})
SELECT count(*)::BIGINT AS n_closed FROM p JOIN l b ON p.dst = b.src
WHERE EXISTS (SELECT 1 FROM l c WHERE c.src = b.dst AND c.dst = p.src)"""


NEW_FOLLOW_TRIANGLE_CLOSURE_SQL = """
WITH g AS (SELECT DISTINCT src, dst FROM follow_edges),
n AS (SELECT DISTINCT src, dst FROM follow_batch WHERE dst IS NOT NULL AND src <> dst),
c AS (SELECT n.src, n.dst, count(*) AS n_closed FROM n JOIN g bc ON bc.src = n.dst
      JOIN g ca ON ca.src = bc.dst AND ca.dst = n.src WHERE bc.dst <> n.src AND bc.dst <> n.dst GROUP BY n.src, n.dst)
SELECT c.src, c.dst, c.n_closed::BIGINT AS n_closed, (g.src IS NOT NULL) AS already_present
FROM c LEFT JOIN g ON g.src = c.src AND g.dst = c.dst"""


def follow_batch_merge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the batch merged into the edge list (and its unresolved rows) and return the merge."""
    out = out or fresh_path(spark, "follow_batch_merge")
    batch_plans.write_merged_edges(
        tables.follow_edges(spark, folder), tables.follow_batch(spark, folder), f"{out}/edges", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/edges")


FOLLOW_BATCH_MERGE_SQL = """
SELECT src, dst, CASE WHEN max(old) = 1 THEN 'existing' ELSE 'new' END AS source
FROM (SELECT src, dst, 1 AS old FROM follow_edges UNION ALL
      SELECT src, dst, 0 FROM follow_batch WHERE dst IS NOT NULL)
WHERE src <> dst GROUP BY src, dst"""


# ---- reach and suggestions -------------------------------------------------------


TWO_HOP_REACH_SQL = """
WITH s AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst)
SELECT a.src AS vertex, count(DISTINCT b.dst)::BIGINT AS n_reach
FROM s a JOIN s b ON a.dst = b.src WHERE b.dst <> a.src GROUP BY a.src"""


FOLLOW_SUGGESTIONS_SQL = """
WITH s AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst),
cand AS (SELECT a.src, b.dst AS candidate, count(*) AS n_common FROM s a JOIN s b ON a.dst = b.src
         WHERE b.dst <> a.src AND b.dst >= 0
           AND NOT EXISTS (SELECT 1 FROM s f WHERE f.src = a.src AND f.dst = b.dst)
         GROUP BY a.src, b.dst)
SELECT src, rank, candidate, n_common FROM (
  SELECT src, row_number() OVER (PARTITION BY src ORDER BY n_common DESC, candidate)::BIGINT AS rank,
         candidate, n_common::BIGINT AS n_common FROM cand) WHERE rank <= 10"""


SUGGESTION_BACKTEST_SQL = f"""
WITH suggested AS ({FOLLOW_SUGGESTIONS_SQL}),
fresh AS (SELECT DISTINCT src, dst FROM follow_batch b WHERE dst >= 0 AND src <> dst
          AND NOT EXISTS (SELECT 1 FROM follow_edges e WHERE e.src = b.src AND e.dst = b.dst)),
per_rank AS (
  SELECT r.rank::BIGINT AS rank, count(g.src)::BIGINT AS n_suggested, count(f.src)::BIGINT AS n_followed
  FROM range(1, 11) AS r(rank)
  LEFT JOIN (SELECT * FROM suggested WHERE src IN (SELECT src FROM fresh)) g ON g.rank = r.rank
  LEFT JOIN fresh f ON f.src = g.src AND f.dst = g.candidate GROUP BY r.rank)
SELECT rank, n_suggested, n_followed,
  sum(n_followed) OVER (ORDER BY rank)::DOUBLE / nullif((SELECT count(*) FROM fresh), 0) AS found_share
FROM per_rank"""


# ---- raw edge lines --------------------------------------------------------------


# DuckDB statement of the line rules: one trailing CR removed, two comma fields, each an
# optional sign and ASCII digits after removing one pair of enclosing quotes, 64-bit range.
_LINES = r"""
WITH l AS (
  SELECT file, line_no, line, modified_at,
    CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body
  FROM edge_lines),
f AS (SELECT *, string_split(body, ',') AS fields FROM l),
u AS (SELECT *,
    regexp_replace(fields[1], '^"(.*)"$', '\1', 's') AS f1,
    regexp_replace(fields[2], '^"(.*)"$', '\1', 's') AS f2 FROM f),
c AS (SELECT *,
    CASE WHEN body = '' THEN NULL
         WHEN len(fields) <> 2 THEN 'field_count'
         WHEN NOT (regexp_full_match(f1, '[+-]?[0-9]+') AND regexp_full_match(f2, '[+-]?[0-9]+')) THEN 'not_integer'
         WHEN TRY_CAST(f1 AS BIGINT) IS NULL OR TRY_CAST(f2 AS BIGINT) IS NULL THEN 'out_of_range'
    END AS reason FROM u)
"""

EDGE_LINES_PARSE_SQL = _LINES + """
SELECT file, line_no, CAST(f1 AS BIGINT) AS src, CAST(f2 AS BIGINT) AS dst FROM c WHERE body <> '' AND reason IS NULL"""

EDGE_LINES_REJECTS_SQL = _LINES + "SELECT file, line_no, line, reason FROM c WHERE reason IS NOT NULL"

EDGE_FILE_VALIDATION_SUMMARY_SQL = _LINES + """
SELECT file, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE body = '')::BIGINT AS n_blank,
  count(*) FILTER (WHERE body <> '' AND reason IS NULL)::BIGINT AS n_valid,
  count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS n_rejected, max(modified_at) AS modified_at
FROM c GROUP BY file"""


LATE_EDGE_FILES_SQL = r"""
WITH f AS (SELECT file, max(modified_at) AS modified_at FROM edge_lines GROUP BY file),
d AS (SELECT *, TRY_CAST(regexp_extract(file, '([0-9]{4})[-/]?([0-9]{2})[-/]?([0-9]{2})', 1) || '-' ||
                         regexp_extract(file, '([0-9]{4})[-/]?([0-9]{2})[-/]?([0-9]{2})', 2) || '-' ||
                         regexp_extract(file, '([0-9]{4})[-/]?([0-9]{2})[-/]?([0-9]{2})', 3) AS DATE) AS file_date FROM f)
SELECT file, file_date, modified_at, date_diff('day', file_date, modified_at::DATE)::BIGINT AS days_after,
  date_diff('day', file_date, modified_at::DATE) >= 2 AS late
FROM d"""


def crawl_follow_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load all raw edge lines into one follow table: how often and when each follow was seen."""
    return crawl.load_follow_lines(tables.edge_lines(spark, folder), out or fresh_path(spark, "crawl_follow_table"))


_FOLLOWS = _LINES + """, follows AS (
  SELECT CAST(f1 AS BIGINT) AS src, CAST(f2 AS BIGINT) AS dst, count(*)::BIGINT AS n_lines, count(DISTINCT file)::BIGINT AS n_files,
    min(modified_at) AS first_seen, max(modified_at) AS last_seen
  FROM c WHERE body <> '' AND reason IS NULL AND CAST(f1 AS BIGINT) <> CAST(f2 AS BIGINT) GROUP BY ALL)
"""

CRAWL_FOLLOW_TABLE_SQL = _FOLLOWS + "SELECT * FROM follows"


def follower_growth_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Followers that every account gained per UTC day, from the raw edge lines."""
    return crawl.follower_growth_by_day(crawl_follow_table(spark, folder))


FOLLOWER_GROWTH_BY_DAY_SQL = _FOLLOWS + """
SELECT vertex, day, n_new, sum(n_new) OVER (PARTITION BY vertex ORDER BY day)::BIGINT AS n_followers
FROM (SELECT dst AS vertex, CAST(first_seen AS DATE) AS day, count(*)::BIGINT AS n_new FROM follows GROUP BY ALL)"""


# ---- influence and structure -----------------------------------------------------


FOLLOW_DISTANCE_FROM_SEEDS_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst),
r(vertex, hops) USING KEY (vertex) AS (
  SELECT 17::BIGINT, 0::BIGINT WHERE EXISTS (SELECT 1 FROM s WHERE src = 17 OR dst = 17)
  UNION
  SELECT s.dst, min(r.hops) + 1 FROM r JOIN s ON s.src = r.vertex
  WHERE NOT EXISTS (SELECT 1 FROM recurring.r AS k WHERE k.vertex = s.dst) GROUP BY s.dst)
SELECT vertex, hops FROM r"""


# Links of every account, seen from it: o to, i from, m both ways. Triples are met at their middle account;
# closed ones, at each of their three, are named by what is seen from all of them.
TRIAD_CENSUS_SQL = """
WITH s AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst),
l AS (SELECT v, o, CASE WHEN count(*) = 2 THEN 'm' ELSE min(k) END AS k FROM (
        SELECT src AS v, dst AS o, 'o' AS k FROM s UNION ALL SELECT dst, src, 'i' FROM s) GROUP BY v, o),
met AS (SELECT a.v, a.o AS p, b.o AS q, least(a.k, b.k) || greatest(a.k, b.k) AS k, c.v IS NOT NULL AS closed
        FROM l a JOIN l b ON a.v = b.v AND a.o < b.o LEFT JOIN l c ON c.v = a.o AND c.o = b.o),
names(k, triad) AS (VALUES
  ('oo', '021D'), ('ii', '021U'), ('io', '021C'), ('im', '111D'), ('mo', '111U'), ('mm', '201'),
  ('ii,io,oo', '030T'), ('io,io,io', '030C'), ('im,im,oo', '120D'), ('ii,mo,mo', '120U'), ('im,io,mo', '120C'),
  ('im,mm,mo', '210'), ('mm,mm,mm', '300')),
found AS (
  SELECT k, count(*) AS n FROM met WHERE NOT closed GROUP BY k UNION ALL
  SELECT k, count(*) FROM (SELECT string_agg(k, ',' ORDER BY k) AS k FROM met WHERE closed
                           GROUP BY least(v, p), v + p::HUGEINT + q, greatest(v, q)) GROUP BY k)
SELECT triad, coalesce(n, 0)::BIGINT AS n_triads FROM names LEFT JOIN found USING (k)"""
