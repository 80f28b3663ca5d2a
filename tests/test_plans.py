import io
import os
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from tests.conftest import make_edges
from tests.graphs import HUB
from wedgeworks.operators.skew import split_skewed_join
from wedgeworks.plans import queries as q
from wedgeworks.plans.counters import count_closed_walks


def plan_of(df):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_bound_reaches_the_scan(spark, data_dir):
    plan = plan_of(q.edges_max_id_filter(spark, os.path.join(data_dir, "sf0.001")))
    assert "LessThanOrEqual(src,50000)" in plan and "LessThanOrEqual(dst,50000)" in plan
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan


def test_replicated_counter_probes_a_broadcast(spark, data_dir):
    plan = plan_of(q.triangle_count_broadcast(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "LeftSemi" in plan


@pytest.mark.parametrize("name", [
    "triangle_count_shuffle", "triangle_count", "two_hop_paths", "closing_pair_counts",
    
    
])
def test_no_cartesian_product_or_python_udf(spark, data_dir, name):
    plan = plan_of(getattr(q, name)(spark, os.path.join(data_dir, "sf0.001")))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, node


def test_oversized_lookup_takes_the_shuffle_plan(spark):
    edges = make_edges(spark, [(1, 2), (2, 3), (3, 1), (1, 2)])
    plan = plan_of(count_closed_walks(edges, max_bytes=0))
    # The replicated plan closes walks with a semi join; the fallback never lists walks.
    assert "LeftSemi" not in plan
    assert "LeftSemi" in plan_of(count_closed_walks(edges))
    assert count_closed_walks(edges, max_bytes=0).first()[0] == 5


def test_heavy_key_is_spread_over_tasks(spark):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    saved = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        hub = HUB + [(i, 0) for i in range(1000, 3000)]
        edges = make_edges(spark, hub)
        first = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
        second = edges.select(F.col("src").alias("b2"), F.col("dst").alias("c"))
        joined = split_skewed_join(first, second, "b", "b2")
        plain = first.join(second, first["b"] == second["b2"])
        assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, plain.collect()))
        hot_tasks = joined.where(F.col("b") == 0).select(F.spark_partition_id().alias("p")).distinct().count()
        assert hot_tasks > 1
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
