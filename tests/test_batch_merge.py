import os

from tests.conftest import make_edges
from wedgeworks.plans.batch import follow_batch_merge, write_merged_edges


def test_merge_is_clean_and_rerunning_changes_nothing(spark, scratch):
    edges = make_edges(spark, [(1, 2), (1, 2), (2, 2), (2, 1), (3, -1)])
    batch = spark.createDataFrame(
        [(1, 2), (1, 3), (1, 3), (4, 4), (5, None), (2, 1), (-1, 3)], "src bigint, dst bigint")
    expected = {
        (1, 2, "existing"), (2, 1, "existing"), (3, -1, "existing"),
        (1, 3, "new"), (-1, 3, "new"),
    }
    assert {tuple(r) for r in follow_batch_merge(edges, batch).collect()} == expected
    table, quarantine = os.path.join(scratch, "merged"), os.path.join(scratch, "quarantine")
    for _ in range(2):
        write_merged_edges(edges, batch, table, quarantine)
        rows = [tuple(r) for r in spark.read.parquet(table).collect()]
        assert len(rows) == len(expected) and set(rows) == expected
        assert [tuple(r) for r in spark.read.parquet(quarantine).collect()] == [(5, None)]
