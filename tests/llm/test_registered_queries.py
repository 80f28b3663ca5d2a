"""The ready-made queries over whole tables: held-out folds, and what they learn from."""

import os
import zlib

import pytest

from wedgeworks.llm import queries


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_toxic_texts_stand_out_however_few_labels_there_are(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if r.toxic is not None}
    rows = queries.document_toxicity(spark, folder).collect()
    assert all(r.held_out == held_out(r.doc_id) and r.predicted == (r.score >= 0.5) for r in rows)
    for fold, least in ((False, 0.8), (True, 0.6)):
        found = [r.predicted for r in rows if r.held_out == fold and toxic.get(r.doc_id) == 1]
        clean = [r.predicted for r in rows if r.held_out == fold and toxic.get(r.doc_id) == 0]
        assert sum(found) >= least * len(found) and sum(clean) <= 1 + 0.03 * len(clean)


def test_labels_of_held_out_rows_change_nothing(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    labels.where(~queries.held_out()).write.parquet(f"{tmp_path}/labels.parquet")
    first, second = ({r.doc_id: round(r.score, 9) for r in queries.document_toxicity(spark, x).collect()} for x in (folder, str(tmp_path)))
    assert first == second


def test_each_url_rule_gives_its_verdict(spark, tmp_path):
    expected = {
        "http://some.org/en/1": ("org/", "allow"), "http://example.org/en/2": ("org/", "allow"),
        "http://example.org/es/1": ("example.org/es/", "block"), "http://www.example.org/en/17": ("example.org/en/1", "block"),
        "http://some.com/fr/1": ("com/fr/", "allow"), "http://some.com/de/1": ("com/de/", "block")}
    spark.createDataFrame(list(enumerate(expected)), "page_id bigint, url string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = queries.page_url_verdicts(spark, str(tmp_path)).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in rows} == dict(enumerate(expected.values()))
