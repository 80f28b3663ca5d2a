"""The whole pipeline on a small table with odd rows and extra columns."""

import corpus_pipeline
from tests.llm.test_documents import ODD_TEXTS, brute_components, made_up, table, with_changes


def test_all_stages_in_turn(spark, tmp_path):
    base = made_up(150, 1)
    texts = [base, base + " end", *(made_up(90, i) for i in range(10, 30)), *ODD_TEXTS, "write to someone@mail.example.com please"]
    rows = [(i, t, "xx", "s", len(t or ""), 0.5, "row") for i, t in enumerate(texts)] + [(None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, row string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns, name
    found = {r.doc_id: r for r in left.collect()}
    assert 0 in found and 1 not in found and set(range(2, 22)) <= set(found)
    assert found[len(texts) - 1].text == "write to [EMAIL] please" and found[len(texts) - 1].n_chars == 23
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(found)


def test_copies_between_80_and_85_percent_go(spark):
    bases = [made_up(300, i) for i in range(40)]
    texts = bases + [with_changes(x, 5 + i % 2, i) for i, x in enumerate(bases)]
    rows = list(enumerate(texts))
    alike = [i for i in range(40) if brute_components([rows[i], rows[40 + i]], 80)[1][2] == i != brute_components([rows[i], rows[40 + i]], 85)[1][2]]
    assert len(alike) > 20
    left = {r.doc_id for r in corpus_pipeline.remove_near_duplicates(spark, table(spark, texts), "").collect()}
    assert set(range(40)) <= left and not left & {40 + i for i in alike}


def test_noise_and_unknown_languages_go_but_short_texts_stay(spark):
    known = [(i, made_up(200, i, "abcdefg" if i % 2 else "mnopqrs"), "aa" if i % 2 else "bb") for i in range(60)]
    short = [(100 + i, " ".join(text.split()[:1 + i]), None) for i, (_, text, _) in enumerate(known[:12])]
    # Letter noise and a language without labels, both made up.
    other = [(200, made_up(80, 1, "hijkltuvwxyz"), None), (201, made_up(80, 2, "дежзиклм"), None), (202, "1 2 3", None)]
    docs = spark.createDataFrame(known + short + other, "doc_id bigint, text string, lang string")
    left = {r.doc_id for r in corpus_pipeline.remove_unknown_language(spark, docs, "").collect()}
    assert left == {i for i, _, _ in known + short}
