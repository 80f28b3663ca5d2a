"""Operators on document tables against brute-force versions, on small rows made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter

import pytest

from wedgeworks.llm import minhash, packing
from wedgeworks.llm.components import connected_components
from wedgeworks.llm.language import identify_language, train_languages
from wedgeworks.llm.minhash import near_duplicates, without_near_duplicates
from wedgeworks.llm.packing import pack_documents
from wedgeworks.llm.quality import judge_quality, train_quality
from wedgeworks.llm.toxicity import score_toxicity, train_toxicity

SCHEMA = "doc_id bigint, text string, lang string"
ODD_TEXTS = [None, "", " ", "\n\n", "one", "one two\tthree", "ünï ço dé 日本語 words here", "12 34", "a" * 5000]


def made_up(n_words, seed, letters="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n_words))


def with_changes(text, n, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n):
        words[i] = f"changed{seed}x{i}"
    return " ".join(words)


def table(spark, texts, lang="xx"):
    return spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], SCHEMA)


def brute_components(rows, percent):
    """Smallest reachable id per row by comparing all pairs of shingle sets."""
    def shingles(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for _, text in rows]
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if sets[a] and both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return [(i, len(s), x) for (i, _), s, x in zip(rows, sets, label)]


@pytest.mark.parametrize("block_sets, percent", [(768, 85), (5, 85), (768, 80), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block_sets, percent):
    monkeypatch.setattr(minhash, "BLOCK_SETS", block_sets)
    base = made_up(300, 1)
    texts = [base, base, base.upper(), *(with_changes(base, n, n) for n in range(1, 12)),
             with_changes(with_changes(base, 4, 50), 4, 51), made_up(300, 2), made_up(40, 3), made_up(40, 3), *ODD_TEXTS, "ONE", "One  two three"]
    found = near_duplicates(table(spark, texts), percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute_components(list(enumerate(texts)), percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_row_of_each_group_stays_with_all_columns(spark):
    base = made_up(200, 4)
    rows = [(1, base, 9), (1, base, 9), (2, with_changes(base, 2, 1), 8), (3, made_up(99, 5), 7), (3, base, 6), (None, "no id", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id int")
    left = without_near_duplicates(docs, 85)
    assert left.columns == docs.columns
    assert sorted(r.component_id for r in left.collect()) == [5, 7, 9]


def test_components_of_a_long_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (3, 4)]
    found = dict(connected_components(spark.createDataFrame(pairs, "a int, b int")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}}


def brute_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) for k in range(3) if runs[tuple(words[i:i + 3])] > 1}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdict(spark):
    good = [made_up(80, i) for i in range(150)]
    bad = [made_up(80, i).replace(" ", " $$$ | ") for i in range(200, 350)]
    odd = [*ODD_TEXTS, "a b c a b c", "x\ny\nx\n", "\nx\n\nx", "a b\na b \na b"]
    docs = table(spark, good + bad + odd)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3] + [(5000, None)], "doc_id bigint, quality int")
    found = sorted(judge_quality(docs, train_quality(docs, labels), "doc_id").collect())
    assert [tuple(r[1:6]) for r in found] == [brute_counts(t) for t in good + bad + odd]
    held = [r for r in found if r.doc_id < 300 and r.doc_id % 3 == 0]
    assert all(r.kept == (r.doc_id < 150) for r in held)
    assert all(r.base_failed and not r.kept for r in found[300:309])


def test_toxicity_is_learned_from_labels(spark):
    # "grubface" stands for an insult; all texts are made up.
    texts = [made_up(60, i) + (" grubface " + made_up(20, i + 500) if i % 2 else "") for i in range(200)]
    docs = table(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id bigint, toxic int")
    found = sorted(score_toxicity(docs, train_toxicity(docs, labels), "doc_id").collect())
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in found[120:200])
    assert len(found) == 209 and all(0 <= r.score < 0.5 for r in found[200:])


def test_languages_are_told_apart(spark):
    letters = {"aa": "abcdefg", "bb": "mnopqrs", "cc": "дежзиклм"}
    rows = [(i, made_up(60, i, letters[k]), k if i % 4 else None) for i, k in enumerate(list(letters) * 20)]
    docs = spark.createDataFrame(rows + [(100 + i, t, None) for i, t in enumerate(ODD_TEXTS)], SCHEMA)
    found = {r.doc_id: r for r in identify_language(docs, train_languages(docs), "doc_id").collect()}
    assert all(found[i].lang_pred == list(letters)[i % 3] and found[i].score > 0.9 for i in range(60))
    assert [found[100 + i].lang_pred == "und" for i in range(9)] == [t is None or not any(map(str.isalpha, t)) for t in ODD_TEXTS]


def test_packing_is_gapless_tight_and_keeps_all_tokens(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "RANK_ROWS", 7)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [made_up(random.Random(i).randint(1, 120), i) for i in range(150)] + [made_up(5, 1)] * 30 + ODD_TEXTS + ["two  spaces \n and more "]
    found = pack_documents(table(spark, texts), path, sequence_length=128).collect()
    tokenizer = Tokenizer.from_file(path)
    lengths = 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        lengths += len(ids)
        at = 0
        for r in sorted((r for r in found if r.doc_id == i), key=lambda r: r.piece):
            raw = b"".join(x.to_bytes(4, "little") for x in ids[r.start:r.start + r.length])
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(raw))
            at += r.length
        assert at == len(ids)
    filled = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 128 and len(filled) <= 1.05 * lengths / 128 + 1


def test_empty_tables(spark):
    docs = table(spark, [])
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (near_duplicates(docs, 85), without_near_duplicates(docs, 80), judge_quality(docs, train_quality(docs, labels), "doc_id"),
                   score_toxicity(docs, train_toxicity(docs, labels), "doc_id"),
                   identify_language(docs, train_languages(docs), "doc_id"), pack_documents(docs, path)):
        assert result.count() == 0
