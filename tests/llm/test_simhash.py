import numpy as np
import pytest
from pyspark.sql import functions as F

from wedgeworks.llm import simhash
from wedgeworks.llm.simhash import WORDS, as_text, count_near, distance, likeness, with_fingerprints


@pytest.fixture(scope="module")
def texts(spark):
    words = np.random.default_rng(3).choice([f"word{i}" for i in range(3000)], 600).tolist()
    other = np.random.default_rng(4).choice([f"word{i}" for i in range(3000)], 600).tolist()
    rows = [(1, " ".join(words)), (2, "\n ".join(words)), (3, " ".join(words[:300] + other[:300])), (4, " ".join(other)),
            (5, None), (6, ""), (7, " \t"), (8, "one"), (9, "one"), (10, "a " * 300_000)]
    return spark.createDataFrame(rows, "id int, text string")


def test_likeness_follows_shared_terms(texts):
    prints = with_fingerprints(texts, "text").withColumnRenamed("text", "fingerprint")
    found = {r.id: r for r in prints.withColumn("shown", as_text(F.col("fingerprint"))).collect()}
    assert found[1].shown == found[2].shown and len(found[1].shown) == 64
    assert found[5].shown == found[6].shown == found[7].shown == "0" * 64
    assert found[8].shown == found[9].shown != found[10].shown
    pairs = prints.alias("a").join(prints.alias("b"), F.expr("a.id < b.id")).select(
        F.col("a.id"), F.col("b.id"), likeness(F.col("a.fingerprint"), F.col("b.fingerprint")))
    alike = {(a, b): x for a, b, x in pairs.collect()}
    assert alike[1, 2] == 1 and 0.3 < alike[1, 3] < 0.7 and 0.3 < alike[3, 4] < 0.7 and alike[1, 4] < 0.3


@pytest.mark.parametrize("radius", [0, 3, 7, 20])
def test_all_fingerprints_within_the_radius_are_found(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash, "BLOCK_PRINTS", 40)  # so that keys are dealt over several tasks
    rng = np.random.default_rng(radius)
    centre = rng.integers(0, 1 << 63, WORDS)
    rows = []
    for i in range(300):
        bits = rng.choice(256, rng.integers(0, 2 * radius + 2), replace=False) if i % 3 else range(0, 256, 2)
        flipped = centre.copy().view(np.uint64)
        for b in bits:
            flipped[b // 64] ^= np.uint64(1) << np.uint64(b % 64)
        rows.append((i, flipped.view(np.int64).tolist()))
    prints = spark.createDataFrame(rows, "id int, fingerprint array<bigint>")
    got = {tuple(r.fingerprint): r.n_near for r in count_near(prints, "id % 10 = 1", radius).collect()}

    def near(a, b):
        return sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a, b)) <= radius

    assert got == {tuple(p): sum(near(p, q) for _, q in rows) for i, p in rows if i % 10 == 1}


def test_distance_and_empty_table(spark, texts):
    pair = spark.createDataFrame([([1, 2, -1, 0], [0, 2, 0, 0])], "a array<bigint>, b array<bigint>")
    assert pair.select(distance(F.col("a"), F.col("b"))).first()[0] == 65
    none = with_fingerprints(texts.limit(0), "text").withColumnRenamed("text", "fingerprint")
    assert none.count() == 0 and count_near(none, "id > 0").count() == 0
