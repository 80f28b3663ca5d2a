"""Near-duplicate documents by circulant MinHash with exact verification.

A document is the set of its distinct five-word shingles. One permutation scatters the shingles
over a circle of 2^20 places, a second gives every place a rank. Coordinate k of the signature is
the least rank found k places further on from the shingles, so two permutations serve for all
coordinates: the ranks a shingle contributes are one stretch of the second permutation.

Bands of the signature bring candidates together. Candidates that hang together form a group, and
within each group every pair is compared on the full shingle sets. Documents with equal sets are
one candidate, so thousands of exact copies cost as much as one. Large groups are dealt in blocks,
each pair of blocks to a task of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgeworks.llm.components import connected_components
from wedgeworks.llm.text_arrays import LOWER, Piece, mix, pieces, range_hashes, words_of

SHINGLE_WORDS = 5
#: Bands of the signature and coordinates in each, by the least similarity in percent that makes two
#: sets near-duplicates. At 0.85 a pair shares no band once in 85,000 cases, at 0.8 once in 150,000.
BANDS = {85: (24, 6), 80: (30, 5)}
CIRCLE_BITS = 20
#: Sets, and shingles, that one block of a large group holds on average.
BLOCK_SETS, BLOCK_SHINGLES = 512, 500_000

_WORD_WEIGHTS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def circulant_ranks(n: int, seed: int = 7) -> np.ndarray:
    """View whose row p holds the ranks that a shingle at place p gives to all ``n`` coordinates."""
    ranks = np.random.default_rng(seed).permutation(1 << CIRCLE_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:n]]), n)


def signature(shingles: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Least rank per coordinate; the upper bits of a shingle's hash are its place on the circle."""
    places = (shingles >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
    least = ranks[places[:4096]].min(axis=0)
    for i in range(4096, len(places), 4096):
        np.minimum(least, ranks[places[i:i + 4096]].min(axis=0), out=least)
    return least


def shingle_sets(piece: Piece) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z in lower case.

    A text of fewer than five words is one shingle, a text without words an empty set.
    """
    words = words_of(piece)
    hashes = range_hashes(LOWER[piece.data], words.start, words.end)
    n = len(hashes) - SHINGLE_WORDS + 1
    runs = mix(sum(w * hashes[k:n + k] for k, w in enumerate(_WORD_WEIGHTS))) if n > 0 else hashes[:0]
    for a, b in zip(words.bounds, words.bounds[1:]):
        if b - a >= SHINGLE_WORDS:
            found = np.sort(runs[a:b - SHINGLE_WORDS + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        elif b > a:
            yield mix((_WORD_WEIGHTS[:b - a] * hashes[a:b]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield hashes[:0]


def _set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


def set_signatures(documents: DataFrame, n_bands: int, band_rows: int) -> DataFrame:
    """Per document: hash of its text, number of shingles, key of its set, and hash of each band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = circulant_ranks(n_bands * band_rows)
        salt = np.arange(n_bands, dtype=np.uint64)
        for batch in batches:
            for piece in pieces(batch.column(2)):
                sizes, keys, bands = [], [], []
                for shingles in shingle_sets(piece):
                    sizes.append(len(shingles))
                    keys.append(_set_key(shingles) if len(shingles) else None)
                    bands.append(signature(shingles, ranks) if len(shingles) else np.zeros(n_bands * band_rows, np.uint32))
                rows = np.stack(bands).reshape(-1, n_bands, band_rows).astype(np.uint64)
                hashed = np.broadcast_to(salt, rows.shape[:2]).copy()
                for k in range(band_rows):
                    hashed = mix(hashed * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(piece.first, len(piece)) for i in range(2)),
                     pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                     pa.ListArray.from_arrays(np.arange(0, hashed.size + 1, n_bands, dtype=np.int32), hashed.view(np.int64).ravel())],
                    names=["doc_id", "text_hash", "n_shingles", "set_key", "bands"])

    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        sign, "doc_id bigint, text_hash bigint, n_shingles bigint, set_key binary, bands array<bigint>")


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Per set, the index of the first set it is linked to directly or through others.

    Two sets are linked if 100 times their intersection reaches ``percent`` times their union.
    Intersections come from matrix products over the shingles that many sets share, and from
    the pairs themselves for shingles that few share.
    """
    n = len(sets)
    size = np.fromiter(map(len, sets), np.int64, n)
    owner = np.repeat(np.arange(n), size)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    first = np.flatnonzero(np.append(True, flat[1:] != flat[:-1]))
    holders = np.diff(np.append(first, len(flat)))
    shared = np.zeros((n, n), np.float32)
    common = np.flatnonzero(holders > 8)
    for i in range(0, len(common), 4096):
        part = common[i:i + 4096]
        held = np.zeros((n, len(part)), np.float32)
        for k, (a, c) in enumerate(zip(first[part], holders[part])):
            held[owner[a:a + c], k] = 1
        shared += held @ held.T
    pairs = np.zeros(n * n, np.int64)
    for c in range(2, 9):
        at = first[holders == c]
        for i in range(c):
            for j in range(i + 1, c):
                pairs += np.bincount(owner[at + i] * n + owner[at + j], minlength=n * n) if len(at) else 0
    few = pairs.reshape(n, n)
    both = shared.astype(np.int64) + few + few.T
    linked = 100 * both >= percent * (size[:, None] + size[None, :] - both)
    np.fill_diagonal(linked, True)
    label = np.arange(n)
    while True:
        new = np.where(linked, label[None, :], n).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_duplicates(documents: DataFrame, percent: int) -> DataFrame:
    """``documents`` (doc_id, text) as rows (doc_id, n_shingles, component_id, kept, text_hash).

    Documents are linked from a similarity of ``percent`` on, one of the keys of ``BANDS``.
    ``component_id`` is the smallest doc_id reachable over links, the document's own included;
    ``kept`` marks the document whose id that is. Documents without words are linked with
    nothing. Rows that repeat are each returned. A null doc_id never names a component that has
    another id; where no other id exists the component is null and the row is not kept.
    """
    signed = set_signatures(documents, *BANDS[percent]).checkpoint()
    sets = (signed.where("n_shingles > 0").groupBy("set_key")
            .agg(F.min("doc_id").alias("least_id"), F.first("bands").alias("bands"), F.first("n_shingles").alias("size")))

    banded = sets.select("set_key", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("set_key").alias("a"), F.max("set_key").alias("last")).where("a < last")
    # A set is linked to the least of its bands' heads, and those heads to each other. Near copies have
    # most heads in common, so their links are few however many bands they share.
    met = banded.join(heads, "band").groupBy("set_key").agg(F.array_sort(F.collect_set("a")).alias("heads"))
    edges = met.select(F.inline(F.expr("""concat(
        array(struct(heads[0] as a, set_key as b)),
        zip_with(slice(heads, 1, size(heads) - 1), slice(heads, 2, size(heads) - 1), (x, y) -> struct(x as a, y as b)))"""))
    ).where("a != b").distinct()
    groups = connected_components(edges).withColumnsRenamed({"node": "set_key", "label": "group"})

    # One document stands for each candidate set; its text is read again for the comparison.
    chosen = sets.join(groups, "set_key").select("set_key", "least_id", "size", "group").checkpoint()
    blocks = chosen.groupBy("group").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("n_blocks"))
    dealt = (chosen.join(blocks, "group")
             .withColumn("block", F.expr("cast(pmod(xxhash64(set_key), n_blocks) as int)")))
    texts = documents.select("doc_id", "text").hint("merge").join(
        dealt.withColumnRenamed("least_id", "doc_id"), "doc_id")
    links = _compare(texts, percent)

    spread = links.where("n_blocks > 1").select(F.col("label").alias("a"), F.col("set_key").alias("b"))
    labels = (links.where("n_blocks = 1").select("set_key", "label")
              .unionByName(connected_components(spread).withColumnsRenamed({"node": "set_key"})))
    least = sets.select("set_key", "least_id").join(labels, "set_key", "left").withColumn("label", F.coalesce("label", "set_key"))
    named = least.groupBy("label").agg(F.min("least_id").alias("component_id"))
    component = least.join(named, "label").select("set_key", "component_id")
    return (signed.select("doc_id", "n_shingles", "set_key", "text_hash").join(component, "set_key", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"), "text_hash"))


def without_near_duplicates(documents: DataFrame, percent: int) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates, all columns kept.

    Repeated rows count as copies. A document with a null doc_id cannot name a group and stays.
    """
    kept = near_duplicates(documents, percent).where("kept").select("doc_id", "text_hash").distinct()
    hashed = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    unique = hashed.join(kept, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"])
    return unique.unionByName(hashed.where("doc_id is null")).select("row.*")


def _compare(texts: DataFrame, percent: int) -> DataFrame:
    """Links within groups: rows (set_key, label, n_blocks), the label another key of the group."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).to_pylist()
            for piece in pieces(batch.column(0)):
                found = list(shingle_sets(piece))
                # An id may repeat with another text; only the text of this very set counts.
                own = [i for i, x in enumerate(found) if len(x) and _set_key(x) == keys[piece.first + i]]
                rest = batch.slice(piece.first, len(piece)).take(pa.array(own, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns[1:], pa.array([found[i].tobytes() for i in own], pa.binary())],
                    names=["set_key", "group", "n_blocks", "block", "shingles"])

    def link(table: pa.Table) -> pa.Table:
        keys = table.column("set_key").to_pylist()
        unique = {k: i for i, k in enumerate(keys)}  # repeated rows bring the same set again
        rows = sorted(unique.values(), key=lambda i: keys[i])
        shingles = table.column("shingles").take(pa.array(rows)).to_pylist()
        label = linked_sets([np.frombuffer(x, np.uint64) for x in shingles], percent)
        return pa.table({"set_key": pa.array([keys[i] for i in rows], pa.binary()),
                         "label": pa.array([keys[rows[i]] for i in label], pa.binary()),
                         "n_blocks": table.column("n_blocks").take(pa.array(rows))})

    sets = texts.select("text", "set_key", "group", "n_blocks", "block").mapInArrow(
        shingle, "set_key binary, group binary, n_blocks int, block int, shingles binary")
    # A pair of blocks meets under the key (lower, higher); one block alone under (0, 0).
    other = F.when(F.col("n_blocks") == 1, F.array(F.lit(0))).otherwise(
        F.expr("filter(sequence(0, n_blocks - 1), x -> x != block)"))
    paired = (sets.withColumn("other", F.explode(other))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    return (paired.select("set_key", "group", "low", "high", "n_blocks", "shingles").groupBy("group", "low", "high")
            .applyInArrow(link, "set_key binary, label binary, n_blocks int").checkpoint())
