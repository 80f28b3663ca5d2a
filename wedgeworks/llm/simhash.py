"""SimHash fingerprints of texts, and all fingerprints within a Hamming radius of given ones.

The terms of a text are its runs of three words. Each distinct term has a 256-bit hash and votes with
it on every bit of the fingerprint, with a weight that grows with the logarithm of its frequency; the
majority sets the bit. So the share of bits in which two fingerprints differ is the angle between
their texts' weighted term vectors.

Two fingerprints that differ in at most ``radius`` bits agree in one of ``radius + 1`` blocks at
least. There is one table for each block, keyed by it: whatever lies within the radius of a
fingerprint shares a key with it in some table, and is counted in the first such table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgeworks.llm.text_arrays import Piece, mix, pieces, range_hashes, words_of

#: A fingerprint is an array of this many 64-bit words.
WORDS = 4
BITS = 64 * WORDS
TERM_WORDS = 3
#: Fingerprints of one key that a task compares at once, on either side.
BLOCK_PRINTS = 65_536

_TERM_WEIGHTS = mix(np.arange(1, TERM_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_SALTS = mix(np.arange(101, 101 + WORDS, dtype=np.uint64))
#: The eight bits of a byte as eight one-byte counters of a 64-bit number.
_COUNTERS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def term_hashes(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term and the text that holds it; fewer words than a term's are one term."""
    words = words_of(piece)
    hashes = range_hashes(piece.data, words.start, words.end)
    padded = np.concatenate([hashes, np.zeros(TERM_WORDS - 1, np.uint64)])
    inside = np.concatenate([words.text, np.full(TERM_WORDS - 1, -1)])
    n = len(hashes)
    terms = np.zeros(n, np.uint64)
    for k, weight in enumerate(_TERM_WEIGHTS):
        terms += np.where(inside[k:n + k] == words.text, weight * padded[k:n + k], np.uint64(0))
    place = np.arange(n) - words.bounds[words.text]
    count = np.diff(words.bounds)[words.text]
    begins = (place + TERM_WORDS <= count) | (place == 0)
    return mix(terms[begins]), words.text[begins]


def fingerprints(piece: Piece) -> np.ndarray:
    """One row of ``WORDS`` 64-bit words per text; a text without words has all bits clear."""
    terms, text = term_hashes(piece)
    votes = np.zeros((len(piece), BITS), np.int64)
    if len(terms):
        order = np.lexsort((terms, text))
        terms, text = terms[order], text[order]
        first = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])))
        often = np.diff(np.append(first, len(terms)))
        weight = np.frexp(often)[1]  # binary digits of the frequency
        terms, text = np.repeat(terms[first], weight), np.repeat(text[first], weight)
        hashed = mix(terms[:, None] + _SALTS)
        counters = _COUNTERS[hashed.view(np.uint8)]
        # A counter holds up to 255 votes, so each text's terms are added up in stretches of that length.
        begin = np.searchsorted(text, text)
        stretch = np.flatnonzero((np.arange(len(text)) - begin) % 255 == 0)
        sums = np.add.reduceat(counters, stretch, axis=0).view(np.uint8)
        size = np.diff(np.append(stretch, len(text)))
        np.add.at(votes, text[stretch], 2 * sums.astype(np.int64) - size[:, None])
    return np.packbits(votes > 0, axis=1, bitorder="little").view(np.uint64)


def with_fingerprints(texts: DataFrame, *columns: str) -> DataFrame:
    """``texts`` with each of the text ``columns`` replaced by its fingerprint, an ``array<bigint>``.

    A null text counts as empty. Equal texts have equal fingerprints; case counts, white space does not.
    """
    at = [texts.columns.index(c) for c in columns]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(batch.columns)
            for i in at:
                rows = [fingerprints(piece).ravel() for piece in pieces(batch.column(i))]
                flat = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
                found[i] = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, WORDS, dtype=np.int32), flat.view(np.int64))
            yield pa.RecordBatch.from_arrays(found, names=batch.schema.names)

    kinds = {c: "array<bigint>" for c in columns}
    return texts.mapInArrow(replace, ", ".join(
        f"`{f.name}` {kinds.get(f.name, f.dataType.simpleString())}" for f in texts.schema))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two texts' term vectors, 0 to 1, from the angle that the fingerprints show."""
    return F.greatest(F.cos(distance(a, b) * (np.pi / BITS)), F.lit(0.0))


def _keys(prints: DataFrame, n_blocks: int) -> DataFrame:
    """``prints`` once per block table, with ``table`` and ``key``. Blocks are equal parts of 64-bit words or whole words."""
    width = BITS // n_blocks
    rows = []
    for table in range(n_blocks):
        word, shift = divmod(table * width, 64)
        value = F.get("fingerprint", F.lit(word))
        rows.append(F.struct(F.lit(table).alias("table"), value.alias("key") if width == 64 else
                             F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << width) - 1)).alias("key")))
    return prints.select("*", F.inline(F.array(*rows)))


def count_near(prints: DataFrame, queries: str, radius: int = 7) -> DataFrame:
    """Per distinct fingerprint of the rows that meet ``queries``: how many rows of ``prints`` lie within ``radius``.

    ``prints`` needs a ``fingerprint``; ``queries`` is a condition on its columns. Returns (fingerprint,
    n_near), the rows with the very fingerprint included. ``radius`` is at most 63. Equal fingerprints
    are compared once, and keys that many share are dealt in blocks over tasks.
    """
    n_blocks = max(1 << radius.bit_length(), WORDS)
    width = BITS // n_blocks
    asked = _keys(prints.where(queries).select("fingerprint").distinct(), n_blocks)
    asked_keys = asked.groupBy("table", "key").agg(F.count("*").alias("n_asked"))
    counted = prints.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    stored = _keys(counted.select(F.col("fingerprint").alias("fingerprint"), "copies"), n_blocks)
    stored = stored.join(asked_keys, ["table", "key"]).checkpoint()
    sizes = stored.groupBy("table", "key").agg(*(F.ceil(n / BLOCK_PRINTS).cast("int").alias(c) for n, c in (
        (F.count("*"), "n_rows"), (F.first("n_asked"), "n_columns"))))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, and in every block of the other side."""
        return side.withColumns({own: F.pmod(F.xxhash64("fingerprint"), F.col(f"n_{own}s")).cast("int"),
                                 other: F.explode(F.sequence(F.lit(0), F.col(f"n_{other}s") - 1))})

    asked = dealt(asked.join(sizes, ["table", "key"]), "column", "row").select("table", "key", "row", "column", "fingerprint")
    stored = dealt(stored.join(sizes, ["table", "key"]), "row", "column").select("table", "key", "row", "column", "fingerprint", "copies")

    def words(table: pa.Table) -> np.ndarray:
        return table.column("fingerprint").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, WORDS)

    def compare(asked: pa.Table, stored: pa.Table) -> pa.Table:
        left, right, copies = words(asked), words(stored), stored.column("copies").to_numpy()
        table = asked.column("table")[0].as_py() if len(left) else 0
        found = np.zeros(len(left), np.int64)
        for i in range(len(left) if len(right) else 0):
            apart = right ^ left[i]
            near = np.flatnonzero(np.bitwise_count(apart).sum(axis=1, dtype=np.int64) <= radius)
            bits = np.unpackbits(apart[near].view(np.uint8), axis=1, bitorder="little").reshape(len(near), n_blocks, width)
            # Pairs that share an earlier block were met in that block's table.
            found[i] = copies[near[bits[:, :table].any(axis=2).all(axis=1)]].sum()
        return pa.table({"fingerprint": asked.column("fingerprint"), "n_near": found})

    block = ["table", "key", "row", "column"]
    return (asked.groupBy(*block).cogroup(stored.groupBy(*block)).applyInArrow(compare, "fingerprint array<bigint>, n_near bigint")
            .groupBy("fingerprint").agg(F.sum("n_near").alias("n_near")))
