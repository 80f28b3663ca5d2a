"""Exact top-k inner products over a bit-sliced index.

Every vector component is a whole number; slice b of component d is a bitmap with bit b of that
component of all vectors. A query adds up the slices of all components, weighted by its own
components, with the bitwise logic of a carry-save adder: 64 vectors a machine word, no
arithmetic on single scores. The sum is again a list of slices. The best k vectors are picked
from its most significant slice downward, and vectors that tie at the boundary are settled by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors whose bitmaps one task holds, and queries it answers on them at most.
BLOCK_VECTORS, BLOCK_QUERIES = 65_536, 16_384


class BitSlicedIndex:
    """Slices of the components of whole-number vectors, ``codes`` with a row for each."""

    def __init__(self, codes: np.ndarray):
        self.n, self.dimensions = codes.shape
        self.least = int(codes.min()) if codes.size else 0
        shifted = codes.astype(np.uint64) - np.int64(self.least).astype(np.uint64)  # right modulo 2^64
        self.width = max(1, int(shifted.max()).bit_length()) if codes.size else 1
        words = -(-self.n // 64)
        self.full = self._pack(np.ones(self.n, np.uint8), words)
        self.slices = np.stack([np.stack([self._pack((column >> np.uint64(b) & np.uint64(1)).astype(np.uint8), words)
                                          for b in range(self.width)]) for column in shifted.T])
        self.opposite = self.slices ^ self.full

    @staticmethod
    def _pack(bits: np.ndarray, words: int) -> np.ndarray:
        packed = np.zeros(words * 8, np.uint8)
        packed[:-(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        return packed.view("<u8")

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Slices of all inner products, least significant first, and what to add to each.

        A negative weight adds the opposite bits instead, which differs by a constant.
        """
        columns: list[list[np.ndarray]] = []
        offset = self.least * int(query.sum())
        for d, weight in enumerate(query.tolist()):
            source = self.slices[d] if weight >= 0 else self.opposite[d]
            if weight < 0:
                offset += weight * ((1 << self.width) - 1)
            for t in range(abs(weight).bit_length()):
                if abs(weight) >> t & 1:
                    while len(columns) < t + self.width:
                        columns.append([])
                    for b in range(self.width):
                        columns[t + b].append(source[b])
        total, level = [], 0
        while level < len(columns):
            column = columns[level]
            if level + 1 == len(columns) and len(column) > 1:
                columns.append([])
            while len(column) > 2:
                a, b, c = column.pop(), column.pop(), column.pop()
                either = a ^ b
                column.insert(0, either ^ c)
                columns[level + 1].append(a & b | either & c)
            if len(column) == 2:
                a, b = column
                column[:] = [a ^ b]
                columns[level + 1].append(a & b)
            total.append(column[0] if column else np.zeros_like(self.full))
            level += 1
        return total, offset

    def top(self, query: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the k best vectors, ties to the smaller row; ``without`` is left out."""
        total, offset = self.scores(query)
        sure, open_ = np.zeros_like(self.full), self.full.copy()
        if without >= 0:
            open_[without // 64] &= ~np.uint64(1 << without % 64)
        n_sure = 0
        for part in reversed(total):
            upper = open_ & part
            n_upper = int(np.bitwise_count(upper).sum())
            if n_sure + n_upper > k:
                open_ = upper
            else:
                sure, n_sure = sure | upper, n_sure + n_upper
                open_ = open_ & ~part
                if n_sure == k:
                    break
        rows = np.concatenate([self._rows(sure), self._rows(open_)[:k - n_sure]])
        word, bit = rows // 64, (rows % 64).astype(np.uint64)
        score = np.full(len(rows), offset, np.int64 if len(total) < 62 and abs(offset) < 1 << 62 else object)
        for level, part in enumerate(total):
            score += (part[word] >> bit & np.uint64(1)).astype(np.int64).astype(score.dtype) << level
        return rows, np.clip(score, -1 << 63, (1 << 63) - 1).astype(np.int64)

    def _rows(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def quantise(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows (vec_id, codes) with ``floor(scale * x)`` of each component as double.

    Rows whose vector is null, or holds a component that is null, not finite or, so scaled, beyond 64
    bits, are left out.
    """
    sound = f"embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < {2.0**62 / scale}D)"
    return vectors.where(sound).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))).alias("codes"))


def top_inner_products(codes: DataFrame, queries: str, k: int) -> DataFrame:
    """The k best partners of each row of ``codes`` (vec_id, codes) that meets ``queries``.

    ``queries`` is a condition on vec_id. Returns (query_id, rank, vec_id, score), rank 1 the
    best; equal scores go to the smaller vec_id. Each query is compared with every row but itself;
    rows that repeat an id count as rows of their own. Queries with fewer partners get them all.
    All vectors must have one length; an empty table gives an empty result. A score beyond 64 bits
    becomes the nearest number within.

    Blocks of vectors meet blocks of queries, each pair in a task of its own that passes on its k
    best, so neither side is ever held whole.
    """
    rows = codes.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    n_blocks = -(-rows.count() // BLOCK_VECTORS) or 1
    # As few slabs as keep all cores busy: every slab needs a copy of the vectors and their index.
    n_slabs = max(-(-rows.where(queries).count() // BLOCK_QUERIES), -(-2 * codes.sparkSession.sparkContext.defaultParallelism // n_blocks))
    vectors = (rows.withColumn("block", F.expr(f"cast(pmod(xxhash64(row), {n_blocks}) as int)"))
               .withColumn("slab", F.explode(F.sequence(F.lit(0), F.lit(n_slabs - 1)))))
    asked = (rows.where(queries).withColumn("slab", F.expr(f"cast(pmod(xxhash64(row), {n_slabs}) as int)"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))))

    def codes_of(table: pa.Table) -> np.ndarray:
        flat = table.column("codes").combine_chunks().flatten().to_numpy()
        return flat.reshape(table.num_rows, -1).astype(np.int64)

    def answer(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and asked.num_rows:
            block = block.sort_by([("vec_id", "ascending"), ("row", "ascending")])
            index = BitSlicedIndex(codes_of(block))
            ids, row = block.column("vec_id").to_numpy(), block.column("row").to_numpy()
            place = {r: i for i, r in enumerate(row.tolist())}
            for query, own in zip(codes_of(asked), asked.column("row").to_pylist()):
                best, score = index.top(query, k, place.get(own, -1))
                found.append((np.full(len(best), own), ids[best], row[best], score))
        own, ids, row, score = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 4
        return pa.table({"query_row": own, "vec_id": ids, "row": row, "score": score})

    best = (vectors.groupBy("block", "slab").cogroup(asked.groupBy("block", "slab"))
            .applyInArrow(answer, "query_row bigint, vec_id bigint, row bigint, score bigint"))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    named = rows.where(queries).select(F.col("row").alias("query_row"), F.col("vec_id").alias("query_id"))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(named, "query_row").select("query_id", "rank", "vec_id", "score"))
