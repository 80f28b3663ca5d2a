"""Pack tokenized documents into as few fixed-length training sequences as possible.

Lengths are whole numbers up to the sequence length, so the histogram of lengths says all that
a packing plan needs, and it never has more rows than the sequence length, however many
documents there are. The plan is made from that histogram by a linear grouping scheme:

1. Large lengths are sorted and cut into groups of equal cardinality; each length is rounded up
   to the largest of its group, which leaves a few sizes.
2. Configurations (which sizes share a sequence) are chosen for those sizes, each filling its
   sequence as far as the remaining counts allow.
3. Actual documents take the places of the rounded ones; the room this frees is kept.
4. Small lengths go, largest first, into the sequence with the least room that still fits them.

All four steps work on runs of equal sequences, never on single ones. Documents then find their
place by their rank among the documents of their length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgeworks.llm.segment_cache import SegmentCache
from wedgeworks.llm.text_arrays import Piece, pieces

PIECES = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")
#: Bytes of text tokenized at once, and segments given to the tokenizer at once.
PIECE_BYTES, ENCODE_SEGMENTS = 1 << 20, 8192
#: Rows that one task numbers at once; lengths with more are dealt over several tasks.
RANK_ROWS = 100_000

# First bytes of characters below U+0800 that are neither ASCII nor, as those of 0xC2 may be, spaces.
_TWO_BYTES = (0xC3, 0xDF)


def word_starts(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts before each single space that stands between two visible characters.

    A byte-level BPE pre-tokenizer always starts a token there, so the ids of a text are
    those of its segments, one after another. Returns the start and end of each segment.
    """
    data, n = piece.data, len(piece.data)
    visible = (data > 32) & (data < 127)
    two = (data >= _TWO_BYTES[0]) & (data <= _TWO_BYTES[1])
    cut = np.zeros(n, dtype=bool)
    if n > 2:
        before = visible[:-2].copy()
        before[1:] |= two[:-3]
        cut[1:-1] = (data[1:-1] == 32) & before & (visible | two)[2:]
    cut[piece.offsets[:-1][np.diff(piece.offsets) > 0]] = True
    start = np.flatnonzero(cut)
    return start, np.append(start[1:], n)


def token_ids(piece: Piece, cache: SegmentCache) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a piece, and where those of each text begin and end."""
    start, end = word_starts(piece)
    ids, length = cache.encode(piece.data, start, end)
    total = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
    return ids, total[np.searchsorted(start, piece.offsets)]


def segment_encoder(tokenizer_file: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encoder of segments with the tokenizer of a ``tokenizers`` file, without special tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for i in range(0, len(texts), ENCODE_SEGMENTS)
                 for x in tokenizer.encode_batch_fast(texts[i:i + ENCODE_SEGMENTS], add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int32, len(found))

    return encode


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, sequence_length: int = 2048,
                     end_id: int = 0) -> DataFrame:
    """One row per piece of each document: its ids, ended by ``end_id`` and cut where too long.

    A null text counts as empty and gives one piece that holds the end id alone. Only documents
    longer than a sequence are cut; all pieces but the first then fill a sequence.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = SegmentCache(segment_encoder(tokenizer_file))
        end = np.array([end_id], np.uint32)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for piece in pieces(batch.column(1), PIECE_BYTES):
                ids, bounds = token_ids(piece, cache)
                ids = ids.astype("<u4")
                rows = []
                for i in range(len(piece)):
                    own = np.append(ids[bounds[i]:bounds[i + 1]], end)
                    first = (len(own) - 1) % sequence_length + 1
                    cuts = [0, *range(first, len(own) + 1, sequence_length)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((doc_ids[piece.first + i], k, a, b - a, zlib.crc32(own[a:b])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(encode_batches, PIECES)


@dataclass(order=True)
class Run:
    """Consecutive sequences that are filled alike: free room, first sequence and their number."""

    room: int
    first: int
    count: int


def _configurations(sizes: list[int], counts: list[int], capacity: int) -> Iterator[tuple[list[int], int]]:
    """Multisets of the sizes (as indexes) and how often each is used, until no count is left.

    Each configuration holds the largest size that is left and fills the rest of the sequence
    as far as the remaining counts allow, so large documents never pile up at the end.
    """
    counts = list(counts)
    while any(counts):
        top = max(i for i, n in enumerate(counts) if n)
        counts[top] -= 1
        # last[r]: the size that was added last to fill r units; -1 where no choice fills just r.
        room = capacity - sizes[top]
        last = np.full(room + 1, -1)
        last[0] = len(sizes)
        for i in range(len(sizes) - 1, -1, -1):
            from_before = np.flatnonzero(last >= 0)
            for _ in range(min(counts[i], room // sizes[i])):
                reached = from_before[from_before <= room - sizes[i]] + sizes[i]
                from_before = reached[last[reached] < 0]
                last[from_before] = i
            if last[room] >= 0:
                break
        chosen, r = [top], int(np.flatnonzero(last >= 0)[-1])
        while r:
            chosen.append(int(last[r]))
            r -= sizes[chosen[-1]]
        counts[top] += 1
        times = min(counts[i] // chosen.count(i) for i in set(chosen))
        for i in chosen:
            counts[i] -= times
        yield chosen, times


def packing_plan(histogram: dict[int, int], capacity: int, small: int | None = None,
                 groups: int = 64) -> list[tuple[int, int, int, int]]:
    """Places for documents of each length: rows ``(length, first_rank, first_sequence, offset)``.

    The document with rank r among those of its length belongs to the row with the greatest
    first rank up to r, in sequence ``first_sequence + r - first_rank``. Lengths up to ``small``
    (default: an eighth of the capacity) are left for the last step.
    """
    small = capacity // 8 if small is None else small
    large = sorted(x for x, n in histogram.items() if n and x > small)
    total = sum(histogram[x] for x in large)
    ranked = {x: 0 for x in histogram}
    plan: list[tuple[int, int, int, int]] = []
    runs: list[Run] = []
    n_sequences = 0

    # Groups of equal cardinality: each holds stretches (length, number) in falling order.
    members: list[list[list[int]]] = []
    each = -(-total // groups) if total else 1
    filled = each
    for x in reversed(large):
        left = histogram[x]
        while left:
            if filled == each:
                members.append([])
                filled = 0
            take = min(left, each - filled)
            members[-1].append([x, take])
            left -= take
            filled += take
    members.reverse()
    sizes = [g[0][0] for g in members]

    for chosen, times in _configurations(sizes, [sum(n for _, n in g) for g in members], capacity):
        left = times
        while left:
            # The next stretch of sequences whose places all take documents of one length each.
            alike = left
            for i in set(chosen):
                alike = min(alike, max(1, members[i][0][1] // chosen.count(i)))
            offset = 0
            for i in chosen:
                taken = alike
                while taken:
                    x, n = members[i][0]
                    part = min(n, taken)
                    plan.append((x, ranked[x], n_sequences + alike - taken, offset))
                    ranked[x] += part
                    members[i][0][1] -= part
                    taken -= part
                    if not members[i][0][1]:
                        members[i].pop(0)
                offset += x
            insort(runs, Run(capacity - offset, n_sequences, alike))
            n_sequences += alike
            left -= alike

    for x in sorted((x for x, n in histogram.items() if n and x <= small), reverse=True):
        left = histogram[x]
        while left:
            at = bisect_left(runs, Run(x, -1, -1))
            if at == len(runs):
                # No room is left: open as many sequences as documents of this length fill.
                fits = capacity // x
                opened = -(-left // fits)
                runs.append(Run(capacity, n_sequences, opened))
                n_sequences += opened
                at = len(runs) - 1
            run = runs.pop(at)
            part = min(left, run.count)
            plan.append((x, ranked[x], run.first, capacity - run.room))
            ranked[x] += part
            left -= part
            if part < run.count:
                insort(runs, Run(run.room, run.first + part, run.count - part))
            insort(runs, Run(run.room - x, run.first, part))
    return plan


def pack(items: DataFrame, sequence_length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` up to the sequence length.

    Each sequence is filled without gaps from offset 0. ``items`` is stored once in the
    checkpoint folder, because the plan and the placing both read it.
    """
    items = items.checkpoint()
    counts = {r["length"]: r["n"] for r in items.groupBy("length").agg(F.count("*").alias("n")).collect()}
    full = counts.pop(sequence_length, 0)
    plan = packing_plan(counts, sequence_length)
    session = items.sparkSession
    n_packed = sum(counts.values())

    # Rank within a length, numbered in buckets so that a frequent length is spread over tasks.
    buckets = session.createDataFrame(
        [(x, -(-n // RANK_ROWS)) for x, n in counts.items()], "length bigint, n_buckets bigint")
    partial = (items.where(F.col("length") < sequence_length).join(F.broadcast(buckets), "length")
               .withColumn("bucket", F.expr("pmod(xxhash64(doc_id, piece, ids_crc32), n_buckets)")).drop("n_buckets"))
    sizes = partial.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(
        Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    ranks = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (partial.withColumn("rank", F.row_number().over(ranks) - 1)
              .join(F.broadcast(before), ["length", "bucket"]).withColumn("rank", F.col("rank") + F.col("before")))

    # Per length one sorted list of places; a document takes the last one that begins at its rank or before.
    by_length: dict[int, list[tuple[int, int, int]]] = {}
    for x, first, sequence, offset in sorted(plan):
        by_length.setdefault(x, []).append((first, sequence, offset))
    known = {x: tuple(np.array(c, np.int64) for c in zip(*rows)) for x, rows in by_length.items()}
    columns = items.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for x in np.unique(length).tolist():
                first, sequences, offsets = known[x]
                rows = np.flatnonzero(length == x)
                at = np.searchsorted(first, rank[rows], side="right") - 1
                sequence[rows] = sequences[at] + rank[rows] - first[at]
                offset[rows] = offsets[at]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(c)) for c in columns), pa.array(sequence), pa.array(offset)],
                names=[*columns, "sequence_id", "offset"])

    schema = f"{', '.join(f'`{n}` {t}' for n, t in items.dtypes)}, sequence_id bigint, offset bigint"
    packed = ranked.select(*columns, "rank").mapInArrow(place, schema)
    if not full:
        return packed
    whole = (items.where(F.col("length") == sequence_length)
             .withColumn("sequence_id", F.monotonically_increasing_id() + n_packed).withColumn("offset", F.lit(0).cast("bigint")))
    return packed.unionByName(whole)


def pack_documents(documents: DataFrame, tokenizer_file: str, sequence_length: int = 2048) -> DataFrame:
    """Tokenize documents and give every piece its sequence and its offset there.

    Other columns of ``documents`` are ignored; repeated rows are packed as often as they occur;
    an empty table gives an empty result.
    """
    return pack(tokenized_pieces(documents, tokenizer_file, sequence_length), sequence_length)
