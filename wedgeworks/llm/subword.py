"""Encode and decode texts with the pieces of a merge-based SentencePiece model file.

The ids are those of the model's own encoder, which merges the neighbours that form the best ranked
piece until none do. A text is cut before each run of spaces, where no piece crosses. The walk over a
word keeps, for every prefix, the last piece of that prefix's encoding. A piece can only follow
another if merging the two together leaves the same two, and exactly one piece does so at each place.
Distinct words are sorted, which makes them a trie in depth-first order: a word shares its first
letters with the one before it and takes over what is already known of them. Every worker segments a
word once and looks it up from then on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wedgeworks.llm.segment_cache import SegmentCache
from wedgeworks.llm.text_arrays import Piece, pieces

SPACE = "▁"


#: Pairs of pieces whose merging a worker remembers.
KNOWN_PAIRS = 1_000_000


@dataclass
class PieceTable:
    """Rank and id of each piece and of each beginning of one, ids of single bytes, every id's bytes.

    A text that only begins pieces has an infinite rank.
    """

    ranks: dict[str, tuple[float, int]]
    byte_ids: list[int]
    content: list[bytes]
    pairs: dict[int, bool] = field(default_factory=dict)

    @classmethod
    def load(cls, model_file: str) -> PieceTable:
        """Read a merge-based model with byte pieces; other models raise a ValueError."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        normal = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        rank = [-model.get_score(i) for i in normal]
        texts = [model.id_to_piece(i) for i in normal]
        if any(r != round(r) for r in rank) or any(SPACE in t.lstrip(SPACE) for t in texts) or not any(map(model.is_byte, range(n))):
            raise ValueError(f"{model_file} is no merge-based model with byte pieces and spaces in front")
        content = [b""] * n
        for i, text in zip(normal, texts):
            content[i] = text.replace(SPACE, " ").encode()
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        for b, i in enumerate(byte_ids):
            content[i] = bytes([b])
        ranks = {text[:k]: (np.inf, -1) for text in texts for k in range(1, len(text))}
        ranks.update((t, (r, i)) for t, r, i in zip(texts, rank, normal))
        return cls(ranks, byte_ids, content)

    def merge(self, text: str) -> list[str]:
        """Merge neighbours, best ranked piece first and of equals the leftmost, until none form a piece."""
        parts = list(text)
        none = (np.inf, -1)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, none)[0], i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == np.inf:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, pair: int, left: str, right: str) -> bool:
        """Whether the piece ``right`` stays whole after the piece ``left``, which is empty at a beginning.

        The answer is kept in ``pairs`` under the number ``pair``.
        """
        if len(self.pairs) >= KNOWN_PAIRS:
            self.pairs.clear()
        answer = self.pairs[pair] = self.merge(left + right) == ([left, right] if left else [right])
        return answer

    def segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each; a word's spaces are marked.

        Characters without a piece are written byte by byte. So is the sign for a space where a text
        itself holds it, which the model's encoder would turn into a space.
        """
        found: list[list[int]] = [[]] * len(words)
        # Per prefix of the current word: the id of its last piece (-1 for none or bytes), where that
        # starts, and the places from which a piece may still go on.
        last, back, live = [-1], [0], [()]
        before = ""
        get, known, n_ids = self.ranks.get, self.pairs.get, len(self.content)
        for n in sorted(range(len(words)), key=words.__getitem__):
            word = words[n]
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], back[shared + 1:], live[shared + 1:]
            marked = word.replace(SPACE, "\0").replace(" ", SPACE)
            for end in range(shared + 1, len(word) + 1):
                top, at, going = -1, end - 1, []
                for start in (*live[-1], end - 1):
                    piece = get(marked[start:end])
                    if piece is None:
                        continue
                    going.append(start)
                    own = piece[1]
                    if top < 0 <= own:
                        pair = last[start] * n_ids + own
                        fits = known(pair)
                        if fits is None:
                            fits = self.follows(pair, marked[back[start]:start] if last[start] >= 0 else "", marked[start:end])
                        if fits:
                            top, at = own, start
                last.append(top)
                back.append(at)
                live.append(going)
            before = word
            ids, end = [], len(word)
            while end:
                if last[end] >= 0:
                    ids.append(last[end])
                else:
                    ids.extend(self.byte_ids[b] for b in reversed(word[end - 1].encode()))
                end = back[end]
            ids.reverse()
            found[n] = ids
        length = np.fromiter(map(len, found), np.int32, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int32, int(length.sum())), length

    def decode(self, ids: list[int]) -> str:
        """Text of the ids, without the space that encoding puts in front."""
        return b"".join(map(self.content.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_piece(piece: Piece, cache: SegmentCache) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a piece and where each text's begin; an empty text has none."""
    used = np.diff(piece.offsets) > 0
    data = np.insert(piece.data, piece.offsets[:-1][used], 32)
    offsets = piece.offsets + np.concatenate([[0], np.cumsum(used)])
    space = data == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][used]] = True
    start = np.flatnonzero(begins)
    ids, length = cache.encode(data, start, np.append(start[1:], len(data)))
    total = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
    return ids, total[np.searchsorted(start, offsets)]


def encode_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """Rows (doc_id, ids, n_ids, decoded_same) for every text of ``documents`` (doc_id, text).

    ``decoded_same`` tells whether decoding the ids gives back the text. A null text counts as
    empty and has no ids. The model file must be readable at this path on all machines.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable.load(model_file)
        cache = SegmentCache(table.segment)
        for batch in batches:
            for piece in pieces(batch.column(1)):
                ids, bounds = encode_piece(piece, cache)
                raw = piece.data.tobytes()
                listed = ids.tolist()
                content = table.content
                same = [b"".join(map(content.__getitem__, listed[a:b]))[1:] == raw[c:d] for a, b, c, d in zip(
                    bounds.tolist(), bounds[1:].tolist(), piece.offsets.tolist(), piece.offsets[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, len(piece)),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
                     pa.array(np.diff(bounds)), pa.array(same)], names=["doc_id", "ids", "n_ids", "decoded_same"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, ids array<int>, n_ids bigint, decoded_same boolean")
