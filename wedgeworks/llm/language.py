"""Language identification with one Bloom filter whose cells hold a bit per language.

The filter answers for all languages at once: an n-gram is looked up in a few cells, and the bits
that all of them share are the languages that use it. A text's language is the one that most of
its n-grams belong to, after taking off the hits that a filter as full as that language's gives
to any n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgeworks.llm.linear_text import map_pieces
from wedgeworks.llm.text_arrays import Piece, mix, pieces

UNKNOWN = "und"
GRAM_BYTES = 4
CELL_BITS = 20
LOOKUPS = 3
#: An n-gram belongs to a language if it makes up this share of the language's n-grams, so that a
#: language has at most 100,000 of them, ...
LEAST_SHARE = 1e-5
#: ... and its share is at least this part of its share in the language that uses it most.
LEAST_RELATIVE_SHARE = 0.3
#: A text of so many n-grams is in no known language if a smaller share of them belongs to the best one.
JUDGED_GRAMS, LEAST_KNOWN = 20, 0.1

# Letters of ASCII in lower case, everything else of ASCII a space, all other bytes as they are.
_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageFilter:
    """Languages, most frequent first, and the cells: one row of 64-bit masks per 64 languages."""

    languages: list[str]
    cells: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Chance that an n-gram of no language passes as one of each language."""
        full = [np.count_nonzero(self.cells[k // 64] >> np.uint64(k % 64) & np.uint64(1)) for k in range(len(self.languages))]
        return (np.array(full, float) / self.cells.shape[1]) ** LOOKUPS


def _cells_of(grams: np.ndarray) -> list[np.ndarray]:
    mixed = mix(grams.astype(np.uint64) + np.uint64(1))
    return [((mixed >> np.uint64(CELL_BITS * k)) & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64) for k in range(LOOKUPS)]


def _grams(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams that hold two letters in a row and lie within one text, and their texts."""
    data = _LETTERS[piece.data]
    n = max(len(data) - GRAM_BYTES + 1, 0)
    text = np.repeat(np.arange(len(piece), dtype=np.int32), np.diff(piece.offsets))
    grams = np.zeros(n, np.uint32)
    for k in range(GRAM_BYTES):
        grams |= data[k:n + k].astype(np.uint32) << np.uint32(8 * k)
    letter = data != 32
    used = (text[:n] == text[GRAM_BYTES - 1:]) & letter[1:n + 1] & letter[2:n + 2]
    return text[:n][used], grams[used]


def train_languages(documents: DataFrame) -> LanguageFilter:
    """Learn from all rows of ``documents`` (text, lang) with a language.

    Only n-grams above the two shares reach the driver, at most 100,000 per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        keys, counts, held = np.zeros(0, np.int64), np.zeros(0, np.int64), []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            found = np.concatenate([keys, *(k for k, _ in held)])
            total = np.concatenate([counts, *(c for _, c in held)])
            unique, at = np.unique(found, return_inverse=True)
            return unique, np.bincount(at, total, minlength=len(unique)).astype(np.int64)

        for batch in batches:
            own = np.array([names.setdefault(x, len(names)) for x in batch.column(1).to_pylist()], np.int64)
            for piece in pieces(batch.column(0)):
                text, grams = _grams(piece)
                held.append(np.unique((own[piece.first + text] << 32) | grams, return_counts=True))
                if len(held) == 32:
                    keys, counts = merged()
                    held = []
        keys, counts = merged()
        order = np.array(list(names) or [""], dtype=object)
        yield pa.RecordBatch.from_arrays(
            [pa.array(order[keys >> 32], pa.string()), pa.array(keys & 0xFFFFFFFF), pa.array(counts)], names=["lang", "gram", "n"])

    counted = (documents.where("lang is not null and text is not null").select("text", "lang")
               .mapInArrow(count, "lang string, gram bigint, n bigint")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint())
    totals = {r["lang"]: r["n"] for r in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals, key=lambda x: (-totals[x], x))
    cells = np.zeros((-(-len(languages) // 64) or 1, 1 << CELL_BITS), np.uint64)
    if not languages:
        return LanguageFilter([], cells)
    share = F.col("n") / F.create_map(*(F.lit(x) for pair in totals.items() for x in pair))[F.col("lang")]
    kept = (counted.withColumn("share", share).where(F.col("share") >= LEAST_SHARE)
            .withColumn("most", F.max("share").over(Window.partitionBy("gram")))
            .where(F.col("share") >= LEAST_RELATIVE_SHARE * F.col("most")).select("lang", "gram").toArrow())
    lang = np.array([languages.index(x) for x in kept.column("lang").to_pylist()], np.int64)
    for cell in _cells_of(kept.column("gram").to_numpy()):
        np.bitwise_or.at(cells, (lang // 64, cell), np.uint64(1) << (lang % 64).astype(np.uint64))
    return LanguageFilter(languages, cells)


def identify_language(documents: DataFrame, known: LanguageFilter, *columns: str, reject: bool = False) -> DataFrame:
    """``columns`` of ``documents`` with ``lang_pred`` and its ``score`` from 0 to 1, by whole texts.

    A text that is null or has no letter is ``und`` with score 0. The score is the language's
    share of all corrected hits; a text with letters but no hit gets the most frequent language
    and score 0. With ``reject``, a text long enough to judge is ``und`` if hardly any of its n-grams
    belong to a language, such as letter noise or a language that was not learned.
    """
    rates = known.false_positive_rates()
    names = np.array([*known.languages, UNKNOWN], dtype=object)

    def judge(piece: Piece) -> dict[str, np.ndarray]:
        text, grams = _grams(piece)
        n_grams = np.bincount(text, minlength=len(piece))
        bounds = np.concatenate([[0], np.cumsum(n_grams)])
        cells = _cells_of(grams)
        hits = np.zeros((len(piece), len(rates)))
        for word in range(len(known.cells)):
            masks = known.cells[word][cells[0]]
            for cell in cells[1:]:
                masks &= known.cells[word][cell]
            for k in range(64 * word, min(64 * word + 64, len(rates))):
                found = np.concatenate([[0], np.cumsum(masks >> np.uint64(k % 64) & np.uint64(1), dtype=np.int64)])
                hits[:, k] = np.diff(found[bounds])
        hits = np.maximum(hits - n_grams[:, None] * rates, 0) / np.maximum(1 - rates, 1e-9)
        lettered = np.bincount(np.searchsorted(piece.offsets, np.flatnonzero((_LETTERS[piece.data] != 32) & (piece.data < 128)), "right") - 1,
                               minlength=len(piece)) > 0
        for i in np.flatnonzero(~lettered):
            own = piece.data[piece.offsets[i]:piece.offsets[i + 1]].tobytes().decode("utf-8", "replace")
            lettered[i] = any(map(str.isalpha, own))
        if not len(rates):
            return {"lang_pred": np.full(len(piece), UNKNOWN, object), "score": np.zeros(len(piece))}
        best = hits.argmax(axis=1)
        if reject:
            lettered &= (n_grams < JUDGED_GRAMS) | (hits.max(axis=1) >= LEAST_KNOWN * n_grams)
        score = hits[np.arange(len(piece)), best] / np.maximum(hits.sum(axis=1), 1e-9)
        return {"lang_pred": names[np.where(lettered, best, len(rates))], "score": np.where(lettered, score, 0.0)}

    return map_pieces(documents, [*columns, "text"], "lang_pred string, score double", judge)
