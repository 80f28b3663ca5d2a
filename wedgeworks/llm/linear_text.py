"""Linear text classifiers over hashed n-grams: features, training, and scoring in Arrow batches.

A feature is the hash of a character n-gram (or of a whole word) and is either present in a
text or not. Training sees a bounded sample of labelled texts; scoring reads every byte of every
text, and costs little because most n-grams are not features of the trained model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgeworks.llm.text_arrays import LOWER, SEPARATOR, Piece, pieces, range_hashes, words_of

#: A-Z in lower case and every separator a plain space.
_FOLD = np.where(SEPARATOR, np.uint8(32), LOWER)
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Features:
    """Which n-grams are features: lengths in bytes (0: whole words), hashed to ``bits`` bits."""

    sizes: tuple[int, ...] = (5,)
    bits: int = 20
    fold_case: bool = True

    def hashes(self, piece: Piece) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per size: the text and the hashed feature of every n-gram of a piece."""
        data = _FOLD[piece.data] if self.fold_case else np.where(SEPARATOR[piece.data], np.uint8(32), piece.data)
        text = np.repeat(np.arange(len(piece), dtype=np.int32), np.diff(piece.offsets))
        for size in self.sizes:
            if size == 0:
                words = words_of(piece)
                yield words.text, (range_hashes(data, words.start, words.end) >> np.uint64(64 - self.bits)).astype(np.int32)
                continue
            n = len(data) - size + 1
            if n <= 0:
                continue
            gram = np.full(n, size, dtype=np.uint64)
            for k in range(size):
                gram *= np.uint64(257)
                gram += data[k:n + k]
            gram *= _ODD
            found = (gram >> np.uint64(64 - self.bits)).astype(np.int32)
            whole = text[:n] == text[size - 1:]
            yield (text[:n], found) if whole.all() else (text[:n][whole], found[whole])

    def distinct(self, piece: Piece) -> list[np.ndarray]:
        """Sorted distinct features of each text."""
        parts = [(text.astype(np.int64) << self.bits) | found for text, found in self.hashes(piece)]
        keys = np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.int64)
        bounds = np.searchsorted(keys >> self.bits, np.arange(len(piece) + 1))
        keys = (keys & ((1 << self.bits) - 1)).astype(np.int32)
        return [keys[a:b] for a, b in zip(bounds, bounds[1:])]


@dataclass(frozen=True)
class TextModel:
    """Weights of the features in use: ``slots`` maps a feature to its weight, 0 for none."""

    features: Features
    slots: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0

    def margins(self, piece: Piece) -> np.ndarray:
        total = np.full(len(piece), self.bias)
        keys = []
        for text, found in self.features.hashes(piece):
            slot = self.slots[found]
            used = np.flatnonzero(slot)
            keys.append(text[used].astype(np.int64) * len(self.weights) + slot[used])
        if keys:
            text, slot = np.divmod(np.unique(np.concatenate(keys)), len(self.weights))
            total += np.bincount(text, self.weights[slot], minlength=len(piece))
        return total * self.slope

    def probabilities(self, piece: Piece) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(piece), -30, 30)))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts with their 0/1 label ``y``, for at most ``rows`` rows of ``labels`` chosen by hash; ``fit`` marks four fifths.

    The bound makes the labels safe to copy to every task, so no text is shuffled.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", "y", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) != 0).alias("fit"))


def surest_features(sample: DataFrame, features: Features, certainty: float = 5.0, least: int = 250,
                    most: int = 1000) -> list[tuple[int, float]]:
    """Features that tell the labels of ``sample`` (text, y) apart best, each with its log-count ratio, label 1 over label 0.

    A feature's sureness is the difference between the two labels' shares of texts with it, in standard
    deviations of a feature that has nothing to do with the label. The ``least`` surest are taken, and
    up to ``most`` of those with ``certainty``. Texts are counted where they lie; only the choice reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, (1 << features.bits) + 1), np.int64)  # the last column counts texts
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for piece in pieces(batch.column(0)):
                for found, y in zip(features.distinct(piece), labels[piece.first:]):
                    seen[y, found] += 1
                    seen[y, -1] += 1
        used = np.flatnonzero(seen.any(axis=0))
        for part in np.array_split(used, len(used) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *map(pa.array, seen[:, part])], names=["feature", "n0", "n1"])

    counts = (sample.select("text", "y").mapInArrow(count, "feature int, n0 bigint, n1 bigint")
              .groupBy("feature").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).checkpoint())
    texts = counts.where(F.col("feature") == 1 << features.bits).first()
    if not texts or not texts.n0 or not texts.n1:
        return []
    overall = (F.col("n0") + F.col("n1")) / (texts.n0 + texts.n1)
    chance = F.sqrt(overall * (1 - overall) * (1 / texts.n0 + 1 / texts.n1))
    sure = F.when(chance > 0, F.abs(F.col("n1") / texts.n1 - F.col("n0") / texts.n0) / chance).otherwise(0.0)
    chosen = (counts.where(F.col("feature") < 1 << features.bits).withColumn("sure", sure)
              .orderBy(F.desc("sure"), "feature").limit(most).collect())
    return [(r.feature, float(np.log((r.n1 + 0.5) / (texts.n1 + 1) / ((r.n0 + 0.5) / (texts.n0 + 1)))))
            for i, r in enumerate(chosen) if r.sure >= certainty or i < least and r.sure > 0]


def feature_slots(chosen: list[tuple[int, float]], bits: int) -> np.ndarray:
    """Place of each feature in a model, from 1; 0 for features not in use."""
    slots = np.zeros(1 << bits, np.int32)
    slots[[feature for feature, _ in chosen]] = np.arange(1, len(chosen) + 1)
    return slots


def training_rows(sample: DataFrame, features: Features, slots: np.ndarray, n: int, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dense 0/1 rows over the ``n`` features in use behind a constant 1, labels, and which rows are to fit.

    A text takes a bit per feature on its way, however long it is. At most ``rows`` texts count even if ids repeat.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(0)):
                held = np.zeros((len(piece), n + 1), bool)
                for row, found in zip(held, features.distinct(piece)):
                    row[slots[found]] = True
                held[:, 0] = True
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in np.packbits(held, axis=1)], pa.binary()),
                                                  *(batch.column(i).slice(piece.first, len(piece)) for i in (1, 2))], names=["held", "y", "fit"])

    found = sample.select("text", "y", "fit").mapInArrow(extract, "held binary, y int, fit boolean").limit(rows).toPandas()
    bits = np.frombuffer(b"".join(found["held"]), np.uint8).reshape(len(found), -(-(n + 1) // 8))
    return (np.unpackbits(bits, axis=1, count=n + 1).astype(np.float32), found["y"].to_numpy(np.float64), found["fit"].to_numpy(bool))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float, steps: int = 25) -> np.ndarray:
    """Logistic regression by Newton steps; column 0 of ``x`` is the constant and not penalised."""
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[0] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        curve = (x * (p * (1 - p) + 1e-6)[:, None].astype(np.float32)).T @ x
        step = np.linalg.solve(curve + np.diag(penalty), slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def train(x: np.ndarray, y: np.ndarray, features: Features, chosen: list[tuple[int, float]], ridge: float,
          scale_by_ratio: bool = False) -> TextModel:
    """Fit a model to ``x``, whose columns are the constant and the ``chosen`` features.

    With ``scale_by_ratio`` each feature counts with its log-count ratio instead of 1. Without both
    labels the model says the one label there is, or one half where there are no rows.
    """
    if not len(y) or y.min() == y.max():
        bias = 0.0 if not len(y) else (5.0 if y[0] else -5.0)
        return TextModel(features, feature_slots([], features.bits), np.zeros(1), bias)
    scale = np.array([1.0, *(ratio if scale_by_ratio else 1.0 for _, ratio in chosen)])
    w = fit_logistic(x * scale.astype(np.float32), y, ridge) * scale
    return TextModel(features, feature_slots(chosen, features.bits), np.append(0.0, w[1:]), float(w[0]))


def map_pieces(documents: DataFrame, columns: list[str | Column], schema: str,
               handle: Callable[[Piece], dict[str, np.ndarray]]) -> DataFrame:
    """Add columns computed from the last of ``columns``, a text; the others pass through.

    ``handle`` gets one piece of texts at a time and returns the new columns' values.
    """
    given = documents.select(*columns)
    names = given.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(len(names))):
                new = handle(piece)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(piece.first, len(piece)) for i in range(len(names))),
                     *(pa.array(x) for x in new.values())], names=[*names, *new])

    kept = ", ".join(f"`{n}` {t}" for n, t in given.dtypes[:-1])
    return given.mapInArrow(run, f"{kept}, {schema}" if kept else schema)
