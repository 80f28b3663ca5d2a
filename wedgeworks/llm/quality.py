"""Text quality: counting rules, and a calibrated classifier over word and character n-grams.

The rules reject texts that are too short or repeat themselves. What passes is judged by a
logistic regression on hashed words and four-byte n-grams, fitted on labelled texts. Its margin
is turned into a probability on labelled texts that the fit has not seen, so that the threshold
means the same for every model.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from wedgeworks.llm.linear_text import (
    Features, TextModel, feature_slots, fit_logistic, labelled_sample, map_pieces, surest_features, train, training_rows)
from wedgeworks.llm.text_arrays import Piece, mix, range_hashes, words_of

FEATURES = Features(sizes=(0, 4), bits=20, fold_case=False)
SAMPLE_ROWS = 6000
RIDGE = 1.0
#: A text stays unless the model gives it less than this probability of label 1.
LEAST_QUALITY = 0.3
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def train_quality(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> TextModel:
    """Learn from texts of ``documents`` (doc_id, text) whose ``labels`` (doc_id, quality) are 0 or 1.

    Four fifths of the sample fit the weights, the rest the calibration.
    """
    sample = labelled_sample(documents, labels, "quality", rows)
    chosen = surest_features(sample.where("fit"), FEATURES)
    x, y, fit = training_rows(sample, FEATURES, feature_slots(chosen, FEATURES.bits), len(chosen), rows)
    model = train(x[fit], y[fit], FEATURES, chosen, RIDGE)
    return calibrate(model, x[~fit], y[~fit]) if len(model.weights) > 1 else model


def calibrate(model: TextModel, x: np.ndarray, y: np.ndarray) -> TextModel:
    """Fit slope and offset of the model's margin to texts it has not seen.

    Both labels are smoothed towards one half, so that a perfect split keeps a finite slope. A
    sample with one label only leaves the model as it is.
    """
    good, bad = (y == 1).sum(), (y == 0).sum()
    if not good or not bad:
        return model
    margin = x @ np.append(model.bias, model.weights[1:])
    target = np.where(y == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    offset, slope = fit_logistic(np.stack([np.ones(len(y)), margin], axis=1).astype(np.float32), target, 1e-3)
    if slope <= 0:
        return model
    return replace(model, bias=model.bias + offset / slope, slope=float(slope))


def text_counts(piece: Piece) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and repeated words of each text.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the text.
    ``n_repeat_words`` counts words inside three-word runs that the text holds twice or more.
    """
    n = len(piece)
    words = words_of(piece)
    data = piece.data
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[piece.offsets])
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1
    touching = np.intersect1d(words.start, words.end, assume_unique=True)
    inside[touching] = 0
    in_word = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)

    text = np.repeat(np.arange(n), np.diff(piece.offsets))
    breaks = np.flatnonzero(data == 10)
    start = np.union1d(piece.offsets[:-1][np.diff(piece.offsets) > 0], breaks[text[breaks] == text[np.minimum(breaks + 1, len(data) - 1)]] + 1)
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))
    end = np.where(data[end - 1] == 10, end - 1, end) if len(end) else end
    worded = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[worded], end[worded]
    line_text = text[start]
    lines = mix(range_hashes(data, start, end) + line_text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(lines, return_index=True)
    dup_lines = np.bincount(line_text, minlength=n) - np.bincount(line_text[first], minlength=n)

    hashes = range_hashes(data, words.start, words.end)
    repeated = np.zeros(len(hashes), dtype=bool)
    if len(hashes) > 2:
        run = mix(hashes[:-2] + np.uint64(3) * mix(hashes[1:-1] + np.uint64(5) * mix(hashes[2:] + words.text[2:].astype(np.uint64))))
        at = np.flatnonzero(words.text[:-2] == words.text[2:])
        _, which, count = np.unique(run[at], return_inverse=True, return_counts=True)
        at = at[count[which] > 1]
        for k in range(3):
            repeated[at + k] = True
    return {
        "n_words": np.diff(words.bounds).astype(np.int64),
        "word_chars": per_text(in_word & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_dup_lines": dup_lines.astype(np.int64),
        "n_repeat_words": np.bincount(words.text[repeated], minlength=n).astype(np.int64),
    }


def judge_quality(documents: DataFrame, model: TextModel, *columns: str) -> DataFrame:
    """``columns`` of ``documents`` with the counts, ``base_failed``, ``quality`` and ``kept``.

    A null text has no words and fails the rules. ``quality`` is the calibrated probability of
    label 1; ``kept`` is true for texts that pass the rules and reach ``LEAST_QUALITY``.
    """

    def judge(piece: Piece) -> dict[str, np.ndarray]:
        counts = text_counts(piece)
        failed = ((counts["n_words"] < LEAST_WORDS)
                  | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"]))
        quality = model.probabilities(piece)
        return {**counts, "base_failed": failed, "quality": quality, "kept": ~failed & (quality >= LEAST_QUALITY)}

    return map_pieces(documents, [*columns, "text"],
                      "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
                      "base_failed boolean, quality double, kept boolean", judge)
