"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios.

Each five-byte n-gram of a text counts with the logarithm of how much more often toxic texts hold
it than others; a logistic regression on top learns how far to trust each ratio. The sum runs
over distinct n-grams, so one insult in a very long text weighs as much as in a short one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wedgeworks.llm.linear_text import Features, TextModel, feature_slots, labelled_sample, map_pieces, surest_features, train, training_rows

FEATURES = Features(sizes=(5,), bits=20)
#: Labelled rows that a model is fitted on at most.
SAMPLE_ROWS = 8000
RIDGE = 1.0


def train_toxicity(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> TextModel:
    """Learn from texts of ``documents`` (doc_id, text) whose ``labels`` (doc_id, toxic) are 0 or 1."""
    sample = labelled_sample(documents, labels, "toxic", rows)
    chosen = surest_features(sample, FEATURES)
    x, y, _ = training_rows(sample, FEATURES, feature_slots(chosen, FEATURES.bits), len(chosen), rows)
    return train(x, y, FEATURES, chosen, RIDGE, scale_by_ratio=True)


def score_toxicity(documents: DataFrame, model: TextModel, *columns: str) -> DataFrame:
    """``columns`` of ``documents`` with ``score``, the probability of label 1, from the whole text.

    A null or empty text gets the score of a text without any feature.
    """
    return map_pieces(documents, [*columns, "text"], "score double", lambda piece: {"score": model.probabilities(piece)})

