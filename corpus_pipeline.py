"""Prepare a document table for training: filter, remove copies, redact, and pack into sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and returns a DataFrame; its
result is written as Parquet and read again as the next step's ``docs``. All steps but the last
return the columns of ``docs``, whatever they are called. ``folder`` holds the ``labels`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgeworks.llm.language import UNKNOWN, identify_language, train_languages
from wedgeworks.llm.minhash import without_near_duplicates
from wedgeworks.llm.packing import pack_documents
from wedgeworks.llm.personal_data import find_personal_data, labelled_sentences, train_chain
from wedgeworks.llm.toxicity import score_toxicity, train_toxicity
from wedgeworks.session import fresh_path


def _with_row(docs: DataFrame) -> DataFrame:
    """Each whole row as one column ``row`` beside its text, safe from clashing names."""
    return docs.select(F.struct("*").alias("row"), "text")


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not; a null text stays."""
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(_with_row(docs), model, "row").where("score < 0.5").select("row.*")


def remove_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones teach, or without any letter."""
    judged = identify_language(_with_row(docs), train_languages(docs), "row", reject=True)
    return judged.where(F.col("lang_pred") != UNKNOWN).select("row.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by similarities of 0.8 and more."""
    return without_near_duplicates(docs, 80)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the text by its kind; ``n_chars``, if there, follows the new text."""
    found = find_personal_data(_with_row(docs), train_chain(labelled_sentences()), "row", redacted=True)
    new = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast("bigint")}
    return found.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokens of all documents placed in sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("language", remove_unknown_language),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder`` and return the packed pieces.

    Each stage's result stays in a new folder below the cluster's shared one.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
