"""Ready-to-run queries over a folder of tables: ``documents``, ``labels``, ``pages``, ``embeddings``.

``documents`` is (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) with 0
or 1, ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Each function reads its
tables whole and returns one row per document, page, piece or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgeworks.llm.language import identify_language, train_languages
from wedgeworks.llm.main_text import extract_main_text
from wedgeworks.llm.minhash import near_duplicates
from wedgeworks.llm.packing import pack_documents
from wedgeworks.llm.personal_data import find_personal_data, labelled_sentences, train_chain
from wedgeworks.llm.quality import judge_quality, train_quality
from wedgeworks.llm.subword import encode_texts
from wedgeworks.llm.toxicity import score_toxicity, train_toxicity
from wedgeworks.llm.url_reputation import judge_urls, url_host, url_path
from wedgeworks.llm.vector_search import quantise, top_inner_products
from wedgeworks.llm.whitening import whiten, whole_numbers

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents of similarity 0.85 and more, named by their smallest doc_id."""
    return near_duplicates(_table(spark, folder, "documents"), 85).select("doc_id", "n_shingles", "component_id", "kept")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which page urls to allow, by rules and host reputation.

    The number in a page's path is the document it shows; a page is good if that document is
    labelled as of good quality and not toxic.
    """
    pages = _table(spark, folder, "pages")
    shown = pages.select(url_host(F.col("url")).alias("host"),
                         F.regexp_extract(url_path(F.col("url")), "/([0-9]+)", 1).try_cast("bigint").alias("doc_id"))
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int")
    outcomes = shown.join(_table(spark, folder, "labels"), "doc_id").select("host", good.alias("good"))
    return judge_urls(pages, list(ALLOWED_URLS), list(BLOCKED_URLS), outcomes)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rule verdict and calibrated quality of every document."""
    documents = _table(spark, folder, "documents")
    return judge_quality(documents, train_quality(documents, _table(spark, folder, "labels")), "doc_id")


def document_subwords(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Subword ids of every document, each decoded again to check the round trip."""
    return encode_texts(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model", tokenizer_dir))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    documents = _table(spark, folder, "documents")
    known = train_languages(documents.where(~held_out()))
    return identify_language(documents.withColumn("held_out", held_out()), known, "doc_id", "held_out")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document."""
    return find_personal_data(_table(spark, folder, "documents"), train_chain(labelled_sentences()), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents that are not held out."""
    documents = _table(spark, folder, "documents")
    model = train_toxicity(documents, _table(spark, folder, "labels").where(~held_out()))
    scored = score_toxicity(documents.withColumn("held_out", held_out()), model, "doc_id", "held_out")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens placed in training sequences of 2048."""
    return pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json", tokenizer_dir))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding by exact inner product of 1/64 steps."""
    return top_inner_products(quantise(_table(spark, folder, "embeddings"), 64), "vec_id % 20 = 0", 20)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(_table(spark, folder, "pages"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of every embedding, in 1/64 steps, along the 32 components of greatest variance."""
    return whiten(whole_numbers(_table(spark, folder, "embeddings"), 64), 32)
