"""The corpus operators applied to the tables of a data folder.

The folder holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``conversations`` (conv_id, turn, role,
text), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html), each as ``<name>.parquet``. The tokenizer model is read from the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imprint.llm import (
    chat_format,
    decontaminate,
    exact_dedup,
    factorisation,
    jaccard_join,
    page_text,
    personal_data,
    pieces,
    repeated_text,
    token_counts,
    toxicity,
    vector_codes,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fold(parts: int) -> F.Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the closest item."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as sampled pieces, checked to decode to the same text."""
    return pieces.encode_checked(table(spark, folder, "documents"), piece_model())


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document which of its exact copies stays."""
    return exact_dedup.mark_copies(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word sequences, directly or through others."""
    return jaccard_join.similar_groups(table(spark, folder, "documents"), width=4, percent=85)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score. One of three folds is held out of training."""
    docs, held_out = table(spark, folder, "documents"), fold(3) == 1
    model = factorisation.train(docs, table(spark, folder, "labels").where(~held_out))
    return factorisation.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score. One of four folds is held out of training."""
    docs, held_out = table(spark, folder, "documents"), fold(4) == 2
    grammar = toxicity.train(docs, table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, grammar).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "clauses")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, and whether it exceeds a context of 4,096 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), piece_model(), limit=4096)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that occur elsewhere too."""
    return repeated_text.remove_repeats(table(spark, folder, "documents"), length=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's e-mail and IP addresses, card and phone numbers."""
    docs = table(spark, folder, "documents")
    return personal_data.summary(personal_data.find_personal_data(docs, personal_data.train(docs)))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with its roles repaired, as chat text."""
    return chat_format.format_chats(table(spark, folder, "conversations"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of 16 codebook entries, with the error that it makes."""
    return vector_codes.compress(table(spark, folder, "embeddings"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, folder, "pages")
    return page_text.main_text(pages, page_text.train(pages)).select("page_id", "url", "text", "n_chars")
