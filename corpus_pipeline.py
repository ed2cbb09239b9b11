"""From raw documents to training pieces, in stages that each read what the last one kept.

``run(spark, folder)`` reads ``documents`` (with ``labels`` and ``benchmark`` beside it)
and returns the encoded documents. Every stage's result is written to a fresh folder
under ``spark.checkpoint.dir``, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from imprint.llm import decontaminate, exact_dedup, factorisation, jaccard_join, pieces
from imprint.llm.jobs import piece_model, table
from imprint.llm.stages import stored


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier, trained on the labelled ones, rejects."""
    return factorisation.keep_good(docs, factorisation.train(docs, table(spark, folder, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group that shares 80 % of its five-word sequences."""
    return jaccard_join.drop_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate.drop_contaminated(docs, table(spark, folder, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text as sampled pieces."""
    return pieces.encode(docs.select("doc_id", "text"), piece_model()).drop("text")


STAGES = [
    ("quality", keep_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
