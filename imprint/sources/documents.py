"""Readers for the feeds' raw JSON documents.

The observation feed answers with a GeoJSON FeatureCollection; the date feed
with a document whose ``results`` array holds one object per observation.
Both are read with explicit schemas in which every property is text, so a
JSON number keeps its source text (``1.50`` stays ``1.50``), and flattened
with ``inline`` into the same shapes as the landed tables. A multi-line JSON
document cannot be split, so one file is one task: land large feeds as many
documents (for example one per date slice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imprint.config import HABITAT_MAPPER, Layout
from imprint.sources.tables import feature_schema, results_schema


def feature_collection_schema(layout: Layout = HABITAT_MAPPER) -> T.StructType:
    feature = T.StructType([f for f in feature_schema(layout).fields if f.name != "landed_at"])
    return T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("features", T.ArrayType(feature)),
    ])


def results_document_schema(layout: Layout = HABITAT_MAPPER) -> T.StructType:
    return T.StructType([T.StructField("results", T.ArrayType(results_schema(layout)))])


def read_feature_documents(spark: SparkSession, path: str, landed_at: str | None = None,
                           layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """One row per feature of the FeatureCollection documents at ``path``.

    ``landed_at`` stamps every feature (a UTC time as text); without it each
    feature takes its file's modification time as its landing time.
    """
    docs = spark.read.schema(feature_collection_schema(layout)).option("multiLine", "true") \
        .option("mode", "FAILFAST").json(path)
    landed = (F.to_timestamp(F.lit(landed_at)) if landed_at is not None
              else F.col("_metadata.file_modification_time"))
    return docs.select(landed.alias("landed_at"), F.inline("features")).select(
        *[f.name for f in feature_schema(layout).fields]
    )


def read_results_documents(spark: SparkSession, path: str, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """One row per entry of the date feed documents' ``results`` arrays."""
    docs = spark.read.schema(results_document_schema(layout)).option("multiLine", "true") \
        .option("mode", "FAILFAST").json(path)
    return docs.select(F.inline("results"))
