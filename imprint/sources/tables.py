"""Readers for the landed feeds, the ledger and the image host table.

Every reader passes an explicit schema, so feed values are read as text
exactly as received (``12.50`` stays ``12.50``) and a schema change in the
landed files fails loudly instead of shifting columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from imprint.config import HABITAT_MAPPER, Layout

S = T.StringType()


def feature_property_names(layout: Layout = HABITAT_MAPPER) -> list[str]:
    """Property names of a GeoJSON feature, as landed (with the name fragment)."""
    plain = ["protocol", "organizationId", "organizationName", "siteId", "siteName"]
    prefixed = [
        "DataSource", "MeasuredAt", *layout.list_columns, "WaterSourceType", "WaterSource",
        "MeasurementLatitude", "MeasurementLongitude", "LocationMethod", "LocationAccuracyM",
        "MosquitoHabitatMapperId", "Userid", "LastIdentifyStage", "Genus", "Species",
        "MosquitoAdults", "MosquitoPupae", "LarvaeCount", "MosquitoEggs", "MosquitoEggCount",
        "Comments", "BreedingGroundEliminated", "GlobeTeams", "ExtraData", "MeasurementElevation",
    ]
    return plain + list(layout.grid_fields) + [layout.name_fragment + p for p in prefixed]


def feature_schema(layout: Layout = HABITAT_MAPPER) -> T.StructType:
    """Landed GeoJSON features: every property is text."""
    geometry = T.StructType([
        T.StructField("type", S),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ])
    properties = T.StructType([T.StructField(n, S) for n in feature_property_names(layout)])
    return T.StructType([
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("type", S),
        T.StructField("geometry", geometry),
        T.StructField("properties", properties),
    ])


def results_schema(layout: Layout = HABITAT_MAPPER) -> T.StructType:
    """Date feed results: four dates at the top level and the id inside ``data``."""
    data = T.StructType([
        T.StructField(layout.date_id_field, S),
        T.StructField(layout.name_fragment + layout.user, S),
        T.StructField(layout.name_fragment + layout.measured_at, S),
        T.StructField(layout.name_fragment + layout.source, S),
    ])
    return T.StructType(
        [T.StructField(d, S) for d in layout.date_fields]
        + [T.StructField("protocol", S), T.StructField("siteId", S), T.StructField("data", data)]
    )


def ledger_schema(layout: Layout = HABITAT_MAPPER) -> T.StructType:
    """The ledger: 32 text columns and the two order columns."""
    return T.StructType(
        [T.StructField(c, S) for c in layout.ledger_text_columns]
        + [T.StructField(layout.batch_col, T.LongType()), T.StructField(layout.pos_col, T.LongType())]
    )


def host_schema() -> T.StructType:
    """Objects fetched from the image host: URL, HTTP status and body."""
    return T.StructType([
        T.StructField("url", S),
        T.StructField("status", T.IntegerType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("content_type", S),
        T.StructField("fetched_at", T.TimestampType()),
    ])


def read_features(spark: SparkSession, path: str, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Landed feed features, one row per feature per landing."""
    return spark.read.schema(feature_schema(layout)).parquet(path)


def read_results(spark: SparkSession, path: str, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """The date feed snapshot, one row per result."""
    return spark.read.schema(results_schema(layout)).parquet(path)


def read_host(spark: SparkSession, path: str) -> DataFrame:
    """A table standing in for the image host: one object per URL."""
    return spark.read.schema(host_schema()).parquet(path)


def read_ledger(spark: SparkSession, path: str | list[str], layout: Layout = HABITAT_MAPPER,
                check: bool = True) -> DataFrame:
    """The photo ledger. ``path`` may list several locations (base plus added batches).

    With ``check`` the stored schema must hold all ledger columns by exact,
    case-sensitive name; a missing or misspelt column raises instead of being
    read as NULL.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if check:
        stored = spark.read.parquet(*paths).schema.fieldNames()
        missing = [c for c in layout.ledger_columns if c not in stored]
        if missing:
            raise ValueError(f"ledger at {paths} lacks columns {missing}")
    return spark.read.schema(ledger_schema(layout)).parquet(*paths)


def table_path(folder: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


class Tables:
    """The four tables of one data folder, read on first use."""

    def __init__(self, spark: SparkSession, folder: str, layout: Layout = HABITAT_MAPPER):
        self.spark = spark
        self.folder = folder
        self.layout = layout

    @property
    def features(self) -> DataFrame:
        return read_features(self.spark, table_path(self.folder, "habitat_features"), self.layout)

    @property
    def results(self) -> DataFrame:
        return read_results(self.spark, table_path(self.folder, "habitat_results"), self.layout)

    @property
    def ledger(self) -> DataFrame:
        return read_ledger(self.spark, table_path(self.folder, "photo_ledger"), self.layout)

    @property
    def host(self) -> DataFrame:
        return read_host(self.spark, table_path(self.folder, "thumbnails"))
