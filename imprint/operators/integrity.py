"""Checks on the stored ledger before it is used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imprint.config import HABITAT_MAPPER, Layout
from imprint.functions.columns import EMPTY_SHA256, sha256_hex, thumbnail_url
from imprint.operators.duplicates import hash_copies, join_hash_counts
from imprint.operators.summary import duplication_summary

HEX64_PATTERN = r"^[0-9a-f]{64}\z"


def require_ledger_columns(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> None:
    """Raise unless every ledger column exists by exact, case-sensitive name."""
    names = set(ledger.columns)
    missing = [c for c in layout.ledger_columns if c not in names]
    if missing:
        raise ValueError(f"ledger lacks columns {missing}")


def ledger_validation(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """One row per ledger row and broken rule: bad_hash, bad_type, thumb_mismatch,
    not_app, repeated_url, null_value.

    All rules but the repeated URL are judged where a row lies; only order columns and URLs
    are shuffled."""
    require_ledger_columns(ledger, layout)
    url = layout.url_col
    url_counts = ledger.groupBy(url).agg(F.count(F.lit(1)).alias("_url_rows")).where(F.col("_url_rows") > 1)
    repeated = ledger.select(layout.batch_col, layout.pos_col, url).join(url_counts, url, "left_semi")
    h, t = F.col(layout.hash_col), F.col(layout.type_col)
    any_null = F.lit(False)
    for c in layout.ledger_text_columns:
        any_null = any_null | F.col(c).isNull()
    checks = [
        ("bad_hash", h.isNull() | ~h.rlike(HEX64_PATTERN)),
        ("bad_type", ~t.isin(*layout.type_names) | t.isNull()),
        ("thumb_mismatch", ~F.col(layout.thumb_col).eqNullSafe(thumbnail_url(F.col(url), layout))),
        ("not_app", ~F.col(layout.source).eqNullSafe(F.lit(layout.app_source))),
        ("null_value", any_null),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return ledger.select(layout.batch_col, layout.pos_col, F.explode(broken).alias("rule"), url).unionByName(
        repeated.withColumn("rule", F.lit("repeated_url")))


def error_hashes(host: DataFrame) -> DataFrame:
    """Hashes of host bodies returned with a status other than 200, with the least such status."""
    return host.where(F.col("status") != 200).select(
        sha256_hex(F.col("content")).alias("_error_hash"), "status"
    ).groupBy("_error_hash").agg(F.min("status").alias("_status"))


def false_duplicate_rows(ledger: DataFrame, host: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Ledger rows whose hash is that of an error page or an empty body, so their
    duplication is not a repeated photo. kind: 'empty' or 'http_<status>'."""
    h = layout.hash_col
    errors = error_hashes(host).withColumnRenamed("_error_hash", h)
    # An error page is exactly the kind of hash that can hold a large share of all rows.
    rows = ledger.select(layout.batch_col, layout.pos_col, layout.record_id, layout.url_col, h)
    joined = join_hash_counts(rows, errors, hash_copies(ledger, layout), "left", layout)
    kind = F.when(F.col(h) == EMPTY_SHA256, F.lit("empty")).when(
        F.col("_status").isNotNull(), F.concat(F.lit("http_"), F.col("_status").cast("string"))
    )
    return joined.where(kind.isNotNull()).select(
        layout.batch_col, layout.pos_col, layout.record_id, layout.url_col, h, kind.alias("kind")
    )


def genuine_rows(ledger: DataFrame, host: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Ledger rows whose hash is a real picture: neither an error page's nor the empty body's."""
    h = layout.hash_col
    errors = error_hashes(host).select(F.col("_error_hash").alias(h))
    rows = ledger.where(F.col(h) != EMPTY_SHA256)
    return join_hash_counts(rows, errors, hash_copies(ledger, layout), "left_anti", layout).select(*ledger.columns)


def genuine_duplication_summary(ledger: DataFrame, host: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """The duplication summary over :func:`genuine_rows`, so error pages and empty
    bodies are left out before duplicates are judged."""
    rows = ledger.select(layout.hash_col, layout.record_id, layout.user)
    return duplication_summary(genuine_rows(rows, host, layout), layout)
