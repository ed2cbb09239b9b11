"""How much of the ledger is duplicated, and who is affected.

The summary holds four affected/total pairs: photo rows, distinct images,
distinct records and distinct users. A duplicate row is one whose hash occurs
more than once. All counts are exact unless the function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from imprint.config import HABITAT_MAPPER, Layout
from imprint.operators.duplicates import COPIES, hash_copies, join_hash_counts, with_copies

SUMMARY_COLUMNS = (
    "duplicate_photos", "total_photos", "duplicate_hashes", "total_hashes",
    "duplicate_observations", "total_observations", "duplicate_users", "total_users",
)

_HASH, _RECORD, _USER = 0, 1, 2


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("long"))


def _per_key_flags(ledger: DataFrame, layout: Layout) -> DataFrame:
    """One row per (kind, key) for hashes, records and users: its rows and whether
    any of them is a duplicate. One shuffle serves all three distinct counts."""
    flagged = with_copies(ledger.select(layout.hash_col, layout.record_id, layout.user), layout)
    dup = F.col(COPIES) > 1
    keys = flagged.select(
        F.inline(F.array(
            F.struct(F.lit(_HASH).alias("kind"), F.col(layout.hash_col).alias("key"), dup.alias("dup")),
            F.struct(F.lit(_RECORD).alias("kind"), F.col(layout.record_id).alias("key"), dup.alias("dup")),
            F.struct(F.lit(_USER).alias("kind"), F.col(layout.user).alias("key"), dup.alias("dup")),
        ))
    )
    return keys.where(F.col("key").isNotNull()).groupBy("kind", "key").agg(
        F.count(F.lit(1)).alias("rows"), F.bool_or("dup").alias("dup")
    )


def duplication_summary(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """One row with the eight duplication counts of the ledger; an empty ledger gives zeros."""
    per_key = _per_key_flags(ledger, layout)
    kind, dup, rows = F.col("kind"), F.col("dup"), F.col("rows")
    return per_key.agg(
        _zero(F.sum(F.when((kind == _HASH) & dup, rows))).alias("duplicate_photos"),
        _zero(F.sum(F.when(kind == _HASH, rows))).alias("total_photos"),
        F.count_if((kind == _HASH) & dup).alias("duplicate_hashes"),
        F.count_if(kind == _HASH).alias("total_hashes"),
        F.count_if((kind == _RECORD) & dup).alias("duplicate_observations"),
        F.count_if(kind == _RECORD).alias("total_observations"),
        F.count_if((kind == _USER) & dup).alias("duplicate_users"),
        F.count_if(kind == _USER).alias("total_users"),
    )


def approx_distinct(col: Column, lg_config_k: int = 12) -> Column:
    """Estimated distinct non-null values, from a mergeable HyperLogLog sketch.

    The sketch keeps exact lists while few values are seen, so small counts
    are exact; with ``lg_config_k`` 12 the relative standard error is about
    1.6%, so an estimate is within 5% with about 99.7% probability. Sketches
    merge across tasks as compact binaries, without a shuffle by value.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))


def approximate_duplication_summary(ledger: DataFrame, lg_config_k: int = 12,
                                    layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """The summary with sketched distinct counts of records and users, as doubles.

    Photo and image counts are exact: they come from the per-hash counts that
    are needed anyway to tell duplicate rows. Records and users are estimated
    with :func:`approx_distinct`, merged in one global aggregation instead of a
    shuffle by record and by user.
    """
    counts = hash_copies(ledger, layout)
    copies = F.col(COPIES)
    exact = counts.agg(
        _zero(F.sum(F.when(copies > 1, copies))).alias("duplicate_photos"),
        _zero(F.sum(copies)).alias("total_photos"),
        F.count_if(copies > 1).alias("duplicate_hashes"),
        F.count(F.lit(1)).alias("total_hashes"),
    )
    flagged = join_hash_counts(ledger.select(layout.hash_col, layout.record_id, layout.user), counts, counts,
                               "inner", layout)
    dup = copies > 1

    def approx(c: str, cond: Column | None = None) -> Column:
        col = F.col(c) if cond is None else F.when(cond, F.col(c))
        return approx_distinct(col, lg_config_k)

    estimated = flagged.agg(
        approx(layout.record_id, dup).alias("duplicate_observations"),
        approx(layout.record_id).alias("total_observations"),
        approx(layout.user, dup).alias("duplicate_users"),
        approx(layout.user).alias("total_users"),
    )
    both = exact.unionByName(estimated, allowMissingColumns=True)
    return both.agg(*[F.max(c).cast("double").alias(c) for c in SUMMARY_COLUMNS])


def duplication_history(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """The summary as it stood after each ledger batch, judged within that prefix.

    Instead of recounting every prefix, each count is a running sum of the
    changes a batch brings: per (hash, batch) row counts give the batch where
    a hash appears and where it first has two rows; a record or user becomes
    affected at the earliest batch where one of its rows and a second copy of
    that row's image are both present. Windows only run over per-hash batch
    lists and over the per-batch table, both bounded by the number of batches.
    """
    h, b = layout.hash_col, layout.batch_col
    per_hb = ledger.groupBy(h, b).agg(F.count(F.lit(1)).alias("c"))
    upto = Window.partitionBy(h).orderBy(b).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_hb = per_hb.withColumn("cum", F.sum("c").over(upto)).withColumn("prev", F.col("cum") - F.col("c"))

    def dup_rows(x: Column) -> Column:
        return F.when(x > 1, x).otherwise(F.lit(0))

    def dup_flag(x: Column) -> Column:
        return F.when(x > 1, F.lit(1)).otherwise(F.lit(0))

    cum, prev = F.col("cum"), F.col("prev")
    hash_deltas = per_hb.groupBy(b).agg(
        F.sum("c").alias("total_photos"),
        F.sum(dup_rows(cum) - dup_rows(prev)).alias("duplicate_photos"),
        F.count_if(prev == 0).alias("total_hashes"),
        F.sum(dup_flag(cum) - dup_flag(prev)).alias("duplicate_hashes"),
    )
    second_copy = per_hb.where((cum > 1) & (prev <= 1)).select(h, F.col(b).alias("_t2"))
    counts = per_hb.groupBy(h).agg(F.sum("c").alias(COPIES))
    rows = join_hash_counts(ledger.select(h, b, layout.record_id, layout.user), second_copy, counts, "left", layout)
    dup_at = F.when(F.col("_t2").isNull(), F.lit(None)).otherwise(F.greatest(F.col(b), F.col("_t2")))
    keyed = rows.select(
        F.inline(F.array(
            F.struct(F.lit(_RECORD).alias("kind"), F.col(layout.record_id).alias("key"),
                     F.col(b).alias("at"), dup_at.alias("dup_at")),
            F.struct(F.lit(_USER).alias("kind"), F.col(layout.user).alias("key"),
                     F.col(b).alias("at"), dup_at.alias("dup_at")),
        ))
    )
    per_key = keyed.where(F.col("key").isNotNull()).groupBy("kind", "key").agg(
        F.min("at").alias("at"), F.min("dup_at").alias("dup_at")
    )
    events = per_key.select(
        F.inline(F.array(
            F.struct(F.col("kind"), F.lit(False).alias("dup"), F.col("at").alias(b)),
            F.struct(F.col("kind"), F.lit(True).alias("dup"), F.col("dup_at").alias(b)),
        ))
    ).where(F.col(b).isNotNull())
    kind, dup = F.col("kind"), F.col("dup")
    entity_deltas = events.groupBy(b).agg(
        F.count_if((kind == _RECORD) & ~dup).alias("total_observations"),
        F.count_if((kind == _RECORD) & dup).alias("duplicate_observations"),
        F.count_if((kind == _USER) & ~dup).alias("total_users"),
        F.count_if((kind == _USER) & dup).alias("duplicate_users"),
    )
    per_batch = hash_deltas.join(entity_deltas, b, "left")
    running = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.select(
        F.col(b),
        *[_zero(F.sum(_zero(F.col(c))).over(running)).cast("long").alias(c) for c in SUMMARY_COLUMNS],
    )


def report_text(summary: DataFrame, as_of: Column | str | None = None,
                title: str = "Summary of image duplication") -> DataFrame:
    """The summary rendered as a five-line text report in one ``value`` column."""
    when = F.current_timestamp() if as_of is None else (F.lit(as_of) if isinstance(as_of, str) else as_of)
    lines = [
        F.format_string(f"{title} as of %s:", when.cast("string")),
        F.format_string("    Occurrences of image duplication: %d/%d", "duplicate_photos", "total_photos"),
        F.format_string("    Number of unique images that have been duplicated: %d/%d",
                        "duplicate_hashes", "total_hashes"),
        F.format_string("    Number of observations containing duplicated images: %d/%d",
                        "duplicate_observations", "total_observations"),
        F.format_string("    Number of unique Userids submitting duplicated images: %d/%d",
                        "duplicate_users", "total_users"),
    ]
    return summary.select(F.concat_ws("\n", *lines).alias("value"))


__all__ = [
    "SUMMARY_COLUMNS", "approximate_duplication_summary", "duplication_history",
    "duplication_summary", "hash_copies", "report_text",
]
