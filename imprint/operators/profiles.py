"""Duplication reports: by user, organization, photo type, month, batch and image.

A duplicate row is a ledger row whose hash occurs more than once (n(h) > 1).
The missing-value text (``'null'``) is a value like any other, so all ledger
rows without a user count as one user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from imprint.config import HABITAT_MAPPER, Layout
from imprint.functions.columns import first_row_order, month_of
from imprint.operators.duplicates import (
    COPIES,
    hash_copies,
    hot_key_rows,
    hot_keys,
    join_by_key,
    join_hash_counts,
    with_copies,
)
from imprint.operators.integrity import genuine_rows
from imprint.operators.running import with_running_total
from imprint.operators.summary import approx_distinct

def _one() -> Column:
    return F.lit(1)


def _dup() -> Column:
    return F.col(COPIES) > 1


def _repeated_rows(ledger: DataFrame, layout: Layout) -> DataFrame:
    """Ledger rows of repeated images, with ``copies``. Reports about repeated
    images aggregate only these rows."""
    counts = hash_copies(ledger, layout)
    return join_hash_counts(ledger, counts.where(_dup()), counts, "inner", layout)


def user_duplication_profile(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Per user: photos, duplicate photos, records and affected records, images and
    the share of its photos that are duplicates."""
    rows = with_copies(ledger.select(layout.user, layout.record_id, layout.hash_col), layout)
    return rows.groupBy(layout.user).agg(
        F.count(_one()).alias("photos"),
        F.count_if(_dup()).alias("duplicate_photos"),
        F.count_distinct(layout.record_id).alias("observations"),
        F.count_distinct(F.when(_dup(), F.col(layout.record_id))).alias("affected_observations"),
        F.count_distinct(layout.hash_col).alias("images"),
    ).withColumn("duplicate_share", F.col("duplicate_photos") / F.col("photos"))


def top_duplicating_users(ledger: DataFrame, k: int = 25, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """The ``k`` users with the most duplicate photos, ties by user id as text."""
    rows = with_copies(ledger.select(layout.user, layout.hash_col), layout)
    per_user = rows.groupBy(layout.user).agg(
        F.count_if(_dup()).alias("duplicate_photos"), F.count(_one()).alias("photos")
    ).where(F.col("duplicate_photos") > 0)
    order = [F.col("duplicate_photos").desc(), F.col(layout.user).asc()]
    top = per_user.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        layout.user, "duplicate_photos", "photos",
    )


def monthly_duplication_trend(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Per month of measurement: photos, duplicate photos, users, and images whose
    first copy was measured that month."""
    rows = with_copies(ledger.select(layout.measured_at, layout.user, layout.hash_col), layout)
    stats = rows.groupBy(month_of(F.col(layout.measured_at), layout).alias("month")).agg(
        F.count(_one()).alias("photos"),
        F.count_if(_dup()).alias("duplicate_photos"),
        F.count_distinct(layout.user).alias("users"),
    )
    firsts = ledger.groupBy(layout.hash_col).agg(F.min(first_row_order(layout)).alias("_first"))
    seen = firsts.groupBy(month_of(F.col("_first.m"), layout).alias("_month")).agg(
        F.count(_one()).alias("first_seen_images")
    )
    joined = stats.join(seen, stats["month"].eqNullSafe(seen["_month"]), "left")
    return joined.select(
        "month", "photos", "duplicate_photos", "users",
        F.coalesce(F.col("first_seen_images"), F.lit(0).cast("long")).alias("first_seen_images"),
    )


def duplication_by_photo_type(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Per photo type: photos, duplicate photos, images and repeated images."""
    rows = with_copies(ledger.select(layout.type_col, layout.hash_col), layout)
    return rows.groupBy(layout.type_col).agg(
        F.count(_one()).alias("photos"),
        F.count_if(_dup()).alias("duplicate_photos"),
        F.count_distinct(layout.hash_col).alias("images"),
        F.count_distinct(F.when(_dup(), F.col(layout.hash_col))).alias("duplicate_images"),
    )


def duplication_by_organization(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Per organization id: its least name, photos, duplicate photos, users and
    users with a duplicate."""
    rows = with_copies(
        ledger.select(layout.organization_id, layout.organization_name, layout.user, layout.hash_col), layout
    )
    return rows.groupBy(layout.organization_id).agg(
        F.min(layout.organization_name).alias(layout.organization_name),
        F.count(_one()).alias("photos"),
        F.count_if(_dup()).alias("duplicate_photos"),
        F.count_distinct(layout.user).alias("users"),
        F.count_distinct(F.when(_dup(), F.col(layout.user))).alias("affected_users"),
    )


def ledger_growth_by_batch(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Per batch: rows, cumulative rows, rows repeating an image of an earlier
    batch, and images new in the batch."""
    h, b = layout.hash_col, layout.batch_col
    first_batch = ledger.groupBy(h).agg(F.min(b).alias("_first_batch"), F.count(_one()).alias(COPIES))
    rows = join_hash_counts(ledger.select(h, b), first_batch.drop(COPIES), first_batch, "inner", layout)
    per_batch = rows.groupBy(b).agg(
        F.count(_one()).alias("rows"),
        F.count_if(F.col(b) > F.col("_first_batch")).alias("repeat_rows"),
    )
    new_images = first_batch.groupBy(F.col("_first_batch").alias(b)).agg(F.count(_one()).alias("new_images"))
    running = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.join(new_images, b, "left").select(
        b, "rows",
        F.sum("rows").over(running).alias("cumulative_rows"),
        "repeat_rows",
        F.coalesce(F.col("new_images"), F.lit(0).cast("long")).alias("new_images"),
    )


def duplicate_hash_groups(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Per repeated image: rows, records, users, photo types and the span of
    measurement times (ignoring missing times)."""
    rows = _repeated_rows(ledger, layout)
    m = F.col(layout.measured_at)
    known = F.when(m != layout.missing, m)
    return rows.groupBy(layout.hash_col).agg(
        F.count(_one()).alias("rows"),
        F.count_distinct(layout.record_id).alias("observations"),
        F.count_distinct(layout.user).alias("users"),
        F.count_distinct(layout.type_col).alias("photo_types"),
        F.min(known).alias("first_measured_at"),
        F.max(known).alias("last_measured_at"),
    )


def top_duplicated_images(ledger: DataFrame, k: int = 20, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """The ``k`` most repeated images, ties by hash, with their records and users."""
    h = layout.hash_col
    order = [F.col(COPIES).desc(), F.col(h).asc()]
    top = hash_copies(ledger, layout).where(_dup()).orderBy(*order).limit(k)
    # At most k rows: a broadcast of a proven size.
    spread = ledger.join(F.broadcast(top.select(h)), h, "left_semi").groupBy(h).agg(
        F.count_distinct(layout.record_id).alias("observations"),
        F.count_distinct(layout.user).alias("users"),
    )
    return top.join(F.broadcast(spread), h, "inner").select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        h, F.col(COPIES).alias("rows"), "observations", "users",
    )


def cross_user_images(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Images submitted by two or more users, a sign of pictures reused from elsewhere."""
    rows = _repeated_rows(ledger, layout)
    return rows.groupBy(layout.hash_col).agg(
        F.count_distinct(layout.user).alias("users"),
        F.count(_one()).alias("rows"),
        F.count_distinct(layout.record_id).alias("observations"),
    ).where(F.col("users") >= 2)


def image_provenance(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Per repeated image: the record, user, time and type of its first copy, its
    rows, and how many other records it spread to."""
    rows = _repeated_rows(ledger, layout)
    order = first_row_order(layout)
    first = F.struct(
        order.getField("m").alias("m"), order.getField("r").alias("r"), order.getField("t").alias("t"),
        order.getField("b").alias("b"), order.getField("p").alias("p"),
        F.col(layout.user).alias("u"), F.col(layout.type_col).alias("ty"),
    )
    per_hash = rows.groupBy(layout.hash_col).agg(
        F.min(first).alias("_first"),
        F.count(_one()).alias("rows"),
        F.count_distinct(layout.record_id).alias("_records"),
    )
    return per_hash.select(
        layout.hash_col,
        F.col("_first.r").alias("first_observation"),
        F.col("_first.u").alias("first_user"),
        F.col("_first.m").alias("first_measured_at"),
        F.col("_first.ty").alias("first_type"),
        "rows",
        (F.col("_records") - 1).alias("later_observations"),
    )


def repeated_ledger_urls(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Photo URLs stored in more than one ledger row, and whether all copies agree on the hash."""
    return ledger.groupBy(layout.url_col).agg(
        F.count(_one()).alias("rows"),
        F.count_distinct(layout.batch_col).alias("batches"),
        F.count_distinct(layout.record_id).alias("observations"),
        (F.min(layout.hash_col) == F.max(layout.hash_col)).alias("same_hash"),
    ).where(F.col("rows") >= 2)


def user_running_duplicates(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Each record with its user's running total of duplicate photos so far.

    Records of a user are ordered by (measurement time, record id) as text.
    """
    user, rec, m = layout.user, layout.record_id, layout.measured_at
    rows = with_copies(ledger.select(user, rec, m, layout.hash_col), layout)
    records = rows.groupBy(rec).agg(F.min(user).alias(user), F.min(m).alias(m), F.count_if(_dup()).alias("duplicate_photos"))
    return with_running_total(records, user, [m, rec], "duplicate_photos", "running_duplicates").select(
        user, rec, m, "duplicate_photos", "running_duplicates")


def approximate_monthly_users(ledger: DataFrame, lg_config_k: int = 12, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Per month of measurement: exact photo count, estimated distinct users and images
    (see :func:`imprint.operators.summary.approx_distinct`)."""
    return ledger.groupBy(month_of(F.col(layout.measured_at), layout).alias("month")).agg(
        F.count(_one()).alias("photos"),
        approx_distinct(F.col(layout.user), lg_config_k).cast("double").alias("users"),
        approx_distinct(F.col(layout.hash_col), lg_config_k).cast("double").alias("images"),
    )


def user_reupload_rate(ledger: DataFrame, host: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Per user with duplicate photos: how many repeat the user's own pictures, and how many
    show a picture that other users submitted too, each also as a share.

    Error pages and empty bodies are ignored. Of k rows of one user with one picture, k - 1
    are repeats. A photo can count as both or neither.
    """
    h, user = layout.hash_col, layout.user
    own = genuine_rows(ledger.select(h, user), host, layout).groupBy(h, user).agg(F.count(_one()).alias("_own"))
    per_hash = own.groupBy(h).agg(F.sum("_own").alias(COPIES), F.count(_one()).alias("_users"))
    hot = hot_keys(per_hash, [h], "_users", hot_key_rows(ledger))
    repeated = join_by_key(own, per_hash.where(_dup()), [h], hot)
    counts = repeated.groupBy(user).agg(
        F.sum("_own").alias("duplicate_photos"),
        F.sum(F.col("_own") - 1).alias("own_repeats"),
        F.sum(F.when(F.col("_users") > 1, F.col("_own")).otherwise(0)).alias("shared_photos"),
    )
    return counts.select("*", (F.col("own_repeats") / F.col("duplicate_photos")).alias("own_share"),
                         (F.col("shared_photos") / F.col("duplicate_photos")).alias("shared_share"))
