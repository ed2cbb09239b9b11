"""Landed feed features: the current version of each record, flattening, and the
reshape from one row per record to one row per photo.

The feed lands daily; a record lands again when it changes. The *current
feed* is every row of a record at its greatest landing time, repeats
included. *App rows* are those whose source is exactly the app's name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imprint.config import HABITAT_MAPPER, Layout
from imprint.functions.columns import (
    ISO_SECONDS_PATTERN,
    drop_reason,
    is_photo_token,
    or_missing,
    renamed_unique,
    split_tokens,
    thumbnail_url,
)
from imprint.sources.tables import feature_property_names

LANDED_AT = "landed_at"
TYPE_COL = "_photo_type"
RANK_COL = "_type_rank"
LIST_COL = "_list"
POSITION = "position"
TOKEN = "_token"

# A plain decimal number, as coordinates are written in the feed.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def prop(name: str, layout: Layout = HABITAT_MAPPER) -> Column:
    """A feed property by its short name (the name fragment added where needed)."""
    full = name if name in feature_property_names(layout) else layout.name_fragment + name
    return F.col("properties").getField(full)


def record_id(layout: Layout = HABITAT_MAPPER) -> Column:
    return prop(layout.record_id, layout)


def is_app_row(layout: Layout = HABITAT_MAPPER) -> Column:
    """Exact match on the source name: case and spaces count."""
    return prop(layout.source, layout) == layout.app_source


def latest_landing(features: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Each record's rows at its greatest landing time, repeats kept.

    The latest time per record is an aggregate joined back with a semi join,
    so no record's versions are collected into one window partition.
    """
    keyed = features.withColumn("_rid", record_id(layout))
    latest = keyed.groupBy(F.col("_rid").alias("_lrid")).agg(F.max(LANDED_AT).alias("_latest"))
    cond = F.col("_rid").eqNullSafe(F.col("_lrid")) & (F.col(LANDED_AT) == F.col("_latest"))
    return keyed.join(latest, cond, "left_semi").drop("_rid")


def current_app_features(features: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """The current feed's app rows. The source filter runs after the latest
    version is chosen, so a record that left the app is not current."""
    return latest_landing(features, layout).where(is_app_row(layout))


def flat_property_columns(layout: Layout = HABITAT_MAPPER) -> list[tuple[str, str]]:
    """(landed name, short name) of every kept property; grid-derived fields dropped."""
    names = [n for n in feature_property_names(layout) if n not in layout.grid_fields]
    return list(zip(names, renamed_unique(names, layout)))


def flatten(features: DataFrame, layout: Layout = HABITAT_MAPPER, fill_missing: bool = True,
            keep: tuple[str, ...] = ()) -> DataFrame:
    """One column per kept property under its short name.

    With ``fill_missing`` SQL NULL becomes the missing-value text; other values
    pass unchanged. ``keep`` names top-level columns to carry along.
    """
    cols = []
    for landed, short in flat_property_columns(layout):
        c = F.col("properties").getField(landed)
        cols.append((or_missing(c, layout) if fill_missing else c).alias(short))
    return features.select(*keep, *cols)


def feed_observations(features: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """The current feed's app rows as the flat observation table the ledger job starts from."""
    return flatten(current_app_features(features, layout), layout)


def list_tokens(flat: DataFrame, carry: list[str], layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Unpivot the photo list columns and split each list into its tokens.

    One row per token with the photo type, its priority, and the token's
    0-based position in the split list. NULL lists give no rows. This is one
    narrow transformation: no shuffle.
    """
    lists = F.array(*[
        F.struct(F.lit(t).alias(TYPE_COL), F.lit(rank).alias(RANK_COL), F.col(c).alias(LIST_COL))
        for rank, (t, c) in enumerate(layout.photo_types)
    ])
    unpivoted = flat.select(*carry, F.inline(lists))
    return unpivoted.select(
        *carry, TYPE_COL, RANK_COL,
        F.posexplode(split_tokens(F.col(LIST_COL), layout)).alias(POSITION, TOKEN),
    ).withColumn(POSITION, F.col(POSITION).cast("long"))


def kept_tokens(flat: DataFrame, carry: list[str], layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Tokens that name photos, with their thumbnail URL."""
    return (
        list_tokens(flat, carry, layout)
        .where(is_photo_token(F.col(TOKEN), layout))
        .withColumn(layout.thumb_col, thumbnail_url(F.col(TOKEN), layout))
    )


def current_photo_tokens(features: DataFrame, layout: Layout = HABITAT_MAPPER,
                         carry: tuple[str, ...] | None = None) -> DataFrame:
    """Kept tokens of the current app feed, with the record's attributes.

    ``carry`` lists the short attribute names to keep (all of them by default).
    """
    flat = feed_observations(features, layout)
    names = list(carry) if carry is not None else [c for c in flat.columns if c not in layout.list_columns]
    return kept_tokens(flat, names, layout)


def photo_rows(features: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """One row per photo URL of the current app feed, with its type and thumbnail URL.

    Repeated feed rows yield their photos again; ``position`` is the token's
    index in the list before tokens were dropped.
    """
    tokens = current_photo_tokens(features, layout, carry=(layout.record_id, layout.user, layout.measured_at))
    return tokens.select(
        layout.record_id, layout.user, layout.measured_at,
        F.col(TYPE_COL).alias(layout.type_col), POSITION,
        F.col(TOKEN).alias(layout.url_col), layout.thumb_col,
    )


def dropped_url_tokens(features: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Tokens of the current app feed that the reshape throws away, with the rule."""
    flat = flatten(current_app_features(features, layout), layout, fill_missing=False)
    tokens = list_tokens(flat, [layout.record_id], layout)
    reason = drop_reason(F.col(TOKEN), layout)
    return tokens.where(reason.isNotNull()).select(
        layout.record_id, F.col(TYPE_COL).alias(layout.type_col), POSITION,
        F.col(TOKEN).alias("token"), reason.alias("reason"),
    )


def _count_tokens(list_col: Column, pred, layout: Layout) -> Column:
    """Tokens of a joined list meeting ``pred``; 0 for a NULL list."""
    return F.when(list_col.isNull(), F.lit(0)).otherwise(F.size(F.filter(split_tokens(list_col, layout), pred)))


def photo_less_observations(features: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Current app records with no photo token at all, with their pending and
    rejected token counts."""
    rows = current_app_features(features, layout)
    lists = [prop(c, layout) for c in layout.list_columns]

    def total(pred) -> Column:
        return sum((_count_tokens(c, pred, layout) for c in lists), F.lit(0))

    per_row = rows.select(
        record_id(layout).alias(layout.record_id),
        total(lambda x: is_photo_token(x, layout)).alias("_kept"),
        total(lambda x: x == layout.pending_token).alias("_pending"),
        total(lambda x: x == layout.rejected_token).alias("_rejected"),
    )
    return per_row.groupBy(layout.record_id).agg(
        F.sum("_kept").alias("_kept"),
        F.sum("_pending").cast("long").alias("pending"),
        F.sum("_rejected").cast("long").alias("rejected"),
    ).where(F.col("_kept") == 0).drop("_kept")


def moderation_transitions(features: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """How each photo list's moderation state changed between a record's first and
    latest landing: pending, rejected and URL token counts at both ends."""
    lists = F.struct(*[prop(c, layout).alias(c) for c in layout.list_columns])
    per_id = features.select(record_id(layout).alias(layout.record_id), LANDED_AT, lists.alias("_lists")) \
        .groupBy(layout.record_id).agg(
            F.min(LANDED_AT).alias("_a"), F.max(LANDED_AT).alias("_z"),
            F.min_by("_lists", LANDED_AT).alias("_first"), F.max_by("_lists", LANDED_AT).alias("_last"),
        ).where(F.col("_a") < F.col("_z"))
    per_type = per_id.select(layout.record_id, F.inline(F.array(*[
        F.struct(F.lit(t).alias(layout.type_col),
                 F.col("_first").getField(c).alias("_f"), F.col("_last").getField(c).alias("_l"))
        for t, c in layout.photo_types
    ])))
    def pending(x: Column) -> Column:
        return x == layout.pending_token

    def rejected(x: Column) -> Column:
        return x == layout.rejected_token

    def url(x: Column) -> Column:
        return (x != layout.pending_token) & (x != layout.rejected_token)

    counts = per_type.select(
        layout.record_id, layout.type_col,
        _count_tokens(F.col("_f"), pending, layout).cast("long").alias("first_pending"),
        _count_tokens(F.col("_l"), pending, layout).cast("long").alias("last_pending"),
        _count_tokens(F.col("_f"), rejected, layout).cast("long").alias("first_rejected"),
        _count_tokens(F.col("_l"), rejected, layout).cast("long").alias("last_rejected"),
        _count_tokens(F.col("_f"), url, layout).cast("long").alias("first_urls"),
        _count_tokens(F.col("_l"), url, layout).cast("long").alias("last_urls"),
    )
    return counts.where(
        (F.col("first_pending") != F.col("last_pending"))
        | (F.col("first_rejected") != F.col("last_rejected"))
        | (F.col("first_urls") != F.col("last_urls"))
    )


def feed_version_conflicts(features: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Records landed more than once in one landing, and how many distinct versions."""
    return features.groupBy(record_id(layout).alias(layout.record_id), LANDED_AT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("geometry", "properties")).alias("distinct_rows"),
    ).where(F.col("rows") >= 2)


def landing_lag(features: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Hours from measurement to first landing, per record with a readable time.

    A time is readable if it has the feed's form and exists: 30 February doesn't. Two partial
    aggregations: the least readable time per (record, landing), then the value at the record's
    first landing.
    """
    m = prop(layout.measured_at, layout)
    measured = F.try_to_timestamp(F.concat(F.when(m.rlike(ISO_SECONDS_PATTERN), m), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    per_landing = features.groupBy(record_id(layout).alias(layout.record_id), LANDED_AT).agg(F.min(measured).alias("_m"))
    per_id = per_landing.groupBy(layout.record_id).agg(
        F.min(LANDED_AT).alias("first_landed_at"), F.min_by("_m", LANDED_AT).alias("measured_at")
    )
    lag = (F.unix_micros("first_landed_at") - F.unix_micros("measured_at")) / F.lit(3_600_000_000.0)
    return per_id.where(F.col("measured_at").isNotNull()).select(
        layout.record_id, "measured_at", "first_landed_at", lag.alias("lag_hours"))


# Attributes the current observation table keeps for each record.
CURRENT_ATTRIBUTES = ("DataSource", "MeasuredAt", "Userid", "LarvaFullBodyPhotoUrls",
                      "WaterSourcePhotoUrls", "AbdomenCloseupPhotoUrls", "Genus", "Comments")


def landing_versions(features: DataFrame, layout: Layout = HABITAT_MAPPER,
                     attributes: tuple[str, ...] = CURRENT_ATTRIBUTES) -> DataFrame:
    """Per record: latest and first landing, the set of landing times, and the
    attributes of a row at the latest landing. This is both the result of a
    batch of landings and the stored state the next batch merges into."""
    values = F.struct(*[prop(a, layout).alias(a) for a in attributes])
    per_landing = features.groupBy(record_id(layout).alias(layout.record_id), LANDED_AT).agg(
        F.any_value(values).alias("_v")
    )
    return per_landing.groupBy(layout.record_id).agg(
        F.max(LANDED_AT).alias(LANDED_AT),
        F.min(LANDED_AT).alias("first_landed_at"),
        F.collect_set(LANDED_AT).alias("_landings"),
        F.max_by("_v", LANDED_AT).alias("_v"),
    )


def merge_versions(state: DataFrame, incoming: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Upsert landing versions by record id.

    Landing times are kept as a set, so applying a landing twice changes
    nothing, and a late landing older than the stored version never replaces
    it. Both inputs have the shape of :func:`landing_versions`.
    """
    both = state.unionByName(incoming)
    return both.groupBy(layout.record_id).agg(
        F.max(LANDED_AT).alias(LANDED_AT),
        F.min("first_landed_at").alias("first_landed_at"),
        F.array_distinct(F.flatten(F.collect_list("_landings"))).alias("_landings"),
        F.max_by("_v", LANDED_AT).alias("_v"),
    )


def current_table(versions: DataFrame, layout: Layout = HABITAT_MAPPER,
                  attributes: tuple[str, ...] = CURRENT_ATTRIBUTES) -> DataFrame:
    """Published shape of the current observation table."""
    return versions.select(
        layout.record_id, LANDED_AT, "first_landed_at",
        F.size("_landings").cast("long").alias("landings"),
        *[F.col("_v").getField(a).alias(a) for a in attributes],
    )


def current_observations(features: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """One row per record id with its latest landed version, over all sources."""
    return current_table(landing_versions(features, layout), layout)


def _bad_list(list_col: Column, layout: Layout) -> Column:
    tokens = split_tokens(list_col, layout)
    return list_col.isNotNull() & F.exists(tokens, lambda x: (x == "") | x.contains(";"))


def rule_violations(layout: Layout = HABITAT_MAPPER) -> Column:
    """Array of (rule, value) structs for the feed rules a landed row breaks."""
    m, lat, lon = prop(layout.measured_at, layout), prop(layout.latitude, layout), prop(layout.longitude, layout)
    src, user = prop(layout.source, layout), prop(layout.user, layout)
    null = F.lit(None).cast("string")

    def rule(name: str, broken: Column, value: Column) -> Column:
        return F.when(broken, F.struct(F.lit(name).alias("rule"), value.alias("value")))

    def bad_coordinate(c: Column, limit: float) -> Column:
        number = c.try_cast("double")
        return c.isNull() | ~c.rlike(DECIMAL_PATTERN) | number.isNull() | (F.abs(number) > limit)

    lists = [prop(c, layout) for c in layout.list_columns]
    bad_list_value = F.coalesce(*[F.when(_bad_list(c, layout), c) for c in lists])
    trimmed = F.regexp_replace(src, r"^\s+|\s+$", "")
    rules = F.array(
        rule("no_geometry", F.col("geometry").isNull(), null),
        rule("bad_type", ~F.col("type").eqNullSafe(F.lit("Feature")), F.col("type")),
        rule("bad_measured_at", m.isNull() | ~m.rlike(ISO_SECONDS_PATTERN), m),
        rule("bad_latitude", bad_coordinate(lat, 90.0), lat),
        rule("bad_longitude", bad_coordinate(lon, 180.0), lon),
        rule("no_user", user.isNull(), null),
        rule("source_variant", (src != layout.app_source) & (F.lower(trimmed) == layout.app_source.lower()), src),
        rule("bad_list", bad_list_value.isNotNull(), bad_list_value),
    )
    return F.filter(rules, lambda x: x.isNotNull())


def feed_validation(features: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """One row per landed row and broken rule, with the offending text."""
    return features.select(
        record_id(layout).alias(layout.record_id), LANDED_AT, F.inline(rule_violations(layout))
    )


def split_valid(features: DataFrame, layout: Layout = HABITAT_MAPPER) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, quarantined rows with an array of broken rules)."""
    tagged = features.withColumn("_violations", rule_violations(layout))
    clean = tagged.where(F.size("_violations") == 0).drop("_violations")
    quarantined = tagged.where(F.size("_violations") > 0).withColumn("rules", F.col("_violations.rule")) \
        .drop("_violations")
    return clean, quarantined
