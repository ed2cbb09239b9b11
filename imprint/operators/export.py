"""Regroup photo rows into records and build the downstream export.

The export has one row per record, built only from photos whose image occurs
exactly once in the ledger, with four dates from the date feed, every missing
value blanked, and the downstream column names and order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imprint.config import HABITAT_MAPPER, Layout
from imprint.functions.columns import blank_missing, ledger_order, type_rank
from imprint.operators.duplicates import (
    COPIES,
    duplication_kinds,
    hash_copies,
    join_hash_counts,
    keep_first_instance,
    unique_photo_rows,
    with_copies,
    with_duplication_counts,
)
from imprint.operators.joins import by_shuffle


def regroup(rows: DataFrame, layout: Layout = HABITAT_MAPPER, list_filter: Column | None = None,
            attributes: tuple[str, ...] | None = None, survives: Column | None = None,
            also: tuple[Column, ...] = ()) -> DataFrame:
    """One row per record id from photo rows: the long-to-wide reshape.

    Each photo type's URLs are joined with the separator in ledger order
    (batch, then position), repeats kept; a type with no URL gives ''. Other
    attributes come from the record's first row by photo type priority, then
    ledger order; the missing-value text is a value like any other. With
    ``list_filter`` only rows meeting it are listed, while attributes still
    come from all rows. With ``survives`` both come from the rows meeting it
    alone, and records without any are left out. ``also`` names further
    aggregates over all of a record's rows. ``photos`` counts the record's rows.

    One aggregation per record: the collected list holds one record's photos,
    which is what the output row holds anyway.
    """
    attrs = attributes if attributes is not None else tuple(
        c for c in layout.record_attributes if c != layout.record_id
    )
    entry = F.struct(
        type_rank(F.col(layout.type_col), layout).alias("t"),
        F.col(layout.batch_col).alias("b"), F.col(layout.pos_col).alias("p"),
        F.col(layout.url_col).alias("u"),
    )
    order, listed = ledger_order(layout), survives if survives is not None else list_filter
    if listed is not None:
        entry = F.when(listed, entry)
    if survives is not None:
        order = F.when(survives, order)
    grouped = rows.groupBy(layout.record_id).agg(
        F.array_sort(F.collect_list(entry)).alias("_urls"),
        F.min_by(F.struct(*[F.col(a) for a in attrs]), order).alias("_first"),
        F.count(F.lit(1)).alias("photos"),
        F.count(entry).alias("listed_photos"), *also,
    )
    if survives is not None:
        grouped = grouped.where(F.col("listed_photos") > 0)
    extra = [c for c in grouped.columns if c not in (layout.record_id, "_urls", "_first", "photos", "listed_photos")]

    def of_type(rank: int):
        return lambda x: x.getField("t") == rank

    lists = [
        F.array_join(F.transform(F.filter("_urls", of_type(rank)), lambda x: x.getField("u")), layout.separator)
        .alias(col)
        for rank, (_, col) in enumerate(layout.photo_types)
    ]
    return grouped.select(
        layout.record_id, *lists, *[F.col("_first").getField(a).alias(a) for a in attrs],
        "photos", "listed_photos", *extra,
    )


def observation_rows(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """All ledger rows regrouped into one row per record, nothing dropped."""
    grouped = regroup(ledger, layout, attributes=(layout.user, layout.measured_at, "Genus", "Comments"))
    return grouped.drop("listed_photos")


def date_lookup(results: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """The date feed as the lookup the export joins: record id and four dates as
    text, a missing date as the missing-date text. Repeated rows and ids stay."""
    return results.select(
        F.col("data").getField(layout.date_id_field).alias(layout.record_id),
        *[F.coalesce(F.col(d), F.lit(layout.missing_date)).alias(d) for d in layout.date_fields],
    )


def join_dates(records: DataFrame, lookup: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Inner join on the record id as text: a repeated id repeats the row, an
    absent id drops it. Raises if the sides share any other column name."""
    shared = (set(records.columns) & set(lookup.columns)) - {layout.record_id}
    if shared:
        raise ValueError(f"columns on both sides of the date join: {sorted(shared)}")
    return records.join(by_shuffle(lookup), layout.record_id, "inner")


def to_export_layout(records: DataFrame, layout: Layout = HABITAT_MAPPER, also: tuple[str, ...] = ()) -> DataFrame:
    """Blank missing values, rename and order the columns for the downstream
    copy, and drop records without both coordinates. Columns ``also`` follow unchanged."""
    renames = {new: old for old, new in layout.export_renames}
    cells = [
        blank_missing(F.col(renames.get(c, c)), layout).alias(layout.export_prefix + c)
        for c in layout.export_columns
    ]
    lat = layout.export_prefix + dict(layout.export_renames)[layout.latitude]
    lon = layout.export_prefix + dict(layout.export_renames)[layout.longitude]
    return records.select(*cells, *also).where((F.col(lat) != "") & (F.col(lon) != ""))


def export_from_rows(rows: DataFrame, results: DataFrame, layout: Layout = HABITAT_MAPPER,
                     list_filter: Column | None = None) -> DataFrame:
    """Regroup photo rows, attach dates and shape the export."""
    records = regroup(rows, layout, list_filter=list_filter).drop("photos", "listed_photos")
    return to_export_layout(join_dates(records, date_lookup(results, layout), layout), layout)


def deduplicated_export(ledger: DataFrame, results: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """The export built only from photos whose image occurs exactly once."""
    return export_from_rows(unique_photo_rows(ledger, layout), results, layout)


def attach_dates(ledger: DataFrame, results: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Records regrouped from unique photos joined to the date feed (lists and dates only)."""
    records = regroup(unique_photo_rows(ledger, layout), layout, attributes=())
    joined = join_dates(records.select(layout.record_id, *layout.list_columns), date_lookup(results, layout), layout)
    return joined.select(layout.record_id, *layout.list_columns, *layout.date_fields)


def export_all_observations(ledger: DataFrame, results: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Every ledger record kept, listing only unique photos; attributes from all rows."""
    return export_from_rows(with_copies(ledger, layout), results, layout, list_filter=F.col(COPIES) == 1)


def export_keep_first(ledger: DataFrame, results: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """The export built from the first copy of every image instead of unique images only."""
    return export_from_rows(keep_first_instance(ledger, layout), results, layout)


EXPORT_FLAGS = ("removed_duplicate", "within_observation", "across_observations", "within_type", "across_types")


def export_with_flags(ledger: DataFrame, results: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """The deduplicated export with flags saying whether, and how, duplicates
    were removed from each record (judged over all its ledger rows)."""
    kinds = duplication_kinds(layout)
    flags = [F.bool_or(kinds[k]).alias(f) for k, f in zip(("removed", *EXPORT_FLAGS[1:]), EXPORT_FLAGS, strict=True)]
    # The same counts tell which rows survive and how the others repeat.
    records = regroup(with_duplication_counts(ledger, layout), layout, survives=F.col(COPIES) == 1, also=tuple(flags))
    dated = join_dates(records.drop("photos", "listed_photos"), date_lookup(results, layout), layout)
    return to_export_layout(dated, layout, also=EXPORT_FLAGS)


def export_of_records(ledger: DataFrame, results: DataFrame, records: DataFrame,
                      layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """The deduplicated export restricted to ``records`` (one id column); uniqueness
    is still judged over the whole ledger."""
    counts = hash_copies(ledger, layout)
    singles = counts.where(F.col(COPIES) == 1).select(layout.hash_col)
    rows = join_hash_counts(ledger.join(by_shuffle(records), layout.record_id, "left_semi"), singles, counts, "left_semi", layout)
    return export_from_rows(rows, results, layout)


def before_latest_batch(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """The ledger as it was before its latest batch."""
    latest = ledger.agg(F.max(layout.batch_col)).first()[0]
    return ledger.where(F.col(layout.batch_col) < F.lit(latest))


def export_changes(ledger: DataFrame, results: DataFrame, layout: Layout = HABITAT_MAPPER,
                   latest_batch: int | None = None) -> DataFrame:
    """Per record id whose export rows differ before and after the latest batch:
    'added', 'removed' or 'changed', with row counts on both sides.

    Hashes are counted once, with and without the batch. Only records that the
    batch touches are rebuilt, on both sides. Rows are compared as multisets of all export columns: both exports are tagged,
    grouped by (id, row), and counted per side.
    """
    b = layout.batch_col
    if latest_batch is None:
        latest_batch = ledger.agg(F.max(b)).first()[0]
    key = layout.export_prefix + layout.record_id
    h, rec = layout.hash_col, layout.record_id
    earlier = F.col(b) < F.lit(latest_batch)
    counts = ledger.groupBy(h).agg(F.count(F.lit(1)).alias(COPIES), F.count_if(earlier).alias("_copies_before"))
    repeated = counts.where(F.col(COPIES) > F.col("_copies_before")).select(h)
    touched = join_hash_counts(ledger.select(h, rec), repeated, counts, "left_semi", layout).select(rec).distinct()
    rows = join_hash_counts(ledger.join(by_shuffle(touched), rec, "left_semi"), counts, counts, "inner", layout)
    before = export_from_rows(rows.where(earlier & (F.col("_copies_before") == 1)), results, layout)
    after = export_from_rows(rows.where(F.col(COPIES) == 1), results, layout)
    tagged = before.withColumn("_side", F.lit(0)).unionByName(after.withColumn("_side", F.lit(1)))
    per_row = tagged.groupBy(*layout.export_output_columns).agg(
        F.count_if(F.col("_side") == 0).alias("_before"), F.count_if(F.col("_side") == 1).alias("_after")
    )
    per_id = per_row.groupBy(key).agg(
        F.sum("_before").alias("rows_before"), F.sum("_after").alias("rows_after"),
        F.bool_or(F.col("_before") != F.col("_after")).alias("_differs"),
    ).where("_differs")
    change = (
        F.when(F.col("rows_before") == 0, F.lit("added"))
        .when(F.col("rows_after") == 0, F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return per_id.select(key, change.alias("change"), F.col("rows_before").cast("long"),
                         F.col("rows_after").cast("long"))


def apply_export_changes(published: DataFrame, after: DataFrame, changes: DataFrame,
                         layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """The published export merged by id: changed ids replaced by their new rows,
    added ids inserted, removed ids deleted, other rows untouched."""
    key = layout.export_prefix + layout.record_id
    touched = changes.select(key)
    kept = published.join(by_shuffle(touched), key, "left_anti").select(*published.columns)
    fresh = after.join(by_shuffle(changes.where(F.col("change") != "removed").select(key)), key, "left_semi")
    return kept.unionByName(fresh.select(*published.columns))


def export_loss_audit(ledger: DataFrame, results: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Every ledger record missing from the export, with the first rule that removed it:
    'only_duplicates', 'no_date_row' or 'no_coordinates'."""
    rec = layout.record_id
    key = layout.export_prefix + rec
    per_record = with_copies(ledger.select(rec, layout.hash_col), layout).groupBy(rec).agg(
        F.count(F.lit(1)).alias("photos"), F.count_if(F.col(COPIES) > 1).alias("duplicate_photos")
    )
    exported = deduplicated_export(ledger, results, layout).select(F.col(key).alias(rec))
    # As an anti join it would be moved before the counts, and the export built twice.
    missing = per_record.join(by_shuffle(exported.withColumn("_exported", F.lit(True))), rec, "left").where("_exported IS NULL")
    dated = date_lookup(results, layout).select(rec).withColumn("_dated", F.lit(True))
    dated = dated.groupBy(rec).agg(F.any_value("_dated").alias("_dated"))
    reason = (
        F.when(F.col("duplicate_photos") == F.col("photos"), F.lit("only_duplicates"))
        .when(F.col("_dated").isNull(), F.lit("no_date_row"))
        .otherwise(F.lit("no_coordinates"))
    )
    return missing.join(by_shuffle(dated), rec, "left").select(rec, reason.alias("reason"), "photos", "duplicate_photos")


def keep_all_observations(current_ids: DataFrame, ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Every given record id with the URL lists of its unique photos ('' when none
    survive) and how many there are. ``current_ids`` holds one column, the id."""
    rec = layout.record_id
    unique_lists = regroup(unique_photo_rows(ledger, layout), layout, attributes=()).select(
        rec, *layout.list_columns, F.col("photos").alias("unique_photos")
    )
    ids = current_ids.select(rec).distinct()
    joined = ids.join(by_shuffle(unique_lists), rec, "left")
    return joined.select(
        rec, *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in layout.list_columns],
        F.coalesce(F.col("unique_photos"), F.lit(0).cast("long")).alias("unique_photos"),
    )
