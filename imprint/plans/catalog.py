"""Every named job of the library as a function of (session, data folder).

The data folder holds the four tables as ``<name>.parquet``: the landed
features (``habitat_features``), the date feed (``habitat_results``), the
ledger (``photo_ledger``) and the image host's objects (``thumbnails``).
Each function returns a DataFrame; the streaming and refresh jobs also write
their state and outputs under a fresh folder of ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from imprint.operators import clusters, duplicates, export, feed, integrity, ledger, places, profiles, reuse, summary
from imprint.plans.jobs import (
    fetch_thumbnails,
    merge_export,
    quarantine_features,
    refresh_ledger,
    store_export,
    upsert_current_observations,
)
from imprint.session import new_work_dir
from imprint.sinks.ledger_store import LedgerStore
from imprint.sinks.one_file import write_csv_file
from imprint.sources.tables import Tables, table_path
from imprint.streaming.alerts import repeat_alerts_stream as _alerts_stream
from imprint.streaming.current import current_observations_stream as _current_stream
from imprint.streaming.export import deduplicated_export_stream as _export_stream
from imprint.streaming.history import observation_history_stream as _history_stream
from imprint.streaming.ledger import ledger_refresh_stream as _refresh_stream
from imprint.streaming.retries import fetch_retry_stream as _retry_stream
from imprint.streaming.summary import duplication_summary_stream as _summary_stream


def _glob(folder: str, name: str) -> str:
    """A one-file table as a glob, which file streams accept as their source."""
    path = table_path(folder, name)
    return path[:-1] + "[" + path[-1] + "]"


# Ledger summaries and reports.

def duplication_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.duplication_summary(Tables(spark, folder).ledger)


def approximate_duplication_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.approximate_duplication_summary(Tables(spark, folder).ledger)


def duplication_history(spark: SparkSession, folder: str) -> DataFrame:
    return summary.duplication_history(Tables(spark, folder).ledger)


def user_duplication_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.user_duplication_profile(Tables(spark, folder).ledger)


def top_duplicating_users(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.top_duplicating_users(Tables(spark, folder).ledger, k=25)


def monthly_duplication_trend(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.monthly_duplication_trend(Tables(spark, folder).ledger)


def approximate_monthly_users(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approximate_monthly_users(Tables(spark, folder).ledger)


def duplication_by_photo_type(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.duplication_by_photo_type(Tables(spark, folder).ledger)


def duplication_by_organization(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.duplication_by_organization(Tables(spark, folder).ledger)


def ledger_growth_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.ledger_growth_by_batch(Tables(spark, folder).ledger)


def duplicate_hash_groups(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.duplicate_hash_groups(Tables(spark, folder).ledger)


def top_duplicated_images(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.top_duplicated_images(Tables(spark, folder).ledger, k=20)


def cross_user_images(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.cross_user_images(Tables(spark, folder).ledger)


def image_provenance(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.image_provenance(Tables(spark, folder).ledger)


def repeated_ledger_urls(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.repeated_ledger_urls(Tables(spark, folder).ledger)


def user_running_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.user_running_duplicates(Tables(spark, folder).ledger)


def shared_image_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.shared_image_clusters(Tables(spark, folder).ledger)


def conflicting_identifications(spark: SparkSession, folder: str) -> DataFrame:
    """Images that observations identify as different mosquitoes, for experts to settle."""
    t = Tables(spark, folder)
    return reuse.conflicting_identifications(t.ledger, t.host)


def resubmitted_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observations that only repeat the pictures of one earlier observation."""
    t = Tables(spark, folder)
    return reuse.resubmitted_observations(t.ledger, t.host)


# Which rows repeat an image.

def duplicate_photo_rows(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.duplicate_photo_rows(Tables(spark, folder).ledger)


def unique_photo_rows(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.unique_photo_rows(Tables(spark, folder).ledger)


def keep_first_instance(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.keep_first_instance(Tables(spark, folder).ledger)


def flag_removed(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.flag_removed(Tables(spark, folder).ledger)


def flag_within_observation(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.flag_within_observation(Tables(spark, folder).ledger)


def flag_across_observations(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.flag_across_observations(Tables(spark, folder).ledger)


def flag_within_type(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.flag_within_type(Tables(spark, folder).ledger)


def flag_across_types(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.flag_across_types(Tables(spark, folder).ledger)


def observation_duplicate_flags(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.observation_duplicate_flags(Tables(spark, folder).ledger)


# Ledger integrity.

def ledger_validation(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.ledger_validation(Tables(spark, folder).ledger)


def false_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return integrity.false_duplicate_rows(t.ledger, t.host)


def genuine_duplication_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return integrity.genuine_duplication_summary(t.ledger, t.host)


def user_reupload_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return profiles.user_reupload_rate(t.ledger, t.host)


def image_reuse_distance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return places.image_reuse_distance(t.ledger, t.host)


# The landed feed.

def feed_observations(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_observations(Tables(spark, folder).features)


def current_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The current observation table, kept in a fresh work folder and updated by all landings."""
    return upsert_current_observations(Tables(spark, folder).features, new_work_dir(spark, "current_observations"), 0)


def feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Broken feed rules. Rows that break any are written apart; the others pass on unchanged."""
    work = new_work_dir(spark, "feed_validation")
    return feed.feed_validation(quarantine_features(Tables(spark, folder).features, f"{work}/clean", f"{work}/quarantined"))


def photo_rows(spark: SparkSession, folder: str) -> DataFrame:
    return feed.photo_rows(Tables(spark, folder).features)


def dropped_url_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return feed.dropped_url_tokens(Tables(spark, folder).features)


def photo_less_observations(spark: SparkSession, folder: str) -> DataFrame:
    return feed.photo_less_observations(Tables(spark, folder).features)


def moderation_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return feed.moderation_transitions(Tables(spark, folder).features)


def feed_version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_version_conflicts(Tables(spark, folder).features)


def landing_lag(spark: SparkSession, folder: str) -> DataFrame:
    return feed.landing_lag(Tables(spark, folder).features)


# Feed against ledger.

def unseen_photos(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger.unseen_photos(t.features, t.ledger)


def thumbnail_hashes(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.thumbnail_hashes(Tables(spark, folder).host)


def thumbnail_fetch_hash(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    results = fetch_thumbnails(t.features, t.ledger, t.host, new_work_dir(spark, "thumbnail_fetch_hash"))
    return results.select(t.layout.thumb_col, "status", "sha256", "ok", "uses")


def fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger.fetch_failures(t.features, t.ledger, t.host)


def fetch_backlog_by_landing(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger.fetch_backlog_by_landing(t.features, t.ledger)


def ledger_orphans(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger.ledger_orphans(t.ledger, t.features)


def ledger_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger.ledger_drift(t.ledger, t.features)


def ledger_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run against the folder's ledger (read-only base); the new batch,
    failures, CSV copy and report go to a fresh work folder."""
    t = Tables(spark, folder)
    work = new_work_dir(spark, "ledger_refresh")
    store = LedgerStore(spark, f"{work}/batches", base=(table_path(folder, "photo_ledger"),))
    refresh_ledger(t.features, store, f"{work}/out", host=t.host)
    return store.read_added()


# Regrouping and the export.

def observation_rows(spark: SparkSession, folder: str) -> DataFrame:
    return export.observation_rows(Tables(spark, folder).ledger)


def date_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return export.date_lookup(Tables(spark, folder).results)


def attach_dates(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return export.attach_dates(t.ledger, t.results)


def deduplicated_export(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return store_export(export.deduplicated_export(t.ledger, t.results), new_work_dir(spark, "deduplicated_export"))


def export_csv_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """The export published as one CSV file in a fresh work folder; returns the file's records."""
    t, work = Tables(spark, folder), new_work_dir(spark, "export_csv_bytes")
    return write_csv_file(export.deduplicated_export(t.ledger, t.results), f"{work}/export.csv", f"{work}/work",
                          t.layout.export_prefix + t.layout.record_id, list(t.layout.export_output_columns))


def genuine_export(spark: SparkSession, folder: str) -> DataFrame:
    """The export without failed fetches: rows hashed from an error page or an empty body
    are written apart, to be fetched again, before duplicates are judged."""
    t = Tables(spark, folder)
    work = new_work_dir(spark, "genuine_export")
    integrity.false_duplicate_rows(t.ledger, t.host).write.parquet(f"{work}/failed_fetches")
    return store_export(export.deduplicated_export(integrity.genuine_rows(t.ledger, t.host), t.results), f"{work}/export")


def daily_run(spark: SparkSession, folder: str, keep: str | None = None, create: bool = False) -> DataFrame:
    """Add the current feed's new photos to the kept ledger, then publish its report and export.

    Added batches and the ledger's CSV copy last in ``keep``; each run writes its other outputs to
    a folder of its own there. Without ``keep`` a fresh work folder is used. A missing ledger is
    started only with ``create``. Nothing is exported if the update fails.
    """
    t = Tables(spark, folder)
    root = keep.rstrip("/") if keep else new_work_dir(spark, "daily_run")
    run = f"{root}/run-{uuid.uuid4().hex[:12]}"
    store = LedgerStore(spark, f"{root}/batches", base=(table_path(folder, "photo_ledger"),), create=create)
    refresh_ledger(t.features, store, run, host=t.host, csv_dir=f"{root}/ledger_csv")
    return store_export(export.deduplicated_export(store.read(), t.results), f"{run}/export")


def first_run(spark: SparkSession, folder: str, keep: str | None = None) -> DataFrame:
    """Create the ledger from the whole current feed, where none exists yet in ``keep``.

    A run that was stopped before its ledger was complete starts again; an existing ledger
    makes it fail. Failed fetches, the CSV copy and the report are written beside the ledger.
    """
    t = Tables(spark, folder)
    root = keep.rstrip("/") if keep else new_work_dir(spark, "first_run")
    store = LedgerStore(spark, f"{root}/batches", create=True)
    if not store.read_added().isEmpty():
        raise FileExistsError(f"there is a ledger in {root}")
    refresh_ledger(t.features, store, f"{root}/first", host=t.host, csv_dir=f"{root}/ledger_csv")
    return store.read()


def export_with_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return export.export_with_flags(t.ledger, t.results)


def export_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return store_export(export.export_keep_first(t.ledger, t.results), new_work_dir(spark, "export_keep_first"))


def export_all_observations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return export.export_all_observations(t.ledger, t.results)


def export_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What the latest ledger batch changes in the export. The changes are merged into the
    export as it stood before that batch, and the result is written to a fresh work folder."""
    t = Tables(spark, folder)
    published = export.deduplicated_export(export.before_latest_batch(t.ledger), t.results)
    return merge_export(published, t.ledger, t.results, new_work_dir(spark, "export_changes"))


def export_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return export.export_loss_audit(t.ledger, t.results)


def keep_all_observations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    current_ids = feed.current_app_features(t.features).select(
        feed.record_id().alias(t.layout.record_id)
    )
    return export.keep_all_observations(current_ids, t.ledger)


# Streams. Each drains its source once and returns the maintained result.

def current_observations_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "current_observations_stream")
    return _current_stream(spark, _glob(folder, "habitat_features"), f"{work}/table", f"{work}/checkpoint")


def observation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed version of each observation with the time it was valid."""
    work = new_work_dir(spark, "observation_history")
    return _history_stream(spark, _glob(folder, "habitat_features"), work, f"{work}/checkpoint")


def ledger_refresh_stream(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    work = new_work_dir(spark, "ledger_refresh_stream")
    store = LedgerStore(spark, f"{work}/batches", base=(table_path(folder, "photo_ledger"),))
    return _refresh_stream(spark, _glob(folder, "habitat_features"), store, t.host, work, f"{work}/checkpoint")


def fetch_retry_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Requests for new thumbnails as landings arrive, with longer waits after each failure."""
    t = Tables(spark, folder)
    work = new_work_dir(spark, "fetch_retry_stream")
    return _retry_stream(spark, _glob(folder, "habitat_features"), t.ledger, t.host, work, f"{work}/checkpoint")


def duplication_summary_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "duplication_summary_stream")
    return _summary_stream(spark, _glob(folder, "photo_ledger"), work, f"{work}/checkpoint")


def repeat_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """New photos whose image the ledger already holds, with its first submission."""
    work = new_work_dir(spark, "repeat_alerts_stream")
    return _alerts_stream(spark, _glob(folder, "photo_ledger"), Tables(spark, folder).host, work, f"{work}/checkpoint")


def deduplicated_export_stream(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    work = new_work_dir(spark, "deduplicated_export_stream")
    return _export_stream(spark, _glob(folder, "photo_ledger"), t.results, work, f"{work}/checkpoint")


__all__ = sorted(
    name for name, value in list(globals().items())
    if callable(value) and getattr(value, "__module__", None) == __name__ and not name.startswith("_")
)
