"""The writing steps around jobs: published export, export merge by id, quarantine, current table."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from golden import RUN1, RUN2, feature_rows, host_rows, results_rows
from imprint.operators.export import apply_export_changes, before_latest_batch, deduplicated_export, export_changes
from imprint.operators.feed import current_observations, feed_validation
from imprint.plans.jobs import (
    fetch_thumbnails,
    merge_export,
    publish_export,
    quarantine_features,
    refresh_ledger,
    upsert_current_observations,
)
from imprint.sinks.files import CSV_READ_OPTIONS
from imprint.sinks.ledger_store import LedgerStore

DAY1 = dt.datetime(2024, 1, 20, 13, tzinfo=dt.timezone.utc)
DAY2 = dt.datetime(2024, 1, 21, 13, tzinfo=dt.timezone.utc)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def two_runs(spark, scratch):
    store = LedgerStore(spark, f"{scratch}/ledger", create=True)
    host = host_rows(spark)
    day1 = feature_rows(spark, RUN1, DAY1)
    refresh_ledger(day1, store, f"{scratch}/r1", host=host)
    refresh_ledger(day1.unionByName(feature_rows(spark, RUN2, DAY2)), store, f"{scratch}/r2", host=host)
    return store.read()


def test_published_export_is_sorted_quoted_csv(spark, scratch):
    ledger, results = two_runs(spark, scratch), results_rows(spark)
    publish_export(ledger, results, f"{scratch}/export", single_file=True)
    text = open(glob.glob(f"{scratch}/export/part-*")[0], encoding="utf-8").read().splitlines()
    assert text[0].startswith('"mhm_protocol","mhm_measuredDate"')
    back = spark.read.options(**CSV_READ_OPTIONS).csv(f"{scratch}/export")
    ids = [r.mhm_MosquitoHabitatMapperId for r in back.collect()]
    assert ids == ["1", "10", "4", "5"]
    assert same_rows(back.na.fill(""), deduplicated_export(ledger, results))


def test_export_changes_merge_into_published_copy(spark, scratch):
    ledger, results = two_runs(spark, scratch), results_rows(spark)
    before = deduplicated_export(ledger.where("_batch_id < 1"), results)
    after = deduplicated_export(ledger, results)
    changes = export_changes(ledger, results)
    kinds = {r.mhm_MosquitoHabitatMapperId: r.change for r in changes.collect()}
    assert kinds == {"2": "removed", "5": "changed"}
    assert same_rows(apply_export_changes(before, after, changes), after)


def test_merged_export_is_written(spark, scratch):
    ledger, results = two_runs(spark, scratch), results_rows(spark)
    published = deduplicated_export(before_latest_batch(ledger), results)
    changes = merge_export(published, ledger, results, f"{scratch}/merged")
    assert {r.change for r in changes.collect()} == {"removed", "changed"}
    assert same_rows(spark.read.parquet(f"{scratch}/merged/export"), deduplicated_export(ledger, results))


def test_failed_thumbnails_are_written_apart(spark, scratch):
    store = LedgerStore(spark, f"{scratch}/ledger", create=True)
    results = fetch_thumbnails(feature_rows(spark, RUN1, DAY1), store.read(), host_rows(spark, "abcde"), f"{scratch}/fetch")
    failed = {r.ThumbnailUrl: r.reason for r in spark.read.parquet(f"{scratch}/fetch/failures").collect()}
    assert results.where("ok").count() == 5 and set(failed.values()) == {"missing"}
    assert set(failed) == {r.ThumbnailUrl for r in results.where("not ok").collect()}


def test_quarantine_splits_features(spark, scratch):
    feats = feature_rows(spark, RUN1, DAY1)
    quarantine_features(feats, f"{scratch}/clean", f"{scratch}/bad")
    clean, bad = spark.read.parquet(f"{scratch}/clean"), spark.read.parquet(f"{scratch}/bad")
    assert same_rows(clean.unionByName(bad.drop("rules")), feats)
    assert feed_validation(clean).count() == 0
    broken = {r.MosquitoHabitatMapperId: sorted(r.rules) for r in bad.select(
        F.col("properties.mosquitohabitatmapperMosquitoHabitatMapperId").alias("MosquitoHabitatMapperId"), "rules").collect()}
    assert broken == {"8": ["bad_latitude"]}


def test_current_table_upsert_is_idempotent(spark, scratch):
    day1, day2 = feature_rows(spark, RUN1, DAY1), feature_rows(spark, RUN2, DAY2)
    table = f"{scratch}/current"
    upsert_current_observations(day2, table, 0)
    upsert_current_observations(day1, table, 1)          # a late, older landing
    final = upsert_current_observations(day2, table, 2)  # the same landing again
    assert same_rows(final, current_observations(day1.unionByName(day2)))


def test_published_export_parts_read_in_order(spark, scratch):
    ledger, results = two_runs(spark, scratch), results_rows(spark)
    publish_export(ledger, results, f"{scratch}/parts")
    ids = []
    for part in sorted(glob.glob(f"{scratch}/parts/part-*")):
        lines = open(part, encoding="utf-8").read().splitlines()[1:]
        ids += [line.split('","')[19] for line in lines]
    assert ids == sorted(ids) == ["1", "10", "4", "5"]
