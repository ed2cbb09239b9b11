"""Two daily runs over a hand-worked feed, checked against values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from golden import RUN1, RUN2, feature_rows, host_rows, results_rows, url
from imprint.operators import clusters, duplicates, export, feed, profiles
from imprint.operators.summary import duplication_summary
from imprint.plans.jobs import refresh_ledger
from imprint.sinks.ledger_store import LedgerMissing, LedgerStore

DAY1 = dt.datetime(2024, 1, 20, 13, tzinfo=dt.timezone.utc)
DAY2 = dt.datetime(2024, 1, 21, 13, tzinfo=dt.timezone.utc)


def summary_tuple(ledger):
    r = duplication_summary(ledger).first()
    return (r.duplicate_photos, r.total_photos, r.duplicate_hashes, r.total_hashes,
            r.duplicate_observations, r.total_observations, r.duplicate_users, r.total_users)


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    store = LedgerStore(spark, f"{root}/ledger", create=True)
    host = host_rows(spark)
    day1 = feature_rows(spark, RUN1, DAY1)
    refresh_ledger(day1, store, f"{root}/run1", host=host, as_of="2024-01-20 13:00:00")
    ledger1 = spark.createDataFrame(store.read().collect(), store.read().schema)
    features2 = day1.unionByName(feature_rows(spark, RUN2, DAY2))
    outcome2 = refresh_ledger(features2, store, f"{root}/run2", host=host, as_of="2024-01-21 13:00:00")
    ledger2 = spark.createDataFrame(store.read().collect(), store.read().schema)
    return {"store": store, "ledger1": ledger1, "ledger2": ledger2, "features2": features2, "host": host,
            "root": root, "outcome2": outcome2, "day1": day1}


def export_ids_and_lists(spark, ledger):
    rows = export.deduplicated_export(ledger, results_rows(spark)).orderBy("mhm_MosquitoHabitatMapperId").collect()
    return [(r.mhm_MosquitoHabitatMapperId, r.mhm_LarvaFullBodyPhotoUrls, r.mhm_WaterSourcePhotoUrls,
             r.mhm_AbdomenCloseupPhotoUrls, r.mhm_publishDate) for r in rows]


def test_missing_ledger_fails_unless_created(spark, scratch):
    with pytest.raises(LedgerMissing):
        LedgerStore(spark, f"{scratch}/none").read()


def test_run1_summary(runs):
    assert summary_tuple(runs["ledger1"]) == (6, 16, 3, 13, 4, 9, 3, 5)


def test_run1_export(spark, runs):
    got = export_ids_and_lists(spark, runs["ledger1"])
    p = "2024-01-{:02d}T12:00:00"
    assert got == [
        ("1", url("a"), f"{url('c')}; {url('b')}", url("d"), p.format(1)),
        ("10", "", url("o"), "", "None"),
        ("2", "", url("g"), "", p.format(2)),
        ("4", "", "", url("j"), p.format(4)),
        ("5", "", url("k"), "", p.format(5)),
    ]


def test_run1_report_text(spark, runs):
    text = "\n".join(r.value for r in spark.read.text(f"{runs['root']}/run1/summary").collect())
    assert "as of 2024-01-20 13:00:00:" in text
    assert "Occurrences of image duplication: 6/16" in text
    assert "Number of unique Userids submitting duplicated images: 3/5" in text


def test_run1_variants(spark, runs):
    ledger = runs["ledger1"]
    removed = {r[0] for r in duplicates.flag_removed(ledger).where("removed").collect()}
    assert removed == {"2", "3", "4", "11"}
    flags = {r.MosquitoHabitatMapperId: r for r in duplicates.observation_duplicate_flags(ledger).collect()}
    assert {k for k, r in flags.items() if r.within_observation} == {"2", "11"}
    assert {k for k, r in flags.items() if r.within_type} == {"2", "11"}
    assert {k for k, r in flags.items() if r.across_observations} == {"3", "4"}
    assert {k for k, r in flags.items() if r.across_types} == {"3", "4"}
    running = profiles.user_running_duplicates(ledger).where(F.col("Userid") == "u1") \
        .orderBy("MeasuredAt").collect()
    assert [(r.MosquitoHabitatMapperId, r.running_duplicates) for r in running] == [("1", 0), ("2", 2), ("11", 4)]
    firsts = duplicates.keep_first_instance(ledger).collect()
    assert len(firsts) == 13
    kept_urls = [r.PhotoUrl for r in firsts]
    assert url("e") in kept_urls and url("h") in kept_urls and kept_urls.count(url("p")) == 1
    current_ids = feed.current_app_features(runs["day1"]).select(feed.record_id().alias("MosquitoHabitatMapperId"))
    assert export.keep_all_observations(current_ids, ledger).count() == 10


def test_run2_summary_and_fetches(runs):
    assert summary_tuple(runs["ledger2"]) == (8, 18, 4, 14, 5, 10, 4, 6)
    added = runs["ledger2"].where(F.col("_batch_id") == 1).select("PhotoUrl").collect()
    assert sorted(r[0] for r in added) == [url("q"), url("r")]


def test_run2_export(spark, runs):
    got = export_ids_and_lists(spark, runs["ledger2"])
    assert [g[0] for g in got] == ["1", "10", "4", "5"]
    assert got[0][2] == f"{url('c')}; {url('b')}"
    assert got[3][2] == f"{url('k')}; {url('q')}"


def test_run2_clusters(runs):
    rows = clusters.shared_image_clusters(runs["ledger2"]).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.cluster, set()).add(r.MosquitoHabitatMapperId)
    # i shows h's picture and r shows g's.
    assert sorted(map(sorted, groups.values())) == [["12", "2"], ["3", "4"]]


def test_run2_loss_audit(spark, runs):
    rows = export.export_loss_audit(runs["ledger2"], results_rows(spark)).collect()
    assert {r.MosquitoHabitatMapperId: (r.reason, r.photos, r.duplicate_photos) for r in rows} == {
        "2": ("only_duplicates", 3, 3), "3": ("only_duplicates", 1, 1), "8": ("no_coordinates", 1, 0),
        "9": ("no_date_row", 1, 0), "11": ("only_duplicates", 2, 2), "12": ("only_duplicates", 1, 1),
    }


def test_run2_provenance(runs):
    rows = profiles.image_provenance(runs["ledger2"]).collect()
    assert sorted((r.first_observation, r.first_user, r.first_measured_at, r.first_type, r.rows, r.later_observations) for r in rows) == [
        ("11", "u1", "2024-01-11T10:00:00", "WaterSourcePhoto", 2, 0),
        ("2", "u1", "2024-01-02T10:00:00", "WaterSourcePhoto", 2, 0),
        ("2", "u1", "2024-01-02T10:00:00", "WaterSourcePhoto", 2, 1),
        ("3", "u2", "2024-01-03T10:00:00", "LarvaFullBodyPhoto", 2, 1),
    ]


def test_run2_keep_first_export(spark, runs):
    rows = export.export_keep_first(runs["ledger2"], results_rows(spark)).collect()
    water = {r.mhm_MosquitoHabitatMapperId: r.mhm_WaterSourcePhotoUrls for r in rows}
    assert set(water) == {"1", "10", "11", "2", "3", "4", "5"}
    assert water["2"] == f"{url('e')}; {url('g')}" and water["11"] == url("p") and water["4"] == ""


def test_run2_export_flags(spark, runs):
    rows = export.export_with_flags(runs["ledger2"], results_rows(spark)).collect()
    flags = {r.mhm_MosquitoHabitatMapperId: tuple(r[f] for f in export.EXPORT_FLAGS) for r in rows}
    none = (False,) * 5
    # Record 4 lost i, which record 3 shows under another photo type.
    assert flags == {"1": none, "10": none, "5": none, "4": (True, False, True, False, True)}


def test_repeating_run2_changes_nothing(spark, runs):
    store = runs["store"]
    before = store.read().count()
    outcome = refresh_ledger(runs["features2"], store, f"{runs['root']}/run3", host=runs["host"])
    assert outcome.batch_path is None
    assert store.read().count() == before


def test_ledger_csv_copy(spark, runs):
    text = spark.read.text(f"{runs['root']}/run2/ledger_csv/*").collect()
    header = text[0].value if text[0].value.startswith('"ThumbnailSHA256Hash"') else None
    assert header is not None
    assert all(line.value.startswith('"') for line in text)
