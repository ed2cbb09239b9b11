"""Streams: a restart continues where it stopped, a replayed landing adds nothing, and the
final state equals the batch job over everything landed."""

import datetime as dt
import os

import pytest

from golden import RUN1, RUN2, feature_rows, host_rows, results_rows
from imprint.operators.export import deduplicated_export
from imprint.operators.feed import current_observations
from imprint.operators.summary import duplication_summary
from imprint.plans.jobs import refresh_ledger
from imprint.sinks.ledger_store import LedgerStore
from imprint.streaming.alerts import repeat_alerts_stream
from imprint.streaming.export import deduplicated_export_stream
from imprint.streaming.summary import duplication_summary_stream

DAY1 = dt.datetime(2025, 3, 1, 13, tzinfo=dt.timezone.utc)
DAY2 = dt.datetime(2025, 3, 2, 13, tzinfo=dt.timezone.utc)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


@pytest.mark.parametrize("buckets", [1, 7])
def test_summary_and_export_streams_match_batch_after_restart(spark, scratch, buckets):
    store = LedgerStore(spark, f"{scratch}/ledger", create=True)
    host, results = host_rows(spark), results_rows(spark)
    day1 = feature_rows(spark, RUN1, DAY1)
    refresh_ledger(day1, store, f"{scratch}/r1", host=host)
    refresh_ledger(day1.unionByName(feature_rows(spark, RUN2, DAY2)), store, f"{scratch}/r2", host=host)
    ledger = store.read()
    landing = f"{scratch}/ledger_landing"
    land(ledger.where("_batch_id = 0"), landing, "b0")
    work, ckpt = f"{scratch}/sum", f"{scratch}/sum_ckpt"
    first = duplication_summary_stream(spark, f"{landing}/*", work, ckpt, buckets=buckets).first()
    assert tuple(first) == (6, 16, 3, 13, 4, 9, 3, 5)
    ework, eckpt = f"{scratch}/exp", f"{scratch}/exp_ckpt"
    before = deduplicated_export_stream(spark, f"{landing}/*", results, ework, eckpt, buckets=buckets)
    assert before.where("mhm_MosquitoHabitatMapperId = '2'").count() == 1
    land(ledger.where("_batch_id = 1"), landing, "b1")
    final = duplication_summary_stream(spark, f"{landing}/*", work, ckpt, buckets=buckets)
    assert tuple(final.first()) == tuple(duplication_summary(ledger).first())
    report = "\n".join(r.value for r in spark.read.text(f"{work}/report").collect())
    assert "Occurrences of image duplication: 8/18" in report
    after = deduplicated_export_stream(spark, f"{landing}/*", results, ework, eckpt, buckets=buckets)
    assert same_rows(after, deduplicated_export(ledger, results))
    assert after.where("mhm_MosquitoHabitatMapperId = '2'").count() == 0  # withdrawn: a new copy arrived


def test_alerts_continue_after_restart(spark, scratch):
    store = LedgerStore(spark, f"{scratch}/ledger", create=True)
    host, landing = host_rows(spark), f"{scratch}/landing"
    day1 = feature_rows(spark, RUN1, DAY1)
    refresh_ledger(day1, store, f"{scratch}/r1", host=host)
    refresh_ledger(day1.unionByName(feature_rows(spark, RUN2, DAY2)), store, f"{scratch}/r2", host=host)
    run = lambda: repeat_alerts_stream(spark, f"{landing}/*", host, f"{scratch}/work", f"{scratch}/ckpt")
    land(store.read().where("_batch_id = 0"), landing, "b0")
    assert sorted(r.MosquitoHabitatMapperId for r in run().collect()) == ["11", "2", "4"]
    land(store.read().where("_batch_id = 1"), landing, "b1")
    run()
    alerts = run()  # nothing new has landed
    late = alerts.where("_batch_id = 1").collect()
    assert alerts.count() == 4 and len(late) == 1
    assert (late[0].MosquitoHabitatMapperId, late[0].first_batch, late[0].first_observation, late[0].first_user,
            late[0].same_user) == ("12", 0, "2", "u1", False)
