"""The executor-side thumbnail fetcher with an injected transport (a made-up host, no network)."""

import datetime as dt
import hashlib
import os
import sys
import time

import pytest
from pyspark import cloudpickle

import golden
from golden import RUN1, feature_rows, thumb
from imprint.operators.summary import duplication_summary
from imprint.plans.jobs import refresh_ledger
from imprint.sinks.ledger_store import LedgerStore
from imprint.sources.http import fetch_and_hash, requests_made

# The transports below run on Python workers, which cannot import the test modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(golden)

# Made-up host contents: every golden thumbnail answers 200 except two that share one 404 page.
NOT_FOUND = b"<html>not found</html>"
BODIES = {thumb(x): (200, x.encode()) for x in "abcdeghjkmnop"}
BODIES[thumb("f")] = (200, b"e")
BODIES[thumb("h")] = (404, NOT_FOUND)
BODIES[thumb("i")] = (404, NOT_FOUND)


def transport(url: str):
    if url not in BODIES:
        raise ConnectionError(url)
    return BODIES[url]


def test_fetch_hashes_every_distinct_url_once(spark, scratch):
    urls = spark.createDataFrame([(thumb("a"),), (thumb("a"),), (thumb("h"),), (thumb("zz"),)], "u string")
    got = {r.url: r for r in fetch_and_hash(urls, "u", f"{scratch}/answers", transport, retries=1).collect()}
    assert set(got) == {thumb("a"), thumb("h"), thumb("zz")}
    assert got[thumb("a")].sha256 == hashlib.sha256(b"a").hexdigest() and got[thumb("a")].status == 200
    assert got[thumb("h")].status == 404
    assert got[thumb("zz")].status is None and got[thumb("zz")].sha256 is None


def test_refresh_over_http_keeps_failures_apart(spark, scratch):
    store = LedgerStore(spark, f"{scratch}/ledger", create=True)
    features = feature_rows(spark, RUN1, dt.datetime(2024, 1, 20, 13, tzinfo=dt.timezone.utc))
    outcome = refresh_ledger(features, store, f"{scratch}/run", transport=transport, parallelism=2)
    ledger = store.read()
    # The two 404 pages share a body, yet neither becomes a ledger row (and so no duplicate).
    assert ledger.where(ledger.PhotoUrl.contains("/h/") | ledger.PhotoUrl.contains("/i/")).count() == 0
    failures = {r.ThumbnailUrl: r.reason for r in spark.read.parquet(outcome.failures_path).collect()}
    assert failures == {thumb("h"): "http_404", thumb("i"): "http_404"}
    assert tuple(duplication_summary(ledger).first())[:4] == (4, 14, 2, 12)


@pytest.mark.parametrize("retries", [0, 2])
def test_flaky_transport_is_retried(spark, scratch, retries):
    calls = {"n": 0}

    def flaky(url):
        calls["n"] += 1
        if calls["n"] == 1:
            raise TimeoutError(url)
        return 200, b"x"

    urls = spark.createDataFrame([(thumb("x"),)], "u string").coalesce(1)
    row = fetch_and_hash(urls, "u", f"{scratch}/answers", flaky, retries=retries).first()
    assert (row.status == 200) is (retries > 0)


def recording(folder, crash_after=None):
    """A made-up host that logs the time of every request; it may end its worker process once."""
    def get(url):
        with open(f"{folder}/requests", "a", encoding="utf-8") as log:
            log.write(f"{time.monotonic()} {url}\n")
        if crash_after and len(open(f"{folder}/requests", encoding="utf-8").readlines()) == crash_after:
            os._exit(1)
        return (404 if url.endswith("3") else 200), url.encode()
    return get


def requests_in(folder):
    lines = [line.split() for line in open(f"{folder}/requests", encoding="utf-8")]
    return [float(t) for t, _ in lines], [url for _, url in lines]


def test_repeated_run_asks_for_no_answered_url_again(spark, scratch):
    urls = spark.createDataFrame([(f"u{i}",) for i in range(8)], "u string")
    fetched = fetch_and_hash(urls, "u", f"{scratch}/answers", recording(scratch, crash_after=5), parallelism=1)
    # The worker ends at the fifth request, so the action fails; the four answers before it are kept.
    with pytest.raises(Exception, match="crash|exited"):
        fetched.collect()
    got = {r.url: r for r in fetch_and_hash(urls, "u", f"{scratch}/answers", recording(scratch), parallelism=1).collect()}
    _, asked = requests_in(scratch)
    assert len(got) == 8 and got["u3"].status == 404 and got["u2"].sha256 == hashlib.sha256(b"u2").hexdigest()
    assert len(asked) == 9 and set(asked) == set(got)  # only the unanswered fifth was asked twice


def test_requests_keep_the_pause(spark, scratch):
    urls = spark.createDataFrame([(f"u{i}",) for i in range(5)], "u string").repartition(4)
    assert fetch_and_hash(urls, "u", f"{scratch}/answers", recording(scratch), parallelism=4, pause_s=0.2).count() == 5
    times, _ = requests_in(scratch)
    assert len(times) == 5 and all(b - a >= 0.2 for a, b in zip(times, times[1:]))


def test_the_record_shows_pause_and_requests_over_a_restart(spark, scratch):
    urls = spark.createDataFrame([(f"u{i}",) for i in range(6)], "u string")
    with pytest.raises(Exception, match="crash|exited"):
        fetch_and_hash(urls, "u", f"{scratch}/run", recording(scratch, crash_after=3), pause_s=0.3).collect()
    assert fetch_and_hash(urls, "u", f"{scratch}/run", recording(scratch), pause_s=0.3).count() == 6
    made = requests_made(spark, f"{scratch}/run").orderBy("started_at").collect()
    assert [r.url for r in made] == requests_in(scratch)[1] and len(made) == 7
    assert all(b.started_at - a.started_at >= 0.3 for a, b in zip(made, made[1:]))


def test_a_stopped_run_goes_on_and_failures_are_asked_for_by_the_next(spark, scratch):
    features = feature_rows(spark, RUN1, dt.datetime(2024, 1, 20, 13, tzinfo=dt.timezone.utc))
    store = LedgerStore(spark, f"{scratch}/ledger", create=True)
    asked = []

    def run(get):
        outcome = refresh_ledger(features, store, f"{scratch}/run", transport=get, parallelism=1)
        asked.append(sorted(r.url for r in requests_made(spark, outcome.requests_path).collect()))
        return outcome

    def stopping(url):
        if url == thumb("k"):
            os._exit(1)
        return transport(url)

    with pytest.raises(Exception, match="crash|exited"):
        run(stopping)
    assert store.read().count() == 0
    first = run(transport)
    assert len(asked[0]) == len(set(asked[0])) + 1 and store.read().count() == 14  # only k was asked for twice
    csv = [r.value for r in spark.read.text(first.csv_path).collect()]
    run(transport)
    assert asked[1] == [thumb("h"), thumb("i")] and store.read().count() == 14
    assert [r.value for r in spark.read.text(first.csv_path).collect()] == csv and len(csv) == 15
