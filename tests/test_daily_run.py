"""The lasting daily run and the export without failed fetches, against the plain export's reference SQL."""

from importlib import resources

import duckdb
import pytest

from imprint.functions.columns import EMPTY_SHA256
from imprint.plans import catalog
from imprint.sinks.ledger_store import LedgerMissing

EXPORT_SQL = (resources.files("imprint.plans") / "sql" / "deduplicated_export.sql").read_text()


def export_of(ledger_sql: str, folder: str) -> list[tuple]:
    """The export's reference SQL over another ledger."""
    con = duckdb.connect()
    for name in ("habitat_results", "thumbnails"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    con.execute(f"CREATE VIEW photo_ledger AS {ledger_sql}")
    return sorted(con.sql(EXPORT_SQL).fetchall())


def test_genuine_export_leaves_failed_fetches_out(spark, odd_dir):
    genuine = f"""SELECT * FROM read_parquet('{odd_dir}/photo_ledger.parquet') WHERE ThumbnailSHA256Hash <> '{EMPTY_SHA256}'
                  AND ThumbnailSHA256Hash NOT IN (SELECT sha256(content) FROM thumbnails WHERE status <> 200)"""
    assert sorted(map(tuple, catalog.genuine_export(spark, odd_dir).collect())) == export_of(genuine, odd_dir)


def test_daily_run_lasts_and_a_second_run_adds_nothing(spark, odd_dir, scratch):
    first = sorted(map(tuple, catalog.daily_run(spark, odd_dir, keep=scratch).collect()))
    added = spark.read.parquet(f"{scratch}/batches").count()
    assert added > 0
    ledger = f"""SELECT * FROM read_parquet('{odd_dir}/photo_ledger.parquet') UNION ALL BY NAME
                 SELECT * FROM read_parquet('{scratch}/batches/*/*.parquet', hive_partitioning = true)"""
    assert first == export_of(ledger, odd_dir)
    assert sorted(map(tuple, catalog.daily_run(spark, odd_dir, keep=scratch).collect())) == first
    assert spark.read.parquet(f"{scratch}/batches").count() == added


def test_first_run_creates_the_ledger_once(spark, odd_dir, scratch):
    created = catalog.first_run(spark, odd_dir, keep=scratch)
    host = f"(SELECT DISTINCT url, sha256(content) AS sha FROM read_parquet('{odd_dir}/thumbnails.parquet') WHERE status = 200)"
    photos = (resources.files("imprint.plans") / "sql" / "photo_rows.sql").read_text()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW habitat_features AS SELECT * FROM read_parquet('{odd_dir}/habitat_features.parquet')")
    want = con.sql(f"SELECT PhotoUrl, sha FROM ({photos}) p JOIN {host} h ON p.ThumbnailUrl = h.url").fetchall()
    assert sorted(map(tuple, created.select("PhotoUrl", "ThumbnailSHA256Hash").collect())) == sorted(want) != []
    assert created.select("_batch_id").distinct().collect()[0][0] == 0
    with pytest.raises(FileExistsError):
        catalog.first_run(spark, odd_dir, keep=scratch)


def test_a_missing_ledger_is_started_only_if_asked_for(spark, odd_dir, scratch, tmp_path):
    for name in ("habitat_features", "habitat_results", "thumbnails"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{odd_dir}/{name}.parquet")
    with pytest.raises(LedgerMissing):
        catalog.daily_run(spark, str(tmp_path), keep=scratch)
    assert catalog.daily_run(spark, str(tmp_path), keep=scratch, create=True).count() > 0
