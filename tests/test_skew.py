"""One picture holding a third of all rows: results stay exact and its rows never shuffle to one task."""

import pytest
from pyspark.sql import functions as F

from imprint.operators.clusters import join_labels, shared_image_clusters
from imprint.operators.duplicates import duplicate_photo_rows, with_copies
from imprint.operators.running import with_running_total
from imprint.operators.summary import duplication_summary
from imprint.sources.tables import ledger_schema

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "imprint.hotKeyRows": "100",
}


@pytest.fixture
def skew_conf(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def hot_ledger(spark, n=3000):
    names = ledger_schema().fieldNames()
    rows = []
    for i in range(n):
        r = dict.fromkeys(names, "null")
        # A third of the rows share one picture (say, a host's error page); the rest are unique,
        # except every tenth row, which repeats its neighbour's picture.
        h = "hot" if i % 3 == 0 else f"h{i - i % 10}" if i % 10 == 1 else f"h{i}"
        r.update(ThumbnailSHA256Hash=h, MosquitoHabitatMapperId=str(i // 2), Userid=f"u{i % 7}",
                 PhotoType="WaterSourcePhoto", PhotoUrl=f"p{i}", _batch_id=0, _pos=i)
        rows.append(tuple(r[c] for c in names))
    return spark.createDataFrame(rows, ledger_schema()).repartition(16)


def expected_summary(df):
    rows = [(r.ThumbnailSHA256Hash, r.MosquitoHabitatMapperId, r.Userid) for r in df.collect()]
    counts = {}
    for h, _, _ in rows:
        counts[h] = counts.get(h, 0) + 1
    dup = [r for r in rows if counts[r[0]] > 1]
    return (len(dup), len(rows), len({r[0] for r in dup}), len(counts),
            len({r[1] for r in dup}), len({r[1] for r in rows}), len({r[2] for r in dup}), len({r[2] for r in rows}))


def test_hot_hash_is_split_and_exact(spark, skew_conf):
    ledger = hot_ledger(spark)
    summary = duplication_summary(ledger)
    assert tuple(summary.first()) == expected_summary(ledger)
    rows = duplicate_photo_rows(ledger)
    assert rows.where("ThumbnailSHA256Hash = 'hot'").count() == 1000
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    # Automatic broadcasts are off, so a broadcast join here is the hot-key split.
    assert "isFinalPlan=true" in plan and "BroadcastHashJoin" in plan and "SortMergeJoin" in plan


def test_hot_hash_rows_reach_many_tasks(spark, skew_conf):
    ledger = hot_ledger(spark)
    per_task = with_copies(ledger).where("ThumbnailSHA256Hash = 'hot'") \
        .groupBy(F.spark_partition_id().alias("task")).count().collect()
    # Rows of the hot picture stay in the tasks that read them instead of meeting in one.
    assert len(per_task) > 1 and max(r["count"] for r in per_task) < 1000


def test_one_large_cluster_reaches_many_tasks(spark, skew_conf):
    clusters = shared_image_clusters(hot_ledger(spark)).collect()
    # Two of three records show the hot picture or are linked to one that does; the smallest id names them.
    sizes = {r.cluster: r["size"] for r in clusters}
    members = {}
    for r in clusters:
        members.setdefault(r.cluster, []).append(r.MosquitoHabitatMapperId)
    assert all(min(ids) == c and len(ids) == sizes[c] for c, ids in members.items())
    assert max(sizes.values()) >= 1000
    rows = spark.range(3000).select(F.col("id").cast("string").alias("record"), F.when(F.col("id") % 3 > 0, "big").otherwise(
        F.col("id").cast("string")).alias("label")).repartition(16)
    joined = join_labels(rows, rows.groupBy("label").count())
    per_task = joined.where("label = 'big'").groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"), F.max("count").alias("size")).collect()
    assert len(per_task) > 1 and sum(r.n for r in per_task) == 2000 and {r["size"] for r in per_task} == {2000}


def test_running_total_of_one_large_group_spreads_over_tasks(spark):
    rows = [("big", "null", f"{i:04d}", i % 5) for i in range(3000)] + [(None, "t", "1", 2), (None, "t", "0", 3), ("small", "t", "9", 7)]
    df = spark.createDataFrame(rows, "g string, m string, id string, n long").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert df.repartitionByRange("g", "m", "id").where("g = 'big'").select(F.spark_partition_id()).distinct().count() > 3
        got = {(r.g, r.id): r.total for r in with_running_total(df, "g", ["m", "id"], "n", "total").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want, total = {}, 0
    for g, _, i, n in rows[:3000]:
        total += n
        want[g, i] = total
    assert got == want | {(None, "0"): 3, (None, "1"): 5, ("small", "9"): 7}
