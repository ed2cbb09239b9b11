"""Bucketed tables of the streams: only touched buckets are read and written, and a replay changes nothing."""

import os

from imprint.streaming.buckets import BUCKET, BucketTable


def test_touched_buckets_only(spark, scratch):
    table = BucketTable(spark, f"{scratch}/t", "k string, n long", ["k"], buckets=5)
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "k string, n long")
    everything = rows(*((str(i), i) for i in range(40)))
    table.write(0, everything, table.touched(everything))
    own = table.touched(rows(("7", 0)))
    inside = {r.k for r in table.read(buckets=own).collect()}
    assert len(own) == 1 and "7" in inside and len(inside) < 40
    changed = lambda: table.read(1, own).where("k <> '7'").unionByName(rows(("7", 700)))
    for _ in range(2):  # the second time as if replayed
        table.write(1, changed(), own)
        assert sorted(map(tuple, table.read().collect())) == sorted((str(i), 700 if i == 7 else i) for i in range(40))
    assert [n for n in os.listdir(f"{scratch}/t/rows/epoch-1") if n.startswith(BUCKET)] == [f"{BUCKET}={own[0]}"]
    # A bucket that loses all its rows is empty from then on.
    table.write(2, table.read(2, own).limit(0), own)
    assert {r.k for r in table.read().collect()} == {str(i) for i in range(40)} - inside
