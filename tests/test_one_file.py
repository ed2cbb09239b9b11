"""The single CSV file, byte for byte. All texts are made up."""

import pytest

from imprint.plans import catalog
from imprint.sinks.one_file import write_csv_file

TEXTS = ["plain", 'a "quoted" word', " padded ", "back\\slash", "line\nbreak", "cr\r\n", "comma,", "", None, "Ωé漢🦟", "null", '"']


@pytest.mark.parametrize("parts", [1, 6])
def test_file_holds_exactly_the_records(spark, scratch, parts):
    rows = [(k, t) for k in ("10", "2", "é", "Z", "a") for t in TEXTS] + [("2", "plain")]
    df = spark.createDataFrame(rows, "id string, `a.b` string").repartition(parts)
    got = write_csv_file(df, f"{scratch}/out.csv", f"{scratch}/work", "id")
    quote = lambda s: '"' + (s or "").replace('"', '""') + '"'
    records = sorted((i.encode(), f"{quote(i)},{quote(t)}\n".encode()) for i, t in rows)
    want = [b'"id","a.b"\n', *(r for _, r in records)]
    assert [bytes(r.bytes) for r in got.orderBy("record").collect()] == want
    assert [r.record for r in got.orderBy("record").collect()] == list(range(len(want)))
    assert open(f"{scratch}/out.csv", "rb").read() == b"".join(want)


def test_empty_table_gives_a_header(spark, scratch):
    write_csv_file(spark.createDataFrame([], "id string"), f"{scratch}/out.csv", f"{scratch}/work", "id")
    assert open(f"{scratch}/out.csv", "rb").read() == b'"id"\n'


def test_published_export_has_every_row(spark, odd_dir):
    got = catalog.export_csv_bytes(spark, odd_dir)
    assert got.count() == catalog.deduplicated_export(spark, odd_dir).count() + 1
