"""Edge cases of the column rules, the CSV dialect and the date join."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from golden import feature_rows
from imprint.functions.columns import blank_missing, is_photo_token, sha256_hex, split_tokens, thumbnail_url
from imprint.operators.export import join_dates, regroup, to_export_layout
from imprint.operators.feed import landing_lag
from imprint.operators.summary import duplication_summary
from imprint.sinks.files import write_quoted_csv
from imprint.sources.tables import feature_property_names, feature_schema, ledger_schema


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col(F.col("v")).alias("out")).first().out


def test_split_keeps_empty_tokens_and_bare_semicolons(spark):
    assert one(spark, split_tokens, "a; ; b;c; ") == ["a", "", "b;c", ""]


@pytest.mark.parametrize("url,expected", [("abc", "abc/thumb.jpg"), ("", "/thumb.jpg"), ("a/b/", "a/b/thumb.jpg"),
                                          ("https://h/x/original.jpg", "https://h/x/thumb.jpg")])
def test_thumbnail_url(spark, url, expected):
    assert one(spark, thumbnail_url, url) == expected


def test_sha256_of_bytes_and_empty_body(spark):
    assert one(spark, sha256_hex, bytearray(b"abc"), "binary") == \
        "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    assert one(spark, sha256_hex, bytearray(b""), "binary") == \
        "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


@pytest.mark.parametrize("value,expected", [(None, ""), ("null", ""), ("nullable", "nullable"), ("None", "None")])
def test_blank_missing_matches_whole_cells(spark, value, expected):
    assert one(spark, blank_missing, value) == expected


@pytest.mark.parametrize("token,kept", [("Rejected", True), ("rejected", False), ("pending approval", False),
                                        ("https://h/annulled/original.jpg", False), ("", True)])
def test_photo_token_rule_is_case_sensitive_substring(spark, token, kept):
    assert one(spark, is_photo_token, token) is kept


def test_quoted_csv_dialect(spark, scratch):
    df = spark.createDataFrame([(" a ", 'q"x', None)], "a string, b string, c string")
    write_quoted_csv(df, f"{scratch}/csv", single_file=True)
    text = open(glob.glob(f"{scratch}/csv/part-*")[0], encoding="utf-8").read()
    assert text == '"a","b","c"\n" a ","q""x",""\n'


def ledger_rows(spark, rows):
    schema = ledger_schema()
    names = schema.fieldNames()
    full = []
    for r in rows:
        base = dict.fromkeys(names, "null")
        base.update(r)
        full.append(tuple(base[n] for n in names))
    return spark.createDataFrame(full, schema)


def test_first_attribute_keeps_missing_text_but_skips_nothing(spark):
    # Made-up rows: the larva row's Genus is the missing-value text and wins.
    rows = ledger_rows(spark, [
        {"MosquitoHabitatMapperId": "1", "PhotoType": "LarvaFullBodyPhoto", "Genus": "null", "PhotoUrl": "u1",
         "_batch_id": 0, "_pos": 1},
        {"MosquitoHabitatMapperId": "1", "PhotoType": "WaterSourcePhoto", "Genus": "Aedes", "PhotoUrl": "u2",
         "_batch_id": 0, "_pos": 0},
    ])
    assert regroup(rows).first().Genus == "null"


def test_empty_ledger_summary_is_zeros(spark):
    empty = spark.createDataFrame([], ledger_schema())
    assert tuple(duplication_summary(empty).first()) == (0,) * 8


def test_date_join_repeats_rows_and_rejects_shared_columns(spark):
    records = spark.createDataFrame([("7", "x")], "MosquitoHabitatMapperId string, Genus string")
    lookup = spark.createDataFrame([("7", "d1"), ("7", "d2")], "MosquitoHabitatMapperId string, measuredDate string")
    assert join_dates(records, lookup).count() == 2
    clash = lookup.withColumn("Genus", F.lit("y"))
    with pytest.raises(ValueError):
        join_dates(records, clash)


def test_export_keeps_zero_latitude_and_drops_blank(spark):
    # Made-up records with every export column present.
    from imprint.config import HABITAT_MAPPER as L
    cols = [c for c in L.export_columns if c not in ("Latitude", "Longitude")] + [L.latitude, L.longitude]
    base = {c: "v" for c in cols}
    rows = [dict(base, **{L.latitude: "0", L.record_id: "1"}), dict(base, **{L.latitude: "null", L.record_id: "2"})]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                               T.StructType([T.StructField(c, T.StringType()) for c in cols]))
    out = to_export_layout(df).collect()
    assert [r.mhm_MosquitoHabitatMapperId for r in out] == ["1"]
    assert out[0].mhm_Latitude == "0"


def test_stripping_the_name_fragment_must_not_merge_columns():
    from imprint.functions.columns import renamed_unique
    assert renamed_unique(["siteId", "mosquitohabitatmapperGenus"]) == ["siteId", "Genus"]
    with pytest.raises(ValueError):
        renamed_unique(["mosquitohabitatmapperGenus", "Genus"])


def test_ledger_with_a_misspelt_column_is_refused(spark, scratch):
    from imprint.sources.tables import read_ledger
    good = spark.createDataFrame([], ledger_schema())
    good.withColumnRenamed("Userid", "UserId").write.parquet(f"{scratch}/bad_ledger")
    with pytest.raises(ValueError):
        read_ledger(spark, f"{scratch}/bad_ledger")
    good.write.parquet(f"{scratch}/good_ledger")
    assert read_ledger(spark, f"{scratch}/good_ledger").columns == ledger_schema().fieldNames()


def test_import_keeps_the_stored_row_order(spark, scratch):
    from imprint.sinks.ledger_store import import_ledger
    full = ledger_rows(spark, [
        {"MosquitoHabitatMapperId": str(i), "PhotoUrl": f"u{i}", "ThumbnailSHA256Hash": f"h{i % 4}",
         "_batch_id": 0, "_pos": i} for i in range(10)
    ])
    text_only = full.drop("_batch_id", "_pos").orderBy("PhotoUrl")
    text_only.coalesce(1).write.parquet(f"{scratch}/old")
    text_only.coalesce(1).write.parquet(f"{scratch}/old2")
    imported = import_ledger(spark, f"{scratch}/old").collect()
    assert [r._pos for r in sorted(imported, key=lambda r: r.PhotoUrl)] == list(range(10))
    assert {r._batch_id for r in imported} == {0}
    both = import_ledger(spark, f"{scratch}/old*").collect()
    assert sorted(r._pos for r in both) == list(range(20))


def test_landing_lag_takes_the_least_time_that_exists(spark):
    landed = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)
    name = "mosquitohabitatmapperMeasuredAt"
    rows = feature_rows(spark, [(1, "u", None, None, None)] * 3 + [(2, "u", None, None, None)], landed).collect()
    # Made-up times: 30 February doesn't exist, the next day's time does.
    times = ["2024-02-30T10:00:00", "2024-03-01T12:00:00", "2024-03-01T18:00:00", "2024-02-30T10:00:00"]
    names = feature_property_names()
    dated = [(r.landed_at, r.type, r.geometry, tuple(t if n == name else r.properties[n] for n in names)) for r, t in zip(rows, times)]
    got = landing_lag(spark.createDataFrame(dated, feature_schema())).collect()
    assert [(r.MosquitoHabitatMapperId, r.lag_hours) for r in got] == [("1", 12.0)]
