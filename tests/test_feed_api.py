"""The date-sliced feed source with an injected transport (made-up API answers, no network)."""

import datetime as dt
import json
import sys

import pytest
from pyspark import cloudpickle

import golden
from golden import RUN1, feature_rows
from imprint.sources.feed_api import AnswerTooLarge, date_feed, date_slices, register_feed_source

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(golden)

LANDED = dt.datetime(2024, 1, 20, 13, tzinfo=dt.timezone.utc)


def test_slices_cover_the_range_without_overlap():
    slices = date_slices("2024-01-01", "2024-01-11", 5)
    assert [(s.start, s.end) for s in slices] == [("2024-01-01", "2024-01-05"), ("2024-01-06", "2024-01-10"),
                                                  ("2024-01-11", "2024-01-11")]


def test_sliced_source_returns_every_feature_once(spark):
    expected = feature_rows(spark, RUN1, LANDED)
    features = [{"type": r.type, "geometry": r.geometry.asDict(), "properties": r.properties.asDict()}
                for r in expected.collect()]
    # Made-up API: it selects by a date of its own, apart from MeasuredAt, both bounds included.
    own = {f["properties"]["mosquitohabitatmapperMosquitoHabitatMapperId"]: f"2024-01-{i % 31 + 1:02d}" for i, f in enumerate(features)}

    def transport(url, params):
        found = [f for f in features if params["startdate"] <= own[f["properties"]["mosquitohabitatmapperMosquitoHabitatMapperId"]] <= params["enddate"]]
        return json.dumps({"type": "FeatureCollection", "features": found}).encode()

    name = register_feed_source(spark, transport, name="habitat_feed_test")
    got = (spark.read.format(name).option("url", "https://api.invalid/search")
           .option("start", "2024-01-01").option("end", "2024-01-31").option("slice_days", "4")
           .option("landed_at", "2024-01-20T13:00:00+00:00").load())
    assert got.rdd.getNumPartitions() == 8
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@pytest.mark.parametrize("days", [1, 4, 400])
def test_date_feed_is_whole_however_it_is_split(spark, days):
    # Made-up rows: dates at slice edges, a repeated row, one outside the range, undated ones.
    dates = ["2024-01-04", "2024-01-05", "2024-01-05", "2024-01-31", "2023-12-31", None, "2024-02-30"]
    rows = [{"measuredDate": d, "createDate": "c", "data": {"mosquitohabitatmapperMeasuredAt": "2024-01-09T00:00:00"}} for d in dates]

    def transport(url, params):
        assert params["geojson"] == "FALSE"
        real = lambda d: d and d != "2024-02-30"
        return json.dumps({"results": [r for r in rows if not real(r["measuredDate"])
                                       or params["startdate"] <= r["measuredDate"] <= params["enddate"]]}).encode()

    name = register_feed_source(spark, transport, name=f"habitat_feed_split{days}") + "_dates"
    got = (spark.read.format(name).option("url", "u").option("start", "2024-01-01").option("end", "2024-01-31")
           .option("slice_days", str(days)).load().collect())
    assert sorted(str(r.measuredDate) for r in got) == sorted(str(d) for d in dates if d != "2023-12-31")


def test_undated_features_come_once(spark):
    body = json.dumps({"features": [{"type": "Feature", "geometry": None, "properties": {}}]}).encode()
    name = register_feed_source(spark, lambda url, params: body, name="habitat_feed_undated")
    assert spark.read.format(name).option("url", "u").option("start", "2024-01-01").option("end", "2024-01-09") \
        .option("slice_days", "2").load().count() == 1


def test_numbers_keep_source_text(spark):
    props = {"mosquitohabitatmapperMeasuredAt": "2024-01-02T00:00:00"}
    body = ('{"features": [{"type": "Feature", "geometry": null, "properties": '
            + json.dumps(props)[:-1] + ', "mosquitohabitatmapperMeasurementLatitude": 1.50, '
            '"mosquitohabitatmapperGlobeTeams": true}}]}').encode()
    name = register_feed_source(spark, lambda url, params: body, name="habitat_feed_numbers")
    row = (spark.read.format(name).option("url", "u").option("start", "2024-01-01").option("end", "2024-01-03")
           .load().first())
    assert row.properties.mosquitohabitatmapperMeasurementLatitude == "1.50"
    assert row.properties.mosquitohabitatmapperGlobeTeams == "true"


# A made-up service: (measuredDate, MeasuredAt) of its records. Either date may be missing, the last
# two records are equal, and two undated ones are too.
RECORDS = [
    ("2024-01-01", "2024-01-01T08:00:00"), ("2024-01-02", None), ("2024-01-05", "2024-01-09T08:00:00"), ("2024-01-31", None),
    (None, "2024-01-03T08:00:00"), (None, None), (None, None), ("2024-02-30", "2024-01-20T08:00:00"), ("2023-12-31", "2024-01-04T08:00:00"),
    ("2024-01-17", None), ("2024-01-17", None),
]


def service(most):
    """It selects by measuredDate, puts undated records in every answer and gives ``most`` at once."""
    def get(url, params):
        undated = (None, "2024-02-30")
        found = [r for r in RECORDS if r[0] in undated or params["startdate"] <= r[0] <= params["enddate"]]
        if len(found) > most:
            raise AnswerTooLarge
        if params["geojson"] == "FALSE":
            return json.dumps({"results": [{"measuredDate": d, "data": {"mosquitohabitatmapperMeasuredAt": m}} for d, m in found]}).encode()
        return json.dumps({"features": [{"type": "Feature", "properties": {"mosquitohabitatmapperMeasuredAt": m}} for _, m in found]}).encode()
    return get


@pytest.mark.parametrize(("days", "most"), [(400, 99), (1, 99), (7, 99), (400, 6), (7, 6)])
def test_every_record_comes_once_whatever_its_dates(spark, days, most):
    name = register_feed_source(spark, service(most), name=f"habitat_feed_service{days}_{most}")
    want = [r for r in RECORDS if r[0] != "2023-12-31"]
    features = spark.read.format(name).option("url", "u").option("start", "2024-01-01").option("end", "2024-01-31") \
        .option("slice_days", str(days)).load()
    assert sorted(str(r.properties.mosquitohabitatmapperMeasuredAt) for r in features.collect()) == sorted(str(m) for _, m in want)
    dates = date_feed(spark, "u", "2024-01-01", "2024-01-31", days, name)
    assert sorted((str(r.measuredDate), str(r.MeasuredAt)) for r in dates.collect()) == sorted((str(d), str(m)) for d, m in want)


def test_a_day_that_is_too_large_fails_instead_of_leaving_a_gap(spark):
    name = register_feed_source(spark, service(5), name="habitat_feed_full")
    with pytest.raises(Exception, match="AnswerTooLarge"):
        date_feed(spark, "u", "2024-01-01", "2024-01-31", 7, name).collect()
