"""Jobs on reused pictures, on ledgers that the tests make up."""

import datetime as dt

import pytest

from imprint.operators.duplicates import HOT_KEY_ROWS_CONF
from imprint.operators.reuse import conflicting_identifications, resubmitted_observations
from imprint.sources.tables import host_schema

ANIMAL, WATER = "LarvaFullBodyPhoto", "WaterSourcePhoto"
ERROR_PAGE = "2c26b46b68ffc68ff99b453c1d30413413422d706483bfa0f98a5e886266e7ae"  # of b"foo"


@pytest.fixture
def host(spark):
    return spark.createDataFrame([("u", 404, b"foo", "text/html", dt.datetime(2025, 1, 1))], host_schema())


def test_conflicting_names(spark, host):
    rows = [
        ("genera", ANIMAL, "Aedes", "null", "1", "a"), ("genera", "AbdomenCloseupPhoto", "Culex", "", "2", "b"), ("genera", ANIMAL, "Culex", "null", "3", "b"),
        ("species", ANIMAL, "Aedes", "aegypti", "1", "a"), ("species", ANIMAL, "Aedes", "albopictus", "1", "a"), ("species", ANIMAL, "Aedes", "null", "4", "null"),
        ("agree", ANIMAL, "Aedes", "aegypti", "1", "a"), ("agree", ANIMAL, "Aedes", "null", "2", "b"), ("agree", ANIMAL, "null", "x", "3", "b"),
        ("water", WATER, "Aedes", "null", "1", "a"), ("water", WATER, "Culex", "null", "2", "b"),
        (ERROR_PAGE, ANIMAL, "Aedes", "null", "1", "a"), (ERROR_PAGE, ANIMAL, "Culex", "null", "2", "b"),
    ]
    ledger = spark.createDataFrame(rows * 2, "ThumbnailSHA256Hash string, PhotoType string, Genus string, Species string, MosquitoHabitatMapperId string, Userid string")
    assert sorted(map(tuple, conflicting_identifications(ledger, host).collect())) == [
        ("genera", "Aedes", "null", 1, 1), ("genera", "Culex", "null", 2, 1),
        ("species", "Aedes", "aegypti", 1, 1), ("species", "Aedes", "albopictus", 1, 1), ("species", "Aedes", "null", 1, 1)]


@pytest.mark.parametrize("hot_rows", ["1", "1000"])
def test_resubmitted_observations(spark, host, hot_rows):
    observations = {
        "1": ("2024-01-01", "ab", "u"), "2": ("2024-01-02", "abc", "v"),
        "3": ("2024-01-03", "ab", "u"),      # the same pictures as 1
        "4": ("2024-01-04", "bc", "w"),      # only 2 holds both
        "5": ("2024-01-05", "ad", "w"),      # d is new
        "6": ("2024-01-06", "cd", "w"),      # spread over 2 and 5
        "7": ("null", "c", "v"),             # undated ones come last
        "8": ("2024-01-02", "e", "w"), "9": ("2024-01-01", "ef", "w"),  # dates decide, not ids
    }
    rows = [(image, o, user, at) for o, (at, images, user) in observations.items() for image in [*images, ERROR_PAGE]]
    ledger = spark.createDataFrame(rows * 2, "ThumbnailSHA256Hash string, MosquitoHabitatMapperId string, Userid string, MeasuredAt string")
    spark.conf.set(HOT_KEY_ROWS_CONF, hot_rows)
    try:
        got = sorted(map(tuple, resubmitted_observations(ledger, host).collect()))
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)
    assert got == [("3", "1", 2, 2, True), ("4", "2", 2, 3, False), ("7", "2", 1, 3, True), ("8", "9", 1, 2, True)]
