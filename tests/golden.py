"""A small hand-worked feed: made up for the tests, not real observations.

``@x`` stands for https://img.example.org/x/original.jpg. Its thumbnail body
is the UTF-8 text ``x``, except that f has e's bytes, i has h's and r has
g's, so those pairs are the same picture.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from imprint.sources.tables import feature_property_names, feature_schema, host_schema, results_schema

APP = "GLOBE Observer App"
SAME_BYTES = {"f": "e", "i": "h", "r": "g"}


def url(x: str) -> str:
    return f"https://img.example.org/{x}/original.jpg"


def thumb(x: str) -> str:
    return f"https://img.example.org/{x}/thumb.jpg"


# id, user, larva, water, abdomen (lists as token tuples; None for no list)
RUN1 = [
    (1, "u1", ("a",), ("c", "b"), ("d",)),
    (2, "u1", None, ("e", "f", "g"), None),
    (3, "u2", ("h",), None, None),
    (4, "u3", None, ("i",), ("j",)),
    (5, "u3", ("rejected",), ("pending approval", "k"), None),
    (6, "u4", None, None, None),
    (7, "u4", ("a",), None, None),
    (8, "u4", None, ("m",), None),
    (9, "u5", None, ("n",), None),
    (10, "u5", None, ("annulled", "o"), None),
    (11, "u1", None, ("p", "p"), None),
]

RUN2 = [
    (1, "u1", ("a",), ("c", "rejected"), ("d",)),
    *[r for r in RUN1[1:4]],
    (5, "u3", ("rejected",), ("q", "k"), None),
    *RUN1[5:],
    (12, "u6", None, ("a", "r"), None),
]


def _list(tokens):
    if tokens is None:
        return None
    return "; ".join(t if t in ("rejected", "pending approval") else url(t) for t in tokens)


def feature_rows(spark: SparkSession, observations, landed_at: dt.datetime):
    names = feature_property_names()
    rows = []
    for oid, user, larva, water, abdomen in observations:
        props = dict.fromkeys(names)
        props.update({
            "protocol": "mosquito_habitat_mapper",
            "organizationId": "17", "organizationName": "Test Org", "siteId": "5", "siteName": "Pond",
            "mosquitohabitatmapperDataSource": "Legacy Upload" if oid == 7 else APP,
            "mosquitohabitatmapperMeasuredAt": f"2024-01-{oid:02d}T10:00:00",
            "mosquitohabitatmapperLarvaFullBodyPhotoUrls": _list(larva),
            "mosquitohabitatmapperWaterSourcePhotoUrls": _list(water),
            "mosquitohabitatmapperAbdomenCloseupPhotoUrls": _list(abdomen),
            "mosquitohabitatmapperMeasurementLatitude": None if oid == 8 else "12.50",
            "mosquitohabitatmapperMeasurementLongitude": "-3.25",
            "mosquitohabitatmapperMosquitoHabitatMapperId": str(oid),
            "mosquitohabitatmapperUserid": user,
            "mosquitohabitatmapperGenus": "Aedes",
        })
        rows.append((landed_at, "Feature", ("Point", [1.0, 2.0]), tuple(props[n] for n in names)))
    return spark.createDataFrame(rows, feature_schema())


def host_rows(spark: SparkSession, letters: str = "abcdefghijkmnopqr"):
    fetched = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    rows = [(thumb(x), 200, SAME_BYTES.get(x, x).encode(), "image/jpeg", fetched) for x in letters]
    return spark.createDataFrame(rows, host_schema())


def results_rows(spark: SparkSession, ids=range(1, 13)):
    rows = []
    for oid in ids:
        if oid == 9:
            continue
        day = f"2024-01-{oid:02d}"
        publish = None if oid == 10 else f"{day}T12:00:00"
        rows.append((day, f"{day}T11:00:00", f"{day}T11:30:00", publish, "mosquito_habitat_mapper", "5",
                     (str(oid), "u", f"{day}T10:00:00", APP)))
    return spark.createDataFrame(rows, results_schema())
