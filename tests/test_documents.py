"""Raw feed documents read back into the landed shapes: an exact round trip."""

import datetime as dt
import json

from golden import RUN1, feature_rows, results_rows
from imprint.sources.documents import read_feature_documents, read_results_documents
from imprint.sources.tables import feature_property_names

LANDED = dt.datetime(2024, 1, 20, 13, tzinfo=dt.timezone.utc)


def test_feature_collection_round_trip(spark, scratch):
    expected = feature_rows(spark, RUN1, LANDED)
    features = []
    for row in expected.collect():
        props = row.properties.asDict()
        features.append({"type": row.type, "geometry": row.geometry.asDict(), "properties": props})
    with open(f"{scratch}/doc.json", "w") as fh:
        json.dump({"type": "FeatureCollection", "features": features}, fh, indent=1)
    got = read_feature_documents(spark, f"{scratch}/doc.json", landed_at="2024-01-20 13:00:00")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_numbers_keep_their_source_text(spark, scratch):
    names = feature_property_names()
    props = {n: None for n in names}
    props["mosquitohabitatmapperMeasurementLatitude"] = "@LAT@"
    props["mosquitohabitatmapperLocationAccuracyM"] = "@ACC@"
    text = json.dumps({"features": [{"type": "Feature", "geometry": None, "properties": props}]})
    text = text.replace('"@LAT@"', "1.50").replace('"@ACC@"', "0.0001")
    with open(f"{scratch}/doc.json", "w") as fh:
        fh.write(text)
    row = read_feature_documents(spark, f"{scratch}/doc.json").first()
    assert row.properties.mosquitohabitatmapperMeasurementLatitude == "1.50"
    assert row.properties.mosquitohabitatmapperLocationAccuracyM == "0.0001"
    assert row.landed_at is not None


def test_results_document_round_trip(spark, scratch):
    expected = results_rows(spark)
    doc = {"results": [r.asDict(recursive=True) for r in expected.collect()]}
    with open(f"{scratch}/results.json", "w") as fh:
        json.dump(doc, fh)
    got = read_results_documents(spark, f"{scratch}/results.json")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
