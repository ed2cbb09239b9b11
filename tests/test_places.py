"""The farthest two places of an image against all pairs. All places are made up."""

import math
import random

import pytest

from golden import host_rows
from imprint.operators.places import image_reuse_distance
from imprint.sources.tables import ledger_schema


def km(a, b):
    x, y = ([math.cos(math.radians(p[0])) * math.cos(math.radians(p[1])), math.cos(math.radians(p[0])) * math.sin(math.radians(p[1])),
             math.sin(math.radians(p[0]))] for p in (a, b))
    return 6371 * 2 * math.atan2(math.dist(x, y), math.dist(x, [-v for v in y]))


def test_farthest_places_equal_all_pairs(spark):
    rng = random.Random(4)
    spread = lambda n, lat, lon, size: [(round(lat + rng.uniform(-size, size), 3), round(lon + rng.uniform(-size, size), 3)) for _ in range(n)]
    images = {
        "all over": [(round(math.degrees(math.asin(rng.uniform(-1, 1))), 4), round(rng.uniform(-180, 180), 4)) for _ in range(1500)],
        "one town": spread(300, 48.1, 11.5, 0.05), "two towns": spread(100, 10, 179.9, 0.09) + spread(100, -33, -70, 0.5),
        "poles": [(90.0, float(i)) for i in range(40)] + [(-89.5, 0.0)], "two": [(1.5, 2.0), (-1.5, 2.0)], "few": spread(20, 0, 0, 60),
    }
    names = ledger_schema().names
    row = lambda h, i, lat, lon: tuple({"ThumbnailSHA256Hash": h, "MosquitoHabitatMapperId": str(i), "Userid": "null", "MeasurementLatitude": lat,
                                        "MeasurementLongitude": lon, "_batch_id": 0, "_pos": i}.get(n, "x") for n in names)
    rows = [row(h, i, str(lat), str(lon)) for h, places in images.items() for i, (lat, lon) in enumerate(places)]
    # The same place in another spelling, and places that can't be read or aren't on the map.
    rows += [row("two", 7, "1.50", "2"), row("one", 1, "1.5", "2"), row("one", 2, "1.50", "2.0"), row("one", 3, "91", "0"), row("one", 4, "1e1", "0"), row("one", 5, "null", "0")]
    got = {r[0]: r for r in image_reuse_distance(spark.createDataFrame(rows, ledger_schema()), host_rows(spark)).collect()}
    assert set(got) == set(images)
    for h, places in images.items():
        assert got[h].places == len(set(places)) and got[h].users == 1
        assert got[h].max_km == pytest.approx(max(km(a, b) for i, a in enumerate(places) for b in places[:i]), abs=1e-6), h
    assert got["two"].observations == 3
