"""How far apart the places are from which an image was submitted.

The distance wanted is that of the farthest two places. Images with few places compare all pairs.
For the others the map is cut into cells, and every cell stands for its places: no two places of a
pair of cells can be farther apart than the cells' centres and radii allow. Pairs of cells that stay
below a distance already found are dropped and the rest cut into smaller cells, down to the places
themselves. The work follows the number of places near the two ends, not its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imprint.config import HABITAT_MAPPER, Layout
from imprint.operators.integrity import genuine_rows
from imprint.session import ensure_checkpoint_dir

EARTH_KM = 6371.0
DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Images with more places than this go through cells.
FEW_PLACES = 32
# Sides of the cells in degrees, each a quarter of the one before.
CELLS = (30.0, 7.5, 1.875, 0.46875)


def degrees(text: Column, most: int) -> Column:
    """A coordinate's value; NULL unless it is a decimal number within the limits."""
    value = F.when(text.rlike(DECIMAL), text).try_cast("double")
    return F.when(value.between(-most, most), value + F.lit(0.0))


def angle(a: Column, b: Column) -> Column:
    """The angle between two places (structs of lat and lon), exact near 0 and near 180 degrees alike."""
    def point(p: Column) -> list[Column]:
        lat, lon = F.radians(p["lat"]), F.radians(p["lon"])
        return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]

    def length(values: list[Column]) -> Column:
        return F.sqrt(sum((v * v for v in values[1:]), values[0] * values[0]))

    pairs = list(zip(point(a), point(b), strict=True))
    return 2 * F.atan2(length([x - y for x, y in pairs]), length([x + y for x, y in pairs]))


def cell(place: Column, side: float) -> Column:
    return F.struct(F.floor((place["lat"] + 90) / side).alias("i"), F.floor((place["lon"] + 180) / side).alias("j"))


def reach(a: Column, b: Column, side: float) -> Column:
    """No two places of the cells are at a greater angle."""
    def centre(c: Column) -> Column:
        return F.struct(((c["i"] + 0.5) * side - 90).alias("lat"), ((c["j"] + 0.5) * side - 180).alias("lon"))

    # From a cell's centre to its corners is at most half its diagonal.
    return angle(centre(a), centre(b)) + F.radians(F.lit(side * 2**0.5)) + 1e-9


def farthest_of_many(places: DataFrame, key: str) -> DataFrame:
    """(key, angle) of the farthest two places of every key, from distinct (key, place)."""
    ensure_checkpoint_dir(places.sparkSession)
    pairs = found = None
    for side, parent in zip((*CELLS, None), (None, *CELLS), strict=True):
        # One place of each cell gives a distance that is surely there; at the end cells are places.
        own = cell(F.col("place"), side) if side else F.col("place")
        above = [cell(F.col("place"), parent).alias("above")] if parent else []
        cells = places.groupBy(key, own.alias("cell"), *above).agg(F.min("place").alias("place"))
        a, b = (cells.select(key, *[F.col(c).alias(f"{c}_{end}") for c in cells.columns[1:]]) for end in "ab")
        if pairs is None:
            joined = a.join(b, key).where(F.col("cell_a") <= F.col("cell_b"))
        else:
            joined = pairs.join(a, [key, "above_a"]).join(b, [key, "above_b"])
        measured = joined.select(key, "cell_a", "cell_b", angle(F.col("place_a"), F.col("place_b")).alias("angle")).checkpoint()
        found = measured.groupBy(key).agg(F.max("angle").alias("found"))
        if side:
            open_pairs = measured.join(found, key).where(reach(F.col("cell_a"), F.col("cell_b"), side) >= F.col("found"))
            pairs = open_pairs.select(key, F.col("cell_a").alias("above_a"), F.col("cell_b").alias("above_b"))
    return found.withColumnRenamed("found", "angle")


def image_reuse_distance(ledger: DataFrame, host: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Per image submitted from several places: how many places, records and users, and the
    greatest distance between two of the places in km.

    Rows hashed from an error page or an empty body show no photo; rows without two readable
    coordinates have no place. Both are left out.
    """
    h, rec, user = layout.hash_col, layout.record_id, layout.user
    place = F.struct(degrees(F.col(layout.latitude), 90).alias("lat"), degrees(F.col(layout.longitude), 180).alias("lon"))
    rows = genuine_rows(ledger.select(h, rec, user, layout.latitude, layout.longitude), host, layout).select(h, rec, user, place.alias("place"))
    rows = rows.where(F.col("place.lat").isNotNull() & F.col("place.lon").isNotNull())
    counts = rows.groupBy(h).agg(F.count_distinct("place").alias("places"), F.count_distinct(rec).alias("observations"),
                                 F.count_distinct(user).alias("users")).where(F.col("places") > 1)
    places = rows.select(h, "place").distinct()
    few = places.join(counts.where(F.col("places") <= FEW_PLACES).select(h), h).groupBy(h).agg(F.collect_list("place").alias("all"))
    every = F.flatten(F.transform("all", lambda a: F.transform("all", lambda b: angle(a, b))))
    farthest = few.select(h, F.array_max(every).alias("angle"))
    many = counts.where(F.col("places") > FEW_PLACES).select(h)
    if not many.isEmpty():
        farthest = farthest.unionByName(farthest_of_many(places.join(many, h, "left_semi"), h))
    return counts.join(farthest, h).select(h, "places", "observations", "users", (F.col("angle") * EARTH_KM).alias("max_km"))
