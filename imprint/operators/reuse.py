"""What it means for the data when observations share pictures: names that contradict each
other, and observations that only repeat an earlier one.

Rows hashed from an error page or an empty body show no picture and are left out first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imprint.config import HABITAT_MAPPER, Layout
from imprint.operators.duplicates import hot_key_rows, hot_keys, join_by_key
from imprint.operators.integrity import genuine_rows
from imprint.session import ensure_checkpoint_dir

# Photo types that show the animal itself.
ANIMAL_TYPES = ("LarvaFullBodyPhoto", "AbdomenCloseupPhoto")


def conflicting_identifications(ledger: DataFrame, host: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Each name given to an image that observations identify as different mosquitoes.

    One row per image and pair of genus and species, with its observations and users. Names
    conflict if two genera or two species differ; a missing species contradicts nothing.
    """
    h, missing = layout.hash_col, layout.missing
    species = F.when(F.col("Species") == "", F.lit(missing)).otherwise(F.col("Species"))
    named = ledger.where(F.col(layout.type_col).isin(*ANIMAL_TYPES) & ~F.col("Genus").isin(missing, "")) \
        .select(h, "Genus", species.alias("Species"), layout.record_id, layout.user)
    names = genuine_rows(named, host, layout).groupBy(h, "Genus", "Species").agg(
        F.count_distinct(layout.record_id).alias("observations"), F.count_distinct(layout.user).alias("users"))
    known = F.when(F.col("Species") != missing, F.col("Species"))
    differ = names.groupBy(h).agg((F.min("Genus") < F.max("Genus")).alias("genera"), (F.min(known) < F.max(known)).alias("species")) \
        .where(F.col("genera") | F.col("species")).select(h)
    return names.join(differ, h, "left_semi")


def resubmitted_observations(ledger: DataFrame, host: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Observations whose images all occur in one earlier observation, with the first such one.

    Observations with the same images form a class, which its first observation stands for.
    So only different sets are compared, and each set only with those that hold its rarest
    image, however common its other images are. Earlier means a lesser measurement time, then
    a lesser id.
    """
    h, rec, user = layout.hash_col, layout.record_id, layout.user
    ensure_checkpoint_dir(ledger.sparkSession)
    rows = genuine_rows(ledger.select(h, rec, user, layout.measured_at), host, layout)
    images = rows.groupBy(rec, h).agg(F.min(layout.measured_at).alias("at"), F.min(user).alias("user")).checkpoint()

    # 128 bits that depend on the set of images alone; no task holds an observation's whole list.
    half = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), F.col(h)))
    observations = images.groupBy(rec).agg(F.struct(half(1), half(2), F.count(F.lit(1))).alias("set"), F.count(F.lit(1)).alias("images"),
                                           F.min("at").alias("at"), F.min("user").alias("user")).checkpoint()
    place = F.struct("at", F.col(rec).alias("id"))
    classes = observations.groupBy("set").agg(F.min(F.struct(place.alias("place"), "user")).alias("first"), F.first("images").alias("images"),
                                              F.count(F.lit(1)).alias("members")).select("set", "first.place", "first.user", "images", "members").checkpoint()
    held = images.select(F.col(rec).alias("id"), h).join(classes.select(F.col("place.id").alias("id")), "id", "left_semi")
    uses = held.groupBy(h).agg(F.count(F.lit(1)).alias("uses"))
    rarest = join_by_key(held, uses, [h], hot_keys(uses, [h], "uses", hot_key_rows(ledger))).groupBy("id").agg(F.min(F.struct("uses", h))[h].alias(h))

    place_of = classes.select(F.col("place.id").alias("id"), "place", "images")
    other = lambda df: df.select(*[F.col(c).alias(f"other_{c}") if c != h else F.col(c) for c in df.columns])
    pairs = rarest.join(place_of, "id").join(other(held.join(place_of, "id")), h) \
        .where((F.col("other_images") > F.col("images")) & (F.col("other_place") < F.col("place"))).drop(h)
    whole = pairs.join(held, "id").join(other(held), ["other_id", h], "left_semi") \
        .groupBy("id", "other_place", "images").agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") == F.col("images"))
    wider = whole.groupBy("id").agg(F.min("other_place").alias("wider"))

    first = classes.withColumn("id", F.col("place.id")).join(wider, "id", "left") \
        .select("set", "members", F.coalesce("wider", "place")["id"].alias("original"))
    named = first.join(classes.select(F.col("place.id").alias("original"), F.col("images").alias("original_images"), F.col("user").alias("original_user")), "original")
    hot = hot_keys(classes, ["set"], "members", hot_key_rows(ledger))
    return join_by_key(observations, named.drop("members"), ["set"], hot).where(F.col(rec) != F.col("original")).select(
        rec, "original", "images", "original_images", (F.col("user") == F.col("original_user")).alias("same_user"))
