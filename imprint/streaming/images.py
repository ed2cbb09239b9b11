"""How many ledger rows show each image, counted on as batches arrive.

The count, and the image's first row, are all that is needed of earlier rows: a second copy turns
just that first row into a duplicate. A micro-batch adds its own counts to those of the images it
holds and never reads rows stored before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imprint.config import HABITAT_MAPPER, Layout
from imprint.operators.duplicates import COPIES
from imprint.streaming.buckets import BUCKETS, BucketTable

BEFORE = "copies_before"
FIRST = "first"


class ImageCounts:
    """Per image: ``copies``, ``copies_before`` the latest micro-batch that held it, and ``first``,
    the batch, position, record and user of its first row."""

    def __init__(self, spark: SparkSession, root: str, layout: Layout = HABITAT_MAPPER, buckets: int = BUCKETS):
        self.layout = layout
        self.first = (layout.batch_col, layout.pos_col, layout.record_id, layout.user)
        schema = f"{layout.hash_col} string, {COPIES} long, {BEFORE} long, {FIRST} struct<{self.first[0]}: long, {self.first[1]}: long, {self.first[2]}: string, {self.first[3]}: string>"
        self.table = BucketTable(spark, root, schema, [layout.hash_col], buckets)

    def add(self, batch: DataFrame, epoch: int) -> DataFrame:
        """Count the rows of a micro-batch; returns the images it holds."""
        h = self.layout.hash_col
        new = batch.groupBy(h).agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*self.first)).alias("_first"))
        touched = self.table.touched(batch.select(h))
        known = self.table.read(epoch, touched)
        before = F.coalesce(F.col(COPIES), F.lit(0).cast("long"))
        merged = known.drop(BEFORE).join(new, h, "full").select(
            h, (before + F.coalesce("_n", F.lit(0))).alias(COPIES), before.alias(BEFORE), F.coalesce(FIRST, "_first").alias(FIRST))
        return self.table.write(epoch, merged, touched).where(F.col(COPIES) > F.col(BEFORE))
