"""The duplication summary maintained while ledger batches arrive as a stream.

A later batch can turn an earlier unique image into a duplicate, and so mark an earlier record and
user as affected. The stream keeps the copies of each image and, for each record and user, whether
it is affected. A micro-batch works out what it changes in these and adds the differences to the
totals of the micro-batch before; rows stored earlier are never counted again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imprint.config import HABITAT_MAPPER, Layout
from imprint.operators.duplicates import COPIES, join_hash_counts
from imprint.operators.summary import SUMMARY_COLUMNS, report_text
from imprint.sinks.files import folders_in, is_complete, write_report
from imprint.sources.tables import ledger_schema
from imprint.streaming.buckets import BUCKETS, BucketTable
from imprint.streaming.common import run_to_end
from imprint.streaming.images import BEFORE, FIRST, ImageCounts

TOTALS = ", ".join(f"{c} long" for c in SUMMARY_COLUMNS)


def totals_before(spark: SparkSession, folder: str, epoch: int | None = None) -> DataFrame:
    """The one-row summary as it stood before a micro-batch; zeros if there was none."""
    done = sorted((int(n.split("-")[1]) for n in folders_in(spark, folder)), reverse=True)
    for e in done:
        if (epoch is None or e < epoch) and is_complete(spark, f"{folder}/epoch-{e}"):
            return spark.read.schema(TOTALS).parquet(f"{folder}/epoch-{e}")
    return spark.range(1).select(*[F.lit(0).cast("long").alias(c) for c in SUMMARY_COLUMNS])


def duplication_summary_stream(spark: SparkSession, source: str, work_dir: str, checkpoint: str,
                               layout: Layout = HABITAT_MAPPER, files_per_trigger: int = 100,
                               as_of: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Run the summary stream over ledger files at ``source`` until drained and
    return the final one-row summary."""
    work = work_dir.rstrip("/")
    h, rec, user = layout.hash_col, layout.record_id, layout.user
    stream = spark.readStream.schema(ledger_schema(layout)).option("maxFilesPerTrigger", files_per_trigger) \
        .parquet(source)
    images = ImageCounts(spark, f"{work}/images", layout, buckets)
    affected = BucketTable(spark, f"{work}/affected", "kind string, id string, dup boolean, known boolean, was_dup boolean", ["kind", "id"], buckets)

    def count(condition: Column) -> Column:
        return F.count_if(condition).cast("long")

    def update(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.where(F.col(h).isNotNull())
        changed = images.add(rows, epoch_id)
        after, before = F.col(COPIES), F.col(BEFORE)
        copied = lambda n: F.when(n > 1, n).otherwise(0)
        photos = changed.agg(
            F.coalesce(F.sum(copied(after) - copied(before)), F.lit(0)).alias("duplicate_photos"),
            F.coalesce(F.sum(after - before), F.lit(0)).alias("total_photos"),
            count((before < 2) & (after > 1)).alias("duplicate_hashes"), count(before == 0).alias("total_hashes"))

        # Whom the batch's rows affect, and whose only copy of an image it has repeated.
        copies = rows.groupBy(h).agg(F.count(F.lit(1)).alias(COPIES))
        now = join_hash_counts(rows.select(h, rec, user), changed.select(h, (after > 1).alias("dup")), copies, "inner", layout)
        repeated = changed.where((before == 1) & (after > 1)).select(F.col(f"{FIRST}.{rec}").alias(rec), F.col(f"{FIRST}.{user}").alias(user), F.lit(True).alias("dup"))
        found = now.select(rec, user, "dup").unionByName(repeated).select("dup", F.inline(F.array(
            *[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("id")) for kind, c in (("record", rec), ("user", user))])))
        found = found.where(F.col("id").isNotNull()).groupBy("kind", "id").agg(F.bool_or("dup").alias("_dup")).persist()
        touched = affected.touched(found)
        merged = affected.read(epoch_id, touched).select("kind", "id", "dup").join(found, ["kind", "id"], "full").select(
            "kind", "id", (F.coalesce("dup", F.lit(False)) | F.coalesce("_dup", F.lit(False))).alias("dup"),
            F.col("dup").isNotNull().alias("known"), F.coalesce("dup", F.lit(False)).alias("was_dup"))
        stored = affected.write(epoch_id, merged, touched)
        found.unpersist()
        of = lambda kind: F.col("kind") == kind
        people = stored.agg(*[
            count(of(kind) & condition).alias(f"{part}_{name}") for kind, name in (("record", "observations"), ("user", "users"))
            for part, condition in (("duplicate", F.col("dup") & ~F.col("was_dup")), ("total", ~F.col("known")))])

        parts = [totals_before(spark, f"{work}/totals", epoch_id), photos, people]
        every = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
        every.agg(*[F.sum(c).cast("long").alias(c) for c in SUMMARY_COLUMNS]).write.mode("overwrite").parquet(f"{work}/totals/epoch-{epoch_id}")
        write_report(report_text(spark.read.schema(TOTALS).parquet(f"{work}/totals/epoch-{epoch_id}"), as_of), f"{work}/report")

    query = (stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)
    return totals_before(spark, f"{work}/totals")
