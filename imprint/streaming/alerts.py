"""Report photos that repeat an image as soon as they are stored.

The stream keeps where each image was first submitted. A micro-batch looks up its own images
there, adds those it shows first and reports all its other rows. Its alerts lie in a folder named
by the micro-batch, so a replay after a restart writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imprint.config import HABITAT_MAPPER, Layout
from imprint.functions.columns import EMPTY_SHA256
from imprint.operators.duplicates import hash_copies, join_hash_counts
from imprint.operators.integrity import error_hashes
from imprint.sinks.files import is_complete
from imprint.sources.tables import ledger_schema
from imprint.streaming.buckets import BUCKETS
from imprint.streaming.common import EPOCH_COL, epoch_path, run_to_end
from imprint.streaming.images import FIRST, ImageCounts


def repeat_alerts_stream(spark: SparkSession, source: str, host: DataFrame, work_dir: str, checkpoint: str,
                         layout: Layout = HABITAT_MAPPER, files_per_trigger: int = 100, buckets: int = BUCKETS) -> DataFrame:
    """Run the stream over ledger files at ``source`` until drained; return every alert.

    One row per ledger row whose image an earlier row shows, with that image's first
    submission. Rows hashed from an error page or an empty body show no photo and are
    left out; the host's error pages are read once, when the stream first runs. Files
    must arrive in the order of their batches.
    """
    work = work_dir.rstrip("/")
    h, b, p, rec, user = layout.hash_col, layout.batch_col, layout.pos_col, layout.record_id, layout.user
    stream = spark.readStream.schema(ledger_schema(layout)).option("maxFilesPerTrigger", files_per_trigger) \
        .parquet(source)
    if not is_complete(spark, f"{work}/error_hashes"):
        error_hashes(host).select(F.col("_error_hash").alias(h)).write.mode("overwrite").parquet(f"{work}/error_hashes")
    errors = spark.read.parquet(f"{work}/error_hashes")
    images = ImageCounts(spark, f"{work}/images", layout, buckets)

    def report(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(h, b, p, layout.url_col, rec, user).where(F.col(h) != EMPTY_SHA256)
        rows = join_hash_counts(rows, errors, hash_copies(rows, layout), "left_anti", layout)
        repeats = join_hash_counts(rows, images.add(rows, epoch_id).select(h, FIRST), hash_copies(rows, layout), "inner", layout)
        repeats.where(F.struct(b, p) != F.struct(f"{FIRST}.{b}", f"{FIRST}.{p}")).select(
            b, p, layout.url_col, rec, user, F.col(f"{FIRST}.{b}").alias("first_batch"),
            F.col(f"{FIRST}.{rec}").alias("first_observation"), F.col(f"{FIRST}.{user}").alias("first_user"),
            F.col(user).eqNullSafe(F.col(f"{FIRST}.{user}")).alias("same_user"),
        ).write.mode("overwrite").parquet(epoch_path(f"{work}/alerts", epoch_id))

    query = (stream.writeStream.foreachBatch(report).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.parquet(f"{work}/alerts").drop(EPOCH_COL)
