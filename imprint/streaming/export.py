"""The deduplicated export kept current while ledger batches arrive as a stream.

The stream keeps three tables: how many copies each image has and where its first one is, the
photo rows whose image is still unique, and the export built from these. A batch adds its unique
photos. Where it repeats an image for the first time, the count names the earlier row, which is
withdrawn. Only the parts of the tables that hold the touched records are read and written, and
rows stored earlier are never counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imprint.config import HABITAT_MAPPER, Layout
from imprint.operators.duplicates import COPIES, join_hash_counts
from imprint.operators.export import export_from_rows
from imprint.sources.tables import ledger_schema
from imprint.streaming.buckets import BUCKETS, BucketTable
from imprint.streaming.common import run_to_end
from imprint.streaming.images import BEFORE, FIRST, ImageCounts


def deduplicated_export_stream(spark: SparkSession, source: str, results: DataFrame, work_dir: str,
                               checkpoint: str, layout: Layout = HABITAT_MAPPER,
                               files_per_trigger: int = 100, buckets: int = BUCKETS) -> DataFrame:
    """Run the export stream over ledger files at ``source`` until drained and
    return the maintained export."""
    work, h, rec = work_dir.rstrip("/"), layout.hash_col, layout.record_id
    order = [layout.batch_col, layout.pos_col]
    stream = spark.readStream.schema(ledger_schema(layout)).option("maxFilesPerTrigger", files_per_trigger) \
        .parquet(source)
    images = ImageCounts(spark, f"{work}/images", layout, buckets)
    unique = BucketTable(spark, f"{work}/unique_rows", ledger_schema(layout), [rec], buckets)
    export = export_table(spark, work, layout, buckets)

    def update(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.where(F.col(h).isNotNull())
        changed = images.add(rows, epoch_id)
        copies = rows.groupBy(h).agg(F.count(F.lit(1)).alias(COPIES))
        fresh = join_hash_counts(rows, changed.where(F.col(COPIES) == 1).select(h), copies, "left_semi", layout).select(*layout.ledger_columns).persist()
        withdrawn = changed.where((F.col(BEFORE) == 1) & (F.col(COPIES) > 1)).select(*[F.col(f"{FIRST}.{c}").alias(c) for c in (rec, *order)])
        touched = unique.touched(fresh.select(rec).union(withdrawn.select(rec)))
        kept = unique.read(epoch_id, touched).join(withdrawn, [rec, *order], "left_anti").select(*layout.ledger_columns)
        stored = unique.write(epoch_id, kept.unionByName(fresh), touched)
        fresh.unpersist()
        record = F.col("data").getField(layout.date_id_field)
        export.write(epoch_id, export_from_rows(stored, results.where(unique.bucket(record).isin(touched)), layout), touched)

    query = (stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)
    return export.read()


def export_table(spark: SparkSession, work_dir: str, layout: Layout = HABITAT_MAPPER, buckets: int = BUCKETS) -> BucketTable:
    """The maintained export that the stream keeps at ``work_dir``."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in layout.export_output_columns])
    return BucketTable(spark, f"{work_dir.rstrip('/')}/export", schema, [layout.export_prefix + layout.record_id], buckets)
