"""Every version of each observation, with the time it was valid, kept up to date as landings arrive.

A version is valid from the landing that brings it to the observation's next landing without it.
Each kept version also lists the landings that held it. With these, a micro-batch works out its
observations anew from their kept versions and its own rows. A landing that comes twice, late or
in parts therefore leads to the same history. Other observations' buckets are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imprint.config import HABITAT_MAPPER, Layout
from imprint.operators.feed import LANDED_AT, flatten
from imprint.sources.tables import feature_schema
from imprint.streaming.buckets import BUCKETS, BucketTable
from imprint.streaming.common import run_to_end

LANDINGS = "landings"


def versions(seen: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Versions with ``valid_from``, ``valid_to`` and their landings, from observations as landed.

    All steps share one shuffle, by observation. Rows without an id are left out.
    """
    rec = layout.record_id
    values = [c for c in seen.columns if c not in (rec, LANDED_AT)]
    by_time = Window.partitionBy(rec).orderBy(F.unix_micros(LANDED_AT))
    # Landings that follow each other without a gap keep their distance from the version's own count.
    runs = seen.where(F.col(rec).isNotNull()).distinct() \
        .withColumn("_next", F.min(LANDED_AT).over(by_time.rangeBetween(1, Window.unboundedFollowing))) \
        .withColumn("_run", F.dense_rank().over(by_time) - F.row_number().over(Window.partitionBy(rec, *values).orderBy(LANDED_AT)))
    return runs.groupBy(rec, *values, "_run").agg(
        F.min(LANDED_AT).alias("valid_from"), F.max_by("_next", LANDED_AT).alias("valid_to"), F.sort_array(F.collect_list(LANDED_AT)).alias(LANDINGS),
    ).select(rec, "valid_from", "valid_to", *values, LANDINGS)


def observation_history_stream(spark: SparkSession, source: str, work_dir: str, checkpoint: str, layout: Layout = HABITAT_MAPPER,
                               files_per_trigger: int = 100, buckets: int = BUCKETS) -> DataFrame:
    """Run the stream over the landed files at ``source`` until drained; return the whole history."""
    rec = layout.record_id
    stream = spark.readStream.schema(feature_schema(layout)).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    values = [c for c in flatten(spark.createDataFrame([], feature_schema(layout)), layout).columns if c != rec]
    text = lambda names: [T.StructField(c, T.StringType()) for c in names]
    times = [T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType())]
    schema = T.StructType([*text([rec]), *times, *text(values), T.StructField(LANDINGS, T.ArrayType(T.TimestampType()))])
    history = BucketTable(spark, f"{work_dir.rstrip('/')}/history", schema, [rec], buckets)

    def update(batch: DataFrame, epoch_id: int) -> None:
        landed = flatten(batch, layout, fill_missing=False, keep=(LANDED_AT,)).select(rec, LANDED_AT, *values).where(F.col(rec).isNotNull())
        touched = history.touched(landed)
        kept = history.read(epoch_id, touched).select(rec, F.explode(LANDINGS).alias(LANDED_AT), *values)
        history.write(epoch_id, versions(kept.unionByName(landed), layout), touched)

    query = (stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)
    return history.read().drop(LANDINGS)
