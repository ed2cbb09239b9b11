"""A table as one quoted CSV file with exactly known bytes.

Spark encodes, sorts and numbers the records in parallel and stores them. A single task then
copies their bytes into the file in order; it holds one batch of records at a time.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id puts the partition's number above this bit.
PARTITION_BIT = 33


def csv_record(fields: list[Column]) -> Column:
    """Fields as one record: each in double quotes, quotes inside doubled, nothing else changed. NULL is empty."""
    quoted = [F.concat(F.lit('"'), F.replace(F.coalesce(f.cast("string"), F.lit("")), F.lit('"'), F.lit('""')), F.lit('"')) for f in fields]
    return F.concat(F.concat_ws(",", *quoted), F.lit("\n"))


def write_csv_file(df: DataFrame, path: str, work_dir: str, order_by: str, columns: list[str] | None = None) -> DataFrame:
    """Write ``df`` to the new file ``path``: UTF-8, a header, then a record for each row, ordered by the
    text of ``order_by`` and, where that is equal, by the records' bytes.

    Returns (record, bytes): each record's number, 0 for the header, and its bytes with the closing
    line feed. They are stored in the new folder ``work_dir``. Both folders must be shared by all executors.
    """
    spark, names = df.sparkSession, columns or df.columns
    header = spark.range(1).select(csv_record([F.lit(n) for n in names]).alias("text")).first()[0].encode()
    encoded = df.select(F.col(order_by).alias("key"), csv_record([F.col(f"`{n}`") for n in names]).alias("text")).orderBy("key", "text")
    encoded.select(F.monotonically_increasing_id().alias("at"), F.col("text").cast("binary").alias("bytes")).write.parquet(f"{work_dir}/records")
    rows = spark.read.parquet(f"{work_dir}/records")

    # One row per partition of the sort: a bounded table.
    part = F.shiftright("at", PARTITION_BIT)
    sizes = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("start"))
    number = F.col("start") + F.col("at").bitwiseAND(F.lit((1 << PARTITION_BIT) - 1)) + 1
    numbered = rows.withColumn("part", part).join(F.broadcast(starts), "part").select(number.alias("record"), "bytes")

    def copy(batches):
        for _ in batches:
            files, source = fs.FileSystem.from_uri(f"{work_dir}/records")
            target = fs.FileSystem.from_uri(path)[1]
            unfinished = f"{target}.{uuid.uuid4().hex}"
            with files.open_output_stream(unfinished) as out:
                size = out.write(header)
                # Names of part files sort by partition, and each holds its records in order.
                for name in sorted(f.path for f in files.get_file_info(fs.FileSelector(source)) if f.base_name.startswith("part-")):
                    with files.open_input_file(name) as part_file:
                        for batch in pq.ParquetFile(part_file).iter_batches(batch_size=4096, columns=["bytes"]):
                            size += sum(out.write(r) for r in batch.column("bytes").to_pylist())
            files.move(unfinished, target)
            yield pa.RecordBatch.from_arrays([pa.array([size])], ["size"])

    spark.range(0, 1, 1, 1).mapInArrow(copy, "size long").collect()
    return spark.createDataFrame([(0, header)], "record long, bytes binary").unionByName(numbered)
