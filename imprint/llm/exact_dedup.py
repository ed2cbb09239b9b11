"""Exact deduplication of texts with a two-pass Bloom filter.

The first pass sets, for each text's hash, two slots of a filter and keeps the
slots that were set more than once. A text that has a copy finds both of its
slots in that filter; most texts without a copy don't. The second pass tests
every row: rows that can't have a copy pass straight through, and only the rest
are shuffled by their hash and compared exactly. A false positive costs one
shuffled row and never changes the result.

The filter has at most 2 ** 26 slots (8 MB), whatever the size of the table. A
table with far more texts than slots shuffles more of its rows, up to all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from imprint.llm.filters import hits, slot_bitmap, slot_bits
from imprint.llm.stages import stored
from imprint.operators.duplicates import hot_key_rows, hot_keys, join_by_key

def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the unchanged text in UTF-8; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def possibly_repeated(digests: DataFrame, rows: int) -> Column:
    """A test of column ``text_sha256``: true for every text that has a copy.

    The test runs on hashes only, never on texts.
    """
    keys = digests.select(F.xxhash64("text_sha256").alias("key"))
    bitmap = digests.sparkSession.sparkContext.broadcast(slot_bitmap(keys, "key", slot_bits(rows), least=2))

    @F.arrow_udf("boolean")
    def in_filter(key: pa.Array) -> pa.Array:
        found = np.zeros(len(key), bool)
        found[hits(bitmap.value, key.to_numpy().view(np.uint64))] = True
        return pa.array(found)

    return in_filter(F.xxhash64("text_sha256"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its copies' number and which of them stays.

    Returns id_col, keep_id (the id of the row that stays: the largest),
    group_size, kept and text_sha256. Null texts count as empty, and empty texts
    are copies of each other. Where rows repeat an id and a text, exactly one is
    kept. A null id sorts below all others. Other columns of ``docs`` are ignored.
    """
    digests = stored(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("text_sha256"),
                                 F.monotonically_increasing_id().alias("row")), "digests")
    marked = stored(digests.withColumn("repeated", possibly_repeated(digests, digests.count())), "marked")
    single = marked.where("not repeated").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    rest = marked.where("repeated").select("id", "row", "text_sha256")
    groups = rest.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("id", "row")).alias("keep"))
    hot = hot_keys(groups, ["text_sha256"], "group_size", hot_key_rows(docs))
    copied = join_by_key(rest, groups, ["text_sha256"], hot).select(
        "id", F.col("keep.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")
    return single.unionByName(copied).withColumnRenamed("id", id_col)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without copies, all columns kept; of equal texts the row with
    the largest id stays. Rows without a copy are not shuffled, and each task
    passes on only one row of a group."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("text_sha256"))
    digests = stored(rows.select("text_sha256"), "digests")
    marked = rows.withColumn("repeated", possibly_repeated(digests, digests.count()))
    rank = F.row_number().over(Window.partitionBy("text_sha256").orderBy(F.col("id").desc()))
    copied = marked.where("repeated").withColumn("rank", rank).where("rank = 1")
    return marked.where("not repeated").select("doc.*").unionByName(copied.select("doc.*"))
