"""Keyed tables that a stream keeps up to date, of which a micro-batch reads only a part.

Rows lie in buckets of their key's hash. A micro-batch reads the buckets that its own keys fall
into, and writes new versions of these alone. An index names each bucket's latest version, so a
micro-batch that is replayed after a crash starts from the same state and writes the same again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imprint.sinks.files import folders_in, is_complete

BUCKET = "_bucket"
BUCKETS = 16


class BucketTable:
    """One keyed table under ``root``. ``buckets`` must stay the same for good; choose it so that a
    bucket fits a task, for example some thousands for a ledger of billions of rows."""

    def __init__(self, spark: SparkSession, root: str, schema: str | T.StructType, key: list[str], buckets: int = BUCKETS):
        self.spark, self.root, self.key, self.buckets = spark, root.rstrip("/"), key, buckets
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)

    def bucket(self, *key: Column | str) -> Column:
        """The bucket of a key, given as columns of text."""
        return F.pmod(F.xxhash64(*(key or self.key)), F.lit(self.buckets)).cast("int")

    def touched(self, keys: DataFrame) -> list[int]:
        """The buckets that the rows of ``keys`` fall into."""
        return sorted(r[0] for r in keys.select(self.bucket().alias(BUCKET)).distinct().collect())

    def _versions(self, before: int | None) -> dict[int, int]:
        """Each bucket's latest version, as it was before a micro-batch."""
        done = [e for e in (int(n.split("-")[1]) for n in folders_in(self.spark, f"{self.root}/index")) if before is None or e < before]
        for epoch in sorted(done, reverse=True):
            if is_complete(self.spark, f"{self.root}/index/epoch-{epoch}"):
                return {r.bucket: r.epoch for r in self.spark.read.schema("bucket int, epoch long").parquet(f"{self.root}/index/epoch-{epoch}").collect()}
        return {}

    def read(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The table's rows, or those of some buckets, as they were before micro-batch ``before``."""
        latest = self._versions(before)
        paths = [f"{self.root}/rows/epoch-{e}/{BUCKET}={b}" for b, e in latest.items() if buckets is None or b in buckets]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def write(self, epoch: int, rows: DataFrame, buckets: list[int]) -> DataFrame:
        """Store ``rows`` as everything that ``buckets`` hold from micro-batch ``epoch`` on; returns them as stored."""
        path = f"{self.root}/rows/epoch-{epoch}"
        rows.select(*self.schema.names, self.bucket().alias(BUCKET)).repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(path)
        filled = {int(n.split("=")[1]) for n in folders_in(self.spark, path) if n.startswith(BUCKET)}
        latest = {b: e for b, e in self._versions(epoch).items() if b not in buckets} | dict.fromkeys(filled, epoch)
        self.spark.createDataFrame(list(latest.items()), "bucket int, epoch long").coalesce(1).write.mode("overwrite").parquet(f"{self.root}/index/epoch-{epoch}")
        return self.spark.read.schema(self.schema).parquet(*(f"{path}/{BUCKET}={b}" for b in sorted(filled))) if filled else rows.limit(0)
