"""The ledger as an append-only set of Parquet batches.

A ledger is some read-only base locations (for example an imported
single-file ledger) plus a folder of added batches, one sub-folder per batch
(``_batch_id=N``). A new batch is written into its own sub-folder and earlier
rows are never rewritten, so reading and writing the same ledger in one job
cannot lose it. Writing a batch again replaces only that batch, which makes a
replay harmless.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imprint.config import HABITAT_MAPPER, Layout
from imprint.sinks.files import is_complete, write_quoted_csv
from imprint.sources.tables import ledger_schema, read_ledger


class LedgerMissing(FileNotFoundError):
    """No ledger at the given locations and creation was not asked for."""


class LedgerStore:
    def __init__(self, spark: SparkSession, batches_dir: str, base: tuple[str, ...] | list[str] = (),
                 layout: Layout = HABITAT_MAPPER, create: bool = False):
        self.spark = spark
        self.batches_dir = batches_dir.rstrip("/")
        self.base = tuple(base)
        self.layout = layout
        self.create = create

    def _read_base(self) -> DataFrame | None:
        if not self.base:
            return None
        try:
            return read_ledger(self.spark, list(self.base), self.layout)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            if self.create:
                return None
            raise LedgerMissing(f"no ledger at {self.base}; ask for creation to start one") from err

    def _read_batches(self) -> DataFrame | None:
        try:
            df = self.spark.read.schema(ledger_schema(self.layout)).parquet(self.batches_dir)
            df.schema  # resolves the listing; raises when the folder does not exist
            return df.select(*self.layout.ledger_columns)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def read(self) -> DataFrame:
        """All stored rows: base locations and added batches."""
        parts = [p for p in (self._read_base(), self._read_batches()) if p is not None]
        if not parts:
            if not self.create:
                raise LedgerMissing(f"no ledger at {self.base} or {self.batches_dir}; ask for creation to start one")
            return self.spark.createDataFrame([], ledger_schema(self.layout))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_added(self) -> DataFrame:
        """Only the rows of added batches (empty when none was added)."""
        added = self._read_batches()
        if added is None:
            return self.spark.createDataFrame([], ledger_schema(self.layout))
        return added

    def publish_csv(self, path: str) -> str:
        """A quoted CSV copy of the ledger that grows with it; returns a pattern for its folders in order.

        The base and every batch have a folder each, with rows in ledger order. Folders that are
        complete stay as they are, so a run writes its own batch only.
        """
        text, order = list(self.layout.ledger_text_columns), [self.layout.batch_col, self.layout.pos_col]
        base, added = self._read_base(), self._read_batches()
        if base is not None and not is_complete(self.spark, f"{path}/base"):
            write_quoted_csv(base, f"{path}/base", order_by=order, mode="overwrite", columns=text)
        batches = [] if added is None else sorted(r[0] for r in added.select(order[0]).distinct().collect())
        for batch in batches:
            folder = f"{path}/batch-{batch:08d}"
            if not is_complete(self.spark, folder):
                write_quoted_csv(added.where(F.col(order[0]) == batch), folder, order_by=order[1:], mode="overwrite", columns=text)
        return f"{path}/*"

    def commit(self, rows: DataFrame, batch_id: int) -> str:
        """Write ``rows`` as batch ``batch_id``, replacing that batch if it exists."""
        path = f"{self.batches_dir}/{self.layout.batch_col}={int(batch_id)}"
        rows.select(*[c for c in self.layout.ledger_columns if c != self.layout.batch_col]) \
            .write.mode("overwrite").parquet(path)
        return path

    def append_partitioned(self, rows: DataFrame) -> None:
        """Add rows to the batches that they name; no stored row is touched. All rows of a
        URL are written by one task, so an interrupted write never leaves a part of them."""
        (rows.select(*self.layout.ledger_columns).repartition(self.layout.url_col).write
         .mode("append")
         .partitionBy(self.layout.batch_col)
         .parquet(self.batches_dir))


def import_ledger(spark: SparkSession, path: str, batch_id: int = 0, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """A ledger stored without order columns (the 32 text columns only), given
    its order: every row joins batch ``batch_id`` and its position is its row
    index in the file, so "first" and list order follow the stored row order.
    Several files are ordered by path; their positions follow one another.
    Write the result as the base of a :class:`LedgerStore`.
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in layout.ledger_text_columns])
    stored = spark.read.parquet(path).schema.fieldNames()
    missing = [c for c in layout.ledger_text_columns if c not in stored]
    if missing:
        raise ValueError(f"ledger at {path} lacks columns {missing}")
    rows = spark.read.schema(text).parquet(path).select(
        *layout.ledger_text_columns,
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"),
    )
    # One row per file: a bounded table, numbered in path order.
    files = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    files = files.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0).cast("long")),
    ).select("_file", "_offset")
    return rows.join(F.broadcast(files), "_file").select(
        *layout.ledger_text_columns,
        F.lit(batch_id).cast("long").alias(layout.batch_col),
        (F.col("_offset") + F.col("_row")).cast("long").alias(layout.pos_col),
    )
