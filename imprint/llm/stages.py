"""Intermediate tables, and filtering texts by id without moving them where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imprint.session import new_work_dir

# Ids (16 bytes each as a broadcast row's payload) that every executor may hold at once.
MAX_BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    The table is in shared storage, so nothing before it is computed again and
    the loss of an executor costs no more than the tasks it was running.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``limit`` rows (counted now).
    Meant for narrow tables that are already stored."""
    return F.broadcast(df) if df.count() <= limit else df


def small_in_bytes(df: DataFrame, limit: int = 32 << 20) -> DataFrame:
    """``df``, marked for broadcast if its stored files hold at most ``limit`` bytes. For
    stored tables whose rows hold lists of any length."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(df) if int(str(size)) <= limit else df


def without(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``docs`` less the rows whose id is in the one column of ``ids``. Columns and their
    order stay, and so do rows with a null id."""
    dropped = stored(ids.toDF("_dropped_id").distinct(), "dropped")
    return docs.join(small(dropped), F.col(id_col) == F.col("_dropped_id"), "left_anti")
