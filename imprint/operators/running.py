"""Running totals per group, also where one group holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from imprint.session import ensure_checkpoint_dir


def with_running_total(rows: DataFrame, group: str, order: list[str], value: str, total: str) -> DataFrame:
    """``rows`` with ``total``: the sum of ``value`` over the group's rows up to and including each
    one, in the order of the columns ``order``. Null groups are one group.

    The rows are dealt by ranges of (group, order), so a large group spreads over as many tasks as
    its size asks for, whatever its values are. Each range sums its own rows, and a group's earlier
    ranges, one row each, give what comes before. Rows that tie in ``order`` and are equal in it
    throughout fall into one range and are summed in any order.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    # Kept, as the ranges would be drawn anew each time.
    dealt = rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    so_far = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(group, "_range").agg(F.sum(value).alias("_sum")).select(
        F.col(group).alias("_group"), F.col("_range").alias("_at"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    joined = dealt.withColumn("_own", F.sum(value).over(so_far)).join(
        starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_at")))
    return joined.select(*rows.columns, (F.col("_start") + F.col("_own")).alias(total))
