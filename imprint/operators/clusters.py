"""Records linked by shared images: connected components of the record graph.

Two records are linked when some image hash occurs in rows of both. The graph
is kept bipartite (record - hash) so no pairs of records are ever generated:
a picture shared by a million records is a million edges, not a trillion
pairs. Labels are propagated by alternating min-aggregations (record to hash,
hash to record), with a shortcut to the label's own label, until no label
changes; each round's labels are checkpointed to the shared checkpoint folder
so lineage stays short. One cluster can hold a large share of all records (an
error page links everyone it was served to), so joins on the label split such
labels off the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imprint.config import HABITAT_MAPPER, Layout
from imprint.operators.duplicates import hot_key_rows, hot_keys, join_by_key
from imprint.session import ensure_checkpoint_dir


def linking_edges(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Distinct (record, hash) pairs of hashes that occur in two or more records."""
    rec, h = layout.record_id, layout.hash_col
    edges = ledger.select(rec, h).distinct()
    per_hash = edges.groupBy(h).agg(F.count(F.lit(1)).alias("_records"))
    hot = hot_keys(per_hash, [h], "_records", hot_key_rows(ledger))
    linking = per_hash.where(F.col("_records") >= 2).select(h)
    return join_by_key(edges, linking, [h], hot, "left_semi")


def join_labels(rows: DataFrame, per_label: DataFrame) -> DataFrame:
    """Left join of rows to a table with one row per ``label``; labels of very many rows are not shuffled."""
    held = rows.groupBy("label").agg(F.count(F.lit(1)).alias("_held"))
    return join_by_key(rows, per_label, ["label"], hot_keys(held, ["label"], "_held", hot_key_rows(rows)), "left")


def component_labels(edges: DataFrame, layout: Layout = HABITAT_MAPPER, max_rounds: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """(record labels, hash labels): each node labelled by the least record id of its component."""
    rec, h = layout.record_id, layout.hash_col
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    # A picture shared by very many records is a hot key of the hash-side join.
    hot = hot_keys(edges.groupBy(h).agg(F.count(F.lit(1)).alias("_records")), [h], "_records",
                   hot_key_rows(edges)).checkpoint()
    labels = edges.groupBy(rec).agg(F.min(F.col(rec)).alias("label")).checkpoint()
    hash_labels = None
    for _ in range(max_rounds):
        hash_labels = edges.join(labels, rec, "inner").groupBy(h).agg(F.min("label").alias("label"))
        hopped = join_by_key(edges, hash_labels, [h], hot).groupBy(rec).agg(F.min("label").alias("label")).checkpoint()
        # Shortcut: a label is itself a record of the same component, so a record may
        # take its label's label. This halves path lengths each round.
        parent = hopped.select(F.col(rec).alias("label"), F.col("label").alias("_grand"))
        new_labels = join_labels(hopped, parent).select(
            rec, F.least(F.col("label"), F.coalesce(F.col("_grand"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = new_labels.alias("n").join(labels.alias("o"), rec, "inner").where(
            F.col("n.label") != F.col("o.label")
        ).limit(1).count()
        labels = new_labels
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    hash_labels = edges.join(labels, rec, "inner").groupBy(h).agg(F.min("label").alias("label"))
    return labels, hash_labels


def shared_image_clusters(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Per record in a component of two or more records: the component's least
    record id, its size, and the hashes shared inside it."""
    rec = layout.record_id
    labels, hash_labels = component_labels(linking_edges(ledger, layout), layout)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    shared = hash_labels.groupBy("label").agg(F.count(F.lit(1)).alias("hashes"))
    return join_labels(labels, sizes.join(shared, "label", "left")).select(
        rec, F.col("label").alias("cluster"), "size",
        F.coalesce(F.col("hashes"), F.lit(0).cast("long")).alias("hashes"),
    )
