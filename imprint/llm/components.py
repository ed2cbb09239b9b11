"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imprint.llm.stages import stored


def star_links(rows: DataFrame, key: str, node: str) -> DataFrame:
    """Links (a, b) that connect all distinct nodes sharing a key: each to the key's least node.

    A key shared by n nodes gives n - 1 links, not n * n. Rows of a key stream
    through one task in sorted order, so no group is held in memory.
    """

    def link(batches):
        last_key, hub = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, nodes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            new = np.ones(len(keys), bool)
            new[1:] = keys[1:] != keys[:-1]
            new[0] = last_key is None or keys[0] != last_key
            at = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
            hubs = np.where(at >= 0, nodes[at], hub if hub is not None else 0)
            last_key, hub = keys[-1], hubs[-1]
            linked = hubs != nodes
            pairs = np.unique(np.stack([hubs[linked], nodes[linked]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    by_key = rows.select(key, node).repartition(key).sortWithinPartitions(key, node)
    return by_key.mapInArrow(link, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root): every node of a link with the least node it can reach.

    Each round takes the least label among a node's neighbours, then that label's
    own label, which halves the remaining distance. Labels are stored after every
    round, so a lost executor never sends the job back to the start.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("root")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        hopped = labels.join(near, F.col("node") == F.col("a")).select("node", "root", F.least("root", "near").alias("next"))
        parents = labels.select(F.col("node").alias("next"), F.col("root").alias("above"))
        moved = stored(hopped.join(parents, "next").select("node", "root", F.least("next", "above").alias("next")), "labels")
        labels = moved.select("node", F.col("next").alias("root"))
        if moved.where("next <> root").isEmpty():
            return labels
