"""Find hard negatives for contrastive training: vectors of another label that score nearly as
high as an anchor's positives.

Scores are inner products. For every vector the mean and the deviation of its segments are
stored. The product of two segments lies within the product of their deviations around that of
their means (times the length), so these few numbers bound a score from both sides. Coarse
segments rule out most pairs; the rest are bounded again with finer segments, and only what could
still matter is scored exactly. What matters narrows while a task reads its rows, as the best so
far set the score to beat.

Anchors are taken in batches of bounded size that every task holds; each batch is one pass over
the vectors to find its positives and one for the negatives. Tasks return their best few per anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from imprint.llm.stages import stored
from imprint.llm.vector_codes import matrix, scaled
from imprint.session import new_work_dir

SEGMENTS = (4, 16)  # coarse, then fine
BATCH = 8192  # anchors that every task holds at once
PAIRS = 1 << 17  # pairs bounded at once in a task


class Rows(NamedTuple):
    """Vectors with their segments' means (times the root of the length) and deviations, coarse first."""

    row: np.ndarray
    id: np.ndarray
    label: np.ndarray
    v: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    def part(self, which) -> Rows:
        return Rows(*(x[which] for x in self))


FIELDS = "row long, id long, label long, v array<long>, means array<double>, deviations array<double>"


def levels(length: int) -> list[slice]:
    """Where each level's segments stand among all."""
    numbers = [min(length, s) for s in SEGMENTS]
    return [slice(sum(numbers[:i]), sum(numbers[: i + 1])) for i in range(len(numbers))]


def summaries(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    means, deviations = [], []
    for part in levels(v.shape[1]):
        n = part.stop - part.start
        borders = np.arange(n) * v.shape[1] // n
        lengths = np.diff(np.append(borders, v.shape[1]))
        mean = np.add.reduceat(v, borders, axis=1) / lengths
        rest = v - np.repeat(mean, lengths, axis=1)
        means.append(mean * np.sqrt(lengths))
        deviations.append(np.sqrt(np.add.reduceat(rest**2, borders, axis=1)))
    return np.concatenate(means, 1), np.concatenate(deviations, 1)


def with_summaries(vectors: DataFrame) -> DataFrame:
    def rows(batches):
        for batch in batches:
            if batch.num_rows:
                found = [pa.array(list(x), pa.list_(pa.float64())) for x in summaries(matrix(batch.column("v")).astype(float))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, "means", "deviations"])

    return vectors.select("anchor", "row", "id", "label", "v").mapInArrow(rows, "anchor boolean, " + FIELDS)


def as_rows(table: pa.Table | pa.RecordBatch) -> Rows:
    column = lambda c: table.column(c).to_numpy() if isinstance(table, pa.Table) else table.column(c).to_numpy(zero_copy_only=False)
    return Rows(*(column(c) for c in ("row", "id", "label")), *(matrix(table.column(c)).astype(float) for c in ("v", "means", "deviations")))


def scored(a: Rows, b: Rows, least: np.ndarray, most: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) of pairs with the same or another label whose score is between the
    anchor's ``least`` and ``most``. No row is paired with itself."""
    wanted = (a.label[:, None] == b.label) == same
    if same:
        wanted &= a.row[:, None] != b.row
    i = j = None
    for part in levels(a.v.shape[1]):
        if i is None:
            middle, off = a.means[:, part] @ b.means[:, part].T, a.deviations[:, part] @ b.deviations[:, part].T
            slack = 1e-9 * (np.abs(middle) + off) + 1e-6
            i, j = np.nonzero(wanted & (middle + off + slack >= least[:, None]) & (middle - off - slack <= most[:, None]))
        else:
            middle = np.einsum("ps,ps->p", a.means[i, part], b.means[j, part])
            off = np.einsum("ps,ps->p", a.deviations[i, part], b.deviations[j, part])
            slack = 1e-9 * (np.abs(middle) + off) + 1e-6
            keep = (middle + off + slack >= least[i]) & (middle - off - slack <= most[i])
            i, j = i[keep], j[keep]
    # Where much is left, one matrix product is cheaper than pair by pair.
    score = (a.v @ b.v.T)[i, j] if 4 * len(i) > wanted.size else np.einsum("pd,pd->p", a.v[i], b.v[j])
    keep = (score >= least[i]) & (score <= most[i])
    return i[keep], j[keep], score[keep]


class Best:
    """The ``most`` best rows of every slot so far: higher scores first, then smaller ids.

    New rows wait until there are as many as those held, so that sorting costs little per row.
    """

    def __init__(self, slots: int, most: int):
        self.most, self.to_beat = most, np.full(slots, -np.inf)
        self.found = [np.zeros(0, t) for t in (np.int64, float, np.int64, np.int64)]
        self.waiting, self.rows_waiting = [], 0

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        if len(slot):
            self.waiting.append((slot, score, ids, rows))
        self.rows_waiting += len(slot)
        if self.rows_waiting > max(PAIRS, len(self.found[0])):
            self.merge()

    def merge(self) -> None:
        slot, score, ids, rows = (np.concatenate(x) for x in zip(self.found, *self.waiting, strict=True))
        self.waiting, self.rows_waiting = [], 0
        order = np.lexsort((rows, ids, -score, slot))
        starts = np.flatnonzero(np.append(True, np.diff(slot[order]) != 0)) if len(order) else order
        rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
        order, rank = order[rank < self.most], rank[rank < self.most]
        self.found = [x[order] for x in (slot, score, ids, rows)]
        last = rank == self.most - 1
        self.to_beat[self.found[0][last]] = self.found[1][last]


def in_blocks(batches, anchors: int):
    for batch in batches:
        rows = as_rows(batch)
        size = max(1, PAIRS // max(1, anchors))
        for start in range(0, batch.num_rows, size):
            yield rows.part(slice(start, start + size))


FOUND = "slot long, score long, id long, row long"


def best_rows(vectors: DataFrame, anchors: Rows, most: int, bands: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """(slot, rank, score, id, row): per slot the ``most`` best rows.

    Without ``bands`` a slot is an anchor and rows have its label. With them an anchor has one slot
    for each column of ``bands``, the least and greatest score of a row of another label in it.
    """
    held = vectors.sparkSession.sparkContext.broadcast((anchors, bands))

    def rows(batches):
        a, limits = held.value
        n = len(a.row)
        low, high = limits or (np.full((n, 1), -np.inf), np.full((n, 1), np.inf))
        width, best = low.shape[1], Best(low.size, most)
        for b in in_blocks(batches, n):
            need = np.maximum(low, best.to_beat.reshape(low.shape))
            i, j, score = scored(a, b, np.where(need <= high, need, np.inf).min(1), high.max(1), limits is None)
            for s in range(width):
                fits = (score >= need[i, s]) & (score <= high[i, s])
                best.add(i[fits] * width + s, score[fits], b.id[j[fits]], b.row[j[fits]])
        best.merge()
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in best.found], ["slot", "score", "id", "row"])

    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id", "row")
    return vectors.select(*Rows._fields).mapInArrow(rows, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
         positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives of every anchor's positives: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Each component x counts as floor(scale * x), and a score is the inner product with the anchor.
    Higher scores come first, ties by smaller id. An anchor's positives are its first ``positives``
    other rows of the same label. For each of them come the first ``negatives`` rows of other
    labels that score between ``least_percent`` and ``most_percent`` of the positive's score.

    Rows without id or label, without a vector or with null or non-finite components take no part,
    nor do vectors not as long as that with the smallest id. Repeated rows count each on their own.
    An anchor without positives, or a positive without such negatives, gives no row. Ids and labels
    are whole numbers. Scores must stay below 2 ** 53, or a ValueError is raised.
    """
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    numbers = scaled(usable, id_col, vector_col, scale, (F.col(label_col).cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")))
    numbers = stored(numbers.withColumn("id", F.col("id").cast("long")).withColumn("row", F.monotonically_increasing_id()), "vectors")
    first = numbers.orderBy("id", "row").select(F.size("v")).first()
    length = first[0] if first else 1
    numbers = numbers.where(F.size("v") == length)
    if (numbers.agg(F.max(F.greatest(F.array_max("v"), -F.array_min("v")))).first()[0] or 0) ** 2 * length >= 1 << 53:
        raise ValueError("scaled components are too large for exact scores")
    ready = stored(with_summaries(numbers), "summaries")
    anchors = ready.where("anchor")
    batches, out = -(-anchors.count() // BATCH) or 1, new_work_dir(vectors.sparkSession, "hard-negatives")
    for batch in range(batches):
        held = as_rows(anchors.where(F.pmod(F.xxhash64("row"), F.lit(batches)) == batch).select(*Rows._fields).toArrow())
        found = best_rows(ready, held, positives).toArrow() if len(held.row) else None
        slot, rank, ids, score = (found.column(c).to_numpy() if found else np.zeros(0, np.int64) for c in ("slot", "rank", "id", "score"))
        # No score fits the band of a positive that an anchor lacks.
        low, high = np.full((len(held.row), positives), np.inf), np.full((len(held.row), positives), -np.inf)
        low[slot, rank - 1], high[slot, rank - 1] = -(-least_percent * score // 100), most_percent * score // 100
        known = vectors.sparkSession.createDataFrame(pa.table({"slot": slot * positives + rank - 1, "anchor_id": held.id[slot], "positive_id": ids, "positive_score": score}))
        best_rows(ready, held, negatives, (low, high)).join(F.broadcast(known), "slot").select(
            "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(out)
    return vectors.sparkSession.read.parquet(out)
