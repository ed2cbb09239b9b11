"""Quality scores of texts from a second-order factorisation machine.

The score of features x is ``b + w.x + sum of x_i x_j <v_i, v_j> over pairs``. The
pair term equals half of ``|sum of x_i v_i|^2 - sum of x_i^2 |v_i|^2``, so it takes
time linear in the number of features. Features are hashed words with their share
of the text, and the text's structure (length, repetition, letter case, digits,
symbols, lines) as one active level per statistic; pairs of levels are what tells,
for instance, a short table from a long one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imprint.llm import words
from imprint.llm.stages import small, stored

WORD_BITS = 13
LEVELS = 24
STATISTICS = ("bytes", "words", "distinct", "adjacent repeats", "word length", "upper case", "digits", "symbols",
              "non-ASCII", "lines", "distinct lines")
FEATURES = (1 << WORD_BITS) + LEVELS * len(STATISTICS)
FACTORS = 6


class Model(NamedTuple):
    bias: float
    linear: np.ndarray
    factors: np.ndarray


def _byte_classes() -> np.ndarray:
    """Per byte one count in each of four 16-bit fields: upper case, digit, symbol, non-ASCII."""
    table = np.zeros((4, 256), np.int64)
    table[0, ord("A") : ord("Z") + 1] = 1
    table[1, ord("0") : ord("9") + 1] = 1
    table[2, [c for c in words.PUNCTUATION if c > 32 and chr(c) not in ".,"]] = 1
    table[3, 128:] = 1
    return table


CLASSES = _byte_classes()


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, their values, and each text's offset in both."""
    data, offsets = words.text_bytes(texts)
    found = words.split_words(data, offsets)
    lines = words.split_words(data, offsets, LINES)
    histogram = lambda a, b: CLASSES @ np.bincount(data[a:b], minlength=256)
    ids, values, ends = [np.zeros(0, np.int64)], [np.zeros(0)], [0]
    for i in range(len(offsets) - 1):
        a, b = found.offsets[i], found.offsets[i + 1]
        n, n_bytes = b - a, int(offsets[i + 1] - offsets[i])
        hashes = found.hashes[a:b]
        buckets, counts = np.unique(hashes >> np.uint64(64 - WORD_BITS), return_counts=True)
        own = lines.hashes[lines.offsets[i] : lines.offsets[i + 1]]
        shares = histogram(offsets[i], offsets[i + 1]) / max(n_bytes, 1)
        levels = [
            2 * np.log2(1 + n_bytes / 16), 2 * np.log2(1 + n), LEVELS * min(1, len(buckets) / max(1, min(n, 1 << WORD_BITS))),
            LEVELS * np.sqrt((hashes[1:] == hashes[:-1]).sum() / max(n, 1)), n_bytes / max(n, 1),
            *(LEVELS * np.sqrt(shares)), 2 * np.log2(1 + len(own)), LEVELS * len(set(own.tolist())) / max(len(own), 1)]
        levels = np.clip(np.array(levels), 0, LEVELS - 1).astype(np.int64) + np.arange(len(levels)) * LEVELS + (1 << WORD_BITS)
        ids += [buckets.astype(np.int64), levels]
        values += [np.sqrt(counts / max(n, 1)) / 2, np.full(len(levels), 1 / np.sqrt(len(levels)))]
        ends.append(ends[-1] + len(buckets) + len(levels))
    return np.concatenate(ids), np.concatenate(values).astype(np.float32), np.array(ends)


LINES = words.fold_table(b"\n")


def raw_scores(model: Model, ids: np.ndarray, values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds per text, and the sums of factors that gradients need. Every text has features."""
    weighted = model.factors[ids] * values[:, None]
    sums = np.add.reduceat(weighted, ends[:-1])
    pairs = (sums**2).sum(1) - np.add.reduceat((weighted**2).sum(1), ends[:-1])
    return model.bias + np.add.reduceat(model.linear[ids] * values, ends[:-1]) + pairs / 2, sums


def probability(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def fit(ids: np.ndarray, values: np.ndarray, ends: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 256,
        rate: float = 0.15, decay: float = 1e-5) -> Model:
    """Minimise the logistic loss with AdaGrad. Without both labels present the score is constant."""
    rng = np.random.default_rng(7)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = Model(float(np.log(share / (1 - share))), np.zeros(FEATURES, np.float32), rng.normal(0, 0.05, (FEATURES, FACTORS)).astype(np.float32))
    if labels.min(initial=1) == labels.max(initial=0):
        return model
    bias, seen, seen_factors = model.bias, np.full(FEATURES, 1e-6), np.full((FEATURES, FACTORS), 1e-6)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for rows in np.split(order, range(batch, len(order), batch)):
            lengths = ends[rows + 1] - ends[rows]
            own_ends = np.concatenate(([0], np.cumsum(lengths)))
            at = np.repeat(ends[rows] - own_ends[:-1], lengths) + np.arange(own_ends[-1])
            i, x = ids[at], values[at]
            scores, sums = raw_scores(model, i, x, own_ends)
            error = (probability(scores) - labels[rows]) / len(rows)
            each = np.repeat(error, lengths)
            bias -= rate * error.sum()
            used, place = np.unique(i, return_inverse=True)
            step = np.bincount(place, each * x) + decay * model.linear[used]
            seen[used] += step**2
            model.linear[used] -= rate * step / np.sqrt(seen[used])
            inner = (np.repeat(sums, lengths, axis=0) - model.factors[i] * x[:, None]) * (each * x)[:, None]
            for f in range(FACTORS):
                step = np.bincount(place, inner[:, f]) + decay * model.factors[used, f]
                seen_factors[used, f] += step**2
                model.factors[used, f] -= rate / 3 * step / np.sqrt(seen_factors[used, f])
            model = model._replace(bias=float(bias))
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label) of at most ``most`` labelled documents, chosen by a hash of the id."""
    ids = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = stored(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), "sample")
    return docs.select("doc_id", "text").join(small(chosen), "doc_id").select("text", "label")


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 12_000) -> Model:
    """Fit the machine on at most ``sample_rows`` labelled documents.

    ``labels`` holds doc_id and the label 0 or 1; rows with other labels are ignored.
    Features are taken on the executors; what Spark's driver receives is bounded by the sample.
    """

    def rows(batches):
        for batch in words.text_blocks(batches):
            ids, values, ends = features(batch.column("text"))
            lengths = np.diff(ends)
            yield pa.RecordBatch.from_arrays(
                [words.long_lists(ids.astype(np.int32), lengths), words.long_lists(values, lengths), batch.column("label")], ["ids", "values", "label"])

    got = labelled_sample(docs, labels, label, sample_rows).mapInArrow(rows, "ids array<int>, values array<float>, label int").toArrow().combine_chunks()
    if not got.num_rows:
        return fit(np.zeros(0, np.int64), np.zeros(0, np.float32), np.zeros(1, np.int64), np.zeros(0))
    lists = [got[c].combine_chunks() for c in ("ids", "values")]
    ids, values = (x.flatten().to_numpy() for x in lists)
    ends = np.concatenate(([0], np.cumsum(lists[0].value_lengths().to_numpy())))
    return fit(ids.astype(np.int64), values, ends, got["label"].to_numpy().astype(float))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, score) for every row: the probability of label 1. Null counts as empty, and
    empty texts get the score of their length. Only the text is looked at."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches):
        for batch in words.text_blocks(batches):
            scores, _ = raw_scores(shared.value, *features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(probability(scores), pa.float64())], ["doc_id", "score"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(rows, "doc_id long, score double").withColumnRenamed("doc_id", id_col)


def keep_good(docs: DataFrame, model: Model, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents that score ``least`` or more, all columns kept; each row is judged where it lies."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        blocks = words.text_blocks([pa.RecordBatch.from_arrays([texts], ["text"])], 2 << 20)
        return pa.array(np.concatenate([np.zeros(0), *(probability(raw_scores(shared.value, *features(b.column("text")))[0]) for b in blocks)]), pa.float64())

    return docs.where(quality(F.col(text_col)) >= least)
