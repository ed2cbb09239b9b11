"""Exact Jaccard similarity join of texts on their word n-grams.

Two texts are linked when the distinct n-grams they share make up at least a
given percentage of those that either has. The job finds every such link, or
enough of them to give the same connected groups, in three steps:

1. **Candidates.** A linked pair differs in few n-grams, d at most for its sizes.
   Dealing the hash range into more than d parts leaves at least one part in
   which both texts hold the same n-grams, so it suffices to bring together
   texts with an equal part. Short texts use runs of neighbouring hashes, which
   follows from the same count. A passage that thousands of texts share doesn't
   bring them together, since every part also holds n-grams of the rest.
2. **Groups.** All texts with an equal part are gathered around the first of them,
   so every candidate pair meets in some group; most groups hold a few texts. Large
   ones are dealt into blocks of bounded size.
3. **Signature trees.** In each group a tree holds, per node, a bitmap of its texts'
   rarest n-grams and their range of sizes. The tree is walked against itself; a pair
   of nodes is dropped when no text below one can overlap enough with a text below
   the other, or when all texts below are connected already. Pairs of texts that
   remain are compared by bitmaps of all their n-grams, and then exactly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imprint.llm import words
from imprint.llm.components import components, star_links
from imprint.llm.stages import small, small_in_bytes, stored, without
from imprint.operators.duplicates import hot_key_rows, hot_keys, join_by_key

SHORT = 64  # sets below this size find candidates by runs of hashes
BLOCK_SHINGLES = 2_000_000  # per block of a large group: 16 MB of hashes
LEAF = 32
BITMAP_WORDS = 16  # of a signature
SET_WORDS = 64  # of a whole set's bitmap
MOST_SENT = 1_000_000  # texts whose keys a task remembers having sent


@lru_cache(maxsize=100_000)
def run_lengths(size: int, percent: int) -> tuple[int, ...]:
    """Lengths of the runs of shared neighbours that a link of this set may rely on.

    A union of u n-grams with d of them unshared leaves a run of at least
    (u - d) / (d + 1) shared ones in hash order.
    """
    lengths = set()
    for union in range(size, size * 100 // percent + 1):
        shared = -(-percent * union // 100)
        if shared < union:
            lengths.add(-(-shared // (union - shared + 1)))
    return tuple(sorted(lengths))


@lru_cache(maxsize=1000)
def size_class(size: int, percent: int) -> int:
    """Classes grow by the ratio that two linked sets may differ by, so a linked set is
    of the same class or the next."""
    limit, k = SHORT, 0
    while (limit := -(-100 * limit // percent)) <= size:
        k += 1
    return k


@lru_cache(maxsize=1000)
def parts(k: int, percent: int) -> tuple[np.ndarray, np.uint64, int]:
    """Bounds of the hash range's parts for pairs whose larger set is of class k, a salt
    for the class, and how many n-grams such a linked pair leaves unshared at most."""
    limit = SHORT
    for _ in range(k + 1):
        limit = -(-100 * limit // percent)
    unshared = (100 - percent) * 2 * (limit - 1) // (100 + percent)
    count = unshared + 2 + unshared // 20
    bounds = np.array([(i << 64) // count for i in range(1, count)], np.uint64)
    return bounds, np.uint64(pow(words.BASE, k + 2, 1 << 64)), unshared


def candidate_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of one sorted set, of which any linked set has at least one too."""
    size = len(shingles)
    keys = []
    by_runs = size <= 100 * (SHORT - 1) // percent
    if size >= SHORT:
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(words.mix(shingles), out=sums[1:])
        k = size_class(size, percent)
        for bounds, salt, unshared in (parts(k, percent), parts(k + 1, percent)):
            ends = np.concatenate(([0], np.searchsorted(shingles, bounds), [size]))
            full = np.flatnonzero(ends[1:] > ends[:-1])
            # Each unshared n-gram spoils one part. A link of this set leaves few of them, even if larger sets may leave more.
            by_runs |= len(full) <= min(unshared, (100 - percent) * size // percent)
            keys.append((sums[ends[full + 1]] - sums[ends[full]]) * salt + full.astype(np.uint64))
    if by_runs:
        keys += [words.shingles(shingles, n) for n in run_lengths(size, percent) if n <= size]
    return words.mix(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Per text the sorted hashes of its distinct word n-grams."""
    data, offsets = words.text_bytes(texts)
    found = words.split_words(data, offsets)
    out = []
    everything = words.shingles(found.hashes, width) if len(found.hashes) >= width else None
    for a, b in zip(found.offsets, found.offsets[1:], strict=False):
        out.append(np.unique(everything[a : b - width + 1] if b - a >= width else words.shingles(found.hashes[a:b], width)))
    return out


def node_of(shingles: np.ndarray) -> np.uint64:
    """A hash of the whole set, so equal sets share it."""
    return words.mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64))[0]


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """(source, doc_id, n_shingles, node); empty sets get a null node."""

    def rows(batches):
        for batch in words.text_blocks(batches):
            sets = shingle_sets(batch.column("text"), width)
            sizes = np.array([len(s) for s in sets], np.int64)
            nodes = np.array([node_of(s) for s in sets], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("source"), batch.column("doc_id"), pa.array(sizes), pa.array(words.longs(nodes), mask=sizes == 0)],
                                             ["source", "doc_id", "n_shingles", "node"])

    return docs.select("source", "doc_id", "text").mapInArrow(rows, "source long, doc_id long, n_shingles long, node long")


def keyed_nodes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(key, node) for all keys of all texts. There are many, so they go straight into the
    shuffle; making the sets again costs less than storing the keys with the sketch. A task
    sends the keys of equal texts once, so a large group of copies stays small in the shuffle."""

    def rows(batches):
        sent: set[int] = set()
        for batch in words.text_blocks(batches):
            if len(sent) > MOST_SENT:
                sent.clear()
            sets = {int(node_of(s)): s for s in shingle_sets(batch.column("text"), width) if len(s)}
            sets = {node: s for node, s in sets.items() if node not in sent}
            sent.update(sets)
            keys = [candidate_keys(s, percent) for s in sets.values()]
            if keys:
                nodes = np.repeat(np.array(list(sets), np.uint64), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(words.longs(np.concatenate(keys))), pa.array(words.longs(nodes))], ["key", "node"])

    return docs.select("text").mapInArrow(rows, "key long, node long")


def bitmaps(n: int, owner: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """For each of n sets, ``size`` words with a bit for each of its values."""
    bits = np.zeros((n, size * 64), bool)
    bits[owner, (values % np.uint64(size * 64)).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


class SignatureTree:
    """Sets in order of size, with a signature of every node of a binary tree over them.

    Two linked sets share one of their rarest n-grams at least, if both rank them alike: all
    before it are unshared, which are few. A set's signature is a bitmap of these rarest
    n-grams, less those that no other set has. Variants of one text that differ too much to
    be linked share many n-grams, but hardly any of these, so they are seldom compared.
    """

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray, percent: int):
        order = np.argsort([len(s) for s in sets], kind="stable")
        self.order, self.percent = order, percent
        self.sets = [sets[i] for i in order]
        self.labels = labels[order].copy()
        self.sizes = np.array([len(s) for s in self.sets])
        owner, values = np.repeat(np.arange(len(sets)), self.sizes), np.concatenate(self.sets)
        self.bitmaps = bitmaps(len(sets), owner, values, SET_WORDS)
        if len(sets) > LEAF:
            self.smaller, self.larger = self.signatures(owner, values)
        else:
            self.smaller = self.larger = np.ones((len(sets), 1), np.uint64)
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def signatures(self, owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per set the bitmaps of its rarest n-grams, as the smaller and as the larger set of a
        pair; the smaller one may leave fewer n-grams unshared."""
        _, at, counts = np.unique(values, return_inverse=True, return_counts=True)
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        ranks = np.sort(owner * len(counts) + rank[at]) - owner * len(counts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        shared = ranks >= (counts == 1).sum()
        out = []
        for least in (-(-2 * self.percent * self.sizes // (100 + self.percent)), -(-self.percent * self.sizes // 100)):
            chosen = shared & (place <= np.repeat(self.sizes - least, self.sizes))
            out.append(bitmaps(len(self.sets), owner[chosen], ranks[chosen].astype(np.uint64), BITMAP_WORDS))
        return out[0], out[1]

    def node(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        """All bits of the signatures of sets a to b."""
        if (a, b) not in self.nodes:
            if b - a <= LEAF:
                self.nodes[a, b] = np.bitwise_or.reduce(self.smaller[a:b]), np.bitwise_or.reduce(self.larger[a:b])
            else:
                m = (a + b) // 2
                (o, n), (p, q) = self.node(a, m), self.node(m, b)
                self.nodes[a, b] = o | p, n | q
        return self.nodes[a, b]

    def may_link(self, x: tuple[int, int], y: tuple[int, int]) -> bool:
        """Whether sets of node x and of node y, which isn't before x, can be linked and aren't all connected yet."""
        if 100 * self.sizes[x[1] - 1] < self.percent * self.sizes[y[0]] or not (self.node(*x)[0] & self.node(*y)[1]).any():
            return False
        label = self.labels[x[0]]
        return not ((self.labels[x[0] : x[1]] == label).all() and (self.labels[y[0] : y[1]] == label).all())

    def links(self) -> list[tuple[int, int]]:
        """Links that connect all sets which any links connect, as positions in the given list."""
        out = []
        todo = [((0, len(self.sets)), (0, len(self.sets)))]
        while todo:
            x, y = todo.pop()
            if not self.may_link(x, y):
                continue
            if max(x[1] - x[0], y[1] - y[0]) > LEAF:
                halves = [[(a, b)] if b - a <= LEAF else [(a, (a + b) // 2), ((a + b) // 2, b)] for a, b in (x, y)]
                todo += [(p, q) for p in halves[0] for q in halves[1] if x != y or p <= q]
                continue
            for i, j in self.close_pairs(x, y):
                if self.labels[i] != self.labels[j] and self.linked(i, j):
                    out.append((int(self.order[i]), int(self.order[j])))
                    self.labels[self.labels == self.labels[j]] = self.labels[i]
        return out

    def close_pairs(self, x: tuple[int, int], y: tuple[int, int]) -> list[tuple[int, int]]:
        """Pairs of a set of x and one of y that aren't connected yet and, by their bitmaps, can be linked."""
        pairs = (self.smaller[x[0] : x[1], None] & self.larger[None, y[0] : y[1]]).any(axis=2)
        pairs &= self.labels[x[0] : x[1], None] != self.labels[None, y[0] : y[1]]
        i, j = np.nonzero(np.triu(pairs, 1) if x == y else pairs)
        i, j = i + x[0], j + y[0]
        a, b = self.bitmaps[i], self.bitmaps[j]
        most = np.minimum(self.sizes[i] - np.bitwise_count(a & ~b).sum(axis=1, dtype=np.int64), self.sizes[j] - np.bitwise_count(b & ~a).sum(axis=1, dtype=np.int64))
        near = 100 * most >= self.percent * (self.sizes[i] + self.sizes[j] - most)
        return list(zip(i[near].tolist(), j[near].tolist(), strict=True))

    def linked(self, i: int, j: int) -> bool:
        a, b = self.sets[i], self.sets[j]
        if len(a) > len(b):
            a, b = b, a
        if 100 * len(a) < self.percent * len(b):
            return False
        shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
        return 100 * shared >= self.percent * (len(a) + len(b) - shared)


def tree_links(rows: DataFrame, percent: int) -> DataFrame:
    """Links found within each ``cell`` of rows (cell, node, label, shingles).

    Rows arrive sorted by cell, and one cell at a time is held in memory.
    """

    def link(batches):
        cell, held = None, {}

        def solve():
            nodes = list(held)
            labels = np.unique([held[n][0] for n in nodes], return_inverse=True)[1]
            found = SignatureTree([held[n][1] for n in nodes], labels, percent).links() if len(nodes) > 1 else []
            return [(nodes[i], nodes[j]) for i, j in found]

        for batch in batches:
            pairs = []
            lists = batch.column("shingles")
            values, ends = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
            rows = zip(batch.column("cell").to_pylist(), batch.column("node").to_pylist(), batch.column("label").to_pylist(), strict=True)
            for i, (key, node, label) in enumerate(rows):
                if key != cell:
                    pairs += solve()
                    cell, held = key, {}
                held[node] = label, values[ends[i] : ends[i + 1]].copy()
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in pairs], pa.schema({"a": pa.int64(), "b": pa.int64()}))
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in solve()], pa.schema({"a": pa.int64(), "b": pa.int64()}))

    return rows.select("cell", "node", "label", "shingles").repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long")


def verified_links(sets: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Links that give the groups' exact connections, from rows (group, node, n, shingles).

    A group of one block is solved at once. In a larger group every block is first
    compared with itself and with block 0. That leaves most texts connected; each
    text outside the group's largest connected part is then compared with all blocks.
    """
    totals = stored(sets.groupBy("group").agg(F.ceil(F.sum("n") / block_shingles).alias("blocks")).where("blocks > 1"), "blocks")
    cell = lambda *x: F.xxhash64("group", *x)
    dealt = sets.join(small(totals), "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long"))).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks"))).withColumn("label", F.col("node"))
    to_blocks = F.when(F.col("block") == 0, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    first = stored(tree_links(dealt.withColumn("to", F.explode(to_blocks)).withColumn("cell", cell("to")), percent), "first")
    if totals.isEmpty():
        return first
    large = dealt.where("blocks > 1").drop("label").join(components(first).withColumnRenamed("root", "label"), "node", "left").withColumn(
        "label", F.coalesce("label", "node"))
    sizes = stored(large.groupBy("group", "label").agg(F.sum("n").alias("held")), "sizes")
    main = sizes.groupBy("group").agg(F.max_by("label", F.struct("held", "label")).alias("main"), F.sum("held").alias("all"), F.max("held").alias("most"))
    main = stored(main.where("all > most").withColumn("chunks", F.ceil((F.col("all") - F.col("most")) / block_shingles)), "main")
    if main.isEmpty():
        return first
    open_groups = large.join(small(main), "group")
    outside = open_groups.where("label <> main").withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks"))).withColumn(
        "to", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    inside = open_groups.withColumn("to", F.col("block")).withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    again = outside.select("group", "chunk", "to", "node", "label", "shingles").unionByName(inside.select("group", "chunk", "to", "node", "label", "shingles"))
    return first.union(tree_links(again.withColumn("cell", cell("chunk", "to")), percent))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                   block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Per document its number of distinct word n-grams and its group of similar texts.

    Returns id_col, n_shingles and component_id: the least id that links reach,
    its own included. Words are runs of non-space characters with A-Z in lower
    case; a text of fewer than ``width`` words counts as one n-gram. Null, empty
    and blank texts have none and are linked with nothing. Equal texts are linked.
    Rows that repeat an id are compared like any others; rows with a null id take
    part, and a group of null ids alone has a null component_id. Other columns are
    ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .withColumn("source", F.xxhash64("doc_id", "text"))
    found = stored(sketch(texts, width), "sketch")
    links = stored(star_links(keyed_nodes(texts, width, percent), "key", "node"), "links")
    cells = links.select("a", F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.collect_set("a").alias("cells"))
    classes = stored(found.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"), F.min("source").alias("source"), F.count(F.lit(1)).alias("copies")), "classes")
    chosen = stored(cells.join(classes, "node").select("node", "cells", "source"), "chosen")

    def sets(batches):
        for batch in words.text_blocks(batches):
            found = shingle_sets(batch.column("text"), width)
            # A row whose source has the same hash by chance shows another set.
            own = [i for i, node in enumerate(batch.column("node").to_numpy().view(np.uint64)) if node_of(found[i]) == node]
            if own:
                batch, found = batch.take(pa.array(own)), [found[i] for i in own]
                sizes = np.array([len(s) for s in found], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("cells"), batch.column("node"), pa.array(sizes), words.long_lists(words.longs(np.concatenate(found)), sizes)],
                    ["cells", "node", "n", "shingles"])

    candidates = stored(texts.join(small_in_bytes(chosen), "source").select("cells", "node", "text").mapInArrow(
        sets, "cells array<long>, node long, n long, shingles array<long>"), "sets").withColumn("group", F.explode("cells")).drop("cells")
    roots = stored(components(verified_links(candidates, percent, block_shingles)), "roots")
    least = roots.join(classes, "node").groupBy("root").agg(F.min("first").alias("component_id"))
    ids = classes.join(roots.join(least, "root"), "node", "left").select("node", "copies", F.coalesce("component_id", "first").alias("component_id"))
    hot = hot_keys(ids, ["node"], "copies", hot_key_rows(docs))
    linked = join_by_key(found.where("node is not null").select("doc_id", "n_shingles", "node"), ids.drop("copies"), ["node"], hot)
    alone = found.where("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.select("doc_id", "n_shingles", "component_id").unionByName(alone).withColumnRenamed("doc_id", id_col)


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each group of similar texts: that with the least id.

    Null, empty and blank texts stay, and so do rows with a null id. Rows that share an id stay
    or go together.
    """
    groups = similar_groups(docs, width, percent, id_col, text_col)
    return without(docs, groups.where(F.col(id_col) > F.col("component_id")).select(id_col), id_col)
