"""Compress vectors to short codes: one codebook entry per part of the vector.

The codebooks are fitted to all vectors by rounds of nearest-entry assignment and averaging,
in whole numbers throughout, so every run gives the same codes on any cluster.

Rounds are sped up by metric trees. For every block of vectors and every part, the distinct
parts are gathered into balls around anchors, then the anchors' balls are merged upwards
(middle-out). A ball keeps the sum and the number of its parts. In each round a ball inherits
its parent's list of candidate entries and drops those too far to be nearest to any part in
it. Once one candidate is left, the ball's sum counts for that entry without looking inside.
The trees are built once and stored; a round sends only sums per entry to Spark's driver.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imprint.llm.stages import small, stored
from imprint.operators.duplicates import hot_key_rows, hot_keys, join_by_key

BLOCK = 1024  # vectors whose trees make one stored row
LEAF = 24  # parts below which a ball isn't divided
# Scaled components must stay below this for sums of squares to be exact.
MOST = 1 << 26


def scaled(vectors: DataFrame, id_col: str, vector_col: str, scale: int, others: tuple[str, ...] = ()) -> DataFrame:
    """(id, v, others): vectors without null or non-finite components, each component x as floor(scale * x)."""
    v = F.col(vector_col)
    usable = v.isNotNull() & (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long"))
    return vectors.where(usable).select(F.col(id_col).alias("id"), whole.alias("v"), *others)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


class Tree(NamedTuple):
    """Balls over distinct parts. A ball's children follow each other; a leaf's parts do in ``order``."""

    centre: np.ndarray
    radius: np.ndarray
    first: np.ndarray  # first child, or first part of a leaf
    number: np.ndarray  # of children; of parts below zero
    sums: np.ndarray
    count: np.ndarray
    order: np.ndarray


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(-1))


def anchors(points: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Each point's anchor and the anchors' points. A new anchor is the point farthest from its own;
    it takes over points nearer to it, and none of those within half the way between the anchors can be."""
    chosen = [0]
    owner, away = np.zeros(len(points), np.int64), distances(points, points[0])
    while len(chosen) < number and away.max() > 0:
        new = int(away.argmax())
        between = distances(points[chosen], points[new])
        near = np.flatnonzero(away > between[owner] / 2)
        far = distances(points[near], points[new])
        taken = near[far < away[near]]
        away[taken], owner[taken] = far[far < away[near]], len(chosen)
        chosen.append(new)
    return owner, np.array(chosen)


def build(points: np.ndarray, weights: np.ndarray) -> Tree:
    """The tree over distinct points, each counted ``weights`` times."""
    x = points.astype(float)
    nodes: list[dict] = []

    def ball(members: np.ndarray, children: list[int]) -> int:
        w = weights[members]
        total = (points[members] * w[:, None]).sum(0)
        centre = total / w.sum()
        nodes.append({"members": members, "children": children, "sums": total, "count": w.sum(), "centre": centre,
                      "radius": distances(x[members], centre).max()})
        return len(nodes) - 1

    def grown(members: np.ndarray) -> int:
        if len(members) <= LEAF:
            return ball(members, [])
        owner, chosen = anchors(x[members], max(2, int(len(members) ** 0.5)))
        tops = [grown(members[owner == i]) for i in range(len(chosen))]
        centre, radius = np.stack([nodes[t]["centre"] for t in tops]), np.array([nodes[t]["radius"] for t in tops])
        # Merge the two balls that need the smallest common ball, until one is left.
        gap = (distances(centre[:, None], centre[None]) + radius[:, None] + radius[None]) / 2
        np.fill_diagonal(gap, np.inf)
        for _ in range(len(tops) - 1):
            i, j = np.unravel_index(gap.argmin(), gap.shape)
            both = ball(np.concatenate([nodes[tops[i]]["members"], nodes[tops[j]]["members"]]), [tops[i], tops[j]])
            tops[i], centre[i], radius[i] = both, nodes[both]["centre"], nodes[both]["radius"]
            alive = np.isfinite(gap[i]) | np.isfinite(gap[j])
            gap[i] = gap[:, i] = np.where(alive, (distances(centre, centre[i]) + radius + radius[i]) / 2, np.inf)
            gap[j] = gap[:, j] = gap[i, i] = np.inf
        return int(both)

    # Numbered from the root down, level by level, so that children follow each other.
    queue, first, number, order, placed = [grown(np.arange(len(points)))], [], [], [], 0
    for i in queue:
        children, members = nodes[i]["children"], nodes[i]["members"]
        first.append(len(queue) if children else placed)
        number.append(len(children) or -len(members))
        queue += children
        if not children:
            order.append(members)
            placed += len(members)
    pick = lambda name: np.array([nodes[i][name] for i in queue])
    return Tree(pick("centre"), pick("radius"), np.array(first), np.array(number), pick("sums"), pick("count"), np.concatenate(order))


def spread(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges from each start one after the other, and whose range each value is from."""
    own = np.repeat(np.arange(len(starts)), lengths)
    return starts[own] + np.arange(len(own)) - np.repeat(np.cumsum(lengths) - lengths, lengths), own


def assign(tree: Tree, points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """(entry of each point, balls owned whole, (entry, ball) of those): the nearest entries, ties to the lowest.

    ``points`` are in the tree's order. Points in owned balls have entry -1.
    """
    entry, owned = np.full(len(points), -1, np.int64), []
    # Pairs of a ball and a candidate, sorted by ball; candidates ascend within one.
    ball, candidate = np.zeros(len(book), np.int64), np.arange(len(book))
    while len(ball):
        away = distances(tree.centre[ball], book[candidate])
        new = np.append(True, ball[1:] != ball[:-1])
        start = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        reach = np.minimum.reduceat(away, start)[group] + 2 * tree.radius[ball]
        keep = away <= reach * (1 + 1e-9) + 1e-6
        ball, candidate, group = ball[keep], candidate[keep], group[keep]
        left = np.bincount(group)[group]
        alone = left == 1
        owned.append((candidate[alone], ball[alone]))
        ball, candidate = ball[~alone], candidate[~alone]
        leaf = tree.number[ball] < 0
        at, own = spread(tree.first[ball[leaf]], -tree.number[ball[leaf]])
        if len(at):
            error = ((points[at] - book[candidate[leaf]][own]) ** 2).sum(1)
            order = np.lexsort((candidate[leaf][own], error, at))
            best = order[np.append(True, at[order][1:] != at[order][:-1])]
            entry[at[best]] = candidate[leaf][own][best]
        ball, candidate = ball[~leaf], candidate[~leaf]
        below, own = spread(tree.first[ball], tree.number[ball])
        order = np.lexsort((candidate[own], below))
        ball, candidate = below[order], candidate[own][order]
    return entry, owned


def settled(tree: Tree, entry: np.ndarray, owned: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The entry of every point, those in owned balls included."""
    out = entry.copy()
    for candidate, ball in owned:
        while len(ball):
            leaf = tree.number[ball] < 0
            at, own = spread(tree.first[ball[leaf]], -tree.number[ball[leaf]])
            out[at] = candidate[leaf][own]
            below, own = spread(tree.first[ball[~leaf]], tree.number[ball[~leaf]])
            ball, candidate = below, candidate[~leaf][own]
    return out


def nested(table: np.ndarray) -> pa.Array:
    """A matrix as a list column."""
    ends = np.arange(0, table.size + 1, max(1, table.shape[1]), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(table.reshape(-1)))


# A tree as stored: its fields, the distinct parts in its order, how often each occurs, and each vector's place among them.
STORED = {"centre": "array<double>", "radius": "double", "first": "long", "number": "long", "sums": "array<long>", "count": "long"}
POINTS = {"point": "array<long>", "weight": "long"}
TREES = (f"trees array<struct<balls: array<struct<{', '.join(f'{k}: {t}' for k, t in STORED.items())}>>, "
         f"points: array<struct<{', '.join(f'{k}: {t}' for k, t in POINTS.items())}>>, place: array<long>>>")


def as_lists(values: list[pa.Array]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, values)]), pa.int32()), pa.concat_arrays(values))


def trees(vectors: DataFrame, parts: int) -> DataFrame:
    """One row per block of vectors: their ids and labels, and a tree for each part."""
    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("id", "label")}

    def rows(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, BLOCK):
                block, balls, points, places = batch.slice(a, BLOCK), [], [], []
                for own in np.split(matrix(block.column("v")), parts, axis=1):
                    distinct, place, weights = np.unique(own, axis=0, return_inverse=True, return_counts=True)
                    tree = build(distinct, weights)
                    rank = np.empty(len(distinct), np.int64)
                    rank[tree.order] = np.arange(len(distinct))
                    balls.append(pa.StructArray.from_arrays([nested(x) if x.ndim == 2 else pa.array(x) for x in tree[:-1]], list(STORED)))
                    points.append(pa.StructArray.from_arrays([nested(distinct[tree.order]), pa.array(weights[tree.order])], list(POINTS)))
                    places.append(pa.array(rank[place.reshape(-1)]))
                found = pa.StructArray.from_arrays([as_lists(x) for x in (balls, points, places)], ["balls", "points", "place"])
                yield pa.RecordBatch.from_arrays([*(as_lists([block.column(c)]) for c in kinds), as_lists([found])], [*kinds, "trees"])

    return vectors.select(*kinds, "v").mapInArrow(rows, "".join(f"{c} array<{t}>, " for c, t in kinds.items()) + TREES)


def read_trees(row: pa.StructScalar) -> list[tuple[Tree, np.ndarray, np.ndarray, np.ndarray]]:
    """(tree, points, weights, places) of each part from a stored row."""
    out = []
    for part in row.values:
        balls, points = part["balls"].values, part["points"].values
        fields = [matrix(balls.field(k)) if t.startswith("array") else balls.field(k).to_numpy() for k, t in STORED.items()]
        out.append((Tree(*fields, np.zeros(0, np.int64)), matrix(points.field("point")), points.field("weight").to_numpy(), part["place"].values.to_numpy()))
    return out


def averaged(stored_trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry the floored mean of the parts nearest to it."""

    def rows(batches):
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for row in batch.column("trees"):
                for part, (tree, points, weights, _) in enumerate(read_trees(row)):
                    entry, owned = assign(tree, points, books[part])
                    for candidate, ball in owned:
                        np.add.at(sums[part], candidate, tree.sums[ball])
                        np.add.at(counts[part], candidate, tree.count[ball])
                    at = np.flatnonzero(entry >= 0)
                    np.add.at(sums[part], entry[at], points[at] * weights[at, None])
                    np.add.at(counts[part], entry[at], weights[at])
        part, number = np.nonzero(counts)
        for i in range(books.shape[2]):
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(number), pa.array(np.full(len(part), i)), pa.array(sums[part, number, i]), pa.array(counts[part, number])],
                                             ["part", "entry", "i", "total", "n"])

    found = stored_trees.select("trees").mapInArrow(rows, "part long, entry long, i long, total long, n long").groupBy("part", "entry", "i") \
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
    part, entry, i, total, n = (found.column(c).to_numpy() for c in ("part", "entry", "i", "total", "n"))
    new = books.copy()
    new[part, entry, i] = total // n
    return new


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """Every usable vector as its code: id_col, code, error, label_error, codebooks_sha256.

    Each component x counts as floor(scale * x). The vectors are cut into ``parts`` equal parts.
    A part's codebook starts as that part of the ``entries`` smallest ids and is averaged
    ``rounds`` times; entries without parts stay. ``code`` holds the numbers of the nearest entries
    (squared distance, ties to the lowest) as two hex digits each. ``error`` is the sum of squared
    distances, ``label_error`` its sum over all vectors with the same label, nulls together, and
    ``codebooks_sha256`` the digest of the final entries' components joined by commas.

    Left out are null and empty vectors, those with null or non-finite components, and those not
    as long as the vector with the smallest id. Repeated rows and ids stay, each with its code;
    null ids come last when the codebooks start. An empty table gives an empty result. Components
    must be below 2 ** 26 once scaled, and ``entries`` at most 256; else a ValueError is raised.
    """
    if not 0 < entries <= 256:
        raise ValueError(f"a code holds 256 entries at most, not {entries}")
    numbers = stored(scaled(vectors, id_col, vector_col, scale, (F.col(label_col).alias("label"),)), "vectors")
    first = numbers.orderBy(F.asc_nulls_last("id"), "v").limit(entries).select("v").collect()
    length = len(first[0].v) if first else parts
    numbers = numbers.where(F.size("v") == length)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    if (numbers.agg(F.max(F.greatest(F.array_max("v"), -F.array_min("v")))).first()[0] or 0) >= MOST:
        raise ValueError(f"scaled components must be below {MOST}")
    start = [r.v for r in first if len(r.v) == length] or [[0] * length]
    books = np.stack(np.split(np.array(start, np.int64), parts, axis=1))
    grown = stored(trees(numbers, parts), "trees")
    for _ in range(rounds):
        books = averaged(grown, books)

    def codes(batches):
        for batch in batches:
            for ids, labels, row in zip(*batch.columns, strict=True):
                code, error = np.zeros((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
                for part, (tree, points, _, place) in enumerate(read_trees(row)):
                    entry = settled(tree, *assign(tree, points, books[part]))
                    code[:, part] = entry[place]
                    error += ((points - books[part][entry]) ** 2).sum(1)[place]
                text = code.tobytes().hex()
                texts = [text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)]
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, pa.array(texts, pa.string()), pa.array(error)], ["id", "label", "code", "error"])

    id_type, label_type = (numbers.schema[c].dataType.simpleString() for c in ("id", "label"))
    coded = stored(grown.mapInArrow(codes, f"id {id_type}, label {label_type}, code string, error long"), "codes")
    coded = coded.withColumn("_label", F.to_json(F.struct("label")))
    per_label = coded.groupBy("_label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("_rows"))
    hot = hot_keys(per_label, ["_label"], "_rows", hot_key_rows(coded))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return join_by_key(coded, small(stored(per_label.select("_label", "label_error"), "labels")), ["_label"], hot).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
