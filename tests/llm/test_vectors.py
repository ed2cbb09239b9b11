"""Vector operators against plain versions. All vectors are made up."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from imprint.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, error string"


def made_up(seed, n, size=32):
    """Clusters, repeated vectors, a label of a third of all rows, and rows that must be left out."""
    rng = np.random.default_rng(seed)
    middle = rng.normal(size=(9, size))
    rows = [(i, (middle[i % 9] + rng.normal(size=size) * 0.3).round(2).tolist(), int(rng.integers(0, 4)) if i % 3 else 7, "x") for i in range(n)]
    rows = [(i, rows[5][1] if i % 11 == 5 else v, None if i % 50 == 1 else y, e) for i, v, y, e in rows]
    bad = [None, [], [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [None] + [0.0] * (size - 1), [1.0] * (size // 2)]
    return rows, [(n + i, v, 1, None) for i, v in enumerate(bad)]


def whole(rows):
    return np.array([r[0] for r in rows]), np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64), [r[2] for r in rows]


def plain_codes(rows, parts=16, entries=64, rounds=2):
    ids, v, labels = whole(rows)
    cut = np.stack(np.split(v, parts, axis=1))
    books = cut[:, :entries].copy()
    for done in range(rounds + 1):
        nearest = np.stack([((cut[p][:, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(parts)])
        for p in range(parts if done < rounds else 0):
            for e in set(nearest[p]):
                own = cut[p][nearest[p] == e]
                books[p, e] = own.sum(0) // len(own)
    error = sum(((cut[p] - books[p][nearest[p]]) ** 2).sum(1) for p in range(parts)).tolist()
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1))).encode()).hexdigest()
    return {(int(i), bytes(nearest[:, k].tolist()).hex(), error[k], sum(x for x, y in zip(error, labels, strict=True) if y == labels[k]), digest)
            for k, i in enumerate(ids)}


@pytest.mark.parametrize(("n", "size"), [(1500, 32), (40, 16)])
def test_codes_equal_plain_averaging(spark, n, size):
    rows, bad = made_up(1, n, size)
    got = vector_codes.compress(spark.createDataFrame(rows + bad, SCHEMA).repartition(3))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == n and set(found) == plain_codes(rows)


def test_ball_trees_find_the_nearest_entry():
    rng = np.random.default_rng(3)
    for size in (1, 2, 4):
        points, weights = np.unique(rng.integers(-40, 40, (3000, size)), axis=0, return_counts=True)
        tree = vector_codes.build(points, weights)
        points, weights = points[tree.order], weights[tree.order]
        book = np.concatenate([rng.integers(-40, 40, (20, size)), points[:3], points[:3]])  # repeated entries tie
        entry, owned = vector_codes.assign(tree, points, book)
        nearest = ((points[:, None] - book) ** 2).sum(2).argmin(1)
        assert (vector_codes.settled(tree, entry, owned) == nearest).all()
        assert sum(tree.count[b].sum() for _, b in owned) + weights[entry >= 0].sum() == 3000


def plain_negatives(rows, every):
    kept = [r for r in rows if r[2] is not None]
    ids, v, labels = whole(kept)
    labels, out = np.array(labels), []
    for a in np.flatnonzero(ids % every == 0):
        score = v @ v[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            out += [tuple(int(x) for x in (ids[a], ids[p], k, ids[i], score[p], score[i])) for k, i in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("batch", [8192, 9])
def test_negatives_equal_a_full_search(spark, monkeypatch, batch):
    monkeypatch.setattr(hard_negatives, "BATCH", batch)
    rows, bad = made_up(2, 700)
    got = hard_negatives.mine(spark.createDataFrame(rows + bad, SCHEMA).repartition(3), F.col("vec_id") % 20 == 0)
    want = plain_negatives(rows, 20)
    assert len(want) > 200 and sorted(tuple(r) for r in got.collect()) == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_codes.compress(none).collect() == [] == hard_negatives.mine(none, F.lit(True)).collect()
    only_bad = spark.createDataFrame(made_up(1, 0)[1][:5], SCHEMA)
    assert vector_codes.compress(only_bad).collect() == [] == hard_negatives.mine(only_bad, F.lit(True)).collect()


def test_best_rows_are_not_sorted_again_for_every_few(monkeypatch):
    from imprint.llm.hard_negatives import Best
    best, rng, merges = Best(2000, 3), np.random.default_rng(1), []
    merge = best.merge
    monkeypatch.setattr(best, "merge", lambda: (merges.append(1), merge()))
    slot, score = rng.integers(0, 2000, 200_000), rng.integers(0, 50, 200_000).astype(float)
    ids = np.arange(200_000)
    for a in range(0, 200_000, 100):
        best.add(*(x[a : a + 100] for x in (slot, score, ids, ids)))
    best.merge()
    order = np.lexsort((ids, -score, slot))
    want = [i for s in np.split(order, np.flatnonzero(np.diff(slot[order])) + 1) for i in s[:3]]
    assert best.found[2].tolist() == want and len(merges) < 10
