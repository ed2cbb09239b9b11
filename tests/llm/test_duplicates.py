"""Operators that find copies, similar texts, repeated strings and benchmark passages, against brute force."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest

from imprint.llm import decontaminate, exact_dedup, jaccard_join, repeated_text

# Extra columns whose names also occur inside the operators.
TYPES = "doc_id long, text string, node long, id string, row int, label int"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", 2, None) for i, t in texts], TYPES)


def test_exact_copies_keep_the_largest_id(spark):
    rows = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, ""), (6, "A"), (None, "b"), (2, "a")]
    got = exact_dedup.mark_copies(docs_of(spark, rows)).collect()
    assert len(got) == len(rows)
    groups = {(r.doc_id, r.keep_id, r.group_size) for r in got}
    assert groups == {(1, 2, 3), (2, 2, 3), (3, 3, 2), (None, 3, 2), (4, 5, 2), (5, 5, 2), (6, 6, 1)}
    assert sum(r.kept for r in got) == 4
    assert {r.text_sha256 for r in got if r.doc_id == 5} == {hashlib.sha256(b"").hexdigest()}
    kept = exact_dedup.drop_copies(docs_of(spark, rows))
    assert kept.columns == docs_of(spark, []).columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([2, 3, 5, 6])


def word_sets(rows, width):
    out = {}
    for i, text in rows:
        words = (text or "").lower().split()
        out[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    return out


def brute_groups(rows, width, percent):
    sets, root = word_sets(rows, width), {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited_texts(seed):
    """Made-up texts of many lengths with a few words changed, added or dropped."""
    rng = random.Random(seed)
    words, rows = [f"w{i}" for i in range(300)], []
    for _ in range(60):
        base = [rng.choice(words) for _ in range(rng.choice([1, 3, 7, 9, 20, 40, 63, 64, 75, 140, 300]))]
        for _ in range(rng.choice([1, 2, 5])):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                at = rng.randrange(len(text))
                text[at : at + rng.randint(0, 1)] = [rng.choice(words)] * rng.randint(0, 1) or [text[at]]
            rows.append((len(rows), " ".join(text)))
    return [*rows, (900, None), (901, ""), (902, " \t")]


def reachable(n, pairs):
    """For each of n nodes, all that links reach from it, itself included."""
    groups = [{i} for i in range(n)]
    for a, b in pairs:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for i in groups[b]:
                groups[i] = groups[a]
    return groups


@pytest.mark.parametrize(("width", "percent", "block"), [(4, 85, 2_000_000), (5, 80, 300)])
def test_similar_groups_match_brute_force(spark, width, percent, block):
    rows = edited_texts(width)
    got = jaccard_join.similar_groups(docs_of(spark, rows), width, percent, block_shingles=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_groups(rows, width, percent)


def test_variants_of_one_text_are_grouped_without_comparing_all_pairs(monkeypatch):
    rng = np.random.default_rng(5)
    base, sets = rng.integers(0, 1 << 63, 400, np.uint64), []
    for n in range(300):
        kept = base[rng.random(400) > rng.choice([0.05, 0.1, 0.2, 0.4])]
        sets.append(np.unique(np.concatenate([kept, rng.integers(0, 1 << 63, 400 - len(kept), np.uint64)])))
    compared, linked = [], jaccard_join.SignatureTree.linked
    monkeypatch.setattr(jaccard_join.SignatureTree, "linked", lambda tree, i, j: compared.append((i, j)) or linked(tree, i, j))
    found = jaccard_join.SignatureTree(sets, np.arange(300), 80).links()
    shared = np.array([[len(np.intersect1d(a, b, assume_unique=True)) for a in sets] for b in sets])
    sizes = shared.diagonal()
    want = 100 * shared >= 80 * (sizes[:, None] + sizes - shared)
    roots = lambda pairs: [min(g) for g in reachable(300, pairs)]
    assert roots(found) == roots(np.argwhere(want).tolist())
    assert len(compared) < 3 * 300


def test_few_candidate_keys_per_text():
    """Runs of neighbouring hashes, one per n-gram, are needed for short texts alone."""
    rng = np.random.default_rng(6)
    keys = [len(jaccard_join.candidate_keys(np.unique(rng.integers(0, 2**64 - 1, 400, np.uint64)), 80)) for _ in range(50)]
    assert sorted(keys)[40] < 400


def test_similar_texts_are_linked_whatever_their_ids(spark):
    base = " ".join(f"w{i}" for i in range(60))
    other = " ".join(f"v{i}" for i in range(60))
    rows = [(1, base), (1, other), (2, other + " end"), (3, base + " end"), (None, base + " stop"), (7, "alone here"), (None, "nobody else")]
    got = jaccard_join.similar_groups(docs_of(spark, rows), 4, 85).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [
        ("1", "1"), ("1", "1"), ("2", "1"), ("3", "1"), ("7", "7"), ("None", "1"), ("None", "None")]


def test_one_of_each_similar_group_stays(spark):
    rows = edited_texts(1)
    kept = jaccard_join.drop_similar(docs_of(spark, rows))
    assert kept.columns == docs_of(spark, []).columns
    assert {r.doc_id for r in kept.collect()} == {root for _, root in brute_groups(rows, 5, 80).values()}


def test_repeated_strings_match_brute_force(spark):
    rng = random.Random(4)
    noise = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    passages = [noise(n) for n in (39, 40, 41, 60, 100, 300)]
    rows = [(i, "".join(noise(rng.randint(0, 50)) + rng.choice(passages) for _ in range(rng.randint(0, 5)))) for i in range(60)]
    rows += [(60, None), (61, "ab" * 100), (62, "x" * 300), (63, "alone" * 3), (64, rows[5][1])]
    seen = Counter()
    texts = {i: (t or "").encode() for i, t in rows}
    for b in texts.values():
        seen.update(b[k : k + 40] for k in range(len(b) - 39))
    for r in repeated_text.remove_repeats(docs_of(spark, rows), 40).collect():
        b = texts[r.doc_id]
        gone = bytearray(len(b))
        for k in range(len(b) - 39):
            if seen[b[k : k + 40]] > 1:
                gone[k : k + 40] = b"\1" * 40
        assert bytes(r.kept) == bytes(x for x, g in zip(b, gone, strict=True) if not g)
        assert (r.n_bytes, r.n_removed) == (len(b), sum(gone))
        assert r.n_spans == len(bytes(gone).replace(b"\0", b" ").split())


def test_benchmark_passages_are_found_despite_replaced_words(spark):
    passage = "the quick brown fox jumps over the lazy dog near a quiet river bank today"
    changed = passage.replace("jumps", "leaps").replace("quiet", "calm").title()
    rows = [(1, f"before {passage} after"), (2, f"x, {changed}!"), (3, "the quick brown fox and another story of a lazy dog"), (4, None), (5, ""),
            (6, " ".join(passage.split()[:7]))]
    items = spark.createDataFrame([(7, passage), (9, passage), (8, "short item"), (10, None)], "item_id long, text string")
    found = decontaminate.find_passages(docs_of(spark, rows), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (1, 9), (2, 7), (2, 9)}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs_of(spark, rows), items).collect()} == {3, 4, 5, 6}


def test_every_item_that_shares_a_benchmark_passage_is_named(spark):
    word = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    shared = word("story", 30)
    items = spark.createDataFrame([(3, f"{shared} {word('who', 14)}"), (7, f"{shared} {word('where', 14)}"), (5, word("other", 20))], "item_id long, text string")
    docs = docs_of(spark, [(1, shared), (2, f"{shared} {word('where', 14)}"), (4, word("where", 14))])
    found = {(r.doc_id, r.item_id): r.seeds for r in decontaminate.find_passages(docs, items).collect()}
    assert found.keys() == {(1, 3), (1, 7), (2, 3), (2, 7), (4, 7)} and found[2, 7] > found[2, 3]
    assert {(r.doc_id, r.n_items, r.closest_item) for r in decontaminate.contaminated(docs, items).collect()} == {(1, 2, "3"), (2, 2, "7"), (4, 1, "7")}


def test_short_benchmark_items_are_found_with_every_allowed_replacement(spark):
    allowed = {8: 1, 9: 1, 10: 2, 11: 2}
    word = lambda n: [f"item{n}word{i}" for i in range(n)]
    items = spark.createDataFrame([(n, " ".join(word(n))) for n in range(1, 12)], "item_id long, text string")
    texts, want = [], set()
    for n in range(1, 12):
        for changed in range(4):
            for places in itertools.combinations(range(n), changed):
                if changed <= allowed.get(n, 0):
                    want.add((len(texts), n))
                texts.append("before it " + " ".join("new" if i in places else w for i, w in enumerate(word(n))) + " after it")
    want.add((len(texts), 10))
    texts.append(" ".join(word(10)[1:9]))
    texts += [" ".join(word(10)[:7]), " ".join(word(5)[:4])]
    found = decontaminate.find_passages(docs_of(spark, list(enumerate(texts))), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want


def test_empty_tables(spark):
    none = docs_of(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (exact_dedup.mark_copies(none), exact_dedup.drop_copies(none), jaccard_join.similar_groups(none),
                   repeated_text.remove_repeats(none), decontaminate.find_passages(none, items)):
        assert result.count() == 0
