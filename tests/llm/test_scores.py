"""Learned operators: accuracy on texts held out of training, and exact patterns. All texts are made up."""

import itertools
import random
import re

import numpy as np
import pytest

from imprint.llm import factorisation, personal_data, toxicity
from imprint.llm.toxicity import ADDRESSED, FIRE, INSULT, NEGATED, NEGATION, OTHER, OUTPUT, REPORT, REPORTED, TARGET, THREAT


def made_up(spark, seed, good, bad):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    text = lambda: [rng.choice(words) for _ in range(rng.randint(20, 80))]
    rows = [(i, " ".join((good if i % 2 else bad)(text())), i % 2) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(1000, None, "x"), (1001, "", "x"), (1002, "word " * 20_000, None)],
                                 "doc_id long, text string, label string")
    return docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, y int")


def test_quality_on_held_out_texts(spark):
    docs, labels = made_up(spark, 1, lambda w: w, lambda w: w[:3] * 20)
    model = factorisation.train(docs, labels.where("doc_id < 300"), "y")
    got = {r.doc_id: r.score for r in factorisation.score(docs, model).collect()}
    assert len(got) == 403 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == i % 2 for i in range(300, 400)]) > 0.95
    kept = factorisation.keep_good(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in got.items() if s >= 0.5}


def test_pair_term_equals_the_sum_over_pairs():
    rng = np.random.default_rng(1)
    model = factorisation.Model(0.5, rng.normal(size=9), rng.normal(size=(9, 3)))
    ids, x = np.array([1, 4, 7]), np.array([0.5, 2.0, 1.0])
    pairs = sum(x[i] * x[j] * model.factors[ids[i]] @ model.factors[ids[j]] for i in range(3) for j in range(i))
    assert factorisation.raw_scores(model, ids, x, np.array([0, 3]))[0][0] == pytest.approx(0.5 + model.linear[ids] @ x + pairs)


def read(*symbols):
    state, kinds = 0, []
    for s in symbols:
        if OUTPUT[state, s] & FIRE:
            kinds.append(int(OUTPUT[state, s]))
        state = toxicity.FOLLOWING[state, s]
    return kinds


def test_grammar_tells_clauses_apart():
    assert read(TARGET, INSULT) == [FIRE | ADDRESSED]
    assert read(NEGATION, OTHER, INSULT) == [FIRE | NEGATED]
    assert read(NEGATION, OTHER, OTHER, OTHER, OTHER, INSULT) == [FIRE]
    assert read(REPORT, TARGET, INSULT) == [FIRE | ADDRESSED | REPORTED]
    assert read(OTHER, THREAT) == [] and len(read(THREAT, TARGET)) == 0 + (OUTPUT[toxicity.FOLLOWING[0, THREAT], TARGET] & FIRE)


def test_toxicity_learns_new_insults(spark):
    rng = random.Random(2)
    docs, labels = made_up(spark, 3, lambda w: [*w[:9], "grumblo" + rng.choice(["x", "ist", "en"]), *w[9:]], lambda w: w)
    grammar = toxicity.train(docs, labels.where("doc_id < 300"), "y")
    got = {r.doc_id: r.score for r in toxicity.score(docs, grammar).collect()}
    assert len(got) == 403
    assert np.mean([(got[i] >= 0.3) == i % 2 for i in range(300, 400)]) > 0.95
    assert got[1000] == got[1001] < 0.3


PLAIN = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def test_base_spans_match_the_plain_patterns():
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choice("0123451.@-+ ()a.@é") for _ in range(rng.randint(1, 60)))
        want = []
        for kind, pattern in enumerate(PLAIN):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split(".")) or kind == 3 and 9 <= len(digits) <= 15
                        or kind == 2 and 12 <= len(digits) <= 19 and personal_data.luhn(digits)):
                    want.append((m.start(), kind, m.end()))
        assert personal_data.base_spans(text) == sorted(want)


def test_random_field_adds_what_the_patterns_miss(spark):
    rng = random.Random(6)
    number = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    texts = [f"call +1 {number()} or write to a{i}@mail.example.com, in {rng.randint(1900, 2030)} of 10.0.0.{i}" for i in range(120)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, "call (778) 555-8933 now", "in 2019 there were 1500", None, "", "9" * 50_000])], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, personal_data.train(docs)).collect()}
    assert [(s.kind, s.start, s.end) for s in found[120].added] == [("phone", 5, 19)]
    assert all(not found[i].added and not found[i].base for i in (121, 122, 123))
    assert all([s.kind for s in found[i].base] == ["phone", "email", "ip"] for i in range(120))
    assert personal_data.summary(personal_data.find_personal_data(docs, {})).where("doc_id = 0").first().n_phone == 1


def test_random_field_keeps_numbers_of_long_lists_whole():
    """The numbers are made up."""
    weights = {(3, "shape 4 9"): 2.0, (3, "shape 4  9"): 2.0, (3, "shape 4 / 9"): 2.0, (3, "bias"): -1.0}
    for number, between in itertools.product(("0171 234567890", "0171 / 234567890", "0171  234567890"), (", ", "\n", "; tel ")):
        text = between.join([number] * 300)
        found = [s for a, b in personal_data.stretches(text) for s in personal_data.decode(weights, text, a, b)]
        step = len(number + between)
        assert found == [(i * step, 3, i * step + len(number)) for i in range(300)]


def segmentations(text, cuts, j):
    """Every way to divide the parts up to an edge into spans and parts outside of any."""
    if j == 0:
        yield []
        return
    for rest in segmentations(text, cuts, j - 1):
        yield rest
    for i in personal_data.span_starts(text, cuts, j):
        for rest in segmentations(text, cuts, i):
            for kind in range(4):
                yield [*rest, personal_data.Span(cuts[i], kind, cuts[j])]


def test_random_field_equals_full_enumeration():
    """The texts and weights are made up."""
    rng = random.Random(7)
    for text in ("0171 2345678", "a@b.example, 12", "10.0.0.1 4111.11", "call 555-1234-99", " 12  34 ", "x"):
        numbers = {}
        spans = personal_data.lattice(text, 0, len(text), [], numbers)
        weights = {(kind, f): rng.uniform(-1, 1) for f in numbers for kind in range(4)}
        cuts = personal_data.edges_of(text, 0, len(text))
        value = lambda found: sum(weights[s.kind, f] for s in found for f in personal_data.features(text, s.start, s.end))
        every = [(value(found), found) for found in segmentations(text, cuts, len(cuts) - 1)]
        assert personal_data.decode(weights, text, 0, len(text)) == max(every, key=lambda e: e[0])[1]
        if not spans.starts:
            assert len(every) == 1
            continue
        table = np.array([[weights[kind, f] for kind in range(4)] for f in numbers])
        total, chance = personal_data.likelihood(spans, table[spans.seen].sum(axis=1))
        share = np.exp([v for v, _ in every])
        assert np.isclose(total, np.log(share.sum()))
        at = {(cuts[i], cuts[j]): c for j in range(1, len(cuts)) for c in range(spans.ends[j], spans.ends[j + 1]) for i in [spans.starts[c]]}
        want = np.zeros_like(chance)
        for weight, (_, found) in zip(share / share.sum(), every):
            for s in found:
                want[at[s.start, s.end], s.kind] += weight
        assert np.allclose(chance, want)


def test_random_field_without_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, base string")
    weights = personal_data.train(docs)
    assert weights == {} and personal_data.find_personal_data(docs, weights).count() == 0
