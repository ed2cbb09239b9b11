"""Pieces, token counts and chat texts: round trips, exact distributions and brute force."""

import itertools
import os
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from imprint.llm import chat_format, pieces, token_counts

ODD = ["", "a", " ", "  x  y ", "▁a b", "a▁ b ▁ c", "é\n\tü🙂 " * 50, "x" * 1000, "日本語" * 200, None, "a\x00b", "\r\n", "<s> </s> <unk>"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_decode_to_the_same_text_and_are_reproducible(spark, model):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    got = {r.doc_id: r for r in pieces.encode_checked(docs, model).collect()}
    assert all(r.lossless for r in got.values()) and got[0].pieces == [] == got[9].pieces
    again = pieces.encode(docs.repartition(5), model).collect()
    assert {r.doc_id: r.pieces for r in again} == {i: r.pieces for i, r in got.items()}
    assert any(r.pieces != got[r.doc_id].pieces for r in pieces.encode(docs, model, seed=1).collect())
    assert pieces.encode(docs.limit(0), model).count() == 0


def test_pieces_of_a_large_batch_come_in_small_ones(spark, model):
    texts = [f"text {i} " * 20_000 for i in range(24)]
    batch = pa.RecordBatch.from_pydict({"body": texts, pieces.KEY: list(range(24))})
    got = list(pieces.with_pieces(pieces.vocabulary(model, 1.0), iter([batch]), "body", 0))
    assert sum(b.num_rows for b in got) == 24 and max(sum(map(len, b["body"].to_pylist())) for b in got) <= pieces.BLOCK_BYTES
    docs = spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)], "id long, pieces string, body string")
    encoded = pieces.encode(docs, model, key_cols=("id",), text_col="body")
    assert encoded.columns == docs.columns and "ArrowEvalPython" not in encoded._jdf.queryExecution().toString()
    assert [(r.body, r.decoded) for r in pieces.decode(encoded, model).orderBy("id").collect()] == [(t, t) for t in texts]


def test_segmentations_come_up_with_their_probability(model):
    vocab = pieces.vocabulary(model, 1.0)
    texts = [vocab.data[a:b].tobytes() for a, b in itertools.pairwise(vocab.starts)]
    ids = {t: i for i, t in enumerate(texts) if len(t) > 1 or i > 258}

    def ways(rest):
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in ids:
                for others, weight in ways(rest[n:]):
                    yield (ids[rest[:n]], *others), weight * vocab.weights[ids[rest[:n]]]

    want = dict(ways(b" this"))
    drawn, counts = pieces.sample_pieces(vocab, pa.array(["this"] * 20_000), np.arange(20_000, dtype=np.uint64), 0)
    seen = Counter(tuple(x.tolist()) for x in np.split(drawn, np.cumsum(counts)[:-1]))
    assert all(abs(seen[w] / 20_000 - p / sum(want.values())) < 0.015 for w, p in want.items())


def test_long_runs_are_sampled_as_a_whole(model):
    """How often a piece ends at each byte, against sums over all segmentations."""
    vocab = pieces.vocabulary(model, 1.0)
    texts = [vocab.data[a:b].tobytes() for a, b in itertools.pairwise(vocab.starts)]
    weights = {t: Fraction(vocab.weights[i]) for i, t in enumerate(texts) if len(t) > 1 or i > 258}
    run, draws = "=" * 150 + "abcdefghij" * 10, 4000
    whole = (" " + run).encode()
    n = len(whole)
    before, after = [Fraction(1)] + [Fraction(0)] * n, [Fraction(0)] * n + [Fraction(1)]
    steps = [(a, b, weights[whole[a:b]]) for a in range(n) for b in range(a + 1, min(n, a + vocab.longest) + 1) if whole[a:b] in weights]
    for a, b, w in steps:
        before[b] += before[a] * w
    for a, b, w in reversed(steps):
        after[a] += after[b] * w
    drawn, counts = pieces.sample_pieces(vocab, pa.array([run] * draws), np.arange(draws, dtype=np.uint64), 0)
    seen = np.bincount(np.concatenate([np.cumsum([len(texts[i]) for i in x]) for x in np.split(drawn, np.cumsum(counts)[:-1])]), minlength=n + 1)
    assert all(abs(seen[k] / draws - float(before[k] * after[k] / before[n])) < 0.04 for k in range(1, n + 1))
    drawn, counts = pieces.sample_pieces(vocab, pa.array(["=" * 70_000, "\U00012345" * 5000]), np.arange(2, dtype=np.uint64), 0)
    assert [sum(len(texts[i]) for i in x) for x in np.split(drawn, counts[:1])] == [70_001, 20_001]


def test_token_counts_equal_the_encoder(spark, model):
    enc, rng = token_counts.encoder(model), random.Random(1)
    texts = ODD + ["".join(rng.choice("ab c▁é\n日🙂<") for _ in range(rng.randint(1, 400))) for _ in range(300)]
    want = [len(enc.model.encode(t or "")) for t in texts]
    assert token_counts.stretch_counts(enc, pa.array(texts)).tolist() == want
    assert [token_counts.count_in_chunks(enc, t, 50, 4) if t else 0 for t in texts] == want
    long = "some words, and more " * 8000
    rows = token_counts.count_tokens(spark.createDataFrame([(1, long), (2, None)], "doc_id long, text string"), model).collect()
    assert [(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in rows] == [(1, len(long), len(enc.model.encode(long)), True), (2, 0, 0, False)]


def test_role_repair_is_cheapest():
    rng = random.Random(3)
    for _ in range(150):
        roles = [rng.choice(["system", "user", "assistant", None, "tool"]) for _ in range(rng.randint(1, 5))]
        costs = []
        for given in itertools.product((1, 2, 3), repeat=len(roles)):
            states = (0, *given)
            if all(step in chat_format.MOVES for step in itertools.pairwise(states)):
                costs.append(sum(chat_format.MOVES[s].cost for s in itertools.pairwise(states)) + chat_format.INSERT * len(chat_format.CLOSING[states[-1]])
                             + sum(map(chat_format.label_cost, roles, given)))
        steps = [chat_format.STEPS.get(r, chat_format.STEPS[None]) for r in roles]
        states = chat_format.cheapest(steps, chat_format.START, None)
        assert sum(m[s] for m, s in zip(steps, itertools.pairwise(states), strict=True)) + chat_format.INSERT * len(chat_format.CLOSING[states[-1]]) == min(costs)


def test_chat_texts(spark):
    turns = [(1, 0, "user", "a", 0), (1, 1, "User", "b", 0), (1, 2, "assistant", "c", 0), (2, 5, "assistant", "x", 0), (3, 0, "user", None, 0), (None, 0, None, "n", 0)]
    turns += [(9, i, "user" if i % 3 else "assistant", str(i), 0) for i in range(600)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, part int")
    got = {}
    for r in chat_format.format_chats(table).orderBy("conv_id", "part").collect():
        got[r.conv_id] = got.get(r.conv_id, "") + r.text
    assert got[1] == "<|user|>\na\n\nb<|end|>\n<|assistant|>\nc<|end|>\n"
    assert got[2] == "<|user|>\n<|end|>\n<|assistant|>\nx<|end|>\n"
    assert got[3] == "<|user|>\n<|end|>\n<|assistant|>\n<|end|>\n" and "n" in got[None]
    assert got[9].count("<|end|>") == got[9].count("<|user|>") + got[9].count("<|assistant|>") and "598\n\n599<" in got[9]
    assert chat_format.format_chats(table.limit(0)).count() == 0
