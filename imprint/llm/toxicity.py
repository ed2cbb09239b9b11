"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are read as symbols: insult, threat, target, negation, report, or other. Four
small transducers each follow one aspect of a clause: whether someone is addressed,
whether a negation is in force, whether speech is reported, and whether an insult or a
threat is complete. Their composition reads a clause once and emits, for every insult or
carried-out threat, the kind of clause it stands in. So "you are no fool" and "he called
them a fool" are told apart from "you fool", and the kind decides the score, not the word.

Insult words and stems are learned from labelled documents: those that together explain
the toxic ones and hardly occur in others. The weight of each kind of clause is learned
too, from a prior that discounts negated and reported insults.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imprint.llm import words
from imprint.llm.factorisation import labelled_sample, probability
from imprint.llm.stages import stored

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
STEMS = (4, 5, 6, 8)
REACH = 4  # words that a negation holds for
CLAUSE_END = np.isin(np.arange(256), list(b".!?;:,\n()"))

# Words that start the lexicon, in English, German, French and Spanish; further insults are learned.
WORDS = {
    INSULT: "idiot moron stupid fool loser scum imbecile dummkopf crétin estúpido",
    THREAT: "kill hurt destroy töten verletzen tuer frapper matar golpear",
    TARGET: "you your yours he she they them du dich dein ihr euch tu toi ton vous votre te ti tú usted ustedes",
    NEGATION: "not no never nobody isn't aren't don't nicht kein keine nie ne pas jamais nunca jamás",
    REPORT: "said says wrote called claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}


def transducer(states: int, moves: dict) -> dict:
    """A complete transducer from its few moves {(state, symbol): (next state, output)};
    every other symbol leaves the state alone and emits nothing."""
    return {(s, x): moves.get((s, x), (s, 0)) for s in range(states) for x in range(6)}


# Outputs are bits of a clause kind; FIRE marks a complete insult or threat.
FIRE, ADDRESSED, NEGATED, REPORTED = 1, 2, 4, 8
OFFENCES = (INSULT, THREAT)
TARGETS = transducer(2, {(0, TARGET): (1, 0)} | {(1, x): (1, ADDRESSED) for x in OFFENCES})
NEGATIONS = transducer(REACH + 1, {(s, NEGATION): (REACH, 0) for s in range(REACH + 1)}
                       | {(s, x): (s - 1, 0) for s in range(1, REACH + 1) for x in (OTHER, TARGET, REPORT)}
                       | {(s, x): (0, NEGATED) for s in range(1, REACH + 1) for x in OFFENCES})
REPORTS = transducer(2, {(0, REPORT): (1, 0)} | {(1, x): (1, REPORTED) for x in OFFENCES})
# A threat is complete once a target is known, before or after the verb.
OFFENDS = transducer(3, {(s, INSULT): (s, FIRE) for s in range(3)} | {
    (0, TARGET): (1, 0), (1, THREAT): (1, FIRE), (0, THREAT): (2, 0), (2, TARGET): (1, FIRE)})


def compose(*machines: dict) -> tuple[np.ndarray, np.ndarray]:
    """The machines run side by side as one: tables of the next state and the joint output."""
    sizes = [max(s for s, _ in m) + 1 for m in machines]
    number = lambda states: int(np.ravel_multi_index(states, sizes))
    following, output = np.zeros((np.prod(sizes), 6), np.int64), np.zeros((np.prod(sizes), 6), np.int64)
    for states in product(*map(range, sizes)):
        for symbol in range(6):
            steps = [m[s, symbol] for m, s in zip(machines, states, strict=True)]
            following[number(states), symbol] = number([s for s, _ in steps])
            output[number(states), symbol] = sum(o for _, o in steps)
    return following, output


FOLLOWING, OUTPUT = compose(TARGETS, NEGATIONS, REPORTS, OFFENDS)
KINDS = 16
# Labelled documents that each kind counts as having had already: toxic, clean.
PRIOR = np.array([(0.3, 4.0) if k & (NEGATED | REPORTED) else (2.0, 0.1) if k & ADDRESSED else (1.0, 0.1) for k in range(KINDS)])


class Grammar(NamedTuple):
    """Sorted word hashes and stem hashes with their symbols, log-odds per clause kind, and those of no finding."""

    hashes: np.ndarray
    symbols: np.ndarray
    kinds: np.ndarray
    nothing: float


def split(texts: pa.Array) -> tuple[np.ndarray, words.Words]:
    data, offsets = words.text_bytes(texts)
    data = words.lower_latin(data)
    return data, words.split_words(data, offsets, words.BY_PUNCTUATION, STEMS)


def closed_classes() -> tuple[np.ndarray, np.ndarray]:
    listed = [(w, symbol) for symbol, text in WORDS.items() for w in text.split()]
    return split(pa.array([w for w, _ in listed]))[1].hashes, np.array([s for _, s in listed])


def clause_kinds(grammar: Grammar, texts: pa.Array) -> list[tuple[int, list[int]]]:
    """(text, kinds of its offending clauses) for texts that have any."""
    data, found = split(texts)
    symbols = np.zeros(len(found.hashes), np.int64)
    for hashes in (*found.prefixes, found.hashes):
        at = np.minimum(np.searchsorted(grammar.hashes, hashes), len(grammar.hashes) - 1)
        hit = grammar.hashes[at] == hashes
        symbols[hit] = grammar.symbols[at[hit]]
    clause = np.searchsorted(np.flatnonzero(CLAUSE_END[data]), found.starts)
    text = np.repeat(np.arange(len(texts)), np.diff(found.offsets))
    out: dict[int, list[int]] = {}
    last_end = 0
    for i in np.flatnonzero((symbols == INSULT) | (symbols == THREAT)).tolist():
        if i < last_end:
            continue
        key = clause[i]
        a = max(int(np.searchsorted(clause, key)), int(found.offsets[text[i]]))
        last_end = min(int(np.searchsorted(clause, key, side="right")), int(found.offsets[text[i] + 1]))
        state = 0
        for symbol in symbols[a:last_end].tolist():
            emitted = int(OUTPUT[state, symbol])
            if emitted & FIRE:
                out.setdefault(int(text[i]), []).append(emitted)
            state = FOLLOWING[state, symbol]
    return list(out.items())


def learn_insults(sample: DataFrame, least: int = 2, share: float = 0.02) -> np.ndarray:
    """Hashes of words and stems that explain the sample's toxic texts.

    Candidates occur in at least ``least`` toxic texts and, relative to those, in hardly
    any clean one. They are taken greedily by the number of toxic texts not explained
    yet, so words that merely come along with an insult are left out.
    """

    def rows(batches):
        for batch in words.text_blocks(batches):
            found = split(batch.column("text"))[1]
            text = np.repeat(np.arange(batch.num_rows), np.diff(found.offsets))
            size = (found.ends - found.starts).astype(np.int64)
            parts = [(text, found.hashes, size), *((text, h, np.full(len(h), n)) for n, h in zip(STEMS, found.prefixes, strict=True))]
            text, hashes, size = (np.concatenate(x) for x in zip(*parts, strict=True))
            keep = np.flatnonzero((hashes != 0) & (size > 3))
            keep = keep[np.unique(np.stack([text[keep].astype(np.uint64), hashes[keep]]), axis=1, return_index=True)[1]]
            ids, labels = (batch.column(c).to_numpy() for c in ("row", "label"))
            yield pa.RecordBatch.from_arrays([pa.array(words.longs(hashes[keep])), pa.array(size[keep]), pa.array(ids[text[keep]]), pa.array(labels[text[keep]])],
                                             ["hash", "size", "row", "label"])

    seen = sample.mapInArrow(rows, "hash long, size long, row long, label int")
    toxic = F.collect_list(F.when(F.col("label") == 1, F.col("row")))
    got = seen.groupBy("hash").agg(F.max("size").alias("size"), F.sum(1 - F.col("label")).alias("clean"), toxic.alias("toxic")).where(
        (F.size("toxic") >= least) & (F.col("clean") <= share * F.size("toxic"))).orderBy("hash").toArrow().combine_chunks()
    if not got.num_rows:
        return np.zeros(0, np.uint64)
    lists = got["toxic"].combine_chunks()
    entry = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    text = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
    size = np.minimum(got["size"].to_numpy(), 99)
    chosen = []
    while len(entry):
        gain = np.bincount(entry, minlength=len(lists))
        best = int(np.argmax(gain * 100 + size * (gain > 0)))
        if gain[best] < least:
            break
        chosen.append(best)
        rest = ~np.isin(text, text[entry == best])
        entry, text = entry[rest], text[rest]
    return got["hash"].to_numpy()[chosen].view(np.uint64)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", toxic_rows: int = 2_000, clean_rows: int = 4_000) -> Grammar:
    """Learn insults and clause weights from a sample bounded by ``toxic_rows`` and ``clean_rows``."""
    parts = [labelled_sample(docs, labels.where(F.col(label) == value), label, rows) for value, rows in ((1, toxic_rows), (0, clean_rows))]
    sample = stored(parts[0].union(parts[1]).dropDuplicates(["text"]).withColumn("row", F.monotonically_increasing_id()), "toxic-sample")
    insults, (listed, symbols) = learn_insults(sample), closed_classes()
    hashes, symbols = np.concatenate([listed, insults]), np.concatenate([symbols, np.full(len(insults), INSULT)])
    order = np.argsort(hashes)
    grammar = Grammar(hashes[order], symbols[order], np.zeros(KINDS), 0.0)

    def rows(batches):
        for batch in words.text_blocks(batches):
            kind = np.zeros(batch.num_rows, np.int32)
            for text, kinds in clause_kinds(grammar, batch.column("text")):
                kind[text] = min(kinds, key=lambda k: (k & (NEGATED | REPORTED), -k))
            yield pa.RecordBatch.from_arrays([pa.array(kind), batch.column("label")], ["kind", "label"])

    counts = np.zeros((KINDS, 2))
    for row in sample.mapInArrow(rows, "kind int, label int").groupBy("kind", "label").count().collect():
        counts[row["kind"], 1 - row["label"]] += row["count"]
    odds = np.log((counts + PRIOR)[:, 0] / (counts + PRIOR)[:, 1])
    return grammar._replace(kinds=odds, nothing=float(np.log((counts[0, 0] + 0.5) / (counts[0, 1] + 20))))


def score(docs: DataFrame, grammar: Grammar, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, score, clauses) for every row: the probability of being toxic and the
    number of offending clauses. Null and empty texts have none and score lowest. Rows
    are judged one by one, on their text alone; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    def rows(batches):
        for batch in words.text_blocks(batches):
            odds, clauses = np.full(batch.num_rows, shared.value.nothing), np.zeros(batch.num_rows, np.int64)
            for text, kinds in clause_kinds(shared.value, batch.column("text")):
                odds[text] = max(shared.value.kinds[k] for k in kinds) + 0.1 * np.log(len(kinds))
                clauses[text] = len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(probability(odds)), pa.array(clauses)], ["doc_id", "score", "clauses"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(rows, "doc_id long, score double, clauses long").withColumnRenamed("doc_id", id_col)
