"""Find personal data in texts: exact patterns, and a semi-Markov conditional random field.

The patterns give the base spans. They miss variants, such as a phone number without
its country code. The random field adds those: it looks at the stretches around digits
and at-signs, scores whole candidate spans by features of the span (digits, groups,
separators, what stands before and after), and picks the boundaries and types of all
spans in a stretch together by dynamic programming. Spans have a bounded number of
parts, so the time is linear in the text.

The field is trained on a bounded sample of texts from the corpus, by the likelihood of
their labels. The labels are the base spans; some of these are rewritten into variants
that the patterns miss.
"""

from __future__ import annotations

import math
import re
from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imprint.llm.stages import stored
from imprint.llm.words import text_blocks

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")
WORD = re.compile(r"\w")
PARTS = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.S)
MOST_PARTS = 12
AROUND = 40


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def small_parts(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in text.split("."))


def emails(text: str):
    """Each at-sign with a domain, and all that may stand before it and isn't taken."""
    taken = 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > taken and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            taken = m.end()
            yield Span(start, 0, m.end())


def base_spans(text: str) -> list[Span]:
    """The patterns' spans in order of start, then kind."""
    if not TELLING.search(text):
        return []
    found = list(emails(text))
    found += [Span(m.start(), 1, m.end()) for m in IP.finditer(text) if small_parts(m[0])]
    found += [Span(m.start(), 2, m.end()) for m in CARD.finditer(text) if 12 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        found += [Span(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def stretches(text: str) -> list[tuple[int, int]]:
    """Where personal data may stand: the surroundings of digits and at-signs, cut at
    spaces unless digits go on behind them. Surroundings with only spaces and marks
    between them are one stretch, however long, so no written number is split."""
    out: list[list[int]] = []
    for m in TELLING.finditer(text):
        if out and m.start() < out[-1][1]:
            continue
        a = b = m.start()
        while a > max(0, m.start() - AROUND) and not text[a - 1].isspace():
            a -= 1
        while b < len(text) and b < m.start() + AROUND and not (text[b].isspace() and not (b + 1 < len(text) and text[b + 1] in "0123456789(")):
            b += 1
        if out and (a <= out[-1][1] or not WORD.search(text, out[-1][1], a)):
            out[-1][1] = b
        else:
            out.append([max(a, out[-1][1]) if out else a, b])
    return [(a, b) for a, b in out]


def features(text: str, start: int, end: int) -> list[str]:
    """Features of a whole span; its kind is joined to each by the model."""
    span = text[start:end]
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 9)), span))
    digits = digits_of(span)
    marks = "".join(sorted({c for c in span if not c.isalnum()}))
    before, after = text[start - 1 : start], text[end : end + 1]
    edge = lambda c: "d" if c.isdigit() else "a" if c.isalpha() else "s" if not c or c.isspace() else c
    return ["bias", "shape " + shape, f"digits {len(digits)}", "marks " + marks, f"edges {edge(span[0])}{edge(span[-1])}", "before " + edge(before),
            "after " + edge(after), f"card {12 <= len(digits) <= 19 and luhn(digits)} {marks}",
            f"address {bool(re.fullmatch(r'[0-9.]+', span)) and span.count('.') == 3 and small_parts(span.replace('..', '.0.').strip('.') or '0')}"]


Weights = dict[tuple[int, str], float]


def edges_of(text: str, start: int, end: int) -> array:
    """Where the parts of a stretch begin and end; spans begin and end there too."""
    cuts = array("q", [start])
    cuts.extend(m.end() for m in PARTS.finditer(text, start, end))
    return cuts


def span_starts(text: str, cuts: array, j: int) -> list[int]:
    """The edges at which a span that ends at edge ``j`` may begin."""
    if text[cuts[j] - 1].isspace():
        return []
    return [i for i in range(max(0, j - MOST_PARTS), j) if cuts[j] - cuts[i] >= 6 and not text[cuts[i]].isspace()]


def decode(weights: Weights, text: str, start: int, end: int) -> list[Span]:
    """The likeliest segmentation of a stretch into spans and parts outside of any."""
    cuts = edges_of(text, start, end)
    best, steps, kinds = array("d", [0.0]), array("b", [0]), array("b", [-1])  # a stretch can be a whole long text
    for j in range(1, len(cuts)):
        top = (best[j - 1], j - 1, -1)
        for i in span_starts(text, cuts, j):
            seen = features(text, cuts[i], cuts[j])
            for kind in range(len(KINDS)):
                score = best[i] + sum(weights.get((kind, f), 0.0) for f in seen)
                if score > top[0] + 1e-9:
                    top = (score, i, kind)
        best.append(top[0])
        steps.append(j - top[1])
        kinds.append(top[2])
    out, j = [], len(cuts) - 1
    while j:
        i = j - steps[j]
        if kinds[j] >= 0:
            out.append(Span(cuts[i], kinds[j], cuts[j]))
        j = i
    return out[::-1]


class Lattice(NamedTuple):
    """All spans that a stretch may hold: for each edge the range of spans ending there,
    and for each span its first edge, its features' numbers and the kind it truly has (or -1)."""

    ends: list[int]
    starts: list[int]
    seen: np.ndarray
    truth: np.ndarray


def lattice(text: str, start: int, end: int, gold: list[Span], numbers: dict[str, int]) -> Lattice | None:
    """The lattice of a stretch, or None if a true span isn't among its spans."""
    cuts, true_kind = edges_of(text, start, end), {(s.start, s.end): s.kind for s in gold}
    ends, starts, seen, truth = [0, 0], [], [], []
    for j in range(1, len(cuts)):
        for i in span_starts(text, cuts, j):
            starts.append(i)
            seen.append([numbers.setdefault(f, len(numbers)) for f in features(text, cuts[i], cuts[j])])
            truth.append(true_kind.get((cuts[i], cuts[j]), -1))
        ends.append(len(starts))
    truth = np.array(truth, np.int64)
    return Lattice(ends, starts, np.array(seen, np.int64), truth) if (truth >= 0).sum() == len(gold) else None


def likelihood(spans: Lattice, scores: np.ndarray) -> tuple[float, np.ndarray]:
    """(log of the summed weight of all segmentations, chance of every span and kind).

    The sums run forward over the edges; going back, each edge hands its chance on to the
    spans that end there and to the part before it.
    """
    top = scores.max(axis=1, initial=0.0)
    span = (top + np.log(np.exp(scores - top[:, None]).sum(axis=1))).tolist()
    total = [0.0]
    for j in range(1, len(spans.ends) - 1):
        terms = [total[j - 1], *(total[spans.starts[c]] + span[c] for c in range(spans.ends[j], spans.ends[j + 1]))]
        most = max(terms)
        total.append(most + math.log(sum(math.exp(t - most) for t in terms)))
    reach, chance = [0.0] * (len(total) - 1) + [1.0], np.zeros(len(span))
    for j in range(len(total) - 1, 0, -1):
        reach[j - 1] += reach[j] * math.exp(total[j - 1] - total[j])
        for c in range(spans.ends[j], spans.ends[j + 1]):
            chance[c] = reach[j] * math.exp(total[spans.starts[c]] + span[c] - total[j])
            reach[spans.starts[c]] += chance[c]
    return total[-1], chance[:, None] * np.exp(scores - np.array(span)[:, None])


def variant(kind: int, written: str, rng: np.random.Generator) -> str:
    """Personal data as people also write it: phone numbers without their country code, card
    numbers with dots, mail addresses with accented domains."""
    if kind == 0:
        name, domain = written.split("@")
        return f"{name}@{re.sub('[aou]', lambda m: 'äöü'['aou'.index(m[0])], domain, count=1)}"
    if kind == 2:
        return ".".join(re.findall("[0-9]{1,4}", digits_of(written)))
    if kind == 3:
        national = re.sub(r"^\+[0-9]{1,3}[ .-]*", "", written)
        if len(digits_of(national)) >= 9:
            return national if rng.random() < 0.5 else re.sub(r"[ ().-]+", "-", national).strip("-")
    return written


def variants(text: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """The text with about half of its spans written in another way."""
    out, at, length, moved = [], 0, 0, []
    for s in spans:
        written = text[s.start : s.end]
        if rng.random() < 0.5:
            written = variant(s.kind, written, rng)
        out += [text[at : s.start], written]
        length += s.start - at + len(written)
        moved.append(Span(length - len(written), s.kind, length))
        at = s.end
    return "".join([*out, text[at:]]), moved


def fit(texts: list[str], most: int = 3_000, epochs: int = 5, rate: float = 0.3, decay: float = 1e-3) -> Weights:
    """Raise the likelihood of the labels in at most ``most`` stretches, drawn at random from
    all texts, and in about 120 characters for each of these; long stretches count for more."""
    rng = np.random.default_rng(5)
    drawn = []
    for text in texts:
        spans = base_spans(text)
        spans = [s for i, s in enumerate(spans) if all(s.start >= t.end or t.start >= s.end for t in spans[:i])]
        text, spans = variants(text, spans, rng)
        drawn += [(text, a, b, [s for s in spans if a <= s.start and s.end <= b]) for a, b in stretches(text)]
    numbers, examples, room = {}, [], 3 * AROUND * most
    for i in rng.permutation(len(drawn))[:most]:
        room -= drawn[i][2] - drawn[i][1]
        if room < 0:
            break
        spans = lattice(*drawn[i], numbers)
        if spans is not None and spans.starts:
            examples.append(spans)
    weights, squares = np.zeros((len(numbers), len(KINDS))), np.full((len(numbers), len(KINDS)), 1e-2)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            spans = examples[i]
            _, chance = likelihood(spans, weights[spans.seen].sum(axis=1))
            true = np.flatnonzero(spans.truth >= 0)
            missing = -chance
            missing[true, spans.truth[true]] += 1
            used, place = np.unique(spans.seen, return_inverse=True)
            slope = np.zeros((len(used), len(KINDS)))
            np.add.at(slope, place.reshape(spans.seen.shape), missing[:, None, :])
            slope -= decay * weights[used]
            squares[used] += slope**2
            weights[used] += rate * slope / np.sqrt(squares[used])
    return {(kind, f): float(weights[n, kind]) for f, n in numbers.items() for kind in range(len(KINDS))}


def train(docs: DataFrame, sample_rows: int = 2_000, sample_chars: int = 2_000, sample_stretches: int = 3_000,
          text_col: str = "text") -> Weights:
    """Train on a sample; all texts are searched later, whole.

    The sample holds at most ``sample_rows`` different texts with digits or at-signs, those
    of the least hashes. Each is shortened to ``sample_chars`` characters around the first
    of these. At most ``sample_stretches`` stretches of them are learned from.
    """
    text = F.col(text_col)
    first = F.regexp_instr(text, F.lit("[0-9@]"))
    chosen = docs.where(text.rlike("[0-9@]")).select(F.substr(text, F.greatest(first - 200, F.lit(1)), F.lit(sample_chars)).alias("text")) \
        .withColumn("_hash", F.xxhash64("text"))
    # Hashes are spread evenly, so about twice the sample lies below this bound, and only that is moved.
    different = chosen.agg(F.approx_count_distinct("_hash")).first()[0]
    share = min(1.0, 2 * sample_rows / max(different, 1))
    low = chosen.where(F.col("_hash") <= min(int(share * 2**64) - 2**63, 2**63 - 1)).distinct()
    sample = stored(low.orderBy("_hash", "text").limit(sample_rows), "sample")
    return fit([r["text"] for r in sample.orderBy("_hash", "text").collect()], sample_stretches)


def find_personal_data(docs: DataFrame, weights: Weights, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, base, added) for every row: arrays of spans (kind, start, end).

    Positions count code points, the end is exclusive. ``base`` holds the patterns' spans,
    leftmost and without overlap per kind; ``added`` the random field's other spans that
    touch none of them. Null and empty texts have none. Rows are judged one by one; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    spans_type = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))

    def search(text: str | None) -> tuple[list[Span], list[Span]]:
        if not text or not TELLING.search(text):
            return [], []
        base = base_spans(text)
        taken = np.array([(s.start, s.end) for s in base]).reshape(-1, 2)
        free = lambda s: not ((taken[:, 0] < s.end) & (taken[:, 1] > s.start)).any()
        return base, [s for a, b in stretches(text) for s in decode(shared.value, text, a, b) if free(s)]

    def rows(batches):
        row = lambda spans: [{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in spans]
        for batch in text_blocks(batches):
            found = [search(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([row(f[i]) for f in found], spans_type) for i in (0, 1))],
                                             ["doc_id", "base", "added"])

    kind = "array<struct<kind: string, start: long, end: long>>"
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(rows, f"doc_id long, base {kind}, added {kind}").withColumnRenamed("doc_id", id_col)


def summary(found: DataFrame) -> DataFrame:
    """Per document the number of base spans of each kind, a SHA-256 of their list, and all
    spans as text, ``kind:start:end`` joined by commas in order of start and kind."""
    order = F.array(*map(F.lit, KINDS))
    keyed = lambda c: F.transform(c, lambda s: F.struct(s.start.alias("start"), F.array_position(order, s.kind).alias("rank"), s.end.alias("end"), s.kind.alias("kind")))
    listed = lambda c: F.array_join(F.transform(F.sort_array(keyed(c)), lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.concat("base", "added")).alias("spans"))
