"""Remove long strings that repeat anywhere in a corpus, by prefix-free parsing.

A rolling hash puts triggers into the texts: in every string of the given length the
short gram with the least hash is one. Equal strings therefore have their trigger at
the same place, wherever they stand. All strings with one trigger form a phrase that
overlaps its neighbours, and the corpus becomes a dictionary of distinct phrases and a
much shorter parse.

Full suffix arrays of dictionary and parse would put all positions into corpus order.
To find repeats of one length only that order's classes at this depth matter, that is,
which positions start equal strings. They are found from coarse to fine, each time by
sorting hashes:

1. Phrases that occur more than once: all their strings repeat. One copy of each goes on,
   together with the phrases that occur once.
2. Of these, a string can only repeat if its phrase shares a core with another phrase: the
   bytes common to a quarter of the phrase's strings. Highly repetitive text is settled in
   the first step and other text here; what goes on are the ends of repeated passages.
3. The strings around those ends are compared one by one.

Phrases and strings count as equal if two independent 64-bit hashes agree, so that even a
corpus of 10 ** 12 phrases has no false match to expect.

One phrase may stand in a large share of all texts. Where a task finds several copies in one
batch, it knows already that they repeat. One of them is compared with the copies elsewhere; the
others are dealt out by their place, so no task gets all copies of a phrase.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imprint.llm import words
from imprint.llm.pieces import RAW
from imprint.llm.stages import small_in_bytes, stored

GRAM = 16
QUARTERS = 4
BLOCK_BYTES = 2 << 20
# Base of the second hash, odd like the first, and its inverse.
CHECK_BASE = 0xD1342543DE82EF95
CHECK_INVERSE = pow(CHECK_BASE, -1, 1 << 64)
# Of the copies of a key in one batch: the only one, one that stands for others, and the others.
SINGLE, LEADER, FOLLOWER = 0, 1, 2


def triggers(sums: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per phrase its trigger and the first and last start of its strings."""
    n = len(sums) - 1
    if n < length:
        return (np.zeros(0, np.int64),) * 3
    grams = n - GRAM + 1
    least = (sums[GRAM:] - sums[:grams]) * words.powers(words.INVERSE, n + 1)[:grams]
    least = (least * np.uint64(0xBF58476D1CE4E5B9)) & np.uint64(0xFFFFFFFF00000000) | np.arange(grams, dtype=np.uint64)
    window, width = length - GRAM + 1, 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: n - length + 1], least[window - width :][: n - length + 1])
    ends = np.repeat(offsets[1:], np.diff(offsets))[: n - length + 1]
    starts = np.flatnonzero(np.arange(n - length + 1) + length <= ends)
    trigger = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    return trigger[first], starts[first], starts[np.append(first[1:], len(starts)) - 1] if len(first) else first


def key_of(sums: np.ndarray, a: np.ndarray, b: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Hash of the bytes from a to b together with their length and a salt."""
    return words.mix(words.span_hashes(sums, a, b) + (b - a).astype(np.uint64) * np.uint64(words.BASE) + np.asarray(salt).astype(np.uint64))


def check_sums(data: np.ndarray) -> np.ndarray:
    """Running sums for the second hash."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(RAW[data] * words.powers(CHECK_BASE, len(data)), out=sums[1:])
    return sums


def check_of(sums: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.Array:
    """Second hash of the bytes from a to b."""
    return pa.array(words.longs(words.mix((sums[b] - sums[a]) * words.powers(CHECK_INVERSE, len(sums))[a])))


def roles(keys: np.ndarray) -> np.ndarray:
    """Each key's role among its copies in the batch."""
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order][1:] != keys[order][:-1])[: len(keys)]
    out = np.empty(len(keys), np.int8)
    out[order] = np.where(new, np.where(np.append(new[1:], True), SINGLE, LEADER), FOLLOWER)
    return out


def text_sums(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = words.text_bytes(texts)
    return words.prefix_sums(RAW[data]), offsets


def text_of(offsets: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, at, side="right") - 1


def quarters(trigger: np.ndarray, first: np.ndarray, last: np.ndarray, length: int):
    """(number, phrases, first start, last start, core's begin, core's end) of each quarter's strings."""
    size = -(-(length - GRAM + 1) // QUARTERS)
    for q in range(QUARTERS):
        near, far = q * size, min((q + 1) * size, length - GRAM + 1) - 1
        a, b = np.maximum(first, trigger - far), np.minimum(last, trigger - near)
        at = np.flatnonzero(a <= b)
        yield q, at, a[at], b[at], trigger[at] - near, trigger[at] - far + length


def phrases(texts: DataFrame, length: int) -> DataFrame:
    """(phrase, check, role, row, start, stop, cores): a phrase's hashes and place, and its quarters'
    starts and cores; followers have no cores."""

    def rows(batches):
        for batch in words.text_blocks(batches, BLOCK_BYTES):
            sums, offsets = text_sums(batch.column("text"))
            trigger, first, last = triggers(sums, offsets, length)
            text = text_of(offsets, first)
            ids, begin = batch.column("row").to_numpy()[text], offsets[text]
            phrase, check = words.longs(key_of(sums, first, last + length, trigger - first)), check_of(check_sums(words.text_bytes(batch.column("text"))[0]), first, last + length)
            role = roles(phrase)
            parts = [(at, a - begin[at], b - begin[at], key_of(sums, x, y, q)) for q, at, a, b, x, y in quarters(trigger, first, last, length)]
            at, a, b, core = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(at, kind="stable")
            order = order[role[at[order]] != FOLLOWER]
            cores = pa.StructArray.from_arrays([pa.array(words.longs(core[order])), pa.array(a[order]), pa.array(b[order])], ["core", "first", "last"])
            counts = np.concatenate(([0], np.cumsum(np.bincount(at[order], minlength=len(first))))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(phrase), check, pa.array(role), pa.array(ids), pa.array(first - begin), pa.array(last - begin + length), pa.ListArray.from_arrays(pa.array(counts), cores)],
                ["phrase", "check", "role", "row", "start", "stop", "cores"])

    return texts.mapInArrow(rows, "phrase long, check long, role byte, row long, start long, stop long, cores array<struct<core: long, first: long, last: long>>")


def core_rows(marked: DataFrame) -> DataFrame:
    """(core, check, role, row, start, stop) of every core. Equal cores only name what to compare
    string by string, so they need no second hash."""

    def rows(batches):
        for batch in batches:
            lists = batch.column("cores")
            flat, own = lists.flatten(), np.repeat(batch.column("row").to_numpy(), lists.value_lengths().to_numpy())
            core = flat.field("core").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(core), pa.array(np.zeros(len(core), np.int64)), pa.array(roles(core)), pa.array(own), flat.field("first"), flat.field("last")],
                                             ["core", "check", "role", "row", "start", "stop"])

    return marked.select("row", "cores").mapInArrow(rows, "core long, check long, role byte, row long, start long, stop long")


def with_repeats(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` (key, check, role, row, start, ...) with ``first`` (of its key) and ``repeated`` (the key has more rows).

    The leading and single rows of a key stream through one task in sorted order; none are held but the last.
    """
    columns = rows.columns
    schema = T.StructType([*rows.schema.fields, T.StructField("first", T.BooleanType()), T.StructField("repeated", T.BooleanType())])

    def mark(batches):
        held, before = None, None

        def pair(table: pa.Table, i: int):
            return table.column(key)[i].as_py(), table.column("check")[i].as_py()

        def marked(table: pa.Table, following):
            keys, checks, role = (table.column(c).to_numpy() for c in (key, "check", "role"))
            same = np.append((keys[1:] == keys[:-1]) & (checks[1:] == checks[:-1]), following is not None and pair(table, -1) == following)
            as_before = np.concatenate(([before is not None and pair(table, 0) == before], same[:-1]))
            return table.append_column("first", pa.array(~as_before & (role != FOLLOWER))).append_column("repeated", pa.array(as_before | same | (role != SINGLE)))

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            if held is not None:
                table = pa.concat_tables([held, table]).combine_chunks()
            if len(table) > 1:
                yield from marked(table.slice(0, len(table) - 1), pair(table, -1)).combine_chunks().to_batches()
                before = pair(table, -2)
            held = table.slice(len(table) - 1)
        if held is not None:
            yield from marked(held, None).combine_chunks().to_batches()

    follows = F.col("role") == FOLLOWER
    dealt = rows.repartition(F.when(follows, F.xxhash64("row", "start")).otherwise(F.col(key)))
    return dealt.sortWithinPartitions(follows, key, "check").select(*columns).mapInArrow(mark, schema)


def single_strings(texts: DataFrame, length: int) -> DataFrame:
    """(string, check, role, row, start) of every string whose start is in the row's ``ranges``."""

    def rows(batches):
        for batch in words.text_blocks(batches, BLOCK_BYTES):
            sums, offsets = text_sums(batch.column("text"))
            checks = check_sums(words.text_bytes(batch.column("text"))[0])
            lists = batch.column("ranges")
            text = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            first, last = (lists.flatten().field(c).to_numpy() for c in ("first", "last"))
            count = last - first + 1
            done = np.cumsum(count)
            for group in np.split(np.arange(len(count)), np.flatnonzero(np.diff(done // BLOCK_BYTES)) + 1):
                own = np.repeat(group, count[group])
                start = first[own] + np.arange(len(own)) - np.repeat(np.cumsum(count[group]) - count[group], count[group])
                at = start + offsets[text[own]]
                string = words.longs(key_of(sums, at, at + length, 0))
                yield pa.RecordBatch.from_arrays([pa.array(string), check_of(checks, at, at + length), pa.array(roles(string)), pa.array(batch.column("row").to_numpy()[text[own]]), pa.array(start)],
                                                 ["string", "check", "role", "row", "start"])

    return texts.mapInArrow(rows, "string long, check long, role byte, row long, start long")


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(row, start, stop) of bytes covered by repeated strings, from texts (row, text)."""
    marked = stored(with_repeats(phrases(texts, length), "phrase").where("first or repeated"), "phrases")
    whole = marked.where("repeated").select("row", "start", "stop")
    ends = with_repeats(core_rows(marked.where("first")), "core").where("repeated").select("row", F.struct(F.col("start").alias("first"), F.col("stop").alias("last")).alias("range"))
    open_rows = stored(ends.groupBy("row").agg(F.sort_array(F.collect_set("range")).alias("ranges")), "ends").withColumnRenamed("row", "open_row")
    strings = single_strings(texts.join(small_in_bytes(open_rows), F.col("row") == F.col("open_row")).select("row", "text", "ranges"), length)
    single = with_repeats(strings, "string").where("repeated").select("row", "start", (F.col("start") + length).alias("stop"))
    return whole.union(single)


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with the bytes that remain when repeated strings are cut out.

    Returns id_col, n_bytes, n_removed, n_spans (maximal removed runs) and ``kept``, the
    remaining bytes. A byte goes if a string of ``length`` UTF-8 bytes that covers it also
    starts anywhere else, in the same text or another; all copies go, the first too. Strings
    never cross texts and are judged on the input. ``kept`` is binary, as a cut may fall inside
    a character. Null and short texts lose nothing; repeated rows are repeats of each other.
    Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.xxhash64(F.col(id_col), text).alias("row"), F.col(id_col).alias("id"), text.alias("text"))

    @F.arrow_udf("array<struct<start: long, stop: long>>")
    def merged(lists: pa.Array) -> pa.Array:
        out = []
        for spans in lists:
            starts, stops = (np.sort(spans.values.field(c).to_numpy()) for c in ("start", "stop"))
            cut = np.flatnonzero(starts[1:] > stops[:-1])
            out.append([{"start": a, "stop": b} for a, b in zip(starts[np.append(0, cut + 1)].tolist(), stops[np.append(cut, -1)].tolist(), strict=True)])
        return pa.array(out, pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})))

    spans = stored(repeated_spans(texts.select("row", "text"), length).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans")).select(
        F.col("row").alias("cut_row"), merged("spans").alias("spans")), "spans")

    def rows(batches):
        for batch in words.text_blocks(batches):
            out = []
            for raw, cuts in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist(), strict=True):
                edges = [0, *(x for c in cuts or () for x in (c["start"], c["stop"])), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append((len(raw), len(raw) - len(kept), len(cuts or ()), kept))
            columns = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True))],
                                             ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    cut = texts.select(F.col("id").cast("long").alias("id"), "row", "text").join(small_in_bytes(spans), F.col("row") == F.col("cut_row"), "left").select("id", "text", "spans")
    return cut.mapInArrow(rows, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
