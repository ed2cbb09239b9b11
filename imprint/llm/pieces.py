"""Sampled SentencePiece segmentations by forward filtering and backward sampling.

Pieces form a lattice over a text: an edge for every place where a piece of the
vocabulary matches. The forward pass sums, for each position, the weight of all
segmentations that end there; the backward pass starts at the end and draws each
piece with its share of that sum. So every segmentation comes up with exactly its
probability, and the draws depend only on the row's key and the seed.

Between two bytes that are neighbours in no piece of the vocabulary, such as a letter
and a following space, every segmentation has a boundary. There a text's lattice falls
apart into independent stretches, called words here. The forward pass is taken once per
distinct word of a block, and all occurrences are sampled together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imprint.llm import words

BLOCK_BYTES = 1 << 20  # sampling holds about 100 bytes for each of these
BLOCK_PIECES = 1 << 19
UNSCALED_BYTES = 64  # of a longer word, the sums are scaled anew every SCALED_BYTES
SCALED_BYTES = 16
BYTE_WEIGHT = np.exp(-12.0)
SCALE = 5.0  # weights carry exp(SCALE) per byte, which cancels out and avoids underflow
TABLE_BITS = 20
NO_PIECE = -2
KEY = "_piece_key"
RAW = np.arange(1, 257, dtype=np.uint64)
# Bytes of the UTF-8 character that starts with each byte; 0 for bytes inside a character.
CHARACTER_BYTES = np.repeat(np.array([1, 0, 2, 3, 4], np.int32), [128, 64, 32, 16, 16])


class Vocabulary(NamedTuple):
    """Piece bytes with a plain space for the word mark, weights, and a hash table of all their prefixes."""

    data: np.ndarray
    starts: np.ndarray
    weights: np.ndarray
    slots: np.ndarray
    keys: np.ndarray
    piece: np.ndarray
    longest: int
    byte_ids: np.ndarray
    joined: np.ndarray  # for each pair of bytes whether any piece holds them side by side


def raw_hash(text: bytes) -> int:
    total = 0
    for i, c in enumerate(text):
        total += (c + 1) * pow(words.BASE, i, 1 << 64)
    return total % (1 << 64)


def slot_of(hashes: np.ndarray) -> np.ndarray:
    """The hash table's slot: the top bits, spread by a multiplication."""
    return ((hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


@lru_cache(maxsize=4)
def vocabulary(model_file: str, smoothness: float) -> Vocabulary:
    """Read a SentencePiece model. A piece of rank r weighs (r + 3) ** -smoothness, as
    word frequencies fall with rank; higher values favour the usual segmentation."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    byte_ids = np.zeros(256, np.int64)
    texts, weights = [], np.zeros(size)
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
            weights[i] = BYTE_WEIGHT
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(piece.replace("▁", " ").encode())
            weights[i] = (max(-model.get_score(i), 0) if model.get_score(i) > -1e8 else 100) + 3
            weights[i] **= -smoothness
    joined = np.zeros(1 << 16, bool)
    joined[[a << 8 | b for text in texts for a, b in pairwise(text)]] = True
    prefixes: dict[bytes, int] = {}
    for i, text in enumerate(texts):
        for n in range(1, len(text)):
            prefixes.setdefault(text[:n], NO_PIECE)
        if text and not model.is_byte(i):
            prefixes[text] = i
    keys = np.array([raw_hash(t) for t in prefixes], np.uint64)
    order = np.argsort(slot_of(keys), kind="stable")
    keys, piece = keys[order], np.array(list(prefixes.values()))[order]
    slots = np.searchsorted(slot_of(keys), np.arange((1 << TABLE_BITS) + 1)).astype(np.int32)
    return Vocabulary(np.frombuffer(b"".join(texts), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in texts]))), weights,
                      slots, keys, piece, max(map(len, texts)), byte_ids, joined)


def look_up(vocab: Vocabulary, hashes: np.ndarray) -> np.ndarray:
    """The piece with each hash, NO_PIECE for a mere prefix of pieces, -1 for neither."""
    slot = slot_of(hashes)
    at, end = vocab.slots[slot], vocab.slots[slot + 1]
    out = np.full(len(hashes), -1)
    open_rows = np.flatnonzero(at < end)
    while len(open_rows):
        same = vocab.keys[at[open_rows]] == hashes[open_rows]
        out[open_rows[same]] = vocab.piece[at[open_rows[same]]]
        at[open_rows] += 1
        open_rows = open_rows[~same & (at[open_rows] < end[open_rows])]
    return out


class Lattice(NamedTuple):
    """Edges sorted by the position where they end, the longest first."""

    first_edge: np.ndarray  # per position
    share: np.ndarray  # of the position's sum, this edge and those before it
    begin: np.ndarray
    piece: np.ndarray


def lattice(vocab: Vocabulary, sums: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Lattice:
    """The forward pass over distinct words, given as spans of ``data``.

    A position is numbered by its place in the words written one after another, each
    with one place more than it has bytes. Characters without a piece of their own
    are passed byte by byte."""
    lengths = ends - starts
    first = np.concatenate(([0], np.cumsum(lengths + 1)))
    word = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)
    node = np.arange(len(word), dtype=np.int32) + word
    at = (starts - first[:-1])[word] + node
    left = (ends[word] - at).astype(np.int32)
    byte = data[at]
    width = CHARACTER_BYTES[byte]
    covered = np.zeros(first[-1], bool)
    inverse = words.powers(words.INVERSE, len(sums))
    found_edges = []
    all_nodes = node
    for n in range(1, vocab.longest + 1):
        fits = np.flatnonzero(left >= n)
        node, at, left, width = node[fits], at[fits], left[fits], width[fits]
        got = look_up(vocab, (sums[at + n] - sums[at]) * inverse[at])
        found = np.flatnonzero(got >= 0)
        found_edges.append((node[found], np.full(len(found), n, np.int32), got[found].astype(np.int32)))
        covered[node[found[width[found] == n]]] = True
        known = np.flatnonzero(got != -1)
        node, at, left, width = node[known], at[known], left[known], width[known]
    width = CHARACTER_BYTES[byte]
    for n in range(1, 4):  # the rest of a covered character needs no byte pieces, that of another does
        rest = np.flatnonzero(width == 0)
        rest = rest[rest >= n]
        own = width[rest - n] > n
        covered[all_nodes[rest[own]]] = covered[all_nodes[rest[own] - n]]
    bare = np.flatnonzero(~covered[all_nodes])
    found_edges.append((all_nodes[bare], np.ones(len(bare), np.int32), vocab.byte_ids[byte[bare]].astype(np.int32)))
    begin, size, piece = (np.concatenate(x) for x in zip(*found_edges[::-1], strict=True))
    end = begin + size
    order = np.argsort(end, kind="stable")
    begin, size, piece, end = begin[order], size[order], piece[order], end[order]
    weight = vocab.weights[piece] * np.exp(SCALE * np.arange(vocab.longest + 1))[size]
    total = np.zeros(first[-1])
    total[first[:-1]] = 1
    new = np.flatnonzero(np.concatenate(([True], end[1:] != end[:-1])))
    count = np.diff(np.append(new, len(end)))
    first_edge = np.zeros(first[-1], np.int32)
    first_edge[end[new]] = new
    place = np.arange(first[-1], dtype=np.int32) - np.repeat(first[:-1], lengths + 1)
    depth = place[end[new]].astype(np.min_scalar_type(int(lengths.max(initial=0))))
    by_depth = np.argsort(depth, kind="stable")
    summed, scale_at = np.zeros(len(new)), UNSCALED_BYTES + 1
    long = np.flatnonzero(lengths > UNSCALED_BYTES)
    for a, b in pairwise([0, *(np.flatnonzero(np.diff(depth[by_depth])) + 1), len(by_depth)]):
        group = by_depth[a:b]
        deep = int(depth[group[0]])
        if deep >= scale_at:  # later edges begin at most the longest piece before
            long = long[lengths[long] >= deep]
            last = first[long][:, None] + np.arange(max(deep - vocab.longest, 0), deep)
            total[last] /= total[last].max(axis=1, keepdims=True)
            scale_at = deep + SCALED_BYTES
        own = count[group]
        offsets = np.cumsum(own) - own
        edges = np.repeat(new[group] - offsets, own) + np.arange(own.sum())
        reached = weight[edges] * total[begin[edges]]
        weight[edges] = reached
        summed[group] = total[end[new[group]]] = np.add.reduceat(reached, offsets)
    share = np.zeros(len(end))
    running, open_nodes = np.zeros(len(new)), np.arange(len(new))
    for step in range(int(count.max(initial=0))):
        open_nodes = open_nodes[count[open_nodes] > step]
        edges = new[open_nodes] + step
        running[open_nodes] += weight[edges]
        share[edges] = running[open_nodes] / summed[open_nodes]
    share[np.append(new[1:], len(end)) - 1] = 2  # whatever rounding left out
    return Lattice(first_edge, share, begin, piece)


def spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a space before each that isn't empty, as the model's own encoder adds."""
    filled = np.flatnonzero(np.diff(offsets) > 0)
    return np.insert(data, offsets[filled], 32), offsets + np.concatenate(([0], np.cumsum(np.diff(offsets) > 0)))


def word_starts(vocab: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin: at a text's start, and between bytes that no piece joins."""
    start = np.zeros(len(data) + 1, bool)
    start[offsets] = True
    start[1:-1] |= ~vocab.joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
    return np.flatnonzero(start)


def sample_pieces(vocab: Vocabulary, texts: pa.Array, keys: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' piece numbers in a row, and each text's number of pieces."""
    data, offsets = spaced(*words.text_bytes(texts))
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    bounds = word_starts(vocab, data, offsets)
    starts, ends = bounds[:-1], bounds[1:]
    sums = words.prefix_sums(RAW[data])
    hashes = (sums[ends] - sums[starts]) * words.powers(words.INVERSE, len(sums))[starts]
    _, example, kind = np.unique(hashes, return_index=True, return_inverse=True)
    lat = lattice(vocab, sums, data, starts[example], ends[example])
    lengths = ends[example] - starts[example]
    first = np.cumsum(lengths + 1) - lengths - 1
    word_of_text = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(word_of_text))
    place = np.arange(len(starts)) - word_of_text[text]
    random = words.mix(words.mix(keys ^ np.uint64(seed * 2 + 1))[text] + place.astype(np.uint64) * np.uint64(words.BASE))
    node, open_words, origin = (first + lengths)[kind], np.arange(len(starts)), first[kind]
    count, drawn = np.zeros(len(starts), np.int64), []
    while len(open_words):
        random = words.mix(random + np.uint64(1))
        draw = (random >> np.uint64(11)) * 2.0**-53
        at = lat.first_edge[node]
        above = np.flatnonzero(lat.share[at] <= draw)
        while len(above):
            at[above] += 1
            above = above[lat.share[at[above]] <= draw[above]]
        drawn.append((open_words, lat.piece[at].astype(np.int32)))
        count[open_words] += 1
        node = lat.begin[at]
        rest = node > origin
        node, open_words, origin, random = node[rest], open_words[rest], origin[rest], random[rest]
    last = np.cumsum(count) - 1
    out = np.empty(int(count.sum()), np.int32)
    for step, (word, piece) in enumerate(drawn):
        out[last[word] - step] = piece
    totals = np.concatenate(([0], np.cumsum(count)))[word_of_text]
    return out, np.diff(totals)


def piece_lists(vocab: Vocabulary, texts: pa.Array, keys: pa.Array, seed: int) -> pa.Array:
    """Each text's sampled pieces as a list."""
    return words.long_lists(*sample_pieces(vocab, texts, keys.to_numpy().view(np.uint64), seed))


def with_pieces(vocab: Vocabulary, batches: Iterator[pa.RecordBatch], text_col: str, seed: int) -> Iterator[pa.RecordBatch]:
    """The same rows with their pieces in place of their keys, a block of texts at a time."""
    for block in words.text_blocks(batches, BLOCK_BYTES, text_col):
        lists = piece_lists(vocab, block.column(text_col), block.column(KEY), seed)
        columns = {c: block.column(c) for c in block.schema.names if c != KEY} | {"pieces": lists}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def ship(spark, model_file: str) -> str:
    """Send the model file to all executors; the name under which they find it."""
    spark.sparkContext.addFile(model_file)
    return model_file.rsplit("/", 1)[-1]


def encode(docs: DataFrame, model_file: str, key_cols: tuple[str, ...] = ("doc_id",), text_col: str = "text",
           seed: int = 0, smoothness: float = 1.0) -> DataFrame:
    """``docs`` with a column ``pieces``: one sampled segmentation of each whole text.

    Rows with equal keys and texts get equal pieces, in whatever order or partition
    they come; another ``seed`` draws anew. Characters outside the vocabulary become
    byte pieces. Null and empty texts have no pieces. An existing column ``pieces``
    is replaced. Results leave a task block by block, so its memory doesn't grow with
    the texts of a batch; all columns pass through it, so select those that are needed.
    """
    name = ship(docs.sparkSession, model_file)

    def rows(batches):
        return with_pieces(vocabulary(SparkFiles.get(name), smoothness), batches, text_col, seed)

    schema = docs.withColumn("pieces", F.lit(None).cast("array<int>")).schema
    return docs.withColumn(KEY, F.xxhash64(*key_cols)).mapInArrow(rows, schema)


def join_pieces(vocab: Vocabulary, lists: pa.Array) -> pa.Array:
    """The text that each list of pieces stands for."""
    texts = []
    lengths = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    groups = np.append(np.unique(np.cumsum(lengths) // BLOCK_PIECES, return_index=True)[1], len(lists))
    for part in (lists.slice(a, b - a) for a, b in pairwise(groups.tolist())):
        ids = part.flatten().to_numpy(zero_copy_only=False)
        ends = np.concatenate(([0], np.cumsum(np.nan_to_num(part.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))))
        size = (vocab.starts[1:] - vocab.starts[:-1])[ids]
        stop = np.concatenate(([0], np.cumsum(size)))
        data = vocab.data[np.repeat(vocab.starts[ids] - stop[:-1], size) + np.arange(stop[-1])].tobytes()
        texts += [data[a + 1 : b].decode() for a, b in zip(stop[ends[:-1]], stop[ends[1:]], strict=True)]
    return pa.array(texts, pa.string())


def decode(docs: DataFrame, model_file: str, pieces_col: str = "pieces") -> DataFrame:
    """``docs`` with a column ``decoded``: the exact text that was encoded (null as empty)."""
    name = ship(docs.sparkSession, model_file)

    @F.arrow_udf("string")
    def join(lists: pa.Array) -> pa.Array:
        return join_pieces(vocabulary(SparkFiles.get(name), 1.0), lists)

    return docs.withColumn("decoded", join(F.col(pieces_col)))


def encode_checked(docs: DataFrame, model_file: str, seed: int = 0) -> DataFrame:
    """Per document its sampled pieces, their number, and whether they decode to the exact text."""
    name = ship(docs.sparkSession, model_file)

    def rows(batches):
        vocab = vocabulary(SparkFiles.get(name), 1.0)
        for block in words.text_blocks(batches, BLOCK_BYTES):
            texts = block.column("text")
            lists = piece_lists(vocab, texts, block.column(KEY), seed)
            lossless = pc.equal(join_pieces(vocab, lists), pc.fill_null(texts, ""))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), lists, lists.value_lengths().cast(pa.int64()), lossless],
                                             ["doc_id", "pieces", "n_pieces", "lossless"])

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id").alias(KEY))
    schema = docs.select("doc_id", F.lit(None).cast("array<int>").alias("pieces"), F.lit(None).cast("long").alias("n_pieces"),
                         F.lit(None).cast("boolean").alias("lossless")).schema
    return keyed.mapInArrow(rows, schema)
