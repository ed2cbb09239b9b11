"""Word hashes of Arrow text columns, computed on whole buffers at once.

An Arrow string column keeps all its texts in one byte buffer. Splitting that
buffer into words and hashing them takes a few passes over arrays, without a
Python object per word. A word's hash depends on its folded bytes alone, so
equal words get equal hashes in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK_BYTES = 1 << 20

SPACES = bytes([0x20, *range(0x09, 0x0E)])
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum() and chr(c) not in "'_")


def fold_table(separators: bytes = SPACES) -> np.ndarray:
    """Byte to folded byte plus one: A-Z become lower case, separators become 0."""
    table = np.arange(1, 257, dtype=np.uint64)
    table[ord("A") : ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


BY_SPACE = fold_table()
BY_PUNCTUATION = fold_table(SPACES + PUNCTUATION + bytes(range(32)))


class Words(NamedTuple):
    """Words in text order: hash, first byte, end byte, and per text the index of its first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    prefixes: tuple[np.ndarray, ...] = ()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each text's offsets in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; the usual block's are kept."""
    kept = _powers.get(base)
    if kept is None or len(kept) < n:
        steps = np.full(max(n, BLOCK_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        kept = np.cumprod(steps, dtype=np.uint64)
        if n <= 2 * BLOCK_BYTES:
            _powers[base] = kept
    return kept[:n]


def prefix_sums(folded: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`span_hashes` takes the hash of any span."""
    sums = np.empty(len(folded) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(folded * powers(BASE, len(folded)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans' bytes, wherever they lie."""
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def cuts(data: np.ndarray, offsets: np.ndarray, fold: np.ndarray, size: int) -> list[int]:
    """Positions that cut the buffer into blocks of about ``size`` bytes, never inside a word."""
    at, out = 0, [0]
    while len(data) - at > size:
        at += size
        text_end = int(offsets[np.searchsorted(offsets, at)])
        while at < text_end:
            gaps = np.flatnonzero(fold[data[at : min(at + 4096, text_end)]] == 0)
            if len(gaps):
                at += int(gaps[0])
                break
            at = min(at + 4096, text_end)
        out.append(at)
    return [*out, len(data)]


def split_words(data: np.ndarray, offsets: np.ndarray, fold: np.ndarray = BY_SPACE, prefixes: tuple[int, ...] = ()) -> Words:
    """Every word of every text; for each length in ``prefixes`` also the hashes of the
    words' first bytes (0 for words that aren't longer). Memory beyond the result is bounded by the block
    size and the longest word."""
    found = []
    edges = cuts(data, offsets, fold, BLOCK_BYTES)
    for a, b in zip(edges, edges[1:], strict=False):
        folded = fold[data[a:b]]
        inside = folded > 0
        after = np.empty(b - a + 1, bool)
        after[0] = after[-1] = False
        after[1:-1] = inside[:-1]
        firsts = offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b)] - a
        after[firsts] = False
        starts = np.flatnonzero(inside & ~after[:-1])
        before = np.zeros(b - a, bool)
        before[:-1] = inside[1:]
        before[firsts[firsts > 0] - 1] = False
        ends = np.flatnonzero(inside & ~before) + 1
        sums = prefix_sums(folded)
        heads = [np.where(ends - starts > n, span_hashes(sums, starts, np.minimum(starts + n, ends)), 0) for n in prefixes]
        found.append((starts + a, ends + a, span_hashes(sums, starts, ends), *heads))
    starts, ends, hashes, *heads = (np.concatenate(x) for x in zip(*found, strict=True))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), tuple(heads))


def lower_latin(data: np.ndarray) -> np.ndarray:
    """Lower-case the accented Latin capitals that UTF-8 writes as C3 80 to C3 9E."""
    if not len(data) or not (data == 0xC3).any():
        return data
    out = data.copy()
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)
    out[1:][capital] += 0x20
    return out


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words; of fewer words, the whole sequence as one."""
    n = len(hashes)
    if not n:
        return np.zeros(0, np.uint64)
    width = min(size, n)
    total = np.full(n - width + 1, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(BASE) + hashes[i : n - width + 1 + i]
    return mix(total)


def text_blocks(batches: Iterator[pa.RecordBatch], max_bytes: int = 8 << 20, text_col: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of the text column (or one row)."""
    for batch in batches:
        ends = text_bytes(batch.column(text_col))[1][1:]
        a = 0
        while a < batch.num_rows:
            before = int(ends[a - 1]) if a else 0
            b = max(a + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(a, b - a)
            a = b


def longs(values: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed 64-bit integers of Spark's long."""
    return values.astype(np.uint64, copy=False).view(np.int64)


def long_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A list column from all lists' values in a row and each list's length."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
