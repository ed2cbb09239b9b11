"""Fixed-size bitmaps of 64-bit hashes, to rule rows out before a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SLOT_BITS = 26


def slot_bits(rows: int) -> int:
    """Address width for a filter over this many hashes: 32 slots or more each, up
    to 2 ** 26 slots (8 MB) in all."""
    return int(np.clip(np.ceil(np.log2(max(rows, 1))) + 5, 10, MAX_SLOT_BITS))


def slots(key: Column, bits: int) -> list[Column]:
    """The two slots of a 64-bit hash."""
    return [F.shiftrightunsigned(key, 64 - bits), F.shiftrightunsigned(F.shiftleft(key, 32), 64 - bits)]


def slot_bitmap(keys: DataFrame, key: str, bits: int, least: int = 1) -> np.ndarray:
    """The slots that at least ``least`` rows set, packed in 64-bit words. What
    reaches Spark's driver is bounded by the filter's size, not by the table's."""
    words = (
        keys.select(F.explode(F.array(*slots(F.col(key), bits))).alias("slot"))
        .groupBy("slot").count().where(F.col("count") >= least)
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("set"))
        .toArrow()
    )
    bitmap = np.zeros(max(1, (1 << bits) >> 6), np.int64)
    bitmap[words["word"].to_numpy()] = words["set"].to_numpy()
    return bitmap.view(np.uint64)


def hits(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Positions of the hashes whose two slots are set."""
    width = np.uint64(64 - (len(bitmap).bit_length() + 5))
    is_set = lambda slot: (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
    at = np.flatnonzero(is_set(keys >> width))
    return at[is_set((keys[at] << np.uint64(32)) >> width)]
