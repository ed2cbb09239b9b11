"""Find benchmark passages in training texts with spaced seeds.

A seed is a hash of some of eight neighbouring words: a fixed mask ignores the
others, so a text still gives the benchmark's hash when an ignored word was
replaced. The masks are chosen so that any twelve words with at most two of them
replaced hold a common seed. An item of fewer words is one seed window of its own
length, with masks for every choice of words that may be replaced. Seeds of the texts are first tested against a
bitmap of the benchmark's; the few that pass are joined to the benchmark's seeds,
and the words around both are compared position by position.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imprint.llm import words
from imprint.llm.filters import hits, slot_bitmap, slot_bits
from imprint.llm.stages import small, stored, without

MASKS = ("10101111", "11100111", "11101101")
SPAN = 8
STRETCH = 12  # words of which most must agree
AGREE = 0.8
MARGIN = STRETCH - SPAN
PARTS = 5  # of a short item's words, for its masks
SEED_TYPE = "id long, seed long, around array<long>, least int"


def least_agreeing(length: int) -> int:
    """How many of so many words must agree; of fewer than SPAN, all."""
    return ceil(AGREE * length) if length >= SPAN else length


def masks(length: int) -> list[str]:
    """The masks for items of so many words, STRETCH standing for all longer ones. Whichever
    words of a shorter item may be replaced, one of its masks ignores them all."""
    if length == STRETCH:
        return list(MASKS)
    replaced = length - least_agreeing(length)
    return ["".join("0" if i % PARTS in ignored else "1" for i in range(length)) for ignored in combinations(range(PARTS), replaced)]


def word_hashes(texts: pa.Array) -> words.Words:
    """Words without punctuation, in lower case, accented Latin letters included."""
    data, offsets = words.text_bytes(texts)
    return words.split_words(words.lower_latin(data), offsets, words.BY_PUNCTUATION)


def seeds(hashes: np.ndarray, text: np.ndarray, length: int, bitmap: np.ndarray | None = None):
    """(position, seed) of every window for items of ``length`` words, or of those in the
    bitmap. ``text`` numbers the text of each word; a window lies in one text."""
    for number, mask in enumerate(masks(length)):
        n = len(hashes) - len(mask) + 1
        if n < 1:
            return
        total = np.full(n, length << 8 | number, np.uint64)
        for i, used in enumerate(mask):
            if used == "1":
                total = total * np.uint64(words.BASE) + hashes[i : i + n]
        total = words.mix(total)
        at = np.arange(n) if bitmap is None else hits(bitmap, total)
        at = at[text[at] == text[at + len(mask) - 1]]
        yield at, total[at]


def seed_rows(table: DataFrame, lengths: list[int], bitmap=None) -> DataFrame:
    """Rows (id, seed, around, least) of a table (id, text): each seed with the words of its
    window, for long items also MARGIN more on both sides, and how many of them must agree.
    0 stands for places outside the text. Without a bitmap the texts are the items, which
    give the seeds of their own length only."""

    def rows(batches):
        for batch in words.text_blocks(batches):
            found = word_hashes(batch.column("text"))
            n_words = np.diff(found.offsets)
            edges = np.concatenate([found.offsets[:-1], found.offsets[1:]])
            hashes = np.insert(found.hashes, np.repeat(edges, MARGIN), 0)
            text = np.repeat(np.arange(len(n_words)), n_words + 2 * MARGIN)
            for length in lengths:
                width, margin = (SPAN, MARGIN) if length == STRETCH else (length, 0)
                for at, seed in seeds(hashes, text, length, bitmap and bitmap.value):
                    keep = np.ones(len(at), bool)
                    if bitmap is None:
                        keep = np.minimum(n_words[text[at]], STRETCH) == length
                    if bitmap is None or margin:  # a text may lack a short item's first or last words
                        keep &= (hashes[at] != 0) & (hashes[at + width - 1] != 0)
                    at, seed = at[keep], seed[keep]
                    around = hashes[at[:, None] + np.arange(-margin, width + margin)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(text[at])), pa.array(words.longs(seed)),
                         words.long_lists(words.longs(around.ravel()), np.full(len(at), width + 2 * margin)),
                         pa.array(np.full(len(at), least_agreeing(length), np.int32))], ["id", "seed", "around", "least"])

    return table.mapInArrow(rows, SEED_TYPE)


def match(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str = "item_id",
          item_text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Documents with benchmark passages: (id, sharers, agreeing_words, seeds), and the items
    behind each value of ``sharers``: (sharers, item).

    Texts are compared with each distinct passage once. ``sharers`` is a hash of the set of
    items that hold the passage, so passages of the same items are counted together before
    the items are listed.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text"))
    held = stored(seed_rows(items, list(range(1, STRETCH + 1))).distinct(), "benchmark-seeds")
    known = stored(held.groupBy("seed", "around", "least").agg(F.bit_xor(F.xxhash64("id")).alias("sharers")), "benchmark-passages")
    members = stored(held.join(known, ["seed", "around"]).select("sharers", F.col("id").alias("item")).distinct(), "benchmark-items")
    count = known.count()
    sizes = [r["size"] for r in known.select(F.size("around").alias("size")).distinct().collect()]
    lengths = [STRETCH if size == SPAN + 2 * MARGIN else size for size in sorted(sizes)]
    bitmap = spark.sparkContext.broadcast(slot_bitmap(known, "seed", slot_bits(count)))
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = seed_rows(texts, lengths, bitmap).select("id", "seed", F.col("around").alias("here"))
    agree = F.zip_with("here", "around", lambda x, y: F.when((x == y) & (x != 0), 1).otherwise(0))
    most = F.array_max(F.array(*(F.aggregate(F.slice("agree", i + 1, STRETCH), F.lit(0), lambda a, b: a + b) for i in range(MARGIN + 1))))
    return (
        found.join(small(known, 200_000), "seed").withColumn("agree", agree).withColumn("most", most)
        .where(F.col("most") >= F.col("least"))
        .groupBy("id", "sharers").agg(F.max("most").alias("agreeing_words"), F.count(F.lit(1)).alias("seeds"))
    ), members


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    Returns one row per document and item: id_col, item_col, agreeing_words (the most
    that agree in one stretch) and seeds (common seeds verified). A passage counts if,
    of twelve words in a row, at least 80 % are the same words at the same places; an
    item of eight to eleven words counts as a whole. Of a shorter item all words must stand
    in a row, so an item of one word matches every text with that word. Where items
    share a passage, each of them is named. Case and punctuation don't matter. Null and
    empty texts match nothing; rows with a null id are left out, since they can't be
    named. Other columns are ignored.
    """
    found, members = match(docs, benchmark, id_col, text_col, item_col, item_text_col)
    return found.join(small(members), "sharers").groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(
        F.max("agreeing_words").alias("agreeing_words"), F.sum("seeds").alias("seeds"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document that holds benchmark passages: the number of
    items found, the most words that agree in a stretch, and the closest item."""
    return find_passages(docs, benchmark).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.max("agreeing_words").alias("agreeing_words"),
        F.max_by("item_id", F.struct("agreeing_words", "seeds", -F.col("item_id"))).cast("string").alias("closest_item"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without any benchmark passage, all columns kept."""
    return without(docs, match(docs, benchmark, id_col, text_col)[0].select("id"), id_col)
