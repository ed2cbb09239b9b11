"""Which ledger rows repeat an image, and how.

An image is identified by the exact text of its content hash. ``n(h)`` is the
number of ledger rows with hash ``h``. Counts are computed with grouped
aggregation (partial aggregation on the map side, so a picture repeated a
million times costs one row per task in the shuffle) and joined back on the
hash.

Joining rows back to their per-hash counts is where one very common picture,
such as a host's error page, would land in a single task. Adaptive execution
cannot split that join, because the count side is an aggregate that is
already partitioned by hash. So the join is split explicitly
(:func:`join_by_key`): hashes with more rows than one task should take are
*hot*; their rows join a broadcast copy of the hot keys' per-hash rows on the
map side, and only the remaining rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imprint.config import HABITAT_MAPPER, Layout
from imprint.functions.columns import first_row_order
from imprint.operators.joins import by_shuffle

COPIES = "copies"
N_OBS = "n_obs"
N_TYPE = "n_type"


# Rows of one key that a single task may take on before the key counts as hot,
# and the most hot keys broadcast at once. The cap bounds the broadcast; keys
# beyond it (only possible past this many times the threshold in rows) take
# the shuffle path. The threshold can be set per session with this key.
HOT_KEY_ROWS_CONF = "imprint.hotKeyRows"
HOT_KEY_ROWS = 2_000_000
MAX_HOT_KEYS = 100_000


def hot_key_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(HOT_KEY_ROWS)))


def hot_keys(counts: DataFrame, keys: list[str], rows_col: str, threshold: int,
             cap: int = MAX_HOT_KEYS) -> DataFrame:
    """The keys of ``counts`` with more than ``threshold`` rows, at most ``cap``
    of them (the largest), so the result can be broadcast."""
    return counts.where(F.col(rows_col) > threshold).orderBy(F.col(rows_col).desc(), *keys).limit(cap).select(*keys)


def join_by_key(rows: DataFrame, per_key: DataFrame, keys: list[str], hot: DataFrame, how: str = "inner") -> DataFrame:
    """``rows.join(per_key, keys, how)`` with hot keys kept off the shuffle.

    ``per_key`` has one row per key; ``hot`` lists at most a bounded number of
    keys. Rows of hot keys join a broadcast of the hot keys' ``per_key`` rows
    on the map side; all other rows are filtered on the map side and take an
    ordinary shuffle join, in which no key has more than the hot threshold of
    rows.
    """
    hot = F.broadcast(hot)
    hot_per_key = F.broadcast(per_key.join(hot, keys, "left_semi"))
    hot_part = rows.join(hot, keys, "left_semi").join(hot_per_key, keys, how)
    cold_part = rows.join(hot, keys, "left_anti").join(by_shuffle(per_key), keys, how)
    return hot_part.unionByName(cold_part)


def hash_copies(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """One row per hash with its number of ledger rows, ``copies``."""
    return ledger.groupBy(layout.hash_col).agg(F.count(F.lit(1)).alias(COPIES))


def hot_hashes(counts: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Hashes with more ledger rows than one task should take (from :func:`hash_copies`)."""
    return hot_keys(counts, [layout.hash_col], COPIES, hot_key_rows(counts))


def join_hash_counts(rows: DataFrame, per_hash: DataFrame, counts: DataFrame, how: str = "inner",
                     layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Join rows to a one-row-per-hash table, splitting hot hashes off the shuffle.
    ``counts`` is :func:`hash_copies` of the rows' ledger and decides which hashes are hot."""
    return join_by_key(rows, per_hash, [layout.hash_col], hot_hashes(counts, layout), how)


def with_copies(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Every ledger row with ``copies`` = n(h) of its hash."""
    counts = hash_copies(ledger, layout)
    return join_hash_counts(ledger, counts, counts, "inner", layout)


def is_duplicate(copies: Column | str = COPIES) -> Column:
    c = F.col(copies) if isinstance(copies, str) else copies
    return c > 1


def duplicate_photo_rows(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Every ledger row whose image occurs more than once, with ``copies``.

    With :func:`unique_photo_rows` it splits the ledger: nothing shared or lost.
    """
    counts = hash_copies(ledger, layout)
    repeated = counts.where(is_duplicate())
    return join_hash_counts(ledger, repeated, counts, "inner", layout).select(*layout.ledger_columns, COPIES)


def unique_photo_rows(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Ledger rows whose image occurs exactly once.

    Every copy of a repeated image goes, the first included: this is not
    ``dropDuplicates``, which would keep one copy.
    """
    counts = hash_copies(ledger, layout)
    singles = counts.where(F.col(COPIES) == 1).select(layout.hash_col)
    return join_hash_counts(ledger, singles, counts, "left_semi", layout).select(*ledger.columns)


def duplication_counts(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> tuple[DataFrame, DataFrame]:
    """(per-key counts, per-key rows): one row per (hash, record, type) with
    ``copies``, ``n_obs`` and ``n_type``, and the same keys with their row count.

    The ledger is aggregated once to (hash, record, type); the three counts are
    sums over that aggregate, whose shuffle Spark reuses.
    """
    h, r, t = layout.hash_col, layout.record_id, layout.type_col
    per_key = ledger.groupBy(h, r, t).agg(F.count(F.lit(1)).alias("_c"))
    per_obs = per_key.groupBy(h, r).agg(F.sum("_c").alias(N_OBS))
    # Per hash: its rows, its (record, type) keys, and a map from photo type to rows,
    # which holds one entry per type, so it stays small however common the picture is.
    per_type = per_key.groupBy(h, t).agg(F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_k"))
    per_hash = per_type.groupBy(h).agg(
        F.sum("_n").alias(COPIES), F.sum("_k").alias("_keys"),
        F.map_from_entries(F.collect_list(F.struct(t, "_n"))).alias("_by_type"),
    )
    # A common picture can span many (record, type) keys, so the join on the hash
    # alone splits hot hashes; (hash, record) keys of one record stay small.
    hot = hot_keys(per_hash, [h], "_keys", hot_key_rows(ledger))
    counts = join_by_key(per_key, per_hash.drop("_keys"), [h], hot) \
        .withColumn(N_TYPE, F.element_at("_by_type", F.col(t))) \
        .join(by_shuffle(per_obs), [h, r], "inner") \
        .select(h, r, t, COPIES, N_OBS, N_TYPE)
    return counts, per_key


def with_duplication_counts(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Ledger rows with ``copies`` (per hash), ``n_obs`` (per hash and record) and
    ``n_type`` (per hash and photo type)."""
    h, r, t = layout.hash_col, layout.record_id, layout.type_col
    counts, per_key = duplication_counts(ledger, layout)
    hot_rows = hot_keys(per_key, [h, r, t], "_c", hot_key_rows(ledger))
    return join_by_key(ledger, counts, [h, r, t], hot_rows)


def duplication_kinds(layout: Layout = HABITAT_MAPPER) -> dict[str, Column]:
    """The ways a row's image can repeat, as boolean columns over the counts."""
    n, n_obs, n_type = F.col(COPIES), F.col(N_OBS), F.col(N_TYPE)
    return {
        "removed": n > 1,
        "within_observation": n_obs > 1,
        "across_observations": n > n_obs,
        "within_type": n_type > 1,
        "across_types": n > n_type,
    }


def _flag_rows(ledger: DataFrame, kind: str, layout: Layout) -> DataFrame:
    counted = with_duplication_counts(ledger, layout)
    return counted.where(duplication_kinds(layout)[kind]).select(
        layout.batch_col, layout.pos_col, layout.record_id, layout.type_col, layout.hash_col,
        COPIES, N_OBS, N_TYPE,
    )


def flag_within_observation(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Rows whose image repeats inside the same record."""
    return _flag_rows(ledger, "within_observation", layout)


def flag_across_observations(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Rows whose image also appears in another record."""
    return _flag_rows(ledger, "across_observations", layout)


def flag_within_type(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Rows whose image repeats within the same photo type, in any record."""
    return _flag_rows(ledger, "within_type", layout)


def flag_across_types(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Rows whose image is also filed under another photo type."""
    return _flag_rows(ledger, "across_types", layout)


def observation_duplicate_flags(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Each record with every duplication kind rolled up: true when any row meets it.

    The kinds depend only on a row's (hash, record, type) counts, so they are
    rolled up from those keys without joining back to the ledger rows.
    """
    kinds = duplication_kinds(layout)
    counted, _ = duplication_counts(ledger, layout)
    return counted.groupBy(layout.record_id).agg(
        *[F.bool_or(cond).alias(name) for name, cond in kinds.items()]
    )


def flag_removed(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Each record, whether deduplication removes any of its photos, and how many."""
    return with_copies(ledger, layout).groupBy(layout.record_id).agg(
        F.bool_or(is_duplicate()).alias("removed"),
        F.count_if(is_duplicate()).alias("removed_photos"),
        F.count(F.lit(1)).alias("photos"),
    )


def first_copies(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """(hash, batch, position) of each image's first copy.

    The first copy is the least row by measurement time, record id, photo type
    priority and ledger order. ``min`` over a struct aggregates partially, so a
    common image is reduced on the map side.
    """
    first = ledger.groupBy(layout.hash_col).agg(F.min(first_row_order(layout)).alias("_first"))
    return first.select(
        layout.hash_col,
        F.col("_first.b").alias(layout.batch_col),
        F.col("_first.p").alias(layout.pos_col),
    )


def keep_first_instance(ledger: DataFrame, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """One ledger row per image: its first copy, all columns unchanged."""
    keys = first_copies(ledger, layout).select(layout.batch_col, layout.pos_col)
    return ledger.join(by_shuffle(keys), [layout.batch_col, layout.pos_col], "left_semi").select(*layout.ledger_columns)
