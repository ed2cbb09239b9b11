"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imprint.config import HABITAT_MAPPER, Layout

# SHA-256 of zero bytes, the hash an empty response body gets.
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

# A measurement time in the feed's format: YYYY-MM-DDTHH:MM:SS.
ISO_SECONDS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def split_tokens(list_col: Column, layout: Layout = HABITAT_MAPPER) -> Column:
    """Split a joined URL list on the exact separator, keeping empty tokens."""
    return F.split(list_col, re.escape(layout.separator), -1)


def is_photo_token(token: Column, layout: Layout = HABITAT_MAPPER) -> Column:
    """True for a list token that names a photo: no placeholder or moderation text."""
    dropped = reduce(lambda a, b: a | b, [token.contains(s) for s in layout.drop_substrings])
    return ~dropped


def drop_reason(token: Column, layout: Layout = HABITAT_MAPPER) -> Column:
    """Why a token is not a photo: ``contains_null``, ``moderation`` or NULL when kept."""
    placeholder = reduce(lambda a, b: a | b, [token.contains(s) for s in layout.placeholder_substrings])
    moderation = reduce(lambda a, b: a | b, [token.contains(s) for s in layout.moderation_substrings])
    return F.when(placeholder, F.lit("contains_null")).when(moderation, F.lit("moderation"))


def thumbnail_url(url: Column, layout: Layout = HABITAT_MAPPER) -> Column:
    """Replace the text after the last '/' with the thumbnail name.

    A URL without '/' gets '/<thumbnail name>' appended.
    """
    return F.concat(F.regexp_replace(url, r"/[^/]*\z", ""), F.lit("/" + layout.thumb_name))


def sha256_hex(content: Column) -> Column:
    """Lower-case hex SHA-256 of raw bytes; an empty body hashes too."""
    return F.sha2(content, 256)


def type_rank(type_col: Column, layout: Layout = HABITAT_MAPPER) -> Column:
    """Priority of a photo type (0 first); unknown types sort last."""
    expr = None
    for rank, name in enumerate(layout.type_names):
        expr = F.when(type_col == name, F.lit(rank)) if expr is None else expr.when(type_col == name, F.lit(rank))
    return expr.otherwise(F.lit(len(layout.type_names)))


def or_missing(col: Column, layout: Layout = HABITAT_MAPPER) -> Column:
    """SQL NULL becomes the ledger's missing-value text."""
    return F.coalesce(col, F.lit(layout.missing))


def blank_missing(col: Column, layout: Layout = HABITAT_MAPPER) -> Column:
    """NULL and cells equal to the missing-value text become ''."""
    return F.when(col.isNull() | (col == layout.missing), F.lit("")).otherwise(col)


def month_of(measured_at: Column, layout: Layout = HABITAT_MAPPER) -> Column:
    """'YYYY-MM' of a measurement time; NULL where the time is missing."""
    return F.when(measured_at == layout.missing, F.lit(None).cast("string")).otherwise(F.substring(measured_at, 1, 7))


def first_row_order(layout: Layout = HABITAT_MAPPER) -> Column:
    """Order that decides an image's first copy.

    Measurement time, record id, photo type priority, then ledger order, all
    compared as plain text or numbers. The order is total because
    (batch, position) is unique in the ledger.
    """
    return F.struct(
        F.col(layout.measured_at).alias("m"),
        F.col(layout.record_id).alias("r"),
        type_rank(F.col(layout.type_col), layout).alias("t"),
        F.col(layout.batch_col).alias("b"),
        F.col(layout.pos_col).alias("p"),
    )


def ledger_order(layout: Layout = HABITAT_MAPPER) -> Column:
    """Order of rows inside a record: photo type priority, then ledger order."""
    return F.struct(
        type_rank(F.col(layout.type_col), layout).alias("t"),
        F.col(layout.batch_col).alias("b"),
        F.col(layout.pos_col).alias("p"),
    )


def strip_fragment(name: str, layout: Layout = HABITAT_MAPPER) -> str:
    return name.replace("properties.", "").replace(layout.name_fragment, "")


def renamed_unique(names: list[str], layout: Layout = HABITAT_MAPPER) -> list[str]:
    """Names with the fragment removed; raises if two names become equal."""
    out = [strip_fragment(n, layout) for n in names]
    seen: dict[str, str] = {}
    for before, after in zip(names, out):
        if after in seen:
            raise ValueError(f"columns {seen[after]!r} and {before!r} both become {after!r}")
        seen[after] = before
    return out
