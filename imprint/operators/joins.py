"""Joins against tables that grow with the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame


def by_shuffle(df: DataFrame) -> DataFrame:
    """``df``, joined by a shuffle whatever its estimated size.

    Spark estimates the size of a few columns from the compressed file. For a ledger's
    hashes, URLs or ids that is a small part of what they take in memory, so a table with
    a row for each of them would be built whole on the driver and broadcast.
    """
    return df.hint("merge")
