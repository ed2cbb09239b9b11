"""Exact content-hash deduplication of photos attached to observation records.

The library keeps an append-only ledger of photo content hashes, reports how
much of a collection is duplicated and who is affected, and exports the
records with every copy of a repeated photo removed. All work runs as Spark
DataFrame jobs; see the README for the job list.
"""

from imprint.config import HABITAT_MAPPER, Layout

__all__ = ["HABITAT_MAPPER", "Layout"]
