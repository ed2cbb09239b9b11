"""The observation history: late, repeated and divided landings lead to the same versions."""

import datetime as dt

import pytest

from golden import feature_rows
from imprint.streaming.history import observation_history_stream

UTC = dt.timezone.utc
DAYS = [dt.datetime(2025, 3, d, 13, tzinfo=UTC) for d in range(1, 6)]


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [3, 0, 4, 0, 2, 1, 2]])
def test_versions_of_one_observation(spark, scratch, order):
    """The observations are made up: 1 changes and changes back, 2 lands in two versions at once."""
    landed = [[(1, "u", ("a",), None, None)], [(1, "u", ("a",), None, None), (2, "u", None, None, None)],
              [(1, "v", ("a",), None, None)], [(1, "u", ("a",), None, None)], [(2, "u", None, None, None), (2, "v", None, None, None)]]
    for n, d in enumerate(order):
        feature_rows(spark, landed[d], DAYS[d]).repartition(2).write.parquet(f"{scratch}/landing/{n}")
    got = observation_history_stream(spark, f"{scratch}/landing/*", f"{scratch}/work", f"{scratch}/checkpoint", files_per_trigger=2)
    day = lambda t: t and DAYS.index(t.astimezone(UTC))
    assert sorted((r.MosquitoHabitatMapperId, day(r.valid_from), r.Userid, day(r.valid_to)) for r in got.collect()) == [
        ("1", 0, "u", 2), ("1", 2, "v", 3), ("1", 3, "u", None), ("2", 1, "u", None), ("2", 4, "v", None)]
