"""The REST API's observation and date feeds as parallel Spark sources.

One request for the whole history is one huge document that a single
machine must hold. This source cuts the date range into slices, one input
partition each, and every executor task fetches and parses its own slice.
The API selects by a record's ``measuredDate``, both bounds included, and puts
undated records in every answer. Slices share no day, so each dated record is in
one answer; undated ones are kept from the first slice only. A slice whose answer is
too large is asked for again in two halves, down to single days.

The date feed shows which records are undated. Observation features don't: their
``MeasuredAt`` may be missing or differ where the record has a date. So a task also asks
for a day on which nothing was measured (``undated_day``). That answer holds exactly the
undated features, and each of them is taken once from every later slice. A request
that fails for good fails the job. Values keep their source text: a JSON number
``1.50`` stays ``1.50``.

Usage::

    register_feed_source(spark)                       # or register_feed_source(spark, transport)
    features = (spark.read.format("habitat_feed")
                .option("url", "https://api.example.org/search")   # the measurement search endpoint
                .option("protocol", "mosquito_habitat_mapper")
                .option("start", "2017-05-01").option("end", "2026-12-31")
                .option("slice_days", "30").load())
    dates = spark.read.format("habitat_feed_dates")...            # same options: the date feed
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.parse
import urllib.request
from collections import Counter
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from imprint.config import HABITAT_MAPPER, Layout
from imprint.functions.columns import strip_fragment
from imprint.sources.tables import feature_property_names, feature_schema, results_schema

# A transport takes (url, query parameters) and returns the response body. It raises
# AnswerTooLarge if the body is more than one request should bring.
FeedTransport = Callable[[str, dict], bytes]

PAYLOAD_TOO_LARGE = 413
# A day on which nothing was measured, unless the option undated_day names another.
UNDATED_DAY = "0001-01-01"


class AnswerTooLarge(Exception):
    """The answer is larger than a task should hold, or than the service gives at once."""


def urllib_feed_transport(timeout_s: float = 300.0, max_bytes: int = 256 << 20) -> FeedTransport:
    def get(url: str, params: dict) -> bytes:
        query = urllib.parse.urlencode(params)
        try:
            with urllib.request.urlopen(f"{url}?{query}", timeout=timeout_s) as resp:
                body = resp.read(max_bytes + 1)
        except urllib.error.HTTPError as err:
            if err.code == PAYLOAD_TOO_LARGE:
                raise AnswerTooLarge(query) from err
            raise
        if len(body) > max_bytes:
            raise AnswerTooLarge(query)
        return body
    return get


class DateSlice(InputPartition):
    def __init__(self, start: str, end: str, first: bool):
        self.start, self.end, self.first = start, end, first


def date_slices(start: str, end: str, days: int) -> list[DateSlice]:
    """Consecutive [start, end] slices of ``days`` days covering the range."""
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    out, cur = [], lo
    while cur <= hi:
        top = min(cur + dt.timedelta(days=days - 1), hi)
        out.append(DateSlice(cur.isoformat(), top.isoformat(), cur == lo))
        cur = top + dt.timedelta(days=1)
    return out


def answers(get: Callable[[str, str], bytes], part: DateSlice) -> Iterator[tuple[DateSlice, bytes]]:
    """The slice's answer, or those of its halves where it is too large. ``get`` takes the two dates.
    A single day that is too large fails: leaving it out would leave a gap."""
    try:
        body = get(part.start, part.end)
    except AnswerTooLarge:
        lo, hi = dt.date.fromisoformat(part.start), dt.date.fromisoformat(part.end)
        if lo == hi:
            raise
        middle = lo + (hi - lo) // 2
        yield from answers(get, DateSlice(part.start, middle.isoformat(), part.first))
        yield from answers(get, DateSlice((middle + dt.timedelta(days=1)).isoformat(), part.end, False))
    else:
        yield part, body


def _text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value)
    return str(value)


def parsed(body: bytes, key: str) -> list[dict]:
    """The records of an answer; numbers keep their source text."""
    return json.loads(body, parse_float=str, parse_int=str).get(key) or []


def exact_text(feature: dict) -> str:
    return json.dumps(feature, sort_keys=True)


def dated_features(body: bytes, undated: Counter) -> Iterator[dict]:
    """An answer's features less the undated ones, each taken out as often as ``undated`` has it."""
    left = undated.copy()
    for feature in parsed(body, "features"):
        text = exact_text(feature)
        if left[text]:
            left[text] -= 1
        else:
            yield feature


def feature_tuple(feature: dict, landed_at: dt.datetime, layout: Layout) -> tuple:
    """One feature as a landed-feature row."""
    props = feature.get("properties") or {}
    geometry, geom = feature.get("geometry"), None
    if geometry is not None:
        coords = geometry.get("coordinates")
        geom = (geometry.get("type"), None if coords is None else [float(c) for c in coords])
    return landed_at, feature.get("type"), geom, tuple(_text(props.get(n)) for n in feature_property_names(layout))


def is_date(text: str | None) -> bool:
    try:
        return dt.date.fromisoformat(text or "").isoformat() == text
    except ValueError:
        return False


def result_tuples(body: bytes, part: DateSlice, layout: Layout) -> Iterator[tuple]:
    """Parse one date feed body into the result rows of this slice."""
    schema = results_schema(layout)
    for row in parsed(body, "results"):
        day = row.get("measuredDate")
        if part.start <= day <= part.end if is_date(day) else part.first:
            data = row.get("data") or {}
            yield (*(_text(row.get(n)) for n in schema.names if n != "data"),
                   tuple(_text(data.get(n)) for n in schema["data"].dataType.names))


def register_feed_source(spark: SparkSession, transport: FeedTransport | None = None,
                         layout: Layout = HABITAT_MAPPER, name: str = "habitat_feed") -> str:
    """Register the date-sliced observation feed under ``name`` and the date feed under
    ``name`` + "_dates"; return ``name``."""

    class FeedReader(DataSourceReader):
        def __init__(self, options: dict, geojson: bool):
            self.options, self.geojson = options, geojson

        def get(self, start: str, end: str, geojson: bool) -> bytes:
            o = self.options
            return (transport or urllib_feed_transport())(o["url"], {
                "protocols": o.get("protocol", "mosquito_habitat_mapper"), "startdate": start, "enddate": end,
                "geojson": "TRUE" if geojson else "FALSE", "sample": "FALSE"})

        def partitions(self):
            o = self.options
            slices = date_slices(o["start"], o["end"], int(o.get("slice_days", "30")))
            if self.geojson:
                day = o.get("undated_day", UNDATED_DAY)
                if any(row.get("measuredDate") == day for row in parsed(self.get(day, day, False), "results")):
                    raise ValueError(f"records are dated {day}; set undated_day to a day without any")
            return slices

        def read(self, partition: DateSlice):
            o = self.options
            pieces = answers(lambda start, end: self.get(start, end, self.geojson), partition)
            if not self.geojson:
                for part, body in pieces:
                    yield from result_tuples(body, part, layout)
                return
            landed = dt.datetime.fromisoformat(o["landed_at"]) if "landed_at" in o else \
                dt.datetime.now(dt.timezone.utc)
            day, undated = o.get("undated_day", UNDATED_DAY), None
            for part, body in pieces:
                if not part.first and undated is None:
                    undated = Counter(map(exact_text, parsed(self.get(day, day, True), "features")))
                for feature in dated_features(body, Counter() if part.first else undated):
                    yield feature_tuple(feature, landed, layout)

    class FeedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self):
            return feature_schema(layout)

        def reader(self, schema):
            return FeedReader(self.options, True)

    class DateSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return f"{name}_dates"

        def schema(self):
            return results_schema(layout)

        def reader(self, schema):
            return FeedReader(self.options, False)

    spark.dataSource.register(FeedSource)
    spark.dataSource.register(DateSource)
    return name


def date_feed(spark: SparkSession, url: str, start: str, end: str, slice_days: int = 30, source: str = "habitat_feed",
              layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """The date feed's records from ``start`` to ``end`` and the undated ones, downloaded from the registered
    ``source``: one row each, the fields of ``data`` beside the others and under short names."""
    rows = (spark.read.format(f"{source}_dates").option("url", url).option("start", start).option("end", end)
            .option("slice_days", str(slice_days)).load())
    inner = results_schema(layout)["data"].dataType.names
    short = [F.col(f"data.{n}").alias(strip_fragment(n, layout)) for n in inner]
    return rows.select(short[0], *[c for c in rows.columns if c != "data"], *short[1:])
