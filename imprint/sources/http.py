"""Fetch thumbnails from an HTTP host on the executors and hash them there.

Bytes are hashed inside the task and dropped, so only (url, status, bytes, sha256)
leaves it. The transport is injectable: tests pass a function reading local data. A
failed request is retried a bounded number of times and then reported with a NULL
status, never with a hash.

Spark may run a task again, after a lost executor for instance. So that the host is not
asked again for what it has answered, every answer is saved in shared storage as soon as
it arrives, one small file per URL, and a repeated task starts from those. Every request is
also written down before it is made. That record lasts: it shows whether the pause was kept
and what was asked for again, and from it a repeated task knows when the last request began.
"""

from __future__ import annotations

import hashlib
import json
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Transport = Callable[[str], tuple[int, bytes]]
Answer = tuple[int, int, str]  # status, bytes, SHA-256

REQUEST_SCHEMA = "started_at double, url string, attempt int"
FETCH_SCHEMA = "url string, status int, bytes long, sha256 string"


def urllib_transport(timeout_s: float = 30.0) -> Transport:
    """GET with a timeout; an HTTP error status still returns its body."""
    def get(url: str) -> tuple[int, bytes]:
        try:
            with urllib.request.urlopen(url, timeout=timeout_s) as resp:
                return int(resp.status), resp.read()
        except urllib.error.HTTPError as err:
            return int(err.code), err.read()
    return get


class RunRecord:
    """The requests of one run and the host's answers, kept in a shared folder.

    The executors' clocks must agree to within the pause for a task that is repeated elsewhere.
    """

    def __init__(self, folder: str):
        self.files, self.root = fs.FileSystem.from_uri(folder)
        for part in ("answers", "requests"):
            self.files.create_dir(f"{self.root}/{part}", recursive=True)

    def _answer_path(self, url: str) -> str:
        return f"{self.root}/answers/{hashlib.sha256(url.encode()).hexdigest()}.json"

    def _write(self, path: str, value) -> None:
        """Written under another name first, so a half-written file is never read."""
        unfinished = f"{self.root}/.{uuid.uuid4().hex}"
        with self.files.open_output_stream(unfinished) as f:
            f.write(json.dumps(value).encode())
        self.files.move(unfinished, path)

    def answer(self, url: str) -> Answer | None:
        path = self._answer_path(url)
        if self.files.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with self.files.open_input_stream(path) as f:
            return tuple(json.loads(f.read()))

    def save(self, url: str, answer: Answer) -> None:
        self._write(self._answer_path(url), answer)

    def last_request(self) -> float:
        """When the latest request of the run began, in seconds since 1970; 0 if there was none."""
        names = [f.base_name for f in self.files.get_file_info(fs.FileSelector(f"{self.root}/requests"))]
        return int(max(names, default="0").split("-")[0]) / 1e6

    def requested(self, url: str, attempt: int) -> float:
        """Write down that a request begins now."""
        now = time.time()
        self._write(f"{self.root}/requests/{int(now * 1e6):020d}-{uuid.uuid4().hex[:8]}.json", {"started_at": now, "url": url, "attempt": attempt})
        return now


def requests_made(spark: SparkSession, record_dir: str) -> DataFrame:
    """(started_at, url, attempt) of every request that a run's record holds."""
    return spark.read.schema(REQUEST_SCHEMA).json(f"{record_dir}/requests")


def fetch_and_hash(urls: DataFrame, url_col: str, record_dir: str, transport: Transport | None = None,
                   parallelism: int | None = None, pause_s: float = 0.0, retries: int = 2,
                   timeout_s: float = 30.0) -> DataFrame:
    """(url, status, bytes, sha256) for each distinct URL of ``urls``.

    ``record_dir`` is a folder for this run alone, in storage that all executors share. A
    URL that was answered, with whatever status, is not requested again during the run.

    With ``pause_s`` requests start at least that many seconds apart, repeated attempts
    included. One task then makes all of them: the pause limits the run, not the task.
    Without a pause ``parallelism`` bounds the concurrent requests. Speculative execution
    should stay off for this stage.
    """
    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get, record = transport or urllib_transport(timeout_s), RunRecord(record_dir)
        # An earlier attempt of this task may have made a request just now.
        last = record.last_request() if pause_s else 0.0

        def ask(url: str) -> Answer | None:
            nonlocal last
            for attempt in range(retries + 1):
                while (wait := last + pause_s - time.time()) > 0:
                    time.sleep(wait)
                last = record.requested(url, attempt)
                try:
                    status, body = get(url)
                except Exception:
                    if attempt < retries:
                        time.sleep(min(2 ** attempt, 30))
                    continue
                answer = status, len(body), hashlib.sha256(body).hexdigest()
                record.save(url, answer)
                return answer
            return None

        for pdf in batches:
            rows = [(url, *(record.answer(url) or ask(url) or (None, None, None))) for url in pdf["url"]]
            yield pd.DataFrame(rows, columns=["url", "status", "bytes", "sha256"]).astype({"status": "Int32", "bytes": "Int64"})

    distinct = urls.select(F.col(url_col).alias("url")).where(F.col(url_col).isNotNull()).distinct()
    if pause_s:
        distinct = distinct.repartition(1)
    elif parallelism:
        distinct = distinct.repartition(parallelism)
    return distinct.mapInPandas(fetch_partition, FETCH_SCHEMA)
