"""End-to-end jobs: the daily ledger refresh and the published export.

These are the only places that write. Each writes to paths it is given and
never deletes anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imprint.config import HABITAT_MAPPER, Layout
from imprint.operators import ledger as ledger_ops
from imprint.operators.export import apply_export_changes, deduplicated_export, export_changes, export_of_records
from imprint.operators.feed import current_table, landing_versions, merge_versions, split_valid
from imprint.operators.summary import duplication_summary, report_text
from imprint.sinks.files import is_complete, write_quoted_csv, write_report
from imprint.sinks.ledger_store import LedgerStore
from imprint.sources.http import Transport, fetch_and_hash


@dataclass(frozen=True)
class RefreshOutcome:
    batch_id: int
    batch_path: str | None
    failures_path: str
    csv_path: str
    report_path: str
    requests_path: str | None = None


def refresh_ledger(features: DataFrame, store: LedgerStore, out_dir: str, host: DataFrame | None = None,
                   transport: Transport | None = None, parallelism: int | None = None, pause_s: float = 0.0,
                   as_of: str | None = None, layout: Layout = HABITAT_MAPPER, retries: int = 2,
                   csv_dir: str | None = None) -> RefreshOutcome:
    """The daily run.

    Flattens the current feed into photo rows, fetches and hashes the
    thumbnails of URLs the ledger lacks (once per URL, from a host table or
    over HTTP), appends the hashed rows as one new batch, writes failed
    fetches apart so a later run retries them, then writes the duplication
    report and brings the ledger's CSV copy up to date (in ``csv_dir``, which
    lasts between runs, or in ``out_dir``). Rerunning on the same inputs
    appends nothing: every URL it would add is then stored.

    Over HTTP, requests begin at least ``pause_s`` seconds apart. A run that
    was stopped goes on in the same ``out_dir`` without asking again for what
    the host has answered; what failed in a finished run is asked for anew.
    """
    out = out_dir.rstrip("/")
    spark = features.sparkSession
    ledger = store.read()
    top = ledger.agg(F.max(layout.batch_col)).first()[0]
    batch_id = 0 if top is None else int(top) + 1
    # Worked out once: the fetch and the batch both start from the stored rows.
    rows_path = f"{out}/new_rows/{layout.batch_col}={batch_id}"
    ledger_ops.new_photo_rows(features, ledger, layout).write.mode("overwrite").parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    needed, requests_path = ledger_ops.needed_thumbnails(rows, layout), None
    if host is not None:
        fetched = ledger_ops.hashed_host(host)
    else:
        # Stored, so that a second action doesn't fetch again.
        fetched_path = f"{out}/fetched/{layout.batch_col}={batch_id}"
        finished = 0
        while is_complete(spark, f"{out}/runs/{finished}/finished"):
            finished += 1
        requests_path = f"{out}/runs/{finished}"
        fetch_and_hash(needed, layout.thumb_col, requests_path, transport, parallelism, pause_s, retries) \
            .write.mode("overwrite").parquet(fetched_path)
        fetched = spark.read.parquet(fetched_path)
    # One row per needed URL; stored so the failures and the batch use the same answers.
    results_path = f"{out}/fetch_results/{layout.batch_col}={batch_id}"
    ledger_ops.fetch_results(needed, fetched, layout).write.mode("overwrite").parquet(results_path)
    results = spark.read.parquet(results_path)
    failures_path = f"{out}/failures/{layout.batch_col}={batch_id}"
    ledger_ops.failures_of(results, layout).write.mode("overwrite").parquet(failures_path)

    batch = ledger_ops.number_batch(ledger_ops.hash_rows(rows, results, layout), batch_id, layout)
    batch_path = None
    if not results.where("ok").isEmpty():
        batch_path = store.commit(batch, batch_id)

    updated = store.read()
    csv_path = store.publish_csv(csv_dir or f"{out}/ledger_csv")
    report_path = f"{out}/summary"
    write_report(report_text(duplication_summary(updated, layout), as_of), report_path)
    if requests_path:
        results.limit(0).write.mode("overwrite").parquet(f"{requests_path}/finished")
    return RefreshOutcome(batch_id, batch_path, failures_path, csv_path, report_path, requests_path)


def publish_export(ledger: DataFrame, results: DataFrame, path: str, single_file: bool = False,
                   layout: Layout = HABITAT_MAPPER, export: DataFrame | None = None) -> None:
    """Write the deduplicated export as quoted CSV, rows ordered by record id as text."""
    df = export if export is not None else deduplicated_export(ledger, results, layout)
    key = layout.export_prefix + layout.record_id
    write_quoted_csv(df, path, order_by=[key], mode="overwrite", single_file=single_file,
                     columns=list(layout.export_output_columns))


def store_export(export: DataFrame, out_dir: str, layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Work an export out once, write it to the new folder ``out_dir`` as Parquet and as quoted
    CSV ordered by record id, and return the stored rows."""
    export.write.parquet(f"{out_dir}/rows")
    rows = export.sparkSession.read.parquet(f"{out_dir}/rows")
    write_quoted_csv(rows, f"{out_dir}/csv", order_by=[layout.export_prefix + layout.record_id],
                     columns=list(layout.export_output_columns))
    return rows


def fetch_thumbnails(features: DataFrame, ledger: DataFrame, host: DataFrame, out_dir: str,
                     layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Look up every thumbnail the ledger lacks, once per URL. Writes all results to the new
    folder ``out_dir`` and the failures apart, for a later retry; returns the results."""
    ledger_ops.thumbnail_fetch_results(features, ledger, host, layout).write.parquet(f"{out_dir}/results")
    results = features.sparkSession.read.parquet(f"{out_dir}/results")
    ledger_ops.failures_of(results, layout).write.parquet(f"{out_dir}/failures")
    return results


def merge_export(published: DataFrame, ledger: DataFrame, results: DataFrame, out_dir: str,
                 layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Bring the published export up to the ledger's latest batch.

    Writes the changed ids and the merged export to the new folder ``out_dir``: new rows
    replace those of changed ids, removed ids go, all other rows are taken over. Only changed
    records are built again. Returns the changes.
    """
    export_changes(ledger, results, layout).write.parquet(f"{out_dir}/changes")
    changes = ledger.sparkSession.read.parquet(f"{out_dir}/changes")
    ids = changes.select(F.col(layout.export_prefix + layout.record_id).alias(layout.record_id))
    fresh = export_of_records(ledger, results, ids, layout)
    apply_export_changes(published, fresh, changes, layout).write.parquet(f"{out_dir}/export")
    return changes


def quarantine_features(features: DataFrame, clean_path: str, quarantine_path: str,
                        layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Write landed features that pass the feed rules unchanged, and the others
    apart with the rules they break. Returns the rows written apart."""
    clean, quarantined = split_valid(features, layout)
    clean.write.mode("overwrite").parquet(clean_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    return features.sparkSession.read.parquet(quarantine_path)


def upsert_current_observations(features: DataFrame, table_dir: str, version: int,
                                layout: Layout = HABITAT_MAPPER) -> DataFrame:
    """Merge one or more landings into the current observation table kept at
    ``table_dir`` as numbered versions (``version=N``), and return the new
    table. Version N is built from version N-1 (if any) and ``features``;
    writing the same version again replaces it, and merging a landing that is
    already in the table changes nothing.
    """
    spark = features.sparkSession
    incoming = landing_versions(features, layout)
    previous = None
    if version > 0:
        previous = spark.read.parquet(f"{table_dir}/version={version - 1}")
    merged = incoming if previous is None else merge_versions(previous, incoming, layout)
    path = f"{table_dir}/version={version}"
    merged.write.mode("overwrite").parquet(path)
    return current_table(spark.read.parquet(path), layout)
