"""Run a named job over a data folder and write its result.

    python -m imprint JOB --data FOLDER [--out PATH] [--format parquet|csv|show] [--order-by COLUMN]

The data folder holds habitat_features, habitat_results, photo_ledger and
thumbnails as ``<name>.parquet``. With ``--format csv`` the result is written
in the published quoted CSV dialect; ``--order-by`` range-sorts the rows, as
the published export is sorted by ``mhm_MosquitoHabitatMapperId``. ``daily_run``
takes ``--keep FOLDER``, where the ledger's added batches last from run to run, and
``--create`` if there is no ledger yet. ``first_run`` creates one in ``--keep FOLDER``.
"""

from __future__ import annotations

import argparse

from imprint.plans import catalog
from imprint.session import build_session
from imprint.sinks.files import write_quoted_csv


def job_names() -> list[str]:
    return sorted(n for n in catalog.__all__ if callable(getattr(catalog, n)))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="imprint", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("--data", required=True, help="folder holding the four tables")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="show", choices=["parquet", "csv", "show"])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--order-by", action="append", default=None, help="column to sort the output by")
    parser.add_argument("--keep", help="daily_run and first_run: folder that keeps the ledger")
    parser.add_argument("--create", action="store_true", help="daily_run only: start a ledger if there is none")
    args = parser.parse_args(argv)
    if args.keep and args.job not in ("daily_run", "first_run"):
        parser.error("--keep is for daily_run and first_run")
    if args.create and args.job != "daily_run":
        parser.error("--create is for daily_run")

    spark = build_session(args.master)
    options = {name: value for name, value in (("keep", args.keep), ("create", args.create)) if value}
    result = getattr(catalog, args.job)(spark, args.data, **options)
    if args.format == "show" or not args.out:
        result.show(50, truncate=False)
    elif args.format == "csv":
        write_quoted_csv(result, args.out, order_by=args.order_by, mode="overwrite")
    else:
        (result.orderBy(*args.order_by) if args.order_by else result).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
