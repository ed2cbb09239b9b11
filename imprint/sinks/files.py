"""File sinks: the quoted CSV dialect of the published copies and the text report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The published CSV dialect: header, every field quoted, quotes doubled,
# white space kept, UTF-8. Spark's defaults trim and escape with a backslash.
CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Options to read that dialect back.
CSV_READ_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"'}


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job has finished writing the folder ``path``."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder) if f.isDirectory()] if files.exists(folder) else []


def write_quoted_csv(df: DataFrame, path: str, order_by: list[str] | None = None, mode: str = "error",
                     single_file: bool = False, columns: list[str] | None = None) -> None:
    """Write ``df`` (or its ``columns``) in the published CSV dialect.

    NULL text cells are written as an empty quoted field. With ``order_by``
    rows are range-sorted, so the part files read in order give the sorted
    table; the sort columns need not be written. ``single_file`` folds the
    output into one task and suits small exports only.
    """
    if order_by:
        df = df.orderBy(*order_by)
    names = columns or df.columns
    text = df.select([
        F.coalesce(F.col(c), F.lit("")).alias(c) if isinstance(df.schema[c].dataType, T.StringType)
        else F.col(c) for c in names
    ])
    if single_file:
        text = text.coalesce(1)
    writer = text.write.mode(mode)
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def write_report(report: DataFrame, path: str) -> None:
    """Overwrite a one-row text report (a ``value`` column) at ``path``."""
    report.coalesce(1).write.mode("overwrite").text(path)
