"""Writing results as headered CSV or Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame


# Rows of a CSV file at most. A file whose values may hold line breaks is read by one task.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Replace ``path`` with ``df`` as a folder of headered CSV parts.

    Text is written exactly: leading and trailing spaces are kept (``'Pop '``
    stays distinct from ``'Pop'``), NULL becomes an empty field and an empty
    string is written quoted.  An empty result still gets a header line.  Each
    partition of ``df`` is written by its own task, as several files if it has more
    than ``rows_per_file`` rows, so that as many tasks can read them.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("maxRecordsPerFile", rows_per_file)
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as a Parquet folder."""
    df.write.mode("overwrite").parquet(path)
