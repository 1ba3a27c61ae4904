"""Join helpers for small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_catalog(df: DataFrame) -> DataFrame:
    """Broadcast a per-file table: one row per delivered file, bounded by the file count."""
    return F.broadcast(df)


def sent_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Broadcast a narrow table of up to ``most_rows`` rows, so that what is joined with it stays where it is.

    The rows are counted for that at once; a larger table is joined as Spark chooses.
    """
    return F.broadcast(df) if df.count() <= most_rows else df
