"""Small literal frames built on the JVM side (no Python workers involved)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_frame(spark: SparkSession, days: Iterable[dt.date], name: str = "report_day") -> DataFrame:
    """One row per given date."""
    values = [F.lit(d).cast("date") for d in sorted(set(days))]
    if not values:
        return spark.range(0).select(F.lit(None).cast("date").alias(name))
    return spark.range(1).select(F.explode(F.array(*values)).alias(name))


def fixed(files: DataFrame) -> DataFrame:
    """A small table, such as a list of delivered files, as it is now, whatever is written to the tables it came from.

    Its rows are part of the plans that use it, so reading it starts no job.
    """
    return files.sparkSession.createDataFrame(files.toArrow(), files.schema)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """No rows, with the given DDL schema."""
    return spark.createDataFrame(spark.sparkContext.emptyRDD(), schema)
