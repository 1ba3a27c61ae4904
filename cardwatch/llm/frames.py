"""Reading input tables, storing intermediate ones, and counting n-grams with Spark."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.grams import BITS, SLICE, gram_keys
from cardwatch.session import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str, free_shuffles: bool = False, rows_at_once: int = 0) -> DataFrame:
    """The rows written once to the shared work folder and read back.

    What was written survives the loss of any executor, and values that depend
    on how rows were dealt out (row numbers) no longer change. With
    ``free_shuffles`` Spark drops the shuffle files of this write at its end.
    ``rows_at_once`` bounds the rows that a task holds when it writes them and
    reads them back, for rows of several megabytes.
    """
    path = new_work_dir(df.sparkSession, label)
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, "false")
    if free_shuffles:
        conf.set(key, "true")
    try:
        df.write.options(**{"parquet.block.row.count.limit": rows_at_once} if rows_at_once else {}).parquet(path)
    finally:
        if free_shuffles:
            conf.set(key, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(docs: DataFrame) -> Column:
    """A key of a row's text; with doc_id it names a document even where ids repeat."""
    return F.xxhash64(docs["text"])


def id_fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document from its id alone (an id that is missing counts as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def short_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session set to hand Python few rows at a time, since texts can be very long."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    return df


def count_grams(texts: DataFrame, label: str, order: int) -> dict[str, np.ndarray]:
    """Occurrences of every n-gram per value of the ``label`` column, over all rows.

    Tasks count a million characters at a time; Spark adds the counts up by n-gram. The
    result has ``64**order`` numbers per label, however large the corpus is.
    Single precision keeps small counts exact and large ones to seven digits.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[str, list[np.ndarray]] = {}
        for batch in chain(batches, [None]):
            if batch is not None:
                for name, text in zip(batch["label"], batch["text"]):
                    waiting.setdefault(name, []).extend(gram_keys(text, order))
            for name in [n for n, keys in waiting.items() if batch is None or sum(map(len, keys)) >= SLICE]:
                if keys := waiting.pop(name):
                    found, counts = np.unique(np.concatenate(keys), return_counts=True)
                    yield pd.DataFrame({"label": name, "gram": found, "n": counts})

    parts = short_batches(texts).select(F.col(label).cast("string").alias("label"), "text").dropna().mapInPandas(count, "label string, gram int, n long")
    rows = parts.groupBy("label", "gram").agg(F.sum("n").alias("n"))
    packed = rows.groupBy("label").agg(F.collect_list("gram").alias("grams"), F.collect_list("n").alias("counts"))
    found = {}
    for row in packed.toLocalIterator():
        found[row["label"]] = np.zeros(1 << BITS * order, np.float32)
        found[row["label"]][np.array(row["grams"])] = row["counts"]
    return found
