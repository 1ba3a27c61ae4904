"""Character n-grams as rows: tables that grow with the text and are joined, not sent to every task.

An n-gram is ``ORDER`` UTF-16 units of lower-cased text in one 64-bit integer,
so no two share a count, in any script. All white space reads as a blank and
all digits 0-9 as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from cardwatch.llm.frames import short_batches, stored
from cardwatch.llm.grams import SLICE

ORDER = 4
UNIT = 16  # bits
BATCH = 1 << 24  # characters of the texts that look up their n-grams together


@cache
def units() -> np.ndarray:
    """UTF-16 unit to the unit that is counted."""
    found = np.arange(1 << UNIT)
    found[[k for k in range(1 << UNIT) if chr(k).isspace()]] = ord(" ")
    found[ord("0") : ord("9") + 1] = ord("0")
    return found


def text_grams(text: str) -> Iterator[np.ndarray]:
    """The n-gram that ends at each unit, slice by slice; blanks stand before the text."""
    lead = np.full(ORDER - 1, ord(" "))
    for at in range(0, len(text), SLICE):
        read = np.frombuffer(text[at : at + SLICE].lower().encode("utf-16-le", "surrogatepass"), "<u2")
        each = np.concatenate([lead, units()[read]])
        n = len(each) - ORDER + 1
        grams = each[:n].copy()
        for k in range(1, ORDER):
            grams <<= UNIT
            grams |= each[k : k + n]
        lead = each[n:]
        yield grams


def count_gram_rows(texts: DataFrame) -> DataFrame:
    """(label, gram, n): occurrences of every n-gram in all rows of ``texts`` (label, text)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[str, list[np.ndarray]] = {}

        def counted(label: str) -> pd.DataFrame:
            found, n = np.unique(np.concatenate(waiting.pop(label)), return_counts=True)
            return pd.DataFrame({"label": label, "gram": found, "n": n})

        for batch in batches:
            for label, text in zip(batch["label"], batch["text"]):
                if text:
                    waiting.setdefault(label, []).extend(text_grams(text))
            for label in [x for x, grams in waiting.items() if sum(map(len, grams)) >= SLICE]:
                yield counted(label)
        for label in [*waiting]:
            yield counted(label)

    rows = short_batches(texts).selectExpr("cast(label as string) as label", "text").dropna().mapInPandas(count, "label string, gram long, n long")
    return rows.groupBy("label", "gram").agg(F.sum("n").alias("n"))


@F.arrow_udf(BinaryType())
def packed(texts: pa.Array) -> pa.Array:
    """Texts as they are shuffled: compressed one by one, to two thirds of what Spark makes of them."""
    pack = zstandard.ZstdCompressor(3).compress
    return pa.array([pack((t or "").encode()) for t in texts.to_pylist()], pa.binary())


def unpacked(texts: pa.Table) -> Iterator[str]:
    """The texts of a batch, one at a time."""
    unpack = zstandard.ZstdDecompressor().decompress
    return (unpack(t.as_py()).decode() for t in texts["_text"])


def score_texts(docs: DataFrame, values: Callable[[DataFrame], DataFrame], score: Callable[[Iterator[np.ndarray]], float]) -> DataFrame:
    """``docs`` (doc_id, text and others) with ``score`` of each text's n-gram values instead of the text.

    ``values`` gets all n-grams of the texts (gram) and returns (gram, value).
    Texts are dealt into batches. Each batch asks once for every n-gram it has,
    and the answers are joined to it, so no task holds the whole table. Null and
    empty texts have no score. A column ``score`` that ``docs`` has is replaced.
    """
    docs = docs.drop("score")
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    batch = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BATCH + 1))
    placed = docs.withColumns({"_batch": batch, "_text": packed("text")}).drop("text")

    def ask(texts: pa.Table) -> pa.Table:
        found, waiting = np.zeros(0, np.int64), []
        for text in unpacked(texts):
            waiting.extend(text_grams(text))
            if sum(map(len, waiting)) >= SLICE:
                found, waiting = np.unique(np.concatenate([found, *waiting])), []
        found = np.unique(np.concatenate([found, *waiting]))
        return pa.table({"batch": pa.array(np.full(len(found), texts["_batch"][0].as_py())), "gram": pa.array(found)})

    def answer(texts: pa.Table, answers: pa.Table) -> pa.Table:
        grams, known = answers["gram"].to_numpy(), answers["value"].to_numpy()
        order = np.argsort(grams)
        grams, known = grams[order], known[order]
        scores = [score(known[np.searchsorted(grams, g)] for g in text_grams(t)) if t else None for t in unpacked(texts)]
        return texts.drop_columns(["_batch", "_text"]).append_column("score", pa.array(scores, pa.float64()))

    asked = stored(placed.select("_batch", "_text").groupBy("_batch").applyInArrow(ask, "batch long, gram long"), "asked", free_shuffles=True)
    answers = asked.join(values(asked.select("gram").distinct()), "gram").select("batch", "gram", F.col("value").cast("float"))
    result = StructType([f for f in docs.schema if f.name != "text"] + [StructField("score", DoubleType())])
    return placed.groupBy("_batch").cogroup(answers.groupBy("batch")).applyInArrow(answer, result)
