"""Packing documents into training sequences of fixed size, from the histogram of their lengths."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.frames import short_batches, stored
from cardwatch.llm.tokens import word_tokenizer

RANKED_TOGETHER = 200_000  # pieces that one task numbers


def plan_packs(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, pieces, first sequence, offset).

    Lengths are placed longest first, each time into the packs with the most
    room. Packs filled alike are kept as one entry with a count, so the work
    depends on the number of lengths and not on the number of pieces. Pieces
    of a slot take one sequence each, numbered on from its first.
    """
    packs: list[tuple[int, int, int]] = []  # (filled, first sequence, packs)
    slots, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if packs and packs[0][0] + length <= size:
                filled, first, count = heappop(packs)
            else:
                filled, first, count = 0, sequences, left
                sequences += left
            used = min(count, left)
            slots.append((length, rank, used, first, filled))
            if filled + length < size:
                heappush(packs, (filled + length, first, used))
            if used < count:
                heappush(packs, (filled, first + used, count - used))
            rank, left = rank + used, left - used
    return slots


def plan_groups(histograms: dict[str, dict[int, int]], size: int) -> list[tuple[str, int, int, int, int, int]]:
    """``plan_packs`` for each group of pieces, with sequences of its own numbered on from those before."""
    slots, sequences = [], 0
    for group in sorted(histograms):
        found = plan_packs(histograms[group], size)
        slots += [(group, length, rank, used, sequences + first, offset) for length, rank, used, first, offset in found]
        sequences += max(first + used for _, _, used, first, _ in found)
    return slots


def cut_documents(docs: DataFrame, vocabulary: str, size: int, end_id: int) -> DataFrame:
    """The pieces of every document (doc_id, text, group): full sequences first, then what is left.

    Returns doc_id, group, start, length, ids_crc32 and doc_tokens per piece. Every
    document ends with ``end_id``, so a null or empty text gives one piece.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(vocabulary)
        for batch in batches:
            row, pieces = [], []
            for k, text in enumerate(batch["text"]):
                ids = np.append(tokenizer.ids(text or ""), np.array([end_id], "<u4"))
                for at in range(0, len(ids), size):
                    part = ids[at : at + size]
                    row.append(k)
                    pieces.append((at, len(part), crc32(part.tobytes()), len(ids)))
            found = pd.DataFrame(pieces, columns=["start", "length", "ids_crc32", "doc_tokens"])
            yield found.assign(doc_id=batch["doc_id"].iloc[row].array, group=batch["group"].iloc[row].array)

    numbers = [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens")]
    return short_batches(docs).select("doc_id", "text", "group").mapInPandas(cut, T.StructType([*numbers, *docs.select("doc_id", "group").schema]))


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 1, apart: str | None = None) -> DataFrame:
    """Deal the token ids of ``docs`` (doc_id, text) out to sequences of at most ``size`` ids.

    Returns per piece doc_id, start (ids of its document before it), length,
    ids_crc32, doc_tokens, sequence_id and offset in that sequence. Every id
    lies in one piece. Null and empty texts hold only ``end_id``. Repeated
    rows are packed as often as they occur. Documents that differ in the column
    ``apart``, which has few values, share no sequence; null counts as empty text.
    """
    docs = docs.select("doc_id", "text", (F.coalesce(F.col(apart).cast("string"), F.lit("")) if apart else F.lit("")).alias("group"))
    pieces = stored(cut_documents(docs, vocabulary, size, end_id), "pieces")
    spread = max(1, -(-pieces.count() // RANKED_TOGETHER))
    placed = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(spread)))
    counts = stored(placed.groupBy("group", "length", "part").agg(F.count("*").alias("n")), "lengths")
    histograms: dict[str, dict[int, int]] = {}
    for r in counts.groupBy("group", "length").agg(F.sum("n").alias("n")).collect():
        histograms.setdefault(r["group"], {})[r["length"]] = r["n"]

    before = F.sum("n").over(Window.partitionBy("group", "length").orderBy("part")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("group", "length", "part").orderBy("doc_id", "start", "ids_crc32")) - 1
    ranked = placed.join(counts.select("group", "length", "part", before.alias("before")), ["group", "length", "part"]).withColumn("rank", F.col("before") + within)
    # At most a few thousand slots a group for any input: they depend on the sequence size.
    slots = docs.sparkSession.createDataFrame(
        plan_groups(histograms, size) or [("", 0, 0, 0, 0, 0)], "group string, length long, first_rank long, pieces long, first_sequence long, offset long")
    fits = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("pieces"))
    return ranked.join(F.broadcast(slots), ["group", "length"]).where(fits).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")
