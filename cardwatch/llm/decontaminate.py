"""Benchmark decontamination: winnowed word n-grams find shared passages, which are then extended."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.frames import short_batches, stored, text_key

SEED_WORDS = 5  # words of a hashed n-gram
SLICE = 1 << 20  # bytes hashed at once
NOT_WORD = re.compile(rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]")
FILTER_BITS = 24  # the filter of benchmark hashes has 2**24 entries, whatever the benchmark's size

_IS_WORD = np.array([not NOT_WORD.match(bytes([b])) for b in range(256)])
_BYTE = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP, _BACK = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def split_words(text: str | None) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased bytes, and start, end and hash of every word.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII.
    """
    data = (text or "").encode("utf-8", "replace").lower()
    starts, ends, hashes, at = [], [], [], 0
    while at < len(data):
        gap = NOT_WORD.search(data, min(at + SLICE, len(data)))
        stop = gap.start() if gap else len(data)
        part = np.frombuffer(data, np.uint8, stop - at, at)
        edges = np.flatnonzero(np.diff(_IS_WORD[part], prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        power = np.cumprod(np.concatenate([[np.uint64(1)], np.broadcast_to(_STEP, len(part))]))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[part] * power[:-1])])
        back = np.cumprod(np.concatenate([[np.uint64(1)], np.broadcast_to(_BACK, len(part))]))
        value = (sums[last] - sums[first]) * back[first]
        starts.append(first + at), ends.append(last + at), hashes.append((value ^ (value >> np.uint64(31))) * _STEP)
        at = stop
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return data, join(starts, np.int64), join(ends, np.int64), join(hashes, np.uint64)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` words."""
    size = max(0, len(words) - n + 1)
    found = np.zeros(size, np.uint64)
    for k in range(n):
        found = (found ^ (found >> np.uint64(29))) * _STEP + words[k : k + size]
    return (found ^ (found >> np.uint64(32))) * _STEP


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions whose hash is the least of some ``width`` neighbouring ones (all of them on a tie)."""
    if len(hashes) <= width:
        return np.flatnonzero(hashes == hashes.min()) if len(hashes) else np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view
    least = windows(hashes, width).min(axis=1)
    largest = windows(np.pad(least, width - 1), width).max(axis=1)
    return np.flatnonzero(hashes == largest)


def seeds(words: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the n-grams that stand for all shared runs of ``length`` words.

    Runs of a full window are found by their winnowed n-grams. Shorter ones
    (``length`` below ``window``) stand for themselves.
    """
    n = min(SEED_WORDS, length) if length == window else length
    hashes = gram_hashes(words, n)
    at = winnow(hashes, window - n + 1) if length == window else np.arange(len(hashes))
    return at, hashes[at] + np.uint64(length)


SEED_TYPE = "array<struct<length: int, at: long, hash: long, words: array<string>, lead: int>>"


def _seed_rows(data, starts, ends, hashes, lengths, window, known=None) -> list[tuple]:
    """Seeds with the words around them, as far as a run of ``window`` words can reach."""
    rows = []
    for length in lengths:
        at, found = seeds(hashes, length, window)
        if known is not None:
            hit = known[(found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
            at, found = at[hit], found[hit]
        n = min(SEED_WORDS, length) if length == window else length
        reach = window - n if length == window else 0
        for i, h in zip(at.tolist(), found.view(np.int64).tolist()):
            a, b = max(0, i - reach), min(len(starts), i + n + reach)
            words = [data[s:e].decode("utf-8", "replace") for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist())]
            rows.append((length, i, h, words, i - a))
    return rows


def _extend(doc: list[str], doc_lead: int, item: list[str], item_lead: int, length: int, n: int, window: int) -> tuple[int, int] | None:
    """Words before and from the seed on that agree on both sides, or None if the shared run is too short."""
    left = 0
    while left < min(doc_lead, item_lead) and doc[doc_lead - left - 1] == item[item_lead - left - 1]:
        left += 1
    right = 0
    while right < min(len(doc) - doc_lead, len(item) - item_lead) and doc[doc_lead + right] == item[item_lead + right]:
        right += 1
    return (left, right) if right >= n and left + right >= length else None


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): which words also stand in ``benchmark`` (item_id, text).

    A run of ``window`` words of an item is a window; an item with fewer words
    is one window as a whole. Returns doc_id, text_key, n_words, hits (spans of
    word positions, end exclusive, that lie in windows; disjoint and in order)
    and items (ids of the items, as sorted strings). Null and empty texts have
    no words. Items with equal text count each; items without an id give hits
    but are not listed. Repeated rows get equal results.
    """
    if window <= SEED_WORDS:
        raise ValueError(f"window must be over {SEED_WORDS} words")

    @F.pandas_udf(SEED_TYPE)
    def item_seeds(texts: pd.Series) -> pd.Series:
        parts = [split_words(t) for t in texts]
        return pd.Series([_seed_rows(*p, [min(window, len(p[1]))] if len(p[1]) else [], window) for p in parts])

    items = stored(benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.explode(item_seeds("text")).alias("item")), "benchmark")
    slots = items.select(F.shiftrightunsigned("item.hash", 64 - FILTER_BITS).cast("int").alias("slot")).distinct()
    known = np.zeros(1 << FILTER_BITS, bool)
    known[[r["slot"] for r in slots.toLocalIterator()]] = True
    lengths = sorted(r["length"] for r in items.select("item.length").distinct().collect())
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, found = [], []
            for text in batch["text"]:
                parts = split_words(text)
                counts.append(len(parts[1]))
                found.append(_seed_rows(*parts, lengths, window, shared.value))
            yield batch[["doc_id", "text_key"]].assign(n_words=counts, seeds=found)

    ids = T.StructType([docs.select("doc_id").schema[0]]).simpleString()[7:-1].replace("doc_id:", "doc_id ")
    rows = short_batches(docs).select("doc_id", text_key(docs).alias("text_key"), "text").mapInPandas(scan, f"{ids}, text_key long, n_words long, seeds {SEED_TYPE}")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "seeds")

    @F.pandas_udf("struct<start: long, stop: long>")
    def extend(at: pd.Series, length: pd.Series, doc: pd.Series, doc_lead: pd.Series, item: pd.Series, item_lead: pd.Series) -> pd.DataFrame:
        spans = []
        for i, size, *sides in zip(at, length, doc, doc_lead, item, item_lead):
            reach = _extend(*sides, size, min(SEED_WORDS, size) if size == window else size, window)
            spans.append((i - reach[0], i + reach[1]) if reach else (None, None))
        return pd.DataFrame(spans, columns=["start", "stop"]).astype("Int64")

    seeded = rows.select("row", F.explode("seeds").alias("doc"))
    met = seeded.join(items, (F.col("doc.hash") == F.col("item.hash")) & (F.col("doc.length") == F.col("item.length")))
    spans = met.select("row", "item_id", extend("doc.at", "doc.length", "doc.words", "doc.lead", "item.words", "item.lead").alias("span")).where("span.start is not null")
    merge = """aggregate(array_sort(collect_set(span)), cast(array() as array<struct<start: long, stop: long>>), (done, s) ->
        if(size(done) > 0 and s.start <= element_at(done, -1).stop,
           concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'stop', greatest(element_at(done, -1).stop, s.stop)))),
           concat(done, array(s))))"""
    hits = spans.groupBy("row").agg(F.expr(merge).alias("hits"), F.array_sort(F.collect_set("item_id")).alias("items"))
    return rows.drop("seeds").join(hits, "row", "left").select(
        "doc_id", "text_key", "n_words",
        F.coalesce("hits", F.expr("cast(array() as array<struct<start: long, stop: long>>)")).alias("hits"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))
