"""Near-duplicates by SimHash: fingerprints that differ in a few bits are linked."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cardwatch.llm.components import components
from cardwatch.llm.frames import short_batches, stored, text_key

SEED = 42
CHUNK = 1 << 16  # shingles whose bits are counted at once
BUCKET = 100  # fingerprints that may be compared pairwise within one bucket


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the word shingles, as a signed 64-bit number.

    ASCII letters are lower-cased and words end at ASCII white space. A text
    with fewer words than a shingle is one shingle; without words it is 0.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    shingles = zip(*(found[k:] for k in range(words))) if len(found) > words else [found]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at : at + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, text_key, fingerprint) of every row of ``docs`` (doc_id, text)."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return short_batches(docs).select("doc_id", text_key(docs).alias("text_key"), simhash("text").alias("fingerprint"))


def block_masks(max_bits: int) -> list[int]:
    """Masks that each keep three of ``max_bits + 3`` blocks of a fingerprint.

    Two fingerprints that differ in at most ``max_bits`` bits differ in at most
    as many blocks, so under at least one of the masks they are equal.
    """
    n = max_bits + 3
    edges = [64 * k // n for k in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [blocks[i] | blocks[j] | blocks[k] for i in range(n) for j in range(i) for k in range(j)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect any two distinct fingerprints within ``max_bits`` (0 to 2) bits.

    Fingerprints that share enough blocks meet in a bucket and are compared.
    Buckets with more than ``BUCKET`` members would give a pair for every two
    of them. Their members are grouped by common neighbours instead: values
    one bit away. Two fingerprints are within two bits exactly if they have
    such a value in common, so each is linked to the least of its group only
    and no connection is lost.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    both_ways = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    masked = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in block_masks(max_bits)])
    placed = prints.select(F.col("fingerprint").alias("print"), F.posexplode(masked).alias("mask", "blocks"))
    sizes = placed.groupBy("mask", "blocks").agg(F.count("*").alias("size")).where("size > 1")
    bucketed = stored(placed.join(sizes, ["mask", "blocks"]), "buckets")
    few = bucketed.where(F.col("size") <= BUCKET)
    pairs = few.withColumnRenamed("print", "a").join(few.withColumnRenamed("print", "b"), ["mask", "blocks"]).where("a < b").where(both_ways).select("a", "b")

    many = bucketed.where(F.col("size") > BUCKET).select("print").distinct()
    flipped = [F.struct(F.lit(0).alias("bit"), F.col("print").bitwiseXOR(F.lit(v)).alias("value")) for v in (0, *_BITS)]
    cleared = [F.struct(F.lit(k + 1).alias("bit"), F.col("print").bitwiseAND(F.lit(~v)).alias("value")) for k, v in enumerate(_BITS)]
    near = many.select("print", F.explode(F.array(*(flipped if max_bits == 2 else cleared))).alias("near"))
    least = near.groupBy("near").agg(F.min("print").alias("a"), F.count("*").alias("size")).where("size > 1")
    hubs = near.join(least, "near").where("a <> print").select("a", F.col("print").alias("b")).where(both_ways)
    return pairs.union(hubs).distinct()


_BITS = [1 << k if k < 63 else -(1 << 63) for k in range(64)]


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, text_key, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    component_id is the least doc_id of all documents reachable over links
    between fingerprints that differ in at most ``max_bits`` bits. Equal texts
    always share one. Null and empty texts have fingerprint 0 and are linked
    like any other. Null ids take part but never become a component_id unless
    the component has no other. Repeated rows appear as often as in ``docs``.
    """
    rows = stored(fingerprints(docs, words), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(near_links(prints, max_bits)) if max_bits else None
    if roots is not None:
        linked = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
        least = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
        prints = linked.join(least, "root").select("fingerprint", "component_id")
    else:
        prints = prints.withColumnRenamed("first_id", "component_id")
    return rows.join(prints, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` without all but one document of each group in ``found``.

    The document with the least id stays. Where that id repeats, or a group
    has no ids, one of the rows stays.
    """
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    per_group = first.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("unnamed")).agg(
        F.min("text_key").alias("text_key"), F.count("*").alias("copies"))
    keep = per_group.select(F.col("component_id").alias("_id"), F.col("text_key").alias("_key"), F.col("copies").alias("_copies"))
    kept = docs.join(keep, F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key(docs) == F.col("_key")))
    single, repeated = kept.where("_copies = 1"), kept.where("_copies > 1").dropDuplicates(["_id", "_key"])
    return single.union(repeated).select(docs.columns)
