"""Secret scans: credential patterns, and who owns the values they find."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.frames import stored, text_key

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds in the order in which spans at one position are listed. The shortest
# length of runs is part of the pattern where that finds the same matches.
KINDS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}", "opaque": r"[A-Za-z0-9+/_-]{20,}"}
BASE_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED = 12


def _spans(kind: str) -> Column:
    """All matches of a kind, as (start, rank of the kind, stop, kind, value), in code points.

    Splitting by the pattern gives the text between matches, and lengths add up to positions.
    """
    pattern, text = KINDS[kind], F.col("text")
    empty = F.array().cast("array<struct<start: int, rank: int, stop: int, kind: string, value: string>>")
    gaps, hits = F.transform(F.split(text, pattern, -1), F.length), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def place(done: Column, hit: Column) -> Column:
        start = done["at"] + F.get(done["gaps"], done["k"])
        span = F.struct(start.alias("start"), F.lit([*KINDS].index(kind)).alias("rank"), (start + F.length(hit)).alias("stop"), F.lit(kind).alias("kind"), hit.alias("value"))
        return F.struct((done["k"] + 1).alias("k"), (start + F.length(hit)).alias("at"), done["gaps"].alias("gaps"), F.concat(done["spans"], F.array(span)).alias("spans"))

    begin = F.struct(F.lit(0).alias("k"), F.lit(0).alias("at"), gaps.alias("gaps"), empty.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(hits, begin, place, lambda done: done["spans"])).otherwise(empty)


def secret_value(span: Column) -> Column:
    """The credential itself: what is assigned, or the whole match."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGN, 2)).otherwise(span["value"])


def find_secrets(docs: DataFrame, owner: str = "source", max_owners: int = 3) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text and the named column): its secrets.

    ``base`` has every match of the three fixed patterns. ``spans`` adds opaque
    tokens (20 or more characters with small and capital letters and digits,
    outside base matches) that look live. A value looks live if at most
    ``max_owners`` distinct owners have it, however many documents of theirs
    repeat it; examples from manuals and templates spread over more owners.
    ``live`` has the values' hashes that look live. Null and empty texts have no spans. A missing
    owner counts as one of its own.
    """
    text = docs.select("doc_id", text_key(docs).alias("text_key"), F.col(owner).cast("string").alias("owner"), F.coalesce("text", F.lit("")).alias("text"))
    found = text.select("doc_id", "text_key", "owner", *[_spans(kind).alias(kind) for kind in KINDS])
    assigned = F.filter("assign", lambda s: F.length(secret_value(s)) >= MIN_ASSIGNED)
    found = found.withColumn("base", F.array_sort(F.concat(assigned, "access", "hex")))
    mixed = lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]")
    covered = lambda s: F.exists("base", lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"]))
    hashed = lambda s: s.withField("value", F.sha2(secret_value(s), 256))
    rows = found.select("doc_id", "text_key", "owner", F.transform("base", hashed).alias("base"),
                        F.transform(F.filter("opaque", lambda s: mixed(s) & ~covered(s)), hashed).alias("added"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "secrets")

    each = rows.select("row", "owner", F.explode(F.array_distinct(F.transform(F.concat("base", "added"), lambda s: s["value"]))).alias("value"))
    owners = each.groupBy("value", "owner").agg(F.lit(1).alias("one")).groupBy("value").agg(F.count("*").alias("owners"))
    live_values = owners.where(F.col("owners") <= max_owners).select("value")
    live = each.join(live_values, "value").groupBy("row").agg(F.collect_set("value").alias("live"))
    joined = rows.join(live, "row", "left").withColumn("live", F.coalesce("live", F.array().cast("array<string>")))
    added = F.filter("added", lambda s: F.array_contains("live", s["value"]))
    return joined.select("doc_id", "text_key", "base", F.array_sort(F.concat("base", added)).alias("spans"), "live")


def redact_secrets(docs: DataFrame, found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span of ``found`` replaced by ``mark``; n_chars, if there, follows the text."""
    spans = found.where(F.size("spans") > 0).groupBy("doc_id", "text_key").agg(F.first("spans").alias("_spans")).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "_spans")
    text = F.expr("""aggregate(_spans, named_struct('out', '', 'at', 0), (a, s) -> named_struct(
            'out', if(s.stop <= a.at, a.out, concat(a.out, if(s.start >= a.at, concat(substring(text, a.at + 1, s.start - a.at), '%s'), ''))),
            'at', greatest(a.at, s.stop)), a -> concat(a.out, substring(text, a.at + 1)))""" % mark)
    joined = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key(docs) == F.col("_key")), "left")
    clean = joined.withColumn("text", F.when(F.col("_spans").isNotNull(), text).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("_spans").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return clean.select(docs.columns)
