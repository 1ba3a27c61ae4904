"""URL filters: rules by host and path, and a block list held as a cascade of Bloom filters."""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.frames import stored

BLOCK_WORDS = 1024  # 64-bit words of a filter that are put together at once


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of a URL; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, or nulls."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):  # later, so longer, rules are tried first
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, rule.host + rule.path).otherwise(text)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


class BloomLevel:
    """One Bloom filter of a cascade: blocks of 64-bit words, built side by side and stored as one row."""

    def __init__(self, keys: DataFrame, number: int, count: int, false_share: float):
        self.number = number
        self.hashes = max(1, round(-math.log2(false_share)))
        self.bits = 64 * max(1, math.ceil(count * self.hashes / math.log(2) / 64))
        places = keys.select(F.explode(F.array(*self._places(F.col("key")))).alias("place"))
        words = places.groupBy(F.floor(F.col("place") / 64).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
        every = keys.sparkSession.range(self.bits // 64).join(words, F.col("id") == F.col("word"), "left")
        in_order = lambda key, value: F.array_sort(F.collect_list(F.struct(key, value)))
        blocks = every.groupBy(F.floor(F.col("id") / BLOCK_WORDS).alias("block")).agg(
            in_order("id", F.coalesce("bits", F.lit(0)).alias("bits"))["bits"].alias("words"))
        self.table = stored(blocks.agg(in_order("block", "words")["words"].alias("blocks")), "bloom")

    def _places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.number), F.lit(k)), F.lit(self.bits)) for k in range(self.hashes)]

    def may_hold(self, key: Column) -> Column:
        blocks, held = self.table.scalar(), F.lit(True)
        for place in self._places(key):
            word = F.floor(place / 64)
            words = F.get(blocks, F.floor(word / BLOCK_WORDS).cast("int"))
            held = held & (F.getbit(F.get(words, (word % BLOCK_WORDS).cast("int")), (place % 64).cast("int")) == 1)
        return held


def build_cascade(universe: DataFrame) -> list[BloomLevel]:
    """Filters that together tell listed keys from all others of ``universe`` (key, listed), without error.

    The first filter holds the listed keys. Some other keys seem to be in it;
    the second filter holds those. Some listed keys seem to be in the second;
    the third holds those, and so on until no error is left.
    """
    levels, rest = [], stored(universe, "keys")
    count = {r["listed"]: r["count"] for r in rest.groupBy("listed").count().collect()}
    encode = True
    while count.get(encode):
        others = count.get(not encode, 0)
        share = min(0.5, max(1e-6, count[encode] / (others + 1) / 2)) if not levels else 0.5
        levels.append(BloomLevel(rest.where(F.col("listed") == encode), len(levels), count[encode], share))
        # What this filter encodes stays in play: the next filter may take it for one of its own.
        rest = stored(rest.where((F.col("listed") == encode) | levels[-1].may_hold(F.col("key"))), "keys")
        count = {r["listed"]: r["count"] for r in rest.groupBy("listed").count().collect()}
        encode = not encode
    return levels


def in_cascade(key: Column, levels: list[BloomLevel]) -> Column:
    """Whether a key of the universe is listed: the first filter without it decides."""
    found = F.lit(len(levels) % 2 == 1)
    for k, level in reversed([*enumerate(levels)]):
        found = F.when(level.may_hold(key), found).otherwise(F.lit(k % 2 == 1))
    return found


def judge_urls(pages: DataFrame, rules: list[Rule], blocked: DataFrame) -> DataFrame:
    """``pages`` (page_id, url) with host, path, rule, verdict and ``listed``.

    The longest rule that fits gives the verdict. Without one, a page is
    blocked if its host is a domain of ``blocked`` (domain) or below one. A
    null URL or one without ``://`` has an empty host and path and is
    allowed. Repeated rows get equal results.

    The filters go to every task. They take about ``2 + 1.5 * log2(hosts / listed
    hosts)`` bits per listed host: 1.5 MB for a million listed among a hundred million.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = stored(parts.select("host").distinct(), "hosts")
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    listed = hosts.select("host", F.explode(domains).alias("domain")).join(blocked.select("domain").distinct(), "domain").select("host").distinct()
    universe = hosts.join(listed.withColumn("listed", F.lit(True)), "host", "left").select(
        F.col("host").alias("key"), F.coalesce("listed", F.lit(False)).alias("listed"))
    judged = parts.withColumn("listed", in_cascade(F.col("host"), build_cascade(universe)))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")
