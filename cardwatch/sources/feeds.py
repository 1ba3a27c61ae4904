"""The feed file catalog: which delivered files belong to which feed, whether
their header is complete, which are still pending, and the order to load them.

These tables hold one row per delivered file, so they stay small at any data
volume; joins against them use a broadcast whose size is bounded by the
number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import schemas as S
from cardwatch.functions import feed_of, file_date, strip_space


def classify_files(feed_files: DataFrame) -> DataFrame:
    """file_name, feed, file_dt, accepted: the feed and business date from each name."""
    feed = feed_of("file_name")
    file_dt = F.when(feed.isNotNull(), file_date("file_name"))
    return (feed_files.select("file_name", feed.alias("feed"), file_dt.alias("file_dt"))
            .withColumn("accepted", F.col("feed").isNotNull() & F.col("file_dt").isNotNull()))


def _count_char(header: Column, ch: str) -> Column:
    return F.length(header) - F.length(F.replace(header, F.lit(ch), F.lit("")))


def header_delimiter(header: Column) -> Column:
    """Most frequent of ';' ',' tab '|' in a text header; ties in that order; ';' if none."""
    counts = [(_count_char(header, d), d) for d in S.TEXT_DELIMITERS]
    best = F.greatest(*[c for c, _ in counts])
    out = F.lit(S.TEXT_DELIMITERS[0])
    for c, d in reversed(counts):
        out = F.when((c == best) & (best > 0), F.lit(d)).otherwise(out)
    return out


def _aliased(names: Column, feed: str) -> Column:
    aliases = S.HEADER_ALIASES[feed]

    def rename(n: Column) -> Column:
        out = n
        for alias, canonical in aliases.items():
            out = F.when((n == alias) & ~F.array_contains(names, canonical), F.lit(canonical)).otherwise(out)
        return out

    return F.transform(names, rename)


def check_headers(classified: DataFrame, feed_files: DataFrame) -> DataFrame:
    """file_name, feed, delimiter, missing, extra, complete for each file that has a feed."""
    files = (classified.where(F.col("feed").isNotNull()).select("file_name", "feed")
             .join(feed_files.select("file_name", "header"), "file_name"))
    is_text = F.col("feed") == S.FEED_TRANSACTIONS
    delimiter = F.when(is_text, header_delimiter(F.col("header"))).otherwise(F.lit("\t"))
    files = files.withColumn("delimiter", delimiter)
    raw_names = F.split(F.col("header"), F.concat(F.lit("\\Q"), F.col("delimiter"), F.lit("\\E")))
    names = F.transform(raw_names, lambda n: F.lower(strip_space(n)))
    files = files.withColumn("names", names)
    missing = F.lit(None).cast("array<string>")
    extra = F.lit(None).cast("array<string>")
    for feed, required in S.REQUIRED_COLUMNS.items():
        req = F.array(*[F.lit(r) for r in required])
        aliased = _aliased(F.col("names"), feed)
        missing = F.when(F.col("feed") == feed, F.array_sort(F.array_except(req, aliased))).otherwise(missing)
        extra = F.when(F.col("feed") == feed,
                       F.array_sort(F.filter(aliased, lambda n: ~F.array_contains(req, n)))).otherwise(extra)
    return (files.select("file_name", "feed", "delimiter", missing.alias("missing"), extra.alias("extra"))
            .withColumn("complete", F.size("missing") == 0))


def loadable_files(classified: DataFrame, headers: DataFrame, feed: str) -> DataFrame:
    """file_name, file_dt of accepted files of one feed whose header is complete."""
    return (classified.where(F.col("accepted") & (F.col("feed") == feed))
            .join(headers.where("complete").select("file_name"), "file_name")
            .select("file_name", "file_dt"))


def pending_files(classified: DataFrame, ledger: DataFrame) -> DataFrame:
    """Accepted files whose exact name is not a filename in the ledger."""
    done = ledger.select(F.col("filename").alias("file_name")).distinct()
    return (classified.where("accepted").join(done, "file_name", "left_anti")
            .select("file_name", "feed", "file_dt"))


def load_order(pending: DataFrame, turn: tuple[str, ...] = ()) -> DataFrame:
    """Rank pending files: terminals and blacklist by (date, feed, name), then transactions by (date, name).

    With ``turn``, that is the order among files of equal values in these columns, lowest first.

    The window runs over the file catalog, one row per file, so its single
    sort partition is bounded by the number of files.
    """
    phase = F.when(F.col("feed") == S.FEED_TRANSACTIONS, 1).otherwise(0)
    w = Window.orderBy(*turn, phase, "file_dt", "feed", "file_name")
    return pending.withColumn("load_rank", F.row_number().over(w).cast("bigint"))


def report_days(classified: DataFrame, headers: DataFrame) -> DataFrame:
    """report_day: distinct business dates of loadable transaction files."""
    return (loadable_files(classified, headers, S.FEED_TRANSACTIONS)
            .select(F.col("file_dt").alias("report_day")).distinct())
