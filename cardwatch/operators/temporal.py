"""Temporal joins: terminal version at event time, and same-card pairs within an hour."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import city_key, hour_bucket
from cardwatch.operators.sizing import sent_if_small


def with_terminal_city(tx: DataFrame, history: DataFrame,
                       newest_snapshot: Callable[[Column], Column] | None = None) -> DataFrame:
    """Add ``city`` and ``matched``: the undeleted terminal version valid at trans_date (both ends inclusive).

    ``newest_snapshot`` gives, for the day of a transaction, the date of the
    newest snapshot known when that day was judged. The history is then read
    as it stood after that snapshot: versions that began later do not count, and a
    version closed by a later one still counts as open and undeleted.

    A history of up to a million versions is broadcast. With a larger one,
    adaptive execution splits the transactions of a busy terminal over several tasks.
    """
    versions = history
    if newest_snapshot is None:
        versions = versions.where(F.col("deleted_flg") == 0)
    versions = versions.select(
        F.col("terminal_id").alias("_tid"), F.col("terminal_city").alias("city"),
        F.col("effective_from").alias("_from"), F.col("effective_to").alias("_to"),
        F.col("deleted_flg").alias("_deleted"))
    versions = sent_if_small(versions)
    ts = tx["trans_date"]
    if newest_snapshot is not None:
        known = newest_snapshot(F.to_date(ts))
        still_open = F.to_date(versions["_to"]) >= known
        cond = ((tx["terminal"] == versions["_tid"]) & (versions["_from"] <= ts) & (F.to_date(versions["_from"]) <= known)
                & (still_open | ((ts <= versions["_to"]) & (versions["_deleted"] == 0))))
    else:
        cond = (tx["terminal"] == versions["_tid"]) & ts.between(versions["_from"], versions["_to"])
    return (tx.join(versions, cond, "left")
            .withColumn("matched", F.col("_tid").isNotNull())
            .drop("_tid", "_from", "_to", "_deleted"))


def terminal_lookup_reason(tx: DataFrame, history: DataFrame) -> DataFrame:
    """For transactions without an undeleted version: unknown_terminal, deleted_version or outside_versions."""
    per_terminal = history.groupBy(F.col("terminal_id").alias("_tid")).agg(
        F.collect_list(F.struct(F.col("effective_from").alias("f"), F.col("effective_to").alias("t"),
                                F.col("deleted_flg").alias("d"))).alias("_versions"))
    joined = tx.join(per_terminal, tx["terminal"] == per_terminal["_tid"], "left")
    ts = F.col("trans_date")
    covering_deleted = F.exists("_versions", lambda v: (v["d"] == 1) & (v["f"] <= ts) & (ts <= v["t"]))
    reason = (F.when(F.col("_tid").isNull(), F.lit("unknown_terminal"))
              .when(covering_deleted, F.lit("deleted_version"))
              .otherwise(F.lit("outside_versions")))
    return joined.withColumn("reason", reason).drop("_tid", "_versions")


def city_change_pairs(tx: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pairs t1, t2 of one card on one day with t1 < t2 <= t1 + 1 hour and different cities.

    ``tx`` has card_num, trans_id, trans_date, city; columns named in ``keep`` are returned for
    both sides, as <name>1 and <name>2. The band join is keyed
    by (card, day, hour bucket of t2); t1 is offered to its own hour and the
    next one, so a busy card is split into hour-sized tasks instead of one
    task per card and day. On a stream, ``tx`` also has ``event_time``, the
    watermarked time by which Spark drops rows that can no longer pair.
    """
    time = "event_time" if "event_time" in tx.columns else "trans_date"
    t = tx.select("card_num", "trans_id", "trans_date", "city",
                  F.col(time).alias("_at"), hour_bucket("trans_date").alias("_h"),
                  F.to_date("trans_date").alias("_day"), *keep)
    later = t.select("card_num", F.col("trans_id").alias("trans_id2"), F.col("trans_date").alias("trans_date2"),
                     F.col("city").alias("city2"), F.col("_at").alias("_at2"), F.col("_h").alias("_jb"),
                     F.col("_day").alias("_day2"), *[F.col(c).alias(f"{c}2") for c in keep])
    earlier = t.select("card_num", F.col("trans_id").alias("trans_id1"), F.col("trans_date").alias("trans_date1"),
                       F.col("city").alias("city1"), F.col("_at").alias("_at1"), "_day",
                       *[F.col(c).alias(f"{c}1") for c in keep],
                       F.explode(F.array(F.col("_h"), F.col("_h") + 1)).alias("_jb"))
    cond = [earlier["card_num"] == later["card_num"], earlier["_jb"] == later["_jb"],
            earlier["_day"] == later["_day2"],
            earlier["_at1"] < later["_at2"], later["_at2"] <= earlier["_at1"] + F.expr("INTERVAL 1 HOUR"),
            city_key(earlier["city1"]) != city_key(later["city2"])]
    return earlier.join(later, cond).select(
        earlier["card_num"], "trans_id1", "trans_date1", "city1", "trans_id2", "trans_date2", "city2",
        *[f"{c}{side}" for c in keep for side in (1, 2)])
