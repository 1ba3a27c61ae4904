"""The four fraud rules and the daily fraud report.

All rules are evaluated in one plan. Each transaction on a report day gets
a hit count per rule; the time-window rules (city change, amount probing)
count along each card's day without joining client data, then one join attaches
card, account and client, and ``array_repeat`` + ``explode`` emit one
report row per hit. Duplicates are part of the report: one row per matching
blacklist entry, per earlier partner in another city, and per transaction
sharing a probing run's end time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import schemas as S
from cardwatch.functions import full_name, ntz_literal, strip_space
from cardwatch.operators.sequences import (PROBING_SPAN_MICROS, card_days, city_change_counts, probing_ends,
                                           probing_tie_counts)
from cardwatch.operators.temporal import city_change_pairs, with_terminal_city

BAD_PASSPORT = "bad_passport"
EXPIRED_ACCOUNT = "expired_account"
CITY_CHANGE = "city_change"
AMOUNT_PROBING = "amount_probing"
ALL_RULES = (BAD_PASSPORT, EXPIRED_ACCOUNT, CITY_CHANGE, AMOUNT_PROBING)
LABELS = {
    BAD_PASSPORT: S.LABEL_BAD_PASSPORT,
    EXPIRED_ACCOUNT: S.LABEL_EXPIRED_ACCOUNT,
    CITY_CHANGE: S.LABEL_CITY_CHANGE,
    AMOUNT_PROBING: S.LABEL_AMOUNT_PROBING,
}


@dataclass(frozen=True)
class RuleInputs:
    """Warehouse state the rules read."""

    fact: DataFrame        # transaction fact
    cards: DataFrame       # card dimension (card_num, account_num, ...)
    accounts: DataFrame    # account dimension (account_num, valid_to, client, ...)
    clients: DataFrame     # client dimension
    blacklist: DataFrame   # passport_num, entry_dt
    history: DataFrame     # terminal SCD2 history
    days: DataFrame        # report_day
    # Evaluate each day as the warehouse stood after that day's load: fact
    # rows and blacklist entries carry ``visible_from`` (date of the file
    # that first delivered them) and the history is read as of the day.
    as_of_day: bool = False
    # Where a day was judged after another load than its own: from the day, the
    # date that ``visible_from`` must not exceed, and that of the newest snapshot then known.
    known_on: Callable[[Column], Column] = lambda day: day
    newest_snapshot: Callable[[Column], Column] = lambda day: day


def client_chain(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """card_num -> account -> client, exact text matches; a missing link drops the card."""
    return (cards.select("card_num", "account_num")
            .join(accounts.select("account_num", "valid_to", "client"), "account_num")
            .join(clients.select(F.col("client_id").alias("client"), "passport_num", "passport_valid_to",
                                 "phone", full_name("last_name", "first_name", "patronymic").alias("fio")),
                  "client")
            .withColumnRenamed("client", "client_id"))


def with_visibility(df: DataFrame) -> DataFrame:
    return df if "visible_from" in df.columns else df.withColumn("visible_from", F.lit(None).cast("date"))


def _event_day(fact: DataFrame):
    """The fact's day column: the ``trans_day`` partition column when stored, so
    joins with the report days prune partitions; else the date of trans_date."""
    return fact["trans_day"] if "trans_day" in fact.columns else F.to_date(fact["trans_date"])


def transactions_on_days(fact: DataFrame, days: DataFrame) -> DataFrame:
    """Fact rows whose calendar date is a report day (days: one row per date, broadcast)."""
    fact = with_visibility(fact)
    d = F.broadcast(days.select(F.col("report_day").alias("_d")).distinct())
    visible = F.col("visible_from").isNull() | (F.col("visible_from") <= F.to_date("trans_date"))
    return fact.join(d, _event_day(fact) == d["_d"], "left_semi").where(visible)


def rule_counts(inputs: RuleInputs, rules: Iterable[str] = ALL_RULES) -> DataFrame:
    """Report-day transactions of a card with n_city and n_probe hit counts of the window rules."""
    rules = set(rules)
    fact = with_visibility(inputs.fact.where(F.col("card_num").isNotNull()))
    if CITY_CHANGE in rules:
        fact = with_terminal_city(fact, inputs.history, inputs.newest_snapshot if inputs.as_of_day else None)
    rows = card_days(fact, inputs.days, PROBING_SPAN_MICROS if AMOUNT_PROBING in rules else 0, inputs.known_on)
    rows = probing_tie_counts(probing_ends(rows)) if AMOUNT_PROBING in rules else rows.withColumn("n_probe", F.lit(0))
    rows = city_change_counts(rows) if CITY_CHANGE in rules else rows.withColumn("n_city", F.lit(0))
    return rows.where("_primary").select("trans_id", "trans_date", "card_num", "amt", "n_city", "n_probe")


def rule_hits(inputs: RuleInputs, rules: Iterable[str] = ALL_RULES) -> tuple[DataFrame, dict[str, Column]]:
    """Report-day transactions with their client, and per rule the number of report rows each gives."""
    counted = rule_counts(inputs, rules)
    chain = client_chain(inputs.cards, inputs.accounts, inputs.clients)
    if BAD_PASSPORT in rules:
        entry = F.struct(F.col("entry_dt").alias("e"), F.col("visible_from").alias("v"))
        listed = (with_visibility(inputs.blacklist).groupBy("passport_num")
                  .agg(F.collect_set(entry).alias("_listed")))
        chain = chain.join(listed, "passport_num", "left")
    joined = counted.join(chain, "card_num")
    day = F.to_date("trans_date")
    counts = {}
    if BAD_PASSPORT in rules:
        known = inputs.known_on(day)
        listed_on_day = F.filter(F.col("_listed"),
                                 lambda x: (x["e"] <= day) & (x["v"].isNull() | (x["v"] <= known)))
        matches = F.when(F.col("_listed").isNull(), F.lit(0)).otherwise(F.size(listed_on_day))
        expired = F.col("passport_valid_to").isNotNull() & (day > F.col("passport_valid_to"))
        counts[BAD_PASSPORT] = F.when(matches > 0, matches).when(expired, 1).otherwise(0)
    if EXPIRED_ACCOUNT in rules:
        counts[EXPIRED_ACCOUNT] = F.when(F.col("valid_to").isNotNull() & (day > F.col("valid_to")), 1).otherwise(0)
    if CITY_CHANGE in rules:
        counts[CITY_CHANGE] = F.col("n_city")
    if AMOUNT_PROBING in rules:
        counts[AMOUNT_PROBING] = F.col("n_probe")
    return joined, counts


def fraud_report(inputs: RuleInputs, report_dt: dt.datetime, rules: Iterable[str] = ALL_RULES) -> DataFrame:
    """Report rows (event_dt, passport, fio, phone, event_type, report_dt) of the chosen rules."""
    joined, counts = rule_hits(inputs, tuple(r for r in ALL_RULES if r in set(rules)))
    labels = F.flatten(F.array(*[F.array_repeat(F.lit(LABELS[r]), n) for r, n in counts.items()]))
    total = sum(counts.values(), F.lit(0))
    return (joined.where(total > 0)
            .select(F.col("trans_date").alias("event_dt"), F.col("passport_num").alias("passport"), "fio",
                    "phone", F.explode(labels).alias("event_type"),
                    ntz_literal(report_dt).alias("report_dt")))


def flagged_transactions(inputs: RuleInputs) -> DataFrame:
    """One row per transaction with a report row: its client, amount, the rules that hit, and how many rows it gives."""
    joined, counts = rule_hits(inputs)
    labels = F.array_sort(F.array_compact(F.array(*[F.when(n > 0, F.lit(LABELS[r])) for r, n in counts.items()])))
    hits = sum(counts.values(), F.lit(0)).cast("bigint")
    return joined.select("trans_id", "trans_date", "card_num", "client_id", "amt",
                         labels.alias("event_types"), hits.alias("hits")).where("hits > 0")


def daily_hit_rates(inputs: RuleInputs) -> DataFrame:
    """Per report day and rule: transactions of the day, how many the rule flags, and their share.

    Days and rules without a hit have a row too; the share is NULL on a day without transactions.
    """
    day = F.to_date("trans_date").alias("day")
    flagged = (flagged_transactions(inputs).select(day, F.explode("event_types").alias("event_type"))
               .groupBy("day", "event_type").agg(F.count(F.lit(1)).alias("flagged")))
    loaded = transactions_on_days(inputs.fact, inputs.days).groupBy(day).agg(F.count(F.lit(1)).alias("transactions"))
    every = inputs.days.select(F.col("report_day").alias("day"),
                               F.explode(F.lit([LABELS[r] for r in ALL_RULES])).alias("event_type"))
    counted = every.join(loaded, "day", "left").join(flagged, ["day", "event_type"], "left").fillna(0)
    return counted.select("day", "event_type", "transactions", "flagged",
                          F.try_divide("flagged", "transactions").alias("share"))


def backtest_thresholds(inputs: RuleInputs, city_minutes: Iterable[int], probing_minutes: Iterable[int],
                        run_lengths: Iterable[int]) -> DataFrame:
    """Report rows and clients that the two window rules would give with other limits.

    One row per setting: each of ``city_minutes`` for the city-change rule, and
    each pair of ``probing_minutes`` and ``run_lengths`` for amount probing.
    All settings are counted in one pass over each card's days.
    """
    micros = 60 * 1_000_000
    city = [(LABELS[CITY_CHANGE], m, None, f"n_{m}") for m in city_minutes]
    probing = [(LABELS[AMOUNT_PROBING], m, n, f"n_{m}_{n}") for m in probing_minutes for n in run_lengths]
    fact = with_visibility(inputs.fact.where(F.col("card_num").isNotNull()))
    rows = card_days(with_terminal_city(fact, inputs.history), inputs.days, max(m for _, m, _, _ in probing) * micros)
    for minutes in dict.fromkeys(m for _, m, _, _ in probing):
        rows = probing_ends(rows, minutes * micros, min(n for _, _, n, _ in probing))
        rows = rows.withColumns({f"_end_{name}": F.col("_run_end") & (F.col("_run_rows") >= length)
                                 for _, m, length, name in probing if m == minutes}).drop("_run_end", "_run_start", "_run_rows")
    rows = probing_tie_counts(rows, {name: f"_end_{name}" for *_, name in probing})
    rows = city_change_counts(rows, {name: m * micros for _, m, _, name in city})

    cards = client_chain(inputs.cards, inputs.accounts, inputs.clients).select("card_num", "client_id")
    hits = F.array(*[F.struct(F.lit(name).alias("setting"), F.col(name).alias("n")) for *_, name in city + probing])
    found = (rows.where("_primary").select("card_num", F.explode(F.filter(hits, lambda h: h["n"] > 0)).alias("h"))
             .groupBy("card_num", "h.setting").agg(F.sum("h.n").alias("n")).join(cards, "card_num")
             .groupBy("setting", "client_id").agg(F.sum("n").alias("n"))
             .groupBy("setting").agg(F.sum("n").alias("hits"), F.count("client_id").alias("clients")))
    settings = inputs.fact.sparkSession.createDataFrame(
        city + probing, "event_type string, minutes int, min_rows int, setting string")
    return settings.join(found, "setting", "left").fillna(0, ["hits", "clients"]).drop("setting")


def probing_runs(fact: DataFrame, days: DataFrame) -> DataFrame:
    """Qualifying amount-probing runs per card and evaluation day (no client join).

    Columns: card_num, eval_day, run_start, run_end, run_rows, last_trans_id.
    """
    rows = card_days(with_visibility(fact), days, PROBING_SPAN_MICROS)
    return probing_ends(rows).where("_run_end").select(
        "card_num", F.col("_eval").alias("eval_day"), F.col("_run_start").alias("run_start"),
        F.col("trans_date").alias("run_end"), F.col("_run_rows").alias("run_rows"), F.col("trans_id").alias("last_trans_id"))


def terminals_before_probing(fact: DataFrame, runs: DataFrame) -> DataFrame:
    """Per terminal, its cards and how many of them were used there before amount probing began on them.

    ``runs`` (card_num, run_start) are probing runs. Card data stolen at a
    terminal shows as a high ``share``. Rows without a terminal or card are left out.
    """
    used = (fact.where(F.col("terminal").isNotNull() & F.col("card_num").isNotNull())
            .groupBy("terminal", "card_num").agg(F.min("trans_date").alias("first_use")))
    begun = runs.groupBy("card_num").agg(F.min("run_start").alias("probed_from"))
    return (used.join(begun, "card_num", "left").groupBy("terminal")
            .agg(F.count("*").alias("cards"), F.count_if(F.col("first_use") < F.col("probed_from")).alias("probed_cards"))
            .withColumn("share", F.col("probed_cards") / F.col("cards")))


def false_city_alerts(inputs: RuleInputs) -> DataFrame:
    """Per terminal, the city-change report rows it takes part in, and how many rest on an unknown or respelt city.

    Cities are respelt if only case or white space around them differs. A
    report row counts once for a terminal, also where both transactions were made there.
    """
    on_days = transactions_on_days(inputs.fact.where(F.col("card_num").isNotNull()), inputs.days)
    pairs = city_change_pairs(with_terminal_city(on_days, inputs.history), keep=("terminal",)).join(
        client_chain(inputs.cards, inputs.accounts, inputs.clients).select("card_num"), "card_num")
    end = lambda terminal, unknown: F.struct(terminal.alias("terminal"), unknown.alias("unknown"))
    t1, t2, unknown1, unknown2 = F.col("terminal1"), F.col("terminal2"), F.col("city1").isNull(), F.col("city2").isNull()
    ends = F.when(t1.eqNullSafe(t2), F.array(end(t1, unknown1 | unknown2))).otherwise(F.array(end(t1, unknown1), end(t2, unknown2)))
    respelt = F.lower(strip_space("city1")) == F.lower(strip_space("city2"))
    return (pairs.select(F.explode(ends).alias("end"), respelt.alias("respelt")).groupBy("end.terminal")
            .agg(F.count("*").alias("alerts"), F.count_if("end.unknown").alias("unknown_city"), F.count_if("respelt").alias("respelt")))
