"""Named queries over one data folder of raw inputs.

Each function takes a SparkSession and the folder holding the raw tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Read-only queries
build the warehouse model lazily; load jobs that must persist their tables
live in :mod:`cardwatch.plans.jobs`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas as S
from cardwatch.functions import clean_id, full_name, normalize_result, parse_amount, parse_timestamp
from cardwatch.operators import conform as C
from cardwatch.operators import merge as M
from cardwatch.operators import rules as R
from cardwatch.operators.temporal import city_change_pairs as pair_transactions
from cardwatch.operators.temporal import with_terminal_city
from cardwatch.plans import audits as A
from cardwatch.plans.model import FACT_COLUMNS, WarehouseModel
from cardwatch.sources import feeds
from cardwatch.sources.inputs import Inputs

# Clock of the report runs: every report row carries this report_dt.
REPORT_TIME = dt.datetime(2025, 10, 1, 0, 0, 0)
# Parameters of the parameterised queries.
REPORT_DAY = dt.date(2025, 9, 15)
REFRESH_DAYS = (dt.date(2025, 9, 2), dt.date(2025, 9, 6))
WRONG_FILE = "transactions_10092025.txt"
CURRENT_AT = dt.datetime(2025, 9, 30, 12, 0, 0)
PERIOD = (dt.date(2025, 9, 1), dt.date(2025, 9, 30))
CITY_MINUTES, PROBING_MINUTES, RUN_LENGTHS = (15, 30, 60, 120), (10, 20, 30), (3, 4, 5)


def model(spark: SparkSession, data_dir: str) -> WarehouseModel:
    return WarehouseModel(Inputs(spark, data_dir))


# -- feed catalog -------------------------------------------------------------

def classify_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed and business date of every delivered file, and whether loads accept it."""
    return model(spark, data_dir).classified


def check_feed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimiter, missing and extra columns of each feed file's header."""
    return model(spark, data_dir).headers


def pending_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted files not yet named in the load ledger."""
    m = model(spark, data_dir)
    return feeds.pending_files(m.classified, m.inputs.load_ledger())


def feed_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending files ranked for loading: snapshots and blacklist first, then transactions."""
    m = model(spark, data_dir)
    return feeds.load_order(feeds.pending_files(m.classified, m.inputs.load_ledger()))


def report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business dates of loadable transaction files."""
    return model(spark, data_dir).report_days


def missing_feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, days of the load period without a loadable file."""
    return A.missing_feed_days(model(spark, data_dir), *PERIOD)


# -- parsers over raw texts -----------------------------------------------------

def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = A.distinct_texts(Inputs(spark, data_dir).card_transactions(), "amt")
    return raw.select("raw", parse_amount("raw").alias("amount"))


def normalize_results(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = A.distinct_texts(Inputs(spark, data_dir).card_transactions(), "oper_result")
    return raw.select("raw", normalize_result("raw").alias("result"))


def parse_transaction_times(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = A.distinct_texts(Inputs(spark, data_dir).card_transactions(), "trans_date")
    ts = parse_timestamp("raw")
    return raw.select("raw", ts.alias("ts"), ts.isNotNull().alias("ok"))


def clean_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = A.distinct_texts(Inputs(spark, data_dir).card_transactions(), "trans_id")
    return raw.select("raw", clean_id("raw").alias("id"))


# -- conforming ---------------------------------------------------------------

def conformed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.staged_transactions(model(spark, data_dir).conformed_transactions)


def quarantine_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.quarantined_transactions(model(spark, data_dir).conformed_transactions).drop("file_dt")


def conformed_terminal_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return C.conform_terminals(m.inputs.terminal_snapshots(), m.loadable_files(S.FEED_TERMINALS))


def validate_terminal_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).terminal_validation


def conformed_blacklist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return (model(spark, data_dir).conformed_blacklist.where(F.col("reason").isNull())
            .select("file_name", "file_dt", "row_no", "passport_num", "entry_dt"))


# -- warehouse tables derived in one plan ----------------------------------------

def transaction_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).fact


def terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).history


def passport_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).blacklist


def card_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).cards


def account_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).accounts


def client_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).clients


def terminal_history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """History from the accepted snapshots dated up to the given day."""
    m = model(spark, data_dir)
    return m.history_of(m.snapshots_up_to(REPORT_DAY))


def current_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.current_versions(model(spark, data_dir).history, CURRENT_AT)


def terminal_city_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.city_moves(model(spark, data_dir).history)


def terminal_history_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of a history whose snapshots apply in arrival order."""
    m = model(spark, data_dir)
    return A.history_violations(m.history_of(m.snapshots_up_to(order=("received_at", "file_name"))))


def terminal_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    snaps = m.snapshots_up_to()
    return M.snapshot_changes(m.inputs.terminal_snapshots(), snaps, S.TERMINAL_KEY, S.TERMINAL_TRACKED)


def extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source table, each extract compared with the previous one."""
    inputs = Inputs(spark, data_dir)
    parts = []
    for source, df, key, tracked in (
            ("cards", inputs.cards(), "card_num", ("account_num",)),
            ("accounts", inputs.accounts(), "account_num", S.ACCOUNT_TRACKED),
            ("cardholders", inputs.cardholders(), "client_id", S.CLIENT_TRACKED)):
        rows = df.withColumn("file_name", F.col("extract_dt").cast("string"))
        snaps = M.number_snapshots(rows.select("file_name", F.col("extract_dt").alias("file_dt")).distinct(),
                                   ("file_dt",))
        changes = M.snapshot_changes(rows, snaps, key, tracked, first_seq=2)
        parts.append(changes.select(F.lit(source).alias("source"), F.col(key).alias("key_value"),
                                    F.col("file_dt").alias("extract_dt"), "change"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def client_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).clients.select(
        "client_id", full_name("last_name", "first_name", "patronymic").alias("fio"))


# -- joins and rule building blocks -----------------------------------------------

def transactions_with_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.transactions_with_client(model(spark, data_dir))


def blacklist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.blacklist_matches(model(spark, data_dir))


def terminal_city_at_event(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return with_terminal_city(m.fact, m.history).select("trans_id", "trans_date", "terminal", "city", "matched")


def city_change_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    tx = with_terminal_city(m.fact.select("trans_id", "trans_date", "card_num", "terminal"), m.history)
    return pair_transactions(tx)


def probing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    fact = m.fact.persist()  # read for its days, for the runs and for the rows before them
    return R.probing_runs(fact, A.days_of(fact, "trans_date", "report_day"))


def _report(spark: SparkSession, data_dir: str, rules=R.ALL_RULES, days=None) -> DataFrame:
    m = model(spark, data_dir)
    day_frame = None if days is None else m.days_frame(days)
    return R.fraud_report(m.rule_inputs(day_frame), REPORT_TIME, rules)


def rule_bad_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, (R.BAD_PASSPORT,))


def rule_expired_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, (R.EXPIRED_ACCOUNT,))


def rule_city_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, (R.CITY_CHANGE,))


def rule_amount_probing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, (R.AMOUNT_PROBING,))


def fraud_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four rules over every report day, computed without writing."""
    return _report(spark, data_dir)


def fraud_report_for_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, days=[REPORT_DAY])


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction that a rule flags, for analysts to open cases."""
    return R.flagged_transactions(model(spark, data_dir).rule_inputs())


def daily_rule_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's transactions that each rule flags, to watch rules drift."""
    return R.daily_hit_rates(model(spark, data_dir).rule_inputs())


def backtest_rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the window rules would report with other time limits and run lengths."""
    return R.backtest_thresholds(model(spark, data_dir).rule_inputs(), CITY_MINUTES, PROBING_MINUTES, RUN_LENGTHS)


def terminals_before_probing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where cards were used before amount probing began on them, to trace where card data was stolen."""
    return R.terminals_before_probing(model(spark, data_dir).fact, probing_runs(spark, data_dir))


def false_city_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-change report rows per terminal that rest on an unknown or respelt city."""
    return R.false_city_alerts(model(spark, data_dir).rule_inputs())


# -- audits --------------------------------------------------------------------

def terminal_snapshot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defects of each terminal snapshot that would otherwise reach the history."""
    return A.snapshot_quality(model(spark, data_dir))


def warehouse_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming rows that break the warehouse's column rules, counted."""
    return A.contract_violations(model(spark, data_dir))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.orphan_transactions(model(spark, data_dir))


def unknown_terminal_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.unknown_terminal_transactions(model(spark, data_dir))


def late_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.late_rows(model(spark, data_dir))


def ignored_transaction_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.ignored_resends(model(spark, data_dir))


def blacklist_new_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.blacklist_new_entries(model(spark, data_dir))


def load_audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.load_audit(model(spark, data_dir))


def daily_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_counts(fraud_report_rows(spark, data_dir))


def fraud_hits_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hits_by_subject(fraud_report_rows(spark, data_dir))


def blacklisted_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.blacklisted_clients(model(spark, data_dir))


def missing_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of loaded transactions without any row in the existing report."""
    m = model(spark, data_dir)
    reported = A.days_of(m.inputs.past_reports(), "event_dt")
    return A.days_of(m.fact, "trans_date").join(reported, "day", "left_anti")


def report_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past report rows against a fresh recomputation of the same report days."""
    m = model(spark, data_dir)
    past = m.inputs.past_reports()
    days = (A.days_of(past, "event_dt", "report_day").join(m.report_days, "report_day"))
    old = past.join(F.broadcast(days), F.to_date("event_dt") == F.col("report_day"), "left_semi")
    new = R.fraud_report(m.rule_inputs(days), REPORT_TIME)
    return A.report_drift(old, new)


def daily_run_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report day as a daily run would have seen it, in one set-based plan."""
    m = model(spark, data_dir)
    fact = m.first_transactions(*FACT_COLUMNS[1:]).select(*FACT_COLUMNS, F.col("first_file_dt").alias("visible_from")).persist()
    blacklist = A.blacklist_new_entries(m).select("passport_num", "entry_dt",
                                                  F.col("file_dt").alias("visible_from"))
    inputs = R.RuleInputs(fact=fact, cards=m.cards, accounts=m.accounts, clients=m.clients, blacklist=blacklist,
                          history=m.history, days=m.report_days, as_of_day=True)
    return R.fraud_report(inputs, REPORT_TIME)
