"""Load and report jobs that write the warehouse.

Every step is safe to repeat. A file is recorded in the load ledger only
after its merge is written, so a run that stops between the two redoes that
file: staging partitions are overwritten, the fact appends only unseen keys,
and snapshots already applied to the terminal history are skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cardwatch import schemas as S
from cardwatch.functions import ntz_literal
from cardwatch.operators import conform as C
from cardwatch.operators import merge as M
from cardwatch.operators import rules as R
from cardwatch.operators.sizing import file_catalog
from cardwatch.plans.frames import date_frame, empty_frame, fixed
from cardwatch.plans.model import (FACT_COLUMNS, LOAD_ORDER, blacklist_fact, dimension_accounts, dimension_cards,
                                   dimension_clients, first_transactions)
from cardwatch.plans.warehouse import TABLES, Warehouse
from cardwatch.session import checkpoint_root
from cardwatch.sources import feeds
from cardwatch.sources.inputs import Inputs

DIMENSIONS = {
    "dim_cards": (dimension_cards, lambda i: i.cards()),
    "dim_accounts": (dimension_accounts, lambda i: i.accounts()),
    "dim_clients": (dimension_clients, lambda i: i.cardholders()),
}


class FeedCatalog:
    """Classification, header check and snapshot validation of the delivered files."""

    def __init__(self, inputs: Inputs):
        self.files = fixed(inputs.feed_files())
        self.classified = fixed(feeds.classify_files(self.files))
        self.headers = fixed(feeds.check_headers(self.classified, self.files))
        terminals = self.classified.where(F.col("accepted") & (F.col("feed") == S.FEED_TERMINALS))
        self.validation = C.validate_terminal_files(inputs.terminal_snapshots(), terminals, self.headers)
        self.validation = fixed(self.validation)

    def loadable(self, feed: str) -> DataFrame:
        """Accepted files of a feed whose header is complete (and, for snapshots, whose keys are valid)."""
        files = feeds.loadable_files(self.classified, self.headers, feed)
        if feed == S.FEED_TERMINALS:
            ok = self.validation.where(F.col("status") == "accepted").select("file_name")
            files = files.join(file_catalog(ok), "file_name", "left_semi")
        return files.join(file_catalog(self.files.select("file_name", "received_at")), "file_name")


def new_warehouse(inputs: Inputs, root: str, ledger: DataFrame | None = None,
                  register: bool = False) -> Warehouse:
    """Create a warehouse (idempotently) and optionally seed its ledger."""
    checkpoint_root(inputs.spark)
    wh = Warehouse(inputs.spark, root)
    wh.create(register=register)
    if ledger is not None:
        wh.append(ledger, "load_ledger")
    return wh


def record_files(wh: Warehouse, files: DataFrame, feed: str, now: dt.datetime, status: str = S.LOADED) -> None:
    """Add one ledger row per (feed, file) not yet recorded."""
    rows = files.select(F.lit(feed).alias("source_name"), "file_dt", F.col("file_name").alias("filename"),
                        ntz_literal(now).alias("processed_at"), F.lit(status).alias("status"))
    done = wh.read("load_ledger").select("source_name", "filename")
    wh.append(rows.join(done, ["source_name", "filename"], "left_anti"), "load_ledger")


def update_last_dates(wh: Warehouse, loaded: DataFrame) -> None:
    """Per feed, the date of its last loaded file in load order (loaded: feed, file_dt, load_rank)."""
    latest = loaded.groupBy(F.col("feed").alias("source_name")).agg(
        F.max_by("file_dt", "load_rank").alias("last_dt"))
    kept = wh.read("last_dates").join(latest.select("source_name"), "source_name", "left_anti")
    wh.write_snapshot(kept.unionByName(latest), "last_dates")


def seed_last_dates(wh: Warehouse) -> None:
    """last_dates from the ledger: per feed, the file of the latest processed_at (ties: larger date)."""
    led = wh.read("load_ledger")
    latest = led.groupBy("source_name").agg(
        F.max_by("file_dt", F.struct("processed_at", "file_dt")).alias("last_dt"))
    wh.write_snapshot(latest, "last_dates")


# -- dimensions -------------------------------------------------------------------

def sync_dimensions(wh: Warehouse, inputs: Inputs, names: Iterable[str] = tuple(DIMENSIONS)) -> None:
    """Apply all source extracts to the type-1 dimensions; each writes a new snapshot."""
    for name in names:
        merge, extracts = DIMENSIONS[name]
        current = wh.read(name) if wh.has_version(name) else None
        wh.write_snapshot(merge(extracts(inputs), current), name)


# -- feeds --------------------------------------------------------------------------

def file_days(files: DataFrame) -> list[dt.date]:
    """Business dates of the given files."""
    return sorted({r.file_dt for r in files.select("file_dt").collect()})


def split_late_snapshots(files: list[Row], newest: dt.date | None) -> tuple[list[Row], list[Row]]:
    """Snapshots to apply in the given order, and those older than one applied before them."""
    taken, late = [], []
    for file in files:
        if newest is not None and file.file_dt < newest:
            late.append(file)
        else:
            taken.append(file)
            newest = file.file_dt
    return taken, late


def load_terminal_files(wh: Warehouse, inputs: Inputs, files: DataFrame, now: dt.datetime,
                        order: tuple[str, ...] = ("file_dt", "file_name")) -> None:
    """Stage snapshot files, apply them to the SCD2 history in ``order``, then record them.

    A snapshot older than one already applied is refused, since it would close
    versions before they start. The list of applied files names the history
    version that holds them and is written first: should a run stop before
    that version is complete, its files still count as not applied.
    """
    staged = C.conform_terminals(inputs.terminal_snapshots(), files).persist()
    wh.replace_days(staged, "stg_terminals", file_days(files))
    version = wh.version("terminal_history")
    applied = wh.read("terminal_history_applied").where(F.col("history_version") <= version)
    newest = applied.agg(F.max("file_dt")).first()[0]
    todo = files.join(file_catalog(applied.select("file_name")), "file_name", "left_anti")
    todo = fixed(todo)
    taken, late = split_late_snapshots(todo.orderBy(*order).collect(), newest)
    refused = todo.where(F.col("file_name").isin([f.file_name for f in late]))
    if taken:
        snapshots = M.number_snapshots(todo.where(F.col("file_name").isin([f.file_name for f in taken])), order)
        current = wh.read("terminal_history") if version else None
        added = snapshots.select("file_name", "file_dt", F.lit(version + 1).alias("history_version"))
        wh.write_snapshot(applied.unionByName(added), "terminal_history_applied")
        wh.write_snapshot(M.scd2_apply(current, staged, snapshots), "terminal_history")
    record_files(wh, files.join(file_catalog(refused.select("file_name")), "file_name", "left_anti"),
                 S.FEED_TERMINALS, now)
    record_files(wh, refused, S.FEED_TERMINALS, now, status=S.REFUSED_LATE)
    staged.unpersist()


def load_blacklist_files(wh: Warehouse, inputs: Inputs, files: DataFrame, now: dt.datetime) -> None:
    """Stage blacklist rows, quarantine rows missing a passport or date, append unseen pairs, record files."""
    conformed = C.conform_blacklist(inputs.blacklist_entries(), files).persist()
    good = conformed.where(F.col("reason").isNull())
    rejected = conformed.where(F.col("reason").isNotNull()).withColumn("entry_dt", F.col("entry_ts"))
    days = file_days(files)
    wh.replace_days(good, "stg_blacklist", days)
    wh.replace_days(rejected, "quarantine_blacklist", days)
    fresh = blacklist_fact(conformed).join(wh.read("fact_blacklist"), ["passport_num", "entry_dt"], "left_anti")
    wh.append(fresh, "fact_blacklist")
    record_files(wh, files, S.FEED_BLACKLIST, now)
    conformed.unpersist()


def stage_transactions(wh: Warehouse, raw: DataFrame, files: DataFrame) -> DataFrame:
    """Replace the staged and quarantined rows of ``files`` with their conformed rows; returns these.

    Texts are parsed once, on the way to the staging table. All later steps read
    the typed rows from there, each just the columns it needs. A file's rows are
    delivered together, so they are written where they are.
    """
    days = file_days(files)
    wh.replace_days(C.conform_transactions(raw, files), "stg_transactions", days, placed=True)
    conformed = wh.read("stg_transactions").where(F.col("file_dt").isin(days))
    wh.replace_days(C.quarantined_transactions(conformed), "quarantine_transactions", days)
    return conformed


def fact_rows(wh: Warehouse, first: DataFrame, newest_dt: str = "first_file_dt") -> DataFrame:
    """Rows of the fact from first occurrences, with the date of the file that brought each (first_file_dt).

    ``newest_file_dt`` tells how far the feed had come when a row was loaded:
    the latest date among its own file (or ``newest_dt``) and all files recorded before.
    """
    recorded = wh.read("load_ledger").where(F.col("source_name") == S.FEED_TRANSACTIONS)
    newest = F.greatest(newest_dt, F.lit(recorded.agg(F.max("file_dt")).first()[0]).cast("date"))
    return first.select(*FACT_COLUMNS, "first_file_dt", newest.alias("newest_file_dt"), F.to_date("trans_date").alias("trans_day"))


def append_new_transactions(wh: Warehouse, rows: DataFrame, order: tuple[str, ...] = LOAD_ORDER,
                            newest_dt: str = "first_file_dt") -> None:
    """Append the first of ``rows``, in ``order``, of each trans_id that the fact does not hold yet.

    ``rows`` is stored and lies together by file date. Only rows whose id
    may come again, or be in the fact, are compared; only those and rows of
    another day than their file's are moved to the partition they belong to.
    """
    key, known = F.col("trans_id"), wh.read("fact_transactions").select("trans_id")
    marks = M.repeat_marks(rows.select("trans_id"), known).persist()
    late = F.to_date("trans_date") != F.col("file_dt")
    again, held = M.by_mark(rows, key, marks, repeated=True, or_where=late), M.by_mark(known, key, marks, repeated=True)
    compared = first_transactions(again, order).join(held, "trans_id", "left_anti")
    single = M.single_rows(M.by_mark(rows, key, marks, repeated=False, or_where=late), "trans_id", order, FACT_COLUMNS[1:])
    wh.append(fact_rows(wh, compared, newest_dt), "fact_transactions", placed=fact_rows(wh, single, newest_dt))
    marks.unpersist()


def stage_transaction_files(wh: Warehouse, inputs: Inputs, files: DataFrame) -> DataFrame:
    """Conform and stage transaction files (replacing their partitions); returns the conformed rows."""
    return stage_transactions(wh, inputs.card_transactions(), files)


def load_transaction_files(wh: Warehouse, inputs: Inputs, files: DataFrame, now: dt.datetime,
                           record: bool = True) -> None:
    """Stage files, append the first occurrence of each unseen trans_id to the fact, record files.

    Files with a ``trigger_day`` count in the order of those days.
    """
    conformed = stage_transaction_files(wh, inputs, files)
    rows, order = C.loadable(conformed), LOAD_ORDER
    if "trigger_day" in files.columns:
        rows, order = rows.join(file_catalog(files.select("file_name", "trigger_day")), "file_name"), ("trigger_day", *LOAD_ORDER)
    append_new_transactions(wh, rows, order)
    if record:
        record_files(wh, files, S.FEED_TRANSACTIONS, now)


# -- reports ---------------------------------------------------------------------------

def rule_inputs(wh: Warehouse, days: DataFrame, day_list: list[dt.date] | None = None) -> R.RuleInputs:
    """Rule inputs read from the warehouse; with ``day_list`` the fact scan reads only
    the partitions of those days and of the day before each (amount-probing look-back)."""
    fact = wh.read("fact_transactions")
    if day_list is not None:
        wanted = sorted(set(day_list) | {d - dt.timedelta(days=1) for d in day_list})
        fact = fact.where(F.col("trans_day").isin(wanted))
    return R.RuleInputs(fact=fact, cards=wh.read("dim_cards"),
                        accounts=wh.read("dim_accounts"), clients=wh.read("dim_clients"),
                        blacklist=wh.read("fact_blacklist"), history=wh.read("terminal_history"), days=days)


def build_reports(wh: Warehouse, days: list[dt.date], report_dt: dt.datetime) -> None:
    """Compute the four rules for the given days in one plan and replace those report days."""
    if not days:
        return
    frame = date_frame(wh.spark, days)
    wh.replace_report_days(R.fraud_report(rule_inputs(wh, frame, days), report_dt), days)


def by_day(dates: dict[dt.date, dt.date | None]) -> Callable[[Column], Column]:
    """A lookup of ``dates`` by a day column; NULL for other days."""
    found = F.create_map(*[F.lit(d).cast("date") for pair in dates.items() for d in pair])
    return lambda day: F.try_element_at(found, day)


def build_reports_by_trigger(wh: Warehouse, reports: dict[dt.date, dt.date], files: DataFrame, report_dt: dt.datetime) -> None:
    """Compute report days, each as if only the files up to its own trigger day had been loaded.

    ``reports`` names the trigger day of each report day, and ``files`` that of
    each file of these triggers (file_name, trigger_day). All older files count for every day.
    """
    if not reports:
        return
    days = sorted(reports)
    inputs = rule_inputs(wh, date_frame(wh.spark, days), days)
    dated = feeds.classify_files(files).join(files, "file_name")
    brought = dated.where(F.col("feed") == S.FEED_TRANSACTIONS).select(
        F.col("file_dt").alias("first_file_dt"), F.col("trigger_day").alias("visible_from"))
    always = F.lit("0001-01-01").cast("date")
    listed = (wh.read("stg_blacklist").join(file_catalog(files), "file_name", "left").groupBy("passport_num", "entry_dt")
              .agg(F.min(F.coalesce("trigger_day", always)).alias("visible_from")))
    triggers = {f.file_name: f.trigger_day for f in files.collect()}
    applied = [(triggers.get(f.file_name, dt.date.min), f.file_dt) for f in wh.read("terminal_history_applied").collect()]
    newest = {day: max((d for trigger, d in applied if trigger <= reports[day]), default=None) for day in days}
    inputs = replace(inputs, fact=inputs.fact.join(file_catalog(brought), "first_file_dt", "left"), blacklist=listed,
                     as_of_day=True, known_on=by_day(reports), newest_snapshot=by_day(newest))
    wh.replace_report_days(R.fraud_report(inputs, report_dt), days)


def report_rows(wh: Warehouse, days: list[dt.date] | None = None) -> DataFrame:
    rows = wh.read("report")
    if days is not None:
        rows = rows.where(F.col("event_day").isin(days))
    return rows.drop("event_day")


def missing_report_days(wh: Warehouse) -> list[dt.date]:
    """Fact days without any report row (the day list is bounded by the calendar)."""
    fact_days = wh.read("fact_transactions").select(F.col("trans_day").alias("d")).distinct()
    reported = wh.read("report").where(F.col("event_dt").isNotNull()).select(
        F.to_date("event_dt").alias("d")).distinct()
    return sorted(r[0] for r in fact_days.join(reported, "d", "left_anti").collect())


def backfill_reports(wh: Warehouse, report_dt: dt.datetime) -> list[dt.date]:
    days = missing_report_days(wh)
    build_reports(wh, days, report_dt)
    return days


def withdraw_transaction_file(wh: Warehouse, file_name: str, report_dt: dt.datetime) -> list[dt.date]:
    """Take a loaded transaction file back, with all that it brought into fact and report.

    Transactions whose first copy is in this file take the values of their next
    copy in load order, or leave the fact. Of the report, only days with such
    transactions and the days after them (amount probing looks back past
    midnight) are computed again; the file's own date is no report day any
    more. Returns the days computed again.

    What to change follows from the staged rows, which go last but for the
    ledger entry, so a withdrawal that stopped can be repeated. The delivered
    file stays, and counts as pending from then on. A file that is not
    in the ledger changes nothing.
    """
    ledger = wh.read("load_ledger")
    this = (F.col("source_name") == S.FEED_TRANSACTIONS) & (F.col("filename") == file_name)
    entry = ledger.where(this).first()
    if entry is None:
        return []
    rejects = wh.read("quarantine_transactions").select("file_name", "line_no")
    staged = wh.read("stg_transactions")
    loadable = lambda rows: rows.join(rejects, ["file_name", "line_no"], "left_anti")
    ids = loadable(staged.where(F.col("file_name") == file_name)).select("trans_id").distinct()
    # All staged rows are gone through once, for the few that share an id with the file.
    copies = loadable(staged.join(ids, "trans_id", "left_semi")).persist()
    lost = first_transactions(copies).where(F.col("first_file_name") == file_name)
    following = fact_rows(wh, first_transactions(copies.where(F.col("file_name") != file_name)))
    values = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in FACT_COLUMNS])
    changed = (lost.alias("old").join(following.alias("new"), "trans_id", "left")
               .where(F.col("new.trans_day").isNull() | ~values("old").eqNullSafe(values("new")))
               .select("trans_id", F.to_date("old.trans_date").alias("old_day"),
                       *[F.col(f"new.{c}") for c in following.columns if c != "trans_id"]).checkpoint())
    copies.unpersist()
    days = {d for row in changed.select("old_day", "trans_day").distinct().collect() for d in row if d}

    fact = wh.read("fact_transactions")
    kept = fact.where(F.col("trans_day").isin(sorted(days))).join(changed.select("trans_id"), "trans_id", "left_anti")
    moved = changed.where(F.col("trans_day").isNotNull()).select(*fact.columns)
    wh.replace_days(kept.unionByName(moved).checkpoint(), "fact_transactions", days)

    again = sorted((days | {d + dt.timedelta(days=1) for d in days}) & set(staged_days(wh)) - {entry.file_dt})
    build_reports(wh, again, report_dt)
    for name, day in ("report", entry.file_dt), ("quarantine_transactions", entry.file_dt), ("stg_transactions", entry.file_dt):
        wh.replace_days(empty_frame(wh.spark, TABLES[name].schema), name, [day])
    wh.write_snapshot(ledger.where(~this), "load_ledger")
    return again


# -- whole runs ------------------------------------------------------------------------

def load_pending(wh: Warehouse, inputs: Inputs, catalog: FeedCatalog, now: dt.datetime,
                 only: DataFrame | None = None,
                 snapshot_order: tuple[str, ...] = ("file_dt", "file_name")) -> list[dt.date]:
    """Load every file not in the ledger: snapshots and blacklist first, then transactions.

    ``only`` (file_name) restricts the load to some delivered files, such as
    those that arrived in one streaming trigger. If it also has a ``trigger_day``, the
    result is that of loading the files of one such day after another. Returns
    the business dates of the transaction files loaded.
    """
    turn = ()
    pending = feeds.pending_files(catalog.classified, wh.read("load_ledger"))
    if only is not None:
        turn = tuple(c for c in ("trigger_day",) if c in only.columns)
        pending = pending.join(file_catalog(only.select("file_name", *turn).distinct()), "file_name")
    ordered = fixed(feeds.load_order(pending, turn))
    if ordered.isEmpty():
        return []
    chosen = {feed: fixed(catalog.loadable(feed).join(file_catalog(ordered.select("file_name", *turn)), "file_name"))
              for feed in (S.FEED_TERMINALS, S.FEED_BLACKLIST, S.FEED_TRANSACTIONS)}
    if not chosen[S.FEED_TERMINALS].isEmpty():
        load_terminal_files(wh, inputs, chosen[S.FEED_TERMINALS], now, (*turn, *snapshot_order))
    if not chosen[S.FEED_BLACKLIST].isEmpty():
        load_blacklist_files(wh, inputs, chosen[S.FEED_BLACKLIST], now)
    if not chosen[S.FEED_TRANSACTIONS].isEmpty():
        load_transaction_files(wh, inputs, chosen[S.FEED_TRANSACTIONS], now)
    names = [files.select("file_name") for files in chosen.values()]
    update_last_dates(wh, ordered.join(file_catalog(names[0].union(names[1]).union(names[2])), "file_name", "left_semi"))
    return file_days(chosen[S.FEED_TRANSACTIONS])


def staged_days(wh: Warehouse) -> list[dt.date]:
    """Business dates of all transaction files loaded so far."""
    return sorted(r[0] for r in wh.read("stg_transactions").select("file_dt").distinct().collect())


def process_inbox(wh: Warehouse, inputs: Inputs, now: dt.datetime, report_dt: dt.datetime) -> list[dt.date]:
    """Load pending files, then report the dates of the newly loaded transaction files."""
    days = load_pending(wh, inputs, FeedCatalog(inputs), now)
    build_reports(wh, days, report_dt)
    return days


def daily_run(wh: Warehouse, inputs: Inputs, now: dt.datetime, report_dt: dt.datetime,
              stages: Iterable[str] = ("init", "dimensions", "inbox", "backfill")) -> None:
    """The daily run; any stage can also run alone."""
    stages = set(stages)
    if "init" in stages:
        wh.create()
    if "dimensions" in stages:
        sync_dimensions(wh, inputs)
    if "inbox" in stages:
        process_inbox(wh, inputs, now, report_dt)
    if "backfill" in stages:
        backfill_reports(wh, report_dt)


def rebuild(wh: Warehouse, inputs: Inputs, now: dt.datetime, report_dt: dt.datetime) -> Warehouse:
    """Empty the warehouse and load all delivered files again; returns the rebuilt warehouse.

    The daily run fills a new generation of empty tables, ledger and report
    included, which then replaces the old one in a single step. Should the
    run stop before that, the old warehouse stays current and unchanged, and
    the next rebuild starts anew. Delivered files are only read.
    """
    fresh = wh.next_generation()
    daily_run(fresh, inputs, now, report_dt, stages=("dimensions", "inbox", "backfill"))
    fresh.publish()
    return fresh
