"""Audits and summaries over the warehouse model: data-quality checks,
lineage of loaded rows, and report statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import schemas as S
from cardwatch.functions import epoch_micros, ntz_literal, strip_space
from cardwatch.operators import conform as C
from cardwatch.operators import merge as M
from cardwatch.operators.rules import client_chain
from cardwatch.operators.sizing import file_catalog
from cardwatch.operators.temporal import terminal_lookup_reason, with_terminal_city
from cardwatch.plans.model import FACT_COLUMNS, LOAD_ORDER, WarehouseModel


def distinct_texts(raw: DataFrame, column: str) -> DataFrame:
    """Distinct raw texts of one column, NULL included as one row."""
    return raw.select(F.col(column).alias("raw")).distinct()


def transactions_with_client(model: WarehouseModel) -> DataFrame:
    chain = client_chain(model.cards, model.accounts, model.clients)
    return (model.fact.join(chain, "card_num")
            .select("trans_id", "trans_date", "card_num", "account_num", "client_id", "passport_num",
                    "passport_valid_to", "valid_to"))


def blacklist_matches(model: WarehouseModel) -> DataFrame:
    """One row per (transaction, blacklist entry) with the client's exact passport listed on or before its date."""
    listed = model.blacklist.groupBy("passport_num").agg(F.collect_set("entry_dt").alias("_listed"))
    tx = transactions_with_client(model).join(listed, "passport_num")
    day = F.to_date("trans_date")
    return tx.select("trans_id", "trans_date", "client_id", "passport_num",
                     F.explode(F.filter("_listed", lambda e: e <= day)).alias("entry_dt"))


def orphan_transactions(model: WarehouseModel) -> DataFrame:
    """Fact transactions without a full card -> account -> client chain, with the first missing link."""
    cards = model.cards.select("card_num", "account_num")
    accounts = model.accounts.select(F.col("account_num").alias("_acc"), F.col("client").alias("_client"))
    clients = model.clients.select(F.col("client_id").alias("_cid"))
    t = (model.fact.select("trans_id", "card_num").join(cards, "card_num", "left")
         .join(accounts, F.col("account_num") == F.col("_acc"), "left")
         .join(clients, F.col("_client") == F.col("_cid"), "left"))
    reason = (F.when(F.col("account_num").isNull(), "no_card")
              .when(F.col("_acc").isNull(), "no_account")
              .when(F.col("_cid").isNull(), "no_client"))
    return t.select("trans_id", "card_num", reason.alias("reason")).where(F.col("reason").isNotNull())


def ignored_resends(model: WarehouseModel) -> DataFrame:
    """Loadable lines that repeat an already loaded trans_id; ``differs`` flags real corrections."""
    rows = model.loadable_transactions
    values = FACT_COLUMNS[1:]
    first = M.first_occurrence(rows, "trans_id", LOAD_ORDER, values)
    first = first.select("trans_id", F.col("first_file_name"), F.col("first_line_no"),
                         *[F.col(c).alias(f"_prev_{c}") for c in values])
    joined = rows.join(first, "trans_id")
    repeat = ~((F.col("file_name") == F.col("first_file_name")) & (F.col("line_no") == F.col("first_line_no")))
    return joined.where(repeat).select(
        "file_name", "line_no", "trans_id", "first_file_name", "first_line_no",
        M.any_differs(values).alias("differs"))


def blacklist_new_entries(model: WarehouseModel) -> DataFrame:
    """The earliest file (by date, then name) that brought each (passport, entry date) pair."""
    rows = model.conformed_blacklist.where(F.col("reason").isNull())
    first = rows.groupBy("passport_num", "entry_dt").agg(F.min(F.struct("file_dt", "file_name")).alias("_f"))
    return first.select("passport_num", "entry_dt", F.col("_f.file_name").alias("file_name"),
                        F.col("_f.file_dt").alias("file_dt"))


def late_rows(model: WarehouseModel) -> DataFrame:
    rows = model.loadable_transactions.withColumn("_d", F.to_date("trans_date"))
    return rows.where(F.col("_d") != F.col("file_dt")).select(
        "file_name", "line_no", "trans_id", "trans_date", "file_dt",
        F.datediff("file_dt", "_d").cast("int").alias("days_late"))


def unknown_terminal_transactions(model: WarehouseModel) -> DataFrame:
    unmatched = with_terminal_city(model.fact_with("trans_date", "terminal"), model.history).where(~F.col("matched"))
    return terminal_lookup_reason(unmatched.select("trans_id", "trans_date", "terminal"), model.history) \
        .select("trans_id", "trans_date", "terminal", "reason")


def history_violations(history: DataFrame) -> DataFrame:
    """Inverted intervals, overlaps with earlier-starting versions, and repeated open versions."""
    open_end = ntz_literal(S.OPEN_END)
    inverted = F.col("effective_to") < F.col("effective_from")
    h = history.withColumn("_from_us", epoch_micros("effective_from")).withColumn("_inv", inverted)
    w_before = (Window.partitionBy("terminal_id").orderBy("_from_us")
                .rangeBetween(Window.unboundedPreceding, -1))
    h = h.withColumn("_max_prev_to", F.max(F.when(~F.col("_inv"), F.col("effective_to"))).over(w_before))
    inv_rows = h.where("_inv").select("terminal_id", "effective_from", F.lit("inverted").alias("problem"))
    overlap = (h.where(~F.col("_inv") & (F.col("_max_prev_to") >= F.col("effective_from")))
               .select("terminal_id", "effective_from", F.lit("overlap").alias("problem")))
    opens = (h.where(F.col("effective_to") == open_end).groupBy("terminal_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.max("effective_from").alias("effective_from"))
             .where("_n > 1").select("terminal_id", "effective_from", F.lit("multiple_open").alias("problem")))
    return inv_rows.unionByName(overlap).unionByName(opens)


def city_moves(history: DataFrame) -> DataFrame:
    w = Window.partitionBy("terminal_id").orderBy("effective_from")
    h = (history.withColumn("from_city", F.lag("terminal_city").over(w))
         .withColumn("_has_prev", F.lag(F.lit(1)).over(w).isNotNull()))
    return (h.where(F.col("_has_prev") & ~F.col("terminal_city").eqNullSafe(F.col("from_city")))
            .select("terminal_id", "from_city", F.col("terminal_city").alias("to_city"),
                    F.col("effective_from").alias("moved_at")))


def current_versions(history: DataFrame, at: dt.datetime) -> DataFrame:
    t = ntz_literal(at)
    return (history.where((F.col("deleted_flg") == 0) & t.between(F.col("effective_from"), F.col("effective_to")))
            .select("terminal_id", "terminal_type", "terminal_city", "terminal_address", "effective_from"))


def missing_feed_days(model: WarehouseModel, start: dt.date, end: dt.date) -> DataFrame:
    """(feed, day) pairs of the period with no loadable file of that feed dated that day."""
    loadable = model.classified.where("accepted").join(
        model.headers.where("complete").select("file_name"), "file_name")
    rejected_snapshots = model.terminal_validation.where(F.col("status") != "accepted").select("file_name")
    loadable = loadable.join(file_catalog(rejected_snapshots), "file_name", "left_anti")
    feeds_days = (model.spark.range(1)
                  .select(F.explode(F.array(*[F.lit(f) for f in S.FEED_PATTERNS])).alias("feed"))
                  .select("feed", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")))
    have = loadable.select("feed", F.col("file_dt").alias("day")).distinct()
    return feeds_days.join(have, ["feed", "day"], "left_anti")


def load_audit(model: WarehouseModel) -> DataFrame:
    """Per accepted transaction file: lines, quarantined, loaded first occurrences and repeats."""
    files = (model.classified.where(F.col("accepted") & (F.col("feed") == S.FEED_TRANSACTIONS))
             .select("file_name", "file_dt")
             .join(model.headers.select("file_name", "complete"), "file_name", "left"))
    lines = model.inputs.card_transactions().groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    conformed = model.conformed_transactions
    quarantined = (conformed.where(F.col("reason").isNotNull()).groupBy("file_name")
                   .agg(F.count(F.lit(1)).alias("quarantined")))
    first = M.first_occurrence(model.loadable_transactions, "trans_id", LOAD_ORDER, ())
    loaded = first.groupBy(F.col("first_file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("loaded"))
    repeats = ignored_resends(model).groupBy("file_name").agg(F.count(F.lit(1)).alias("repeats"))
    out = (files.join(lines, "file_name", "left").join(quarantined, "file_name", "left")
           .join(loaded, "file_name", "left").join(repeats, "file_name", "left"))
    n = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    complete = F.coalesce(F.col("complete"), F.lit(False))
    return out.select("file_name", "file_dt", complete.alias("complete"), n("lines").alias("lines"),
                      *[F.when(complete, n(c)).otherwise(F.lit(0).cast("bigint")).alias(c)
                        for c in ("quarantined", "loaded", "repeats")])


def daily_counts(report: DataFrame) -> DataFrame:
    return (report.groupBy(F.to_date("event_dt").alias("day"), "event_type")
            .agg(F.count(F.lit(1)).alias("hits"), F.countDistinct("passport").alias("passports")))


def hits_by_subject(report: DataFrame) -> DataFrame:
    return (report.groupBy("passport")
            .agg(F.count(F.lit(1)).alias("hits"), F.countDistinct("event_type").alias("rules"),
                 F.min("event_dt").alias("first_event"), F.max("event_dt").alias("last_event")))


def blacklisted_clients(model: WarehouseModel) -> DataFrame:
    listed = model.blacklist.groupBy("passport_num").agg(
        F.min("entry_dt").alias("first_entry_dt"), F.countDistinct("entry_dt").alias("entries"))
    return (model.clients.select("client_id", "passport_num").join(listed, "passport_num")
            .select("client_id", "passport_num", "first_entry_dt", "entries"))


def report_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Row values whose copy counts differ between two reports (report_dt ignored; NULL equals NULL)."""
    cols = ["event_dt", "passport", "fio", "phone", "event_type"]
    both = (old.select(*cols, F.lit(1).alias("_o"), F.lit(0).alias("_n"))
            .unionByName(new.select(*cols, F.lit(0).alias("_o"), F.lit(1).alias("_n"))))
    counts = both.groupBy(*cols).agg(F.sum("_o").cast("bigint").alias("old_copies"),
                                     F.sum("_n").cast("bigint").alias("new_copies"))
    return counts.where(F.col("old_copies") != F.col("new_copies"))


def days_of(df: DataFrame, column: str, name: str = "day") -> DataFrame:
    return df.select(F.to_date(column).alias(name)).where(F.col(name).isNotNull()).distinct()



def snapshot_quality(model: WarehouseModel) -> DataFrame:
    """Per accepted terminal snapshot: missing cities, cities that gained trailing white space, changed addresses.

    The last two compare a terminal with the same one in the snapshot before.
    """
    snapshots = file_catalog(model.snapshots_up_to().select("file_name", "file_dt", "seq"))
    rows = model.inputs.terminal_snapshots().join(snapshots, "file_name")
    w = Window.partitionBy("terminal_id").orderBy("seq")
    city, address = F.col("terminal_city"), F.col("terminal_address")
    before = F.lag(F.struct("seq", city.alias("city"), address.alias("address"))).over(w)
    rows = rows.withColumn("_was", F.when(before["seq"] == F.col("seq") - 1, before))
    was = F.col("_was")
    added = F.substr(city, F.length(was["city"]) + 1)
    counts = rows.groupBy("file_name").agg(
        F.count_if(F.coalesce(strip_space(city), F.lit("")) == "").alias("missing_cities"),
        F.count_if(city.startswith(was["city"]) & (added != "") & (strip_space(added) == "")).alias("spaced_cities"),
        F.count_if(was.isNotNull() & ~address.eqNullSafe(was["address"])).alias("address_changes"))
    return (snapshots.join(counts, "file_name", "left").fillna(0)
            .select("file_name", "file_dt", "missing_cities", "spaced_cities", "address_changes"))


def contract_violations(model: WarehouseModel) -> DataFrame:
    """Counts of missing required values and of texts longer than their column allows, per input table and column."""
    tables = {
        "card_transactions": C.staged_transactions(model.conformed_transactions),
        "terminal_snapshots": C.conform_terminals(model.inputs.terminal_snapshots(), model.loadable_files(S.FEED_TERMINALS)),
        "blacklist_entries": model.conformed_blacklist,
        "cards": model.inputs.cards().withColumnRenamed("account_num", "account"),
        "accounts": model.inputs.accounts().withColumnRenamed("account_num", "account"),
        "cardholders": model.inputs.cardholders(),
    }
    found = None
    for table, rows in tables.items():
        checks = {(c, "missing"): F.col(c).isNull() for c in S.REQUIRED_VALUES.get(table, ())}
        checks |= {(c, "too_long"): F.length(F.rtrim(F.col(c))) > width for c, width in S.TEXT_WIDTHS[table].items()}
        counts = rows.agg(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(problem).alias("problem"),
                     F.count_if(bad).alias("rows")) for (c, problem), bad in checks.items()]).alias("found"))
        found = counts if found is None else found.unionByName(counts)
    return found.select(F.inline("found")).where(F.col("rows") > 0)
