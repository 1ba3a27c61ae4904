"""Named queries that run load and report jobs against a fresh warehouse.

Each builds a new warehouse folder under the session's checkpoint folder
(``spark.checkpoint.dir``), runs the job the query describes and returns
the resulting table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas as S
from cardwatch.operators import conform as C
from cardwatch.plans import jobs as J
from cardwatch.plans.model import FACT_COLUMNS
from cardwatch.plans.queries import REFRESH_DAYS, REPORT_DAY, REPORT_TIME, WRONG_FILE, daily_run_report_rows
from cardwatch.session import new_work_dir
from cardwatch.sources import feeds
from cardwatch.sources.inputs import Inputs

# Time stamped on ledger rows of the runs below.
RUN_TIME = REPORT_TIME


def _fresh(spark: SparkSession, data_dir: str, label: str, seed_ledger: bool = False):
    inputs = Inputs(spark, data_dir)
    wh = J.new_warehouse(inputs, new_work_dir(spark, label), inputs.load_ledger() if seed_ledger else None)
    return inputs, wh


def _load_everything(spark: SparkSession, data_dir: str, label: str):
    """A warehouse holding every valid file of the inputs and the synced dimensions."""
    inputs, wh = _fresh(spark, data_dir, label)
    J.sync_dimensions(wh, inputs)
    J.load_pending(wh, inputs, J.FeedCatalog(inputs), RUN_TIME)
    return inputs, wh


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse twice over the same folder; the second run changes nothing."""
    inputs, wh = _fresh(spark, data_dir, "create")
    wh.create()
    return wh.create()


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, wh = _fresh(spark, data_dir, "ingest-transactions")
    catalog = J.FeedCatalog(inputs)
    J.load_transaction_files(wh, inputs, catalog.loadable(S.FEED_TRANSACTIONS), RUN_TIME)
    return wh.read("fact_transactions").select(*FACT_COLUMNS)


def ingest_terminal_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, wh = _fresh(spark, data_dir, "ingest-terminals")
    catalog = J.FeedCatalog(inputs)
    J.load_terminal_files(wh, inputs, catalog.loadable(S.FEED_TERMINALS), RUN_TIME)
    return wh.read("terminal_history")


def ingest_terminals_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terminal history from snapshots in arrival order; late older ones are refused and recorded as such."""
    inputs, wh = _fresh(spark, data_dir, "terminals-on-arrival")
    files = J.FeedCatalog(inputs).loadable(S.FEED_TERMINALS)
    J.load_terminal_files(wh, inputs, files, RUN_TIME, order=("received_at", "file_dt"))
    return wh.read("terminal_history")


def ingest_passport_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, wh = _fresh(spark, data_dir, "ingest-blacklist")
    catalog = J.FeedCatalog(inputs)
    J.load_blacklist_files(wh, inputs, catalog.loadable(S.FEED_BLACKLIST), RUN_TIME)
    return wh.read("fact_blacklist")


def _sync(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    inputs, wh = _fresh(spark, data_dir, f"sync-{name}")
    J.sync_dimensions(wh, inputs, (name,))
    return wh.read(name)


def sync_card_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sync(spark, data_dir, "dim_cards")


def sync_account_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sync(spark, data_dir, "dim_accounts")


def sync_client_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sync(spark, data_dir, "dim_clients")


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every valid transaction file and read the staging table back."""
    inputs, wh = _fresh(spark, data_dir, "stage-transactions")
    J.stage_transaction_files(wh, inputs, J.FeedCatalog(inputs).loadable(S.FEED_TRANSACTIONS))
    return wh.read("stg_transactions").select(*C.STAGED_TRANSACTION_COLUMNS)


def quarantine_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, wh = _fresh(spark, data_dir, "quarantine-transactions")
    J.stage_transaction_files(wh, inputs, J.FeedCatalog(inputs).loadable(S.FEED_TRANSACTIONS))
    return wh.read("quarantine_transactions").drop("file_dt")


def conform_terminal_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, wh = _fresh(spark, data_dir, "stage-terminals")
    catalog = J.FeedCatalog(inputs)
    files = feeds.loadable_files(catalog.classified, catalog.headers, S.FEED_TERMINALS)
    wh.overwrite_partitions(C.conform_terminals(inputs.terminal_snapshots(), files), "stg_terminals")
    return wh.read("stg_terminals").select("file_name", "file_dt", "row_no", "terminal_id", "terminal_type",
                                           "terminal_city", "terminal_address")


def conform_blacklist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, wh = _fresh(spark, data_dir, "stage-blacklist")
    J.load_blacklist_files(wh, inputs, J.FeedCatalog(inputs).loadable(S.FEED_BLACKLIST), RUN_TIME)
    return wh.read("stg_blacklist").select("file_name", "file_dt", "row_no", "passport_num", "entry_dt")


def _report_everything(spark: SparkSession, data_dir: str, label: str):
    inputs, wh = _load_everything(spark, data_dir, label)
    catalog = J.FeedCatalog(inputs)
    days = sorted(r[0] for r in feeds.report_days(catalog.classified, catalog.headers).collect())
    J.build_reports(wh, days, REPORT_TIME)
    return wh


def fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load everything, then report every report day and read the report table."""
    return J.report_rows(_report_everything(spark, data_dir, "fraud-report"))


def withdraw_transaction_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report after one wrong transaction file was taken back from a loaded and reported warehouse."""
    wh = _report_everything(spark, data_dir, "withdraw")
    J.withdraw_transaction_file(wh, WRONG_FILE, REPORT_TIME)
    return J.report_rows(wh)


def fraud_report_for_day(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, wh = _load_everything(spark, data_dir, "fraud-report-day")
    J.build_reports(wh, [REPORT_DAY], REPORT_TIME)
    return J.report_rows(wh, [REPORT_DAY])


def _with_past_reports(spark: SparkSession, data_dir: str, label: str):
    inputs, wh = _load_everything(spark, data_dir, label)
    past = inputs.past_reports().withColumn("event_day", F.to_date("event_dt"))
    wh.overwrite_partitions(past, "report")
    return inputs, wh


def backfill_missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, wh = _with_past_reports(spark, data_dir, "backfill")
    J.backfill_reports(wh, REPORT_TIME)
    return J.report_rows(wh)


def refresh_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, wh = _with_past_reports(spark, data_dir, "refresh")
    J.build_reports(wh, list(REFRESH_DAYS), REPORT_TIME)
    return J.report_rows(wh)


def process_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger seeded from the earlier run; load pending files; report their dates."""
    inputs, wh = _fresh(spark, data_dir, "inbox", seed_ledger=True)
    J.sync_dimensions(wh, inputs)
    days = J.process_inbox(wh, inputs, RUN_TIME, REPORT_TIME)
    return J.report_rows(wh, days)


def daily_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, wh = _fresh(spark, data_dir, "daily", seed_ledger=True)
    J.daily_run(wh, inputs, RUN_TIME, REPORT_TIME)
    return J.report_rows(wh)


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report after a warehouse with earlier reports and a ledger was emptied and loaded again."""
    inputs, wh = _fresh(spark, data_dir, "rebuild", seed_ledger=True)
    wh.overwrite_partitions(inputs.past_reports().withColumn("event_day", F.to_date("event_dt")), "report")
    return J.report_rows(J.rebuild(wh, inputs, RUN_TIME, REPORT_TIME))


def _after_pending_load(spark: SparkSession, data_dir: str, label: str):
    inputs, wh = _fresh(spark, data_dir, label, seed_ledger=True)
    J.seed_last_dates(wh)
    J.load_pending(wh, inputs, J.FeedCatalog(inputs), RUN_TIME)
    return wh


def record_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _after_pending_load(spark, data_dir, "ledger").read("load_ledger")


def last_loaded_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _after_pending_load(spark, data_dir, "last-dates").read("last_dates")


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stopped run's fact from the ledgered files, then resume with the pending ones."""
    inputs, wh = _fresh(spark, data_dir, "resume", seed_ledger=True)
    catalog = J.FeedCatalog(inputs)
    tx_files = catalog.loadable(S.FEED_TRANSACTIONS)
    ledgered = wh.read("load_ledger").select(F.col("filename").alias("file_name"))
    J.load_transaction_files(wh, inputs, tx_files.join(ledgered, "file_name", "left_semi"), RUN_TIME,
                             record=False)
    loaded = wh.read("fact_transactions").select("trans_id").checkpoint()
    J.load_transaction_files(wh, inputs, J.fixed(tx_files.join(ledgered, "file_name", "left_anti")), RUN_TIME)
    return wh.read("fact_transactions").join(loaded, "trans_id", "left_anti").select(*FACT_COLUMNS)


def daily_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report day as its own daily run saw it, written per report day."""
    inputs, wh = _fresh(spark, data_dir, "daily-runs")
    rows = daily_run_report_rows(spark, data_dir)
    catalog = J.FeedCatalog(inputs)
    days = sorted(r[0] for r in feeds.report_days(catalog.classified, catalog.headers).collect())
    wh.replace_report_days(rows, days)
    return J.report_rows(wh)
