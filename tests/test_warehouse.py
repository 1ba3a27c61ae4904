import collections
import datetime as dt
import tempfile

from pyspark.sql import functions as F

from cardwatch import schemas as S
from cardwatch.plans import jobs as J
from cardwatch.plans import queries as q
from cardwatch.plans.warehouse import Warehouse
from cardwatch.sources.inputs import Inputs

NOW = dt.datetime(2025, 10, 1)


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_daily_run_is_repeatable(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    wh = J.new_warehouse(inputs, tempfile.mkdtemp(prefix="wh-"), inputs.load_ledger())
    J.daily_run(wh, inputs, NOW, NOW)
    first = bag(J.report_rows(wh))
    fact = wh.read("fact_transactions").count()
    ledger = wh.read("load_ledger").count()
    J.daily_run(wh, inputs, NOW, NOW)
    assert bag(J.report_rows(wh)) == first
    assert wh.read("fact_transactions").count() == fact
    assert wh.read("load_ledger").count() == ledger
    # Files named in the seeded ledger contribute nothing to the fact.
    ledgered = {r.filename for r in inputs.load_ledger().collect()}
    staged = {r.file_name for r in wh.read("stg_transactions").select("file_name").distinct().collect()}
    assert not staged & ledgered


def test_loaded_report_equals_derived_report(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    wh = J.new_warehouse(inputs, tempfile.mkdtemp(prefix="wh-"))
    J.sync_dimensions(wh, inputs)
    J.load_pending(wh, inputs, J.FeedCatalog(inputs), NOW)
    days = sorted(r[0] for r in q.report_days(spark, small_dir).collect())
    J.build_reports(wh, days, NOW)
    derived = q.fraud_report_rows(spark, small_dir).withColumn("report_dt", F.lit(NOW))
    assert bag(J.report_rows(wh)) == bag(derived)
    # Restaging the same files replaces their partitions instead of adding rows.
    before = wh.read("stg_transactions").count()
    J.stage_transaction_files(wh, inputs, J.FeedCatalog(inputs).loadable(S.FEED_TRANSACTIONS))
    assert wh.read("stg_transactions").count() == before


def test_replacing_days_clears_days_without_hits(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.create(register=True)
    old = spark.createDataFrame(
        [(dt.datetime(2025, 9, 2, 10), "P1", "A B ", None, "x", NOW),
         (dt.datetime(2025, 9, 3, 10), "P2", "C D ", None, "y", NOW)], S.REPORT)
    wh.overwrite_partitions(old.withColumn("event_day", F.to_date("event_dt")), "report")
    fresh = spark.createDataFrame([(dt.datetime(2025, 9, 3, 11), "P3", "E F ", None, "z", NOW)], S.REPORT)
    wh.replace_report_days(fresh, [dt.date(2025, 9, 2), dt.date(2025, 9, 3)])
    assert sorted(r.passport for r in J.report_rows(wh).collect()) == ["P3"]
    assert spark.table(f"{wh.database}.v_term_current").count() == 0


def test_retried_file_leaves_no_old_rejects(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.create()
    days = [dt.date(2025, 9, 2), dt.date(2025, 9, 3)]
    rejects = spark.createDataFrame([(f"{d}.txt", 1, None, "x", "missing_id", d) for d in days], S.QUARANTINE_TRANSACTIONS)
    wh.replace_days(rejects, "quarantine_transactions", days)
    wh.replace_days(rejects.limit(0), "quarantine_transactions", days[:1])
    assert [r.file_dt for r in wh.read("quarantine_transactions").collect()] == days[1:]


def test_resume_completes_the_fact(spark, small_dir):
    from cardwatch.plans import job_queries as jq
    appended = jq.resume_after_stop(spark, small_dir)
    full = q.transaction_fact(spark, small_dir)
    inputs = Inputs(spark, small_dir)
    ledgered = inputs.load_ledger().select(F.col("filename").alias("file_name"))
    m = q.model(spark, small_dir)
    first_loaded = (m.loadable_transactions.join(ledgered, "file_name", "left_semi")
                    .select("trans_id").distinct())
    assert bag(appended) == bag(full.join(first_loaded, "trans_id", "left_anti"))


def test_unknown_terminals_read_only_the_columns_they_need(spark, small_dir):
    from cardwatch.plans.queries import unknown_terminal_transactions
    plan = unknown_terminal_transactions(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "terminal#" in plan and "card_num#" not in plan and "oper_result#" not in plan


def test_replaced_days_are_computed_once(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.create()
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def reason(text):
        computed.add(1)
        return text

    days = [dt.date(2025, 9, 2), dt.date(2025, 9, 3)]
    rejects = spark.createDataFrame([(f"{d}.txt", 1, None, "x", "missing_id", d) for d in days], S.QUARANTINE_TRANSACTIONS)
    for _ in range(2):
        wh.replace_days(rejects.withColumn("reason", reason("reason")), "quarantine_transactions", days)
    assert wh.read("quarantine_transactions").count() == 2
    assert computed.value == 4
