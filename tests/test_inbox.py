"""Loading pending files: what is reported, recorded and refused."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardwatch.operators import rules as R
from cardwatch.plans import jobs as J
from cardwatch.session import new_work_dir
from cardwatch.sources.inputs import Inputs

from helpers import spark_bag

NOW = dt.datetime(2025, 10, 1)


def test_inbox_reports_the_days_it_loaded(spark, small_dir):
    """The report covers exactly the days of pending files, and the last dates follow the files."""
    inputs = Inputs(spark, small_dir)
    wh = J.new_warehouse(inputs, new_work_dir(spark, "inbox-test"), inputs.load_ledger())
    J.sync_dimensions(wh, inputs)
    days = J.process_inbox(wh, inputs, NOW, NOW)
    assert len(days) > 20 and dt.date(2025, 9, 3) in days
    rows = J.report_rows(wh)
    assert rows.count() > 0
    assert {r[0] for r in rows.select(F.to_date("event_dt")).distinct().collect()} <= set(days)
    assert {r.last_dt for r in wh.read("last_dates").collect()} == {dt.date(2025, 9, 30)}
    before = spark_bag(rows), wh.read("load_ledger").count()
    assert J.process_inbox(wh, inputs, NOW, NOW) == []
    assert (spark_bag(J.report_rows(wh)), wh.read("load_ledger").count()) == before



def test_stopped_and_late_snapshots(spark, small_dir, monkeypatch):
    """A load that stops between its two writes repeats nothing; an older snapshot is refused."""
    inputs = Inputs(spark, small_dir)
    files = J.FeedCatalog(inputs).loadable("terminals").select("file_name", "file_dt")
    rows = J.fixed(files.orderBy("file_dt")).collect()
    frame = lambda some: spark.createDataFrame(some, files.schema)
    wh = J.new_warehouse(inputs, new_work_dir(spark, "late-test"))
    J.load_terminal_files(wh, inputs, frame(rows[:3]), NOW)

    write = wh.write_snapshot
    def stop(df, name):
        if name == "terminal_history":
            raise InterruptedError
        write(df, name)
    monkeypatch.setattr(wh, "write_snapshot", stop)
    try:
        J.load_terminal_files(wh, inputs, frame(rows[4:8]), NOW)
    except InterruptedError:
        pass
    monkeypatch.undo()
    J.load_terminal_files(wh, inputs, frame(rows[4:8]), NOW)
    J.load_terminal_files(wh, inputs, frame(rows[3:4]), NOW)  # four days late

    whole = J.new_warehouse(inputs, new_work_dir(spark, "whole-test"))
    J.load_terminal_files(whole, inputs, frame(rows[:3] + rows[4:8]), NOW)
    assert spark_bag(wh.read("terminal_history")) == spark_bag(whole.read("terminal_history"))
    assert wh.read("terminal_history").where("effective_to < effective_from").count() == 0
    assert [r.filename for r in wh.read("load_ledger").where("status like 'REFUSED%'").collect()] == [rows[3].file_name]


FACT = "trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, amt decimal(18,2), oper_result string, terminal string"


def _probing_counts(spark, rows, days, visible=None):
    """Hits of the amount-probing rule; ``rows`` are (id, time, amount, outcome)."""
    data = [(i, dt.datetime.fromisoformat(t), "card", "PAYMENT", a, r, "T") for i, t, a, r in rows]
    fact = spark.createDataFrame([(*x[:4], Decimal(x[4]), *x[5:]) for x in data], FACT)
    if visible:
        fact = fact.withColumn("visible_from", F.when(F.col("trans_id").isin(*visible), F.to_date("trans_date") + F.expr("INTERVAL 1 DAY")).otherwise(F.to_date("trans_date")).cast("date"))
    frame = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "report_day date")
    inputs = R.RuleInputs(fact=fact, cards=None, accounts=None, clients=None, blacklist=None, history=None, days=frame, as_of_day=bool(visible))
    return {r.trans_id: r.n_probe for r in R.rule_counts(inputs, [R.AMOUNT_PROBING]).collect() if r.n_probe}


def test_every_run_that_ends_at_a_time_counts(spark):
    first = [("a1", "2025-09-02 10:00:00", 40, "REJECT"), ("a2", "2025-09-02 10:01:00", 30, "REJECT"),
             ("a3", "2025-09-02 10:02:00", 20, "REJECT"), ("a4", "2025-09-02 10:05:00", 10, "SUCCESS")]
    second = [("b1", "2025-09-02 10:05:00", 50, "REJECT"), ("b2", "2025-09-02 10:05:00", 40, "REJECT"),
              ("b3", "2025-09-02 10:05:00", 30, "REJECT"), ("b4", "2025-09-02 10:05:00", 20, "SUCCESS")]
    found = _probing_counts(spark, first + second, ["2025-09-02"])
    assert found == {k: 2 for k in ("a4", "b1", "b2", "b3", "b4")}


def test_late_row_before_midnight_serves_the_next_day(spark):
    rows = [("c1", "2025-09-02 23:50:00", 40, "REJECT"), ("c2", "2025-09-02 23:55:00", 30, "REJECT"),
            ("c3", "2025-09-03 00:01:00", 20, "REJECT"), ("c4", "2025-09-03 00:02:00", 10, "SUCCESS")]
    assert _probing_counts(spark, rows, ["2025-09-02", "2025-09-03"], visible=["c1"]) == {"c4": 1}
