"""Taking a loaded file back leaves the warehouse as if it had never been delivered."""

import datetime as dt

from pyspark.sql import functions as F

from cardwatch.plans import jobs as J
from cardwatch.plans import queries as q
from cardwatch.plans.model import FACT_COLUMNS, WarehouseModel
from cardwatch.session import new_work_dir
from cardwatch.sources.inputs import Inputs

from helpers import spark_bag

NOW = dt.datetime(2025, 10, 1)
FILE, DAY = q.WRONG_FILE, dt.date(2025, 9, 10)
# The file's date with the days around it, which hold its late rows and second copies.
DAYS = [DAY + dt.timedelta(days=k) for k in range(-3, 4)]


class Delivered(Inputs):
    """The inputs with transaction files of a few days only, perhaps without one of them."""

    without = ""

    def feed_files(self):
        names = [f"transactions_{d:%d%m%Y}.txt" for d in DAYS]
        wanted = ~F.col("file_name").startswith("transactions") | F.col("file_name").isin(names)
        return super().feed_files().where(wanted & (F.col("file_name") != self.without))


def test_withdrawn_file_leaves_no_trace(spark, small_dir, monkeypatch):
    inputs = Delivered(spark, small_dir)
    wh = J.new_warehouse(inputs, new_work_dir(spark, "withdraw-test"))
    J.sync_dimensions(wh, inputs)
    J.process_inbox(wh, inputs, NOW, NOW)
    before = spark_bag(J.report_rows(wh))

    def stop(*_):
        raise InterruptedError
    monkeypatch.setattr(J, "build_reports", stop)  # the fact is changed, the report is not
    try:
        J.withdraw_transaction_file(wh, FILE, NOW)
    except InterruptedError:
        pass
    monkeypatch.undo()
    days = J.withdraw_transaction_file(wh, FILE, NOW)
    assert days and DAY not in days

    never = Delivered(spark, small_dir)
    never.without = FILE
    m = WarehouseModel(never)
    report = spark_bag(J.report_rows(wh))
    assert spark_bag(wh.read("fact_transactions").select(*FACT_COLUMNS)) == spark_bag(m.fact.select(*FACT_COLUMNS))
    assert report == spark_bag(q.R.fraud_report(m.rule_inputs(), NOW)) != before
    assert wh.read("stg_transactions").where(F.col("file_name") == FILE).count() == 0
    assert wh.read("load_ledger").where(F.col("filename") == FILE).count() == 0
    assert J.withdraw_transaction_file(wh, FILE, NOW) == []
