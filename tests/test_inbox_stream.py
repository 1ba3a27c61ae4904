"""The streaming inbox takes one arrival day after another, however its files are batched, and the warehouse can be rebuilt."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cardwatch.plans import jobs as J
from cardwatch.sources.inputs import Inputs
from cardwatch.streaming import inbox_stream as IS

from helpers import spark_bag

NOW = dt.datetime(2025, 10, 1)
FIRST, LAST = "2025-09-08", "2025-09-09"  # arrival days


def few_days(spark, source, folder):
    """The inputs with the files of two arrival days only."""
    inputs = Inputs(spark, source)
    files = inputs.feed_files().where(F.to_date("received_at").between(FIRST, LAST))
    files.write.parquet(f"{folder}/feed_files.parquet")
    for name in ("card_transactions", "terminal_snapshots", "blacklist_entries"):
        inputs.table(name).join(files.select("file_name"), "file_name", "left_semi").write.parquet(f"{folder}/{name}.parquet")
    for name in ("cards", "accounts", "cardholders"):
        inputs.table(name).write.parquet(f"{folder}/{name}.parquet")
    return Inputs(spark, folder), files.orderBy("received_at", "file_name").collect()


@pytest.fixture(scope="module")
def day_by_day(spark, small_dir):
    """The inputs, and a warehouse into which each arrival day was loaded and reported by itself."""
    folder = tempfile.mkdtemp(prefix="inbox-")
    inputs, files = few_days(spark, small_dir, folder)
    expected = J.new_warehouse(inputs, f"{folder}/expected")
    J.sync_dimensions(expected, inputs)
    catalog, want = J.FeedCatalog(inputs), set()
    for day in sorted({f.received_at.date() for f in files}):
        some = spark.createDataFrame([f for f in files if f.received_at.date() == day], IS.ARRIVAL_SCHEMA)
        days = J.load_pending(expected, inputs, catalog, NOW, only=some)
        J.build_reports(expected, days, NOW)
        want |= {(day, d) for d in days}
    return folder, inputs, files, expected, want


def test_waiting_days_are_loaded_together(spark, day_by_day, monkeypatch):
    folder, inputs, files, expected, want = day_by_day
    loads, load = [], J.load_pending
    monkeypatch.setattr(J, "load_pending", lambda *args, **kwargs: loads.append(1) or load(*args, **kwargs))
    wh = J.new_warehouse(inputs, f"{folder}/together")
    J.sync_dimensions(wh, inputs)
    queue = IS.InboxQueue(wh, inputs, NOW, NOW)
    queue.add(spark.createDataFrame(files, IS.ARRIVAL_SCHEMA), 0)
    queue.take_days(all_read=True)
    assert len(loads) == 1 and len(want) > 1
    assert spark_bag(J.report_rows(wh)) == spark_bag(J.report_rows(expected))


def test_arrival_days_and_rebuild(spark, day_by_day):
    folder, inputs, files, expected, want = day_by_day
    wh = J.new_warehouse(inputs, f"{folder}/streamed")
    J.sync_dimensions(wh, inputs)
    queue = IS.InboxQueue(wh, inputs, NOW, NOW)
    half = len(files) // 2
    for part in (files[:half], files[half:]):  # the second part comes after a restart
        for f in part:
            spark.createDataFrame([f], IS.ARRIVAL_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/log")
        IS.run_inbox(queue, IS.arrivals(spark, f"{folder}/log", 4), f"{folder}/state").awaitTermination()
        assert max(queue.taken_days(), default=dt.date.min) < part[-1].received_at.date()
    queue.take_days(all_read=True)
    assert spark_bag(J.report_rows(wh)) == spark_bag(J.report_rows(expected)) and J.report_rows(wh).count()
    found = {(r.trigger_day, r.report_day) for r in wh.read("inbox_triggers").where("report_day is not null").collect()}
    assert found == want
    assert IS.trigger_reports(wh).drop("trigger_day").count() == J.report_rows(wh).count()

    # A rebuilt warehouse replaces the used one at once; until then the old tables are the ones that are read.
    before = spark_bag(J.report_rows(wh))
    wh.next_generation()  # a rebuild that stopped
    assert spark_bag(J.report_rows(type(wh)(spark, wh.root))) == before
    rebuilt = J.rebuild(wh, inputs, NOW, NOW)
    current = type(wh)(spark, wh.root)
    assert current.generation == rebuilt.generation == 2 and current.read("inbox_triggers").isEmpty()
    assert current.read("load_ledger").count() == wh.read("load_ledger").count()
