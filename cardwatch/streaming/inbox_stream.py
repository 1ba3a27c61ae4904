"""The whole inbox as a stream, one arrival day after another.

Files that arrived on one calendar day are loaded together: snapshots and
blacklist first, then transactions, then the report of each transaction
file's date. An arrival day is taken when a file of a later day has come, so
results do not depend on how many files the engine puts into a batch. Days that
wait together are loaded in one go, with the result of taking one after another. Arrivals
wait in the warehouse's ``inbox_queue``; ``inbox_triggers`` names the report
days of each arrival day before it is loaded, and says when it is done. A
stream that stops at any point therefore goes on without losing a report or
loading a file twice.

The stream source is the arrival log of the inbox: one small file per
delivered file holding its name, header and arrival time. File contents are
read from the feed tables by name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch import schemas as S
from cardwatch.operators.sizing import file_catalog
from cardwatch.plans import jobs as J
from cardwatch.plans.warehouse import TABLES, Warehouse
from cardwatch.sources import feeds
from cardwatch.sources.inputs import Inputs

ARRIVAL_SCHEMA = "file_name string, header string, received_at timestamp_ntz"


def arrivals(spark: SparkSession, folder: str, files_per_trigger: int = 32) -> DataFrame:
    """The arrival log of an inbox as a stream, oldest arrivals first."""
    return (spark.readStream.schema(ARRIVAL_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


class InboxQueue:
    """Delivered files that wait for their arrival day to be taken."""

    def __init__(self, wh: Warehouse, inputs: Inputs, now: dt.datetime, report_dt: dt.datetime):
        self.wh, self.inputs, self.now, self.report_dt = wh, inputs, now, report_dt
        self.catalog = J.FeedCatalog(inputs)

    def taken_days(self) -> list[dt.date]:
        return sorted(r[0] for r in self.wh.read("inbox_triggers").where("done").select("trigger_day").distinct().collect())

    def add(self, files: DataFrame, batch_id: int, together: bool = False) -> None:
        """Queue arrivals by their day, or all of them ``together`` under the last day.

        A file whose day has been taken already joins the day after the last one taken.
        """
        taken = self.taken_days()
        day = F.to_date("received_at")
        if together:
            day = F.lit(files.agg(F.max(day)).first()[0]).cast("date")
        if taken:
            day = F.greatest(day, F.lit(taken[-1] + dt.timedelta(days=1)))
        rows = files.select("file_name", day.alias("trigger_day"), F.lit(batch_id).cast("bigint").alias("batch"))
        self.wh.overwrite_partitions(rows, "inbox_queue")

    def planned_reports(self, files: DataFrame) -> dict[dt.date, dt.date]:
        """Per date of a new transaction file, its arrival day, as written down before any of them was loaded."""
        days = {f.trigger_day for f in files.collect()}
        rows = [r for r in self.wh.read("inbox_triggers").where(~F.col("done")).collect() if r.trigger_day in days]
        left = days - {r.trigger_day for r in rows}
        if left:
            pending = feeds.pending_files(self.catalog.classified, self.wh.read("load_ledger")).select("file_name")
            new = (self.catalog.loadable(S.FEED_TRANSACTIONS).join(file_catalog(pending), "file_name", "left_semi")
                   .join(file_catalog(files.where(F.col("trigger_day").isin(sorted(left)))), "file_name").collect())
            plan = [(f.trigger_day, f.file_dt, False) for f in new]
            plan += [(day, None, False) for day in left - {f.trigger_day for f in new}]
            added = self.wh.spark.createDataFrame(plan, TABLES["inbox_triggers"].schema)
            self.wh.append(added.coalesce(1), "inbox_triggers")
            rows += added.collect()
        return {r.report_day: r.trigger_day for r in rows if r.report_day}

    def take_days(self, all_read: bool = False) -> None:
        """Load and report every waiting day that is complete, or every one if the whole feed was read.

        All these days are loaded in one go, and each report counts only what had arrived by its day.
        """
        waiting = self.wh.read("inbox_queue").groupBy("file_name", "trigger_day").count().collect()
        days = sorted({f.trigger_day for f in waiting})
        days = sorted(set(days if all_read else days[:-1]) - set(self.taken_days()))
        if not days:
            return
        first = {f.file_name: f.trigger_day for f in sorted(waiting, key=lambda f: f.trigger_day, reverse=True) if f.trigger_day in days}
        spark = self.wh.spark
        files = spark.createDataFrame(list(first.items()), "file_name string, trigger_day date")
        reports = self.planned_reports(files)
        J.load_pending(self.wh, self.inputs, self.catalog, self.now, only=files)
        J.build_reports_by_trigger(self.wh, reports, files, self.report_dt)
        done = spark.createDataFrame([(day, None, True) for day in days], TABLES["inbox_triggers"].schema)
        self.wh.append(done.coalesce(1), "inbox_triggers")


def run_inbox(queue: InboxQueue, stream: DataFrame, checkpoint: str, at_once: bool = False) -> StreamingQuery:
    """Queue the arrivals of ``stream`` and take each arrival day once a later one has begun.

    With ``at_once``, the files of a batch are loaded as soon as they are
    there, whatever their days; results then depend on the batches.
    """
    def on_trigger(batch: DataFrame, batch_id: int) -> None:
        queue.add(batch, batch_id, together=at_once)
        queue.take_days(all_read=at_once)

    return (stream.writeStream.foreachBatch(on_trigger).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def trigger_reports(wh: Warehouse) -> DataFrame:
    """The report rows, each with the arrival day whose files led to it (trigger_day)."""
    written = wh.read("inbox_triggers").where("report_day is not null").select("trigger_day", F.col("report_day").alias("event_day")).distinct()
    return wh.read("report").join(F.broadcast(written), "event_day").select("trigger_day", *S.REPORT_COLUMNS)
