"""Parquet warehouse under one root folder.

Layout (all paths below ``root``):

* ``stg_*`` / ``quarantine_*``: staging and rejected rows, partitioned by
  ``file_dt``; a load replaces the partitions of its own files and no others,
  so a retried file neither adds rows twice nor leaves old rejects behind.
* ``fact_transactions`` (partitioned by ``trans_day``), ``fact_blacklist``:
  append-only facts; loads append only unseen keys.
* ``dim_*``, ``terminal_history``, ``last_dates``, ``load_ledger``: snapshot tables. Each
  write creates a new folder ``v=<n>``; readers take the newest complete one.
  Nothing is updated in place, so a failed write leaves the previous version
  current.
* ``load_ledger`` records loaded files after the merge of those files. As every
  change is a new version, a withdrawn file leaves it in one step.
* ``inbox_queue``, ``inbox_triggers``: files that wait for the streaming
  inbox, and what it has done with each arrival day.
* ``report``: fraud report partitioned by ``event_day``; a day is replaced
  whole, and a day whose rules no longer fire is overwritten with no rows.

A warehouse can be rebuilt from nothing while it is in use. The new tables are
a *generation* of their own, in a folder ``generation=<n>`` below ``root``, and
become current all at once when their number is published. Earlier generations
stay as they are, for readers that still use them and for going back.

Tables are also registered in the session catalog (database per warehouse)
with the view ``v_term_current`` over the current terminal versions.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas as S
from cardwatch.plans.frames import empty_frame


@dataclass(frozen=True)
class Table:
    schema: str
    partition: tuple[str, ...] = ()
    kind: str = "append"  # append | staging | snapshot | report


TABLES = {
    "stg_transactions": Table(S.STG_TRANSACTIONS, ("file_dt",), "staging"),
    "stg_terminals": Table(S.STG_TERMINALS, ("file_dt",), "staging"),
    "stg_blacklist": Table(S.STG_BLACKLIST, ("file_dt",), "staging"),
    "quarantine_transactions": Table(S.QUARANTINE_TRANSACTIONS, ("file_dt",), "staging"),
    "quarantine_blacklist": Table(S.QUARANTINE_BLACKLIST, ("file_dt",), "staging"),
    "fact_transactions": Table(S.FACT_TRANSACTIONS + ", first_file_dt date, newest_file_dt date, trans_day date", ("trans_day",), "append"),
    "fact_blacklist": Table(S.FACT_BLACKLIST),
    "dim_cards": Table(S.DIM_CARDS, kind="snapshot"),
    "dim_accounts": Table(S.DIM_ACCOUNTS, kind="snapshot"),
    "dim_clients": Table(S.DIM_CLIENTS, kind="snapshot"),
    "terminal_history": Table(S.TERMINAL_HISTORY, kind="snapshot"),
    "terminal_history_applied": Table("file_name string, file_dt date, history_version int", kind="snapshot"),
    "last_dates": Table(S.LAST_DATES, kind="snapshot"),
    "load_ledger": Table(S.LOAD_LEDGER, kind="snapshot"),
    "inbox_queue": Table("file_name string, trigger_day date, batch bigint", ("batch",)),
    "inbox_triggers": Table("trigger_day date, report_day date, done boolean"),
    "report": Table(S.REPORT + ", event_day date", ("event_day",), "report"),
}


class Warehouse:
    """Reads and writes the warehouse tables under ``root``: those of the published generation, unless one is named."""

    def __init__(self, spark: SparkSession, root: str, generation: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.generation = max(self._numbers("published"), default=0) if generation is None else generation
        self.database = "cardwatch_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        self._registered = False

    # -- file system -----------------------------------------------------------
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return fs.exists(p)

    def _files(self, folder: str) -> set[str]:
        """Names of the data files in a folder; each write gives its files new names."""
        fs, p = self._path(folder)
        return {s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")} if fs.exists(p) else set()

    def _numbers(self, key: str) -> list[int]:
        """The numbers n of the folders ``<key>=<n>`` below the root."""
        fs, p = self._path(self.root)
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return [int(n.removeprefix(f"{key}=")) for n in names if n.startswith(f"{key}=")]

    def next_generation(self) -> Warehouse:
        """Empty tables beside the current ones. Nobody reads them until they are published."""
        fresh = Warehouse(self.spark, self.root, max([self.generation, *self._numbers("generation")]) + 1)
        fresh.create(register=False)
        return fresh

    def publish(self) -> None:
        """Make this generation the current one, for all tables in one step."""
        fs, p = self._path(f"{self.root}/published={self.generation:06d}")
        fs.mkdirs(p)
        self.register()

    def _versions(self, name: str) -> list[int]:
        fs, p = self._path(self.path(name))
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            n = status.getPath().getName()
            if n.startswith("v=") and fs.exists(self._path(f"{self.path(name)}/{n}/_SUCCESS")[1]):
                out.append(int(n[2:]))
        return sorted(out)

    def _touch_empty(self, folder: str) -> None:
        """An empty table folder: readers with an explicit schema see no rows."""
        fs, p = self._path(folder)
        fs.mkdirs(p)
        fs.create(self._path(f"{folder}/_SUCCESS")[1], True).close()

    def path(self, name: str) -> str:
        return f"{self.root}/generation={self.generation:06d}/{name}" if self.generation else f"{self.root}/{name}"

    # -- creation ----------------------------------------------------------------
    def create(self, register: bool = True) -> DataFrame:
        """Create every table folder (and catalog entry) if absent; safe to repeat."""
        for name, t in TABLES.items():
            if t.kind == "snapshot":
                if not self._versions(name):
                    self._touch_empty(f"{self.path(name)}/v={0:06d}")
            elif not self._exists(self.path(name)):
                self._touch_empty(self.path(name))
        if register:
            self.register()
        return self.spark.createDataFrame([(n, self.table_location(n), TABLES[n].kind) for n in TABLES],
                                          "table_name string, location string, kind string")

    def table_location(self, name: str) -> str:
        if TABLES[name].kind == "snapshot":
            versions = self._versions(name)
            return f"{self.path(name)}/v={versions[-1]:06d}" if versions else self.path(name)
        return self.path(name)

    def register(self) -> None:
        """(Re)register the tables and the current-terminal view in the session catalog."""
        db = self.database
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/_catalog'")
        for name, t in TABLES.items():
            part = f" PARTITIONED BY ({', '.join(t.partition)})" if t.partition else ""
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{name} ({t.schema}) USING parquet{part} "
                           f"LOCATION '{self.table_location(name)}'")
            if t.kind == "snapshot" or self.generation:
                self.spark.sql(f"ALTER TABLE {db}.{name} SET LOCATION '{self.table_location(name)}'")
        self._registered = True
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {db}.v_term_current AS SELECT terminal_id, terminal_type, terminal_city, "
            f"terminal_address FROM {db}.terminal_history WHERE deleted_flg = 0 "
            f"AND localtimestamp() BETWEEN effective_from AND effective_to")

    # -- reads -------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        t = TABLES[name]
        return self.spark.read.schema(t.schema).parquet(self.table_location(name))

    def version(self, name: str) -> int:
        """Number of the current version of a snapshot table; 0 before the first write."""
        return max(self._versions(name), default=0)

    def has_version(self, name: str) -> bool:
        return self.version(name) > 0

    # -- writes ------------------------------------------------------------------
    def _write_version(self, df: DataFrame, name: str, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/v={version:06d}")

    def write_snapshot(self, df: DataFrame, name: str) -> None:
        """Write a new version folder; it becomes current once complete."""
        versions = self._versions(name)
        cols = [c.split(" ")[0] for c in TABLES[name].schema.split(", ")]
        self._write_version(df.select(*cols), name, (versions[-1] + 1) if versions else 1)
        if self._registered:
            self.spark.sql(f"ALTER TABLE {self.database}.{name} SET LOCATION '{self.table_location(name)}'")

    @staticmethod
    def _by_partition(df: DataFrame, table: Table) -> DataFrame:
        """Rows of a partition together, large ones split, so files follow data size and not task count."""
        return df.hint("rebalance", *[F.col(c) for c in table.partition]) if table.partition else df

    def overwrite_partitions(self, df: DataFrame, name: str, placed: bool = False) -> None:
        """Replace exactly the partitions present in ``df`` (dynamic partition overwrite).

        Rows that lie together by partition already (``placed``) are written where they are.
        """
        t = TABLES[name]
        cols = [c.split(" ")[0] for c in t.schema.split(", ")]
        rows = df.select(*cols)
        ((rows if placed else self._by_partition(rows, t)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*t.partition).parquet(self.path(name)))

    def append(self, df: DataFrame, name: str, placed: DataFrame | None = None) -> None:
        """Add rows; to a snapshot table, as a new version with the rows it had.

        ``placed`` are further rows that lie together by partition already; they are written where they are.
        """
        t = TABLES[name]
        if t.kind == "snapshot":
            self.write_snapshot(self.read(name).unionByName(df), name)
            return
        cols = [c.split(" ")[0] for c in t.schema.split(", ")]
        rows = self._by_partition(df.select(*cols), t)
        w = (rows if placed is None else rows.unionByName(placed.select(*cols))).write.mode("append")
        if t.partition:
            w = w.partitionBy(*t.partition)
        w.parquet(self.path(name))

    def replace_days(self, rows: DataFrame, name: str, days: Iterable[dt.date], placed: bool = False) -> None:
        """Replace the partitions of ``days`` whole, also those for which ``rows`` has nothing.

        The latter are told by their files, which are still the earlier ones. So ``rows`` is gone through once.
        """
        column = TABLES[name].partition[0]
        folders = [f"{self.path(name)}/{column}={day.isoformat()}" for day in sorted(set(days))]
        earlier = {folder: files for folder in folders if (files := self._files(folder))}
        self.overwrite_partitions(rows, name, placed)
        for folder, files in earlier.items():
            if self._files(folder) == files:
                empty_frame(self.spark, TABLES[name].schema).drop(column).write.mode("overwrite").parquet(folder)

    def replace_report_days(self, rows: DataFrame, days: Iterable[dt.date]) -> None:
        """Replace the given report days whole; the rules behind ``rows`` run once."""
        days = sorted(set(days))
        if not days:
            return
        rows = rows.withColumn("event_day", F.to_date("event_dt")).where(F.col("event_day").isin(days))
        self.replace_days(rows, "report", days)
