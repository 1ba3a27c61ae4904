"""Typed readers of the raw input tables kept in one folder of Parquet files.

Each feed row is kept as received: text cells, its file name and position.
A (file, position) identifies a line: feed tables hold no repeated rows, and
rows sharing a (file, position) would be copies of one line. Only the
columns a caller selects are read (Parquet column pruning).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TRANSACTIONS = ("file_name", "line_no", "trans_id", "trans_date", "card_num",
                    "oper_type", "amt", "oper_result", "terminal")
RAW_TERMINALS = ("file_name", "row_no", "terminal_id", "terminal_type", "terminal_city", "terminal_address")
RAW_BLACKLIST = ("file_name", "row_no", "passport_num", "entry_dt")


@dataclass(frozen=True)
class Inputs:
    """The raw tables of one data folder: ``<root>/<table>.parquet``."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def feed_files(self) -> DataFrame:
        """One row per delivered file: name, header line, arrival time."""
        return (self.table("feed_files")
                .select("file_name", "header", F.col("received_at").cast("timestamp_ntz").alias("received_at"))
                .dropDuplicates(["file_name"]))

    def card_transactions(self) -> DataFrame:
        return self.table("card_transactions").select(*RAW_TRANSACTIONS)

    def terminal_snapshots(self) -> DataFrame:
        return self.table("terminal_snapshots").select(*RAW_TERMINALS)

    def blacklist_entries(self) -> DataFrame:
        return (self.table("blacklist_entries")
                .select("file_name", "row_no", "passport_num",
                        F.col("entry_dt").cast("timestamp_ntz").alias("entry_dt")))

    def cards(self) -> DataFrame:
        """Card extracts with the source column ``account`` named ``account_num``."""
        return self.table("cards").select("card_num", F.col("account").alias("account_num"), "extract_dt")

    def accounts(self) -> DataFrame:
        return self.table("accounts").select(F.col("account").alias("account_num"), "valid_to", "client",
                                             "extract_dt")

    def cardholders(self) -> DataFrame:
        return self.table("cardholders").select(
            "client_id", "last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
            "passport_valid_to", "phone", "extract_dt")

    def load_ledger(self) -> DataFrame:
        return (self.table("load_ledger")
                .select("source_name", "file_dt", "filename",
                        F.col("processed_at").cast("timestamp_ntz").alias("processed_at"), "status"))

    def past_reports(self) -> DataFrame:
        return self.table("past_reports").select(
            F.col("event_dt").cast("timestamp_ntz").alias("event_dt"), "passport", "fio", "phone",
            "event_type", F.col("report_dt").cast("timestamp_ntz").alias("report_dt"))
