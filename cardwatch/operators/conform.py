"""Conforming raw feed rows to typed staging rows, and quarantine of bad rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import amount_is_number, clean_id, normalize_result, parse_amount, parse_timestamp
from cardwatch.operators.sizing import file_catalog

STAGED_TRANSACTION_COLUMNS = ("file_name", "file_dt", "line_no", "trans_id", "trans_date", "card_num",
                              "oper_type", "amt", "oper_result", "terminal")


def conform_transactions(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Typed rows of the given transaction files, plus the quarantine reason.

    ``files`` holds file_name, file_dt of loadable files. The result has the
    staging columns and ``reason``: NULL for a loadable row, else the first
    violated rule (missing_trans_id, bad_trans_date, amount_overflow). Only
    rows with a reason keep their raw id and time texts.
    """
    rows = raw.join(file_catalog(files.select("file_name", "file_dt")), "file_name")
    typed = rows.select(
        "file_name", "file_dt", "line_no",
        clean_id("trans_id").alias("trans_id"),
        parse_timestamp("trans_date").alias("trans_date"),
        "card_num", "oper_type", parse_amount("amt").alias("amt"),
        normalize_result("oper_result").alias("oper_result"),
        "terminal",
        F.col("trans_id").alias("raw_trans_id"),
        F.col("trans_date").alias("raw_trans_date"),
        F.col("amt").alias("_raw_amt"),
    )
    reason = (F.when(F.col("trans_id").isNull(), F.lit("missing_trans_id"))
              .when(F.col("trans_date").isNull(), F.lit("bad_trans_date"))
              .when(F.col("amt").isNull() & amount_is_number("_raw_amt"), F.lit("amount_overflow")))
    raw_texts = {c: F.when(reason.isNotNull(), F.col(c)) for c in ("raw_trans_id", "raw_trans_date")}
    return typed.withColumns({**raw_texts, "reason": reason}).drop("_raw_amt")


def loadable(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col("reason").isNull())


def loadable_values(conformed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """These columns of the loadable rows, for rows that are not stored.

    A filter on ``reason`` would move ahead of the parsing and of any join
    before it, and parse each text a second time. Unpacking an array that only loadable rows have does not.
    """
    values = F.array(F.struct(*columns))
    return conformed.select(F.inline(F.when(F.col("reason").isNull(), values)))


def staged_transactions(conformed: DataFrame) -> DataFrame:
    return conformed.select(*STAGED_TRANSACTION_COLUMNS)


def quarantined_transactions(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "raw_trans_id", "raw_trans_date", "reason", "file_dt")


def conform_terminals(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Snapshot rows of the given terminal files with their snapshot date; text kept exactly."""
    return (raw.join(file_catalog(files.select("file_name", "file_dt")), "file_name")
            .select("file_name", "file_dt", "row_no", "terminal_id", "terminal_type", "terminal_city",
                    "terminal_address"))


def conform_blacklist(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Blacklist rows of the given files, entry_dt as a date, plus a quarantine reason."""
    rows = raw.join(file_catalog(files.select("file_name", "file_dt")), "file_name")
    reason = (F.when(F.col("passport_num").isNull(), F.lit("missing_passport"))
              .when(F.col("entry_dt").isNull(), F.lit("missing_entry_dt")))
    return rows.select("file_name", "file_dt", "row_no", "passport_num",
                       F.col("entry_dt").alias("entry_ts"), F.to_date("entry_dt").alias("entry_dt"),
                       reason.alias("reason"))


def validate_terminal_files(raw: DataFrame, terminal_files: DataFrame, headers: DataFrame) -> DataFrame:
    """Per accepted terminal file: status (accepted / rejected_header / rejected_key), rows, terminals."""
    counts = (raw.groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.countDistinct("terminal_id").alias("terminals"),
                   F.count("terminal_id").alias("_non_null"),
                   F.max(F.col("terminal_id").isNull().cast("int")).alias("_has_null")))
    files = (terminal_files.select("file_name", "file_dt")
             .join(file_catalog(headers.select("file_name", "complete")), "file_name", "left")
             .join(counts, "file_name", "left"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    terminals = F.coalesce(F.col("terminals"), F.lit(0)).cast("bigint")
    bad_key = (F.coalesce(F.col("_has_null"), F.lit(0)) == 1) | (F.coalesce(F.col("_non_null"), F.lit(0)) != terminals)
    status = (F.when(~F.coalesce(F.col("complete"), F.lit(False)), F.lit("rejected_header"))
              .when(bad_key, F.lit("rejected_key"))
              .otherwise(F.lit("accepted")))
    return files.select("file_name", "file_dt", status.alias("status"), rows.alias("rows"),
                        terminals.alias("terminals"))
