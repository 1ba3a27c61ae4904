import datetime as dt
from decimal import Decimal

from cardwatch.functions import (clean_id, feed_of, file_date, full_name, normalize_result, parse_amount,
                                 parse_timestamp)


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_parse_amount(spark):
    values = ["1046,40", "1e3", "1 046,40", "1,046.40", "abc", None, "-", "12.5.0", "1.005", "-1.005",
              "1e30", "9999999999999999.995", "100", "+3"]
    assert one_column(spark, values, parse_amount) == [
        Decimal("1046.40"), Decimal("1000.00"), None, None, None, None, None, None, Decimal("1.01"),
        Decimal("-1.01"), None, None, Decimal("100.00"), Decimal("3.00")]


def test_parse_timestamp(spark):
    values = ["2025-09-01 10:00:00", "2025-09-01 10:00:00.5", "2025-09-01 10:00:00.123456",
              "2025-09-01 10:00:00.1234567", "2025-09-01T10:00:00", "01.09.2025 10:00:00",
              "31.09.2025 10:00:00", "2025-02-30 10:00:00", "2025-09-01 25:00:00", "2025-09-01 24:00:00",
              "31/09/2025 25:61", "n/a", "", None, "2025-9-01 10:00:00"]
    got = one_column(spark, values, parse_timestamp)
    assert got[:6] == [dt.datetime(2025, 9, 1, 10), dt.datetime(2025, 9, 1, 10, 0, 0, 500000),
                       dt.datetime(2025, 9, 1, 10, 0, 0, 123456), None, dt.datetime(2025, 9, 1, 10),
                       dt.datetime(2025, 9, 1, 10)]
    assert got[6:] == [None] * 9


def test_normalize_result(spark):
    values = ["approved", " ok", "Denied ", "FAILED", "pending", "Accepted", "declined", "SUCCESS ", None,
              "re ject"]
    assert one_column(spark, values, normalize_result) == [
        "SUCCESS", "SUCCESS", "REJECT", "REJECT", "PENDING", "SUCCESS", "REJECT", "SUCCESS", None, "RE JECT"]


def test_clean_id(spark):
    values = [" 0012  ", "\t77", " 99 ", "", "   ", None, "a b"]
    assert one_column(spark, values, clean_id) == ["0012", "77", "99", None, None, None, "a b"]


def test_file_classification(spark):
    names = ["transactions_01092025.txt", "transactions_01092025.csv", "Transactions_01092025.txt",
             "transactions_31092025.txt", "terminals_02092025.xlsx", "passport_blacklist_03092025.xlsx",
             "xtransactions_01092025.txt", "transactions_0109202.txt"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    rows = df.select(feed_of("file_name").alias("f"), file_date("file_name").alias("d")).collect()
    assert [r.f for r in rows] == ["transactions", None, None, "transactions", "terminals",
                                   "passport_blacklist", None, None]
    assert rows[0].d == dt.date(2025, 9, 1) and rows[3].d is None and rows[5].d == dt.date(2025, 9, 3)


def test_full_name(spark):
    df = spark.createDataFrame([("A", "B", None), (None, "B", "C"), ("É", "b", "c")],
                               "l string, f string, p string")
    got = [r[0] for r in df.select(full_name("l", "f", "p")).collect()]
    assert got == ["A B ", None, "É b c"]
