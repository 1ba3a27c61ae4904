import datetime as dt

from pyspark.sql import functions as F

from cardwatch import schemas as S
from cardwatch.operators import conform as C
from cardwatch.operators import merge as M

OPEN = S.OPEN_END


def snapshot_inputs(spark, snapshots):
    rows, files = [], []
    for day, listing in snapshots:
        name = f"terminals_{day:%d%m%Y}.xlsx"
        files.append((name, day))
        for tid, city in listing.items():
            rows.append((name, tid, "POS", city, "addr"))
    rows_df = spark.createDataFrame(rows, "file_name string, terminal_id string, terminal_type string, "
                                          "terminal_city string, terminal_address string")
    files_df = M.number_snapshots(spark.createDataFrame(files, "file_name string, file_dt date"), ("file_dt",))
    return rows_df, files_df


def history_set(df):
    return {(r.terminal_id, r.terminal_city, r.effective_from, r.effective_to, r.deleted_flg) for r in df.collect()}


def test_scd2_golden_history(spark):
    d1, d2, d3 = dt.date(2021, 3, 1), dt.date(2021, 3, 2), dt.date(2021, 3, 3)
    rows, files = snapshot_inputs(spark, [
        (d1, {"T1": "A", "T2": "A", "T3": "A"}),
        (d2, {"T1": "A", "T2": "B", "T4": None}),
        (d3, {"T1": "A", "T2": "B", "T3": "A", "T4": "C"}),
    ])
    got = history_set(M.scd2_apply(None, rows, files))
    t = lambda d, h=0, m=0, s=0: dt.datetime(d.year, d.month, d.day, h, m, s)
    assert got == {
        ("T1", "A", t(d1), OPEN, 0),
        ("T2", "A", t(d1), t(d1, 23, 59, 59), 0),
        ("T2", "B", t(d2), OPEN, 0),
        ("T3", "A", t(d1), t(d1, 23, 59, 59), 1),
        ("T3", "A", t(d3), OPEN, 0),
        ("T4", None, t(d2), t(d2, 23, 59, 59), 0),
        ("T4", "C", t(d3), OPEN, 0),
    }


def test_scd2_incremental_equals_one_pass(spark):
    days = [dt.date(2021, 3, i) for i in range(1, 6)]
    listings = [{"T1": "A", "T2": "A"}, {"T1": "A"}, {}, {"T1": "B", "T2": "A"}, {"T1": "B", "T2": "A "}]
    rows, files = snapshot_inputs(spark, list(zip(days, listings)))
    whole = M.scd2_apply(None, rows, files)
    first = files.where(F.col("seq") <= 2)
    rest = M.number_snapshots(files.where(F.col("seq") > 2).select("file_name", "file_dt"), ("file_dt",))
    stepwise = M.scd2_apply(M.scd2_apply(None, rows, M.number_snapshots(first.select("file_name", "file_dt"),
                                                                           ("file_dt",))), rows, rest)
    assert history_set(whole) == history_set(stepwise)
    opens = [r for r in whole.collect() if r.effective_to == OPEN]
    assert len(opens) == len({r.terminal_id for r in opens})


def test_scd1_merge_cases(spark):
    t1, t2, t3 = dt.date(2021, 3, 1), dt.date(2021, 3, 2), dt.date(2021, 3, 3)
    rows = [("k1", "a", t1), ("k1", "a", t1), ("k1", "b", t2),   # repeat counts once; change on t2
            ("k2", None, t1), ("k2", "x", t3),                  # change from NULL is a change
            ("k3", "s", t1),                                    # gone later: row kept
            ("k4", "p", t2), ("k4", "q", t2),                   # two different rows: extract t2 fails
            ("k5", "u", t3)]                                    # inserted on t3
    df = spark.createDataFrame(rows, "k string, v string, extract_dt date")
    got = {r.k: (r.v, r.create_dt, r.update_dt) for r in M.scd1_merge(None, df, "k", ("v",)).collect()}
    ts = lambda d: dt.datetime(d.year, d.month, d.day)
    # Extract t2 fails as a whole, so k1's change on t2 is not applied either.
    assert got == {"k1": ("a", ts(t1), None), "k2": ("x", ts(t1), ts(t3)), "k3": ("s", ts(t1), None),
                   "k5": ("u", ts(t3), None)}


def test_scd1_replay_changes_nothing(spark):
    t1, t2 = dt.date(2021, 3, 1), dt.date(2021, 3, 2)
    df = spark.createDataFrame([("k1", "a", t1), ("k1", "b", t2), ("k2", "c", t2)], "k string, v string, extract_dt date")
    once = M.scd1_merge(None, df, "k", ("v",))
    twice = M.scd1_merge(once, df, "k", ("v",))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_first_occurrence_keeps_earliest(spark):
    rows = [("id1", dt.date(2021, 3, 2), "f2", 1, 5), ("id1", dt.date(2021, 3, 1), "f1", 7, 9),
            ("id1", dt.date(2021, 3, 1), "f1", 3, 8), ("id2", dt.date(2021, 3, 3), "f3", 1, 1)]
    df = spark.createDataFrame(rows, "trans_id string, file_dt date, file_name string, line_no int, amt int")
    got = {r.trans_id: r.amt for r in M.first_occurrence(df, "trans_id", ("file_dt", "file_name", "line_no"),
                                                         ("amt",)).collect()}
    assert got == {"id1": 8, "id2": 1}


def test_only_ids_that_may_come_again_are_compared(spark):
    ids = [str(n) for n in range(2000)] + ["7", "7", "1999", None, None]
    rows = spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "trans_id string, line_no int")
    known = spark.createDataFrame([("12",), ("unseen",)], "trans_id string")
    marks = M.repeat_marks(rows.select("trans_id"), known)
    once, again = ([r.trans_id for r in M.by_mark(rows, F.col("trans_id"), marks, repeated).collect()] for repeated in (False, True))
    assert sorted(once + again, key=str) == sorted(ids, key=str)
    assert not {"7", "1999", "12"} & set(once)
    assert len(again) < 20


def test_loadable_values_leave_out_rows_with_a_reason(spark):
    rows = spark.createDataFrame([("a", None), ("b", "bad_trans_date"), (None, None)], "trans_id string, reason string")
    assert [tuple(r) for r in C.loadable_values(rows, ("trans_id",)).collect()] == [("a",), (None,)]
