import collections
import datetime as dt

from cardwatch import schemas as S
from cardwatch.operators import rules as R

from rule_cases import CaseBuilder, ts

D1, D2, D3 = dt.date(2021, 3, 1), dt.date(2021, 3, 2), dt.date(2021, 3, 3)
NOW = dt.datetime(2021, 3, 10)


def hits_by_passport(df):
    return collections.Counter(r.passport for r in df.collect())


def times_by_passport(df):
    out = collections.defaultdict(list)
    for r in df.collect():
        out[r.passport].append(r.event_dt)
    return {k: sorted(v) for k, v in out.items()}


def test_bad_passport_cases(spark):
    b = CaseBuilder(spark)
    cases = [(D2, (), 0), (D1, (), 1), (None, (), 0), (None, (D2,), 1), (None, (D3,), 0), (D1, (D1,), 1),
             (None, (D1, D2), 2)]
    for valid_to, listed, _ in cases:
        card = b.case(passport_valid_to=valid_to, listed=listed)
        b.add_tx(card, "2021-03-02 12:00:00")
    got = hits_by_passport(R.fraud_report(b.inputs([D2]), NOW, (R.BAD_PASSPORT,)))
    assert [got.get(f"P{i + 1}", 0) for i in range(len(cases))] == [c[2] for c in cases]


def test_expired_account_cases(spark):
    b = CaseBuilder(spark)
    cases = [(D2, "SUCCESS", True, 0), (None, "SUCCESS", True, 0), (D1, "SUCCESS", True, 1),
             (D1, "REJECT", True, 1), (D1, "SUCCESS", False, 0)]
    for valid_to, result, in_dim, _ in cases:
        card = b.case(valid_to=valid_to, card_in_dim=in_dim)
        b.add_tx(card, "2021-03-02 12:00:00", result)
    report = R.fraud_report(b.inputs([D2]), NOW, (R.EXPIRED_ACCOUNT,))
    got = hits_by_passport(report)
    assert [got.get(f"P{i + 1}", 0) for i in range(len(cases))] == [c[3] for c in cases]
    assert {r.event_type for r in report.collect()} == {S.LABEL_EXPIRED_ACCOUNT}


def test_city_change_cases(spark):
    b = CaseBuilder(spark)
    b.terminal("TA", "A")
    b.terminal("TB", "B")
    cities = {"A": "TA", "B": "TB", "?": "TX"}
    cases = [
        ([("2021-03-02 10:00:00", "A"), ("2021-03-02 11:00:00", "B")], ["2021-03-02 11:00:00"]),
        ([("2021-03-02 10:00:00", "A"), ("2021-03-02 11:00:01", "B")], []),
        ([("2021-03-02 10:00:00", "A"), ("2021-03-02 10:00:00", "B")], []),
        ([("2021-03-01 23:50:00", "A"), ("2021-03-02 00:10:00", "B")], []),
        ([("2021-03-02 10:00:00", "A"), ("2021-03-02 10:10:00", "A"), ("2021-03-02 10:20:00", "B")],
         ["2021-03-02 10:20:00", "2021-03-02 10:20:00"]),
        ([("2021-03-02 10:00:00", "A"), ("2021-03-02 10:10:00", "B"), ("2021-03-02 10:20:00", "B")],
         ["2021-03-02 10:10:00", "2021-03-02 10:20:00"]),
        ([("2021-03-02 10:00:00", "A"), ("2021-03-02 10:10:00", "?")], ["2021-03-02 10:10:00"]),
        ([("2021-03-02 10:00:00", "?"), ("2021-03-02 10:10:00", "?")], []),
        # Busy card spanning several hours: pairs cross hour boundaries.
        ([("2021-03-02 09:59:59", "A"), ("2021-03-02 10:30:00", "B"), ("2021-03-02 10:59:59", "A"),
          ("2021-03-02 11:29:59", "B")],
         ["2021-03-02 10:30:00", "2021-03-02 10:59:59", "2021-03-02 11:29:59"]),
    ]
    for events, _ in cases:
        card = b.case()
        for when, city in events:
            b.add_tx(card, when, terminal=cities[city])
    got = times_by_passport(R.fraud_report(b.inputs([D1, D2]), NOW, (R.CITY_CHANGE,)))
    for i, (_, expected) in enumerate(cases):
        assert got.get(f"P{i + 1}", []) == [ts(t) for t in expected], i


def test_amount_probing_cases(spark):
    b = CaseBuilder(spark)
    R_, S_ = "REJECT", "SUCCESS"
    cases = [
        ([("2021-03-02 10:00:00", R_, 400), ("2021-03-02 10:05:00", R_, 300), ("2021-03-02 10:10:00", R_, 200),
          ("2021-03-02 10:20:00", S_, 100)], ["2021-03-02 10:20:00"]),
        ([("2021-03-02 10:00:00", R_, 400), ("2021-03-02 10:05:00", R_, 300), ("2021-03-02 10:10:00", R_, 200),
          ("2021-03-02 10:20:01", S_, 100)], []),
        ([("2021-03-02 10:00:00", R_, 300), ("2021-03-02 10:05:00", R_, 200), ("2021-03-02 10:10:00", S_, 100)], []),
        ([("2021-03-02 10:00:00", R_, 400), ("2021-03-02 10:05:00", R_, 300), ("2021-03-02 10:10:00", R_, 300),
          ("2021-03-02 10:15:00", S_, 100)], []),
        ([("2021-03-02 10:00:00", R_, 400), ("2021-03-02 10:05:00", R_, 300), ("2021-03-02 10:10:00", R_, 200),
          ("2021-03-02 10:15:00", S_, 200)], []),
        ([("2021-03-02 10:00:00", R_, 400), ("2021-03-02 10:05:00", R_, 300), ("2021-03-02 10:10:00", R_, 200),
          ("2021-03-02 10:15:00", R_, 100)], []),
        ([("2021-03-02 10:00:00", R_, 400), ("2021-03-02 10:05:00", R_, None), ("2021-03-02 10:10:00", R_, 200),
          ("2021-03-02 10:15:00", S_, 100)], []),
        ([("2021-03-02 09:30:00", R_, 500), ("2021-03-02 10:00:00", R_, 400), ("2021-03-02 10:05:00", R_, 300),
          ("2021-03-02 10:10:00", R_, 200), ("2021-03-02 10:15:00", S_, 100)], []),
        ([("2021-03-01 23:50:00", R_, 400), ("2021-03-01 23:55:00", R_, 300), ("2021-03-01 23:58:00", R_, 200),
          ("2021-03-02 00:05:00", S_, 100)], ["2021-03-02 00:05:00"]),
        ([("2021-03-01 23:30:00", R_, 500), ("2021-03-01 23:50:00", R_, 400), ("2021-03-01 23:55:00", R_, 300),
          ("2021-03-01 23:58:00", R_, 200), ("2021-03-02 00:05:00", S_, 100)], ["2021-03-02 00:05:00"]),
        ([("2021-03-01 23:41:00", R_, 400), ("2021-03-01 23:45:00", R_, 300), ("2021-03-01 23:50:00", R_, 200),
          ("2021-03-01 23:55:00", S_, 100)], ["2021-03-01 23:55:00"]),
        ([("2021-03-02 10:00:00", R_, 400), ("2021-03-02 10:05:00", R_, 300), ("2021-03-02 10:10:00", R_, 200),
          ("2021-03-02 10:15:00", S_, 100), ("2021-03-02 10:15:00", S_, 900)],
         ["2021-03-02 10:15:00", "2021-03-02 10:15:00"]),
        # A run crossing an hour boundary, with an older reject long before it.
        ([("2021-03-02 08:00:00", R_, 900), ("2021-03-02 10:55:00", R_, 400), ("2021-03-02 10:58:00", R_, 300),
          ("2021-03-02 11:01:00", R_, 200), ("2021-03-02 11:05:00", S_, 100)], []),
        ([("2021-03-02 08:00:00", S_, 900), ("2021-03-02 10:55:00", R_, 400), ("2021-03-02 10:58:00", R_, 300),
          ("2021-03-02 11:01:00", R_, 200), ("2021-03-02 11:05:00", S_, 100)], ["2021-03-02 11:05:00"]),
    ]
    for events, _ in cases:
        card = b.case()
        for k, (when, result, amt) in enumerate(events):
            b.add_tx(card, when, result, amt, trans_id=f"{card}-{k:02d}")
    got = times_by_passport(R.fraud_report(b.inputs([D1, D2]), NOW, (R.AMOUNT_PROBING,)))
    for i, (_, expected) in enumerate(cases):
        assert got.get(f"P{i + 1}", []) == [ts(t) for t in expected], i


def test_report_is_union_of_single_days(spark):
    b = CaseBuilder(spark)
    b.terminal("TA", "A")
    b.terminal("TB", "B")
    for i in range(3):
        card = b.case(passport_valid_to=D1, valid_to=D1, listed=(D1,))
        b.add_tx(card, f"2021-03-0{i + 1} 10:00:00", terminal="TA")
        b.add_tx(card, f"2021-03-0{i + 1} 10:30:00", terminal="TB")
    days = [D1, D2, D3]
    together = collections.Counter(R.fraud_report(b.inputs(days), NOW).collect())
    apart = collections.Counter()
    for d in days:
        apart.update(R.fraud_report(b.inputs([d]), NOW).collect())
    assert together == apart and sum(together.values()) > 0


def test_unknown_outcome_breaks_a_run(spark):
    b = CaseBuilder(spark)
    card = b.case()
    for k, (when, result, amt) in enumerate([
            ("2021-03-02 10:00:00", "REJECT", 500), ("2021-03-02 10:02:00", "REJECT", 400),
            ("2021-03-02 10:04:00", None, 300), ("2021-03-02 10:06:00", "REJECT", 200),
            ("2021-03-02 10:08:00", "REJECT", 150), ("2021-03-02 10:10:00", "SUCCESS", 100)]):
        b.add_tx(card, when, result, amt, trans_id=f"{card}-{k:02d}")
    assert R.fraud_report(b.inputs([D2]), NOW, (R.AMOUNT_PROBING,)).count() == 0
