"""Analyses built on the rules agree with the report; snapshot and column checks on made-up rows."""

import datetime as dt
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cardwatch import schemas as S
from cardwatch.operators import rules as R
from cardwatch.operators.sequences import probing_tie_counts
from cardwatch.plans import audits as A
from cardwatch.plans import job_queries as j
from cardwatch.plans import queries as q
from cardwatch.plans.model import WarehouseModel

from rule_cases import CaseBuilder


@pytest.fixture(scope="module")
def report(spark, small_dir):
    return q.fraud_report_rows(spark, small_dir).collect()


def test_flagged_transactions_carry_every_report_row(spark, small_dir, report):
    found = q.flagged_transactions(spark, small_dir).collect()
    assert sum(r.hits for r in found) == len(report) > 0
    assert len({r.trans_id for r in found}) == len(found)
    assert {(r.trans_date, t) for r in found for t in r.event_types} == {(r.event_dt, r.event_type) for r in report}
    assert all(r.event_types == sorted(set(r.event_types)) for r in found)


def test_hit_rates_cover_every_day_and_rule(spark, small_dir):
    found = {(r.day, r.event_type): r for r in q.daily_rule_hit_rates(spark, small_dir).collect()}
    days = [r.report_day for r in q.report_days(spark, small_dir).collect()]
    assert found.keys() == {(d, label) for d in days for label in R.LABELS.values()}
    loaded = Counter(r.trans_date.date() for r in q.transaction_fact(spark, small_dir).collect())
    flagged = Counter((r.trans_date.date(), t) for r in q.flagged_transactions(spark, small_dir).collect() for t in r.event_types)
    for (day, label), row in found.items():
        assert (row.transactions, row.flagged) == (loaded[day], flagged[day, label])
        assert row.share == (flagged[day, label] / loaded[day] if loaded[day] else None)


def test_backtest_agrees_with_the_rules_at_their_own_limits(spark, small_dir, report):
    found = {(r.event_type, r.minutes, r.min_rows): r for r in q.backtest_rule_thresholds(spark, small_dir).collect()}
    assert len(found) == 13
    rows = Counter(r.event_type for r in report)
    assert found[S.LABEL_CITY_CHANGE, 60, None].hits == rows[S.LABEL_CITY_CHANGE] > 0
    assert found[S.LABEL_AMOUNT_PROBING, 20, 4].hits == rows[S.LABEL_AMOUNT_PROBING] > 0
    hits = [found[S.LABEL_CITY_CHANGE, m, None].hits for m in (15, 30, 60, 120)]
    assert hits == sorted(hits)
    pairs = q.with_terminal_city(q.transaction_fact(spark, small_dir), q.terminal_history(spark, small_dir)).alias("a")
    near = (F.col("a.card_num") == F.col("b.card_num")) & F.expr(
        "a.trans_date < b.trans_date and b.trans_date <= a.trans_date + interval 2 hours "
        "and to_date(a.trans_date) = to_date(b.trans_date) and coalesce(a.city, '?') <> coalesce(b.city, '?')")
    clients = q.transactions_with_client(spark, small_dir).select("trans_id")
    days = q.report_days(spark, small_dir)
    two_hours = (pairs.join(pairs.alias("b"), near).select("b.trans_id", "b.trans_date").join(clients, "trans_id")
                 .join(days, F.to_date("trans_date") == F.col("report_day")))
    assert found[S.LABEL_CITY_CHANGE, 120, None].hits == two_hours.count()


def test_terminals_on_arrival_refuse_older_snapshots(spark, small_dir):
    m = q.model(spark, small_dir)
    newest, taken = None, []
    for row in sorted(m.accepted_snapshots.collect(), key=lambda r: (r.received_at, r.file_dt)):
        if newest is None or row.file_dt >= newest:
            newest, taken = row.file_dt, [*taken, row.file_name]
    kept = m.snapshots_up_to().where(F.col("file_name").isin(taken)).drop("seq", "next_dt")
    expected = m.history_of(A.M.number_snapshots(kept, ("file_dt",)))
    found = j.ingest_terminals_on_arrival(spark, small_dir)
    assert Counter(found.collect()) == Counter(expected.select(found.columns).collect())


class MadeUpSnapshots:
    """Three made-up snapshots; the middle one has no rows."""

    def __init__(self, spark):
        rows = [("a", "t1", "Oslo", "x"), ("a", "t2", " ", None), ("a", "t3", "Bergen", "z"),
                ("b", "t1", "Oslo  ", "x"), ("b", "t2", None, None), ("b", "t3", "Bergen ost", "y"), ("b", "t4", "", "n"),
                ("d", "t1", "Oslo ", "q")]
        self.rows = spark.createDataFrame(rows, "file_name string, terminal_id string, terminal_city string, terminal_address string")
        self.files = spark.createDataFrame([(f, dt.date(2025, 9, k + 1), k + 1) for k, f in enumerate("abcd")], "file_name string, file_dt date, seq int")
        self.inputs = self

    def terminal_snapshots(self):
        return self.rows

    def snapshots_up_to(self):
        return self.files


def test_snapshot_quality_compares_with_the_snapshot_before(spark):
    found = {r.file_name: tuple(r)[2:] for r in A.snapshot_quality(MadeUpSnapshots(spark)).collect()}
    assert found == {"a": (1, 0, 0), "b": (2, 1, 1), "c": (0, 0, 0), "d": (0, 0, 0)}


def test_contract_violations_count_missing_and_long_values(spark, small_dir, monkeypatch):
    m = WarehouseModel(q.Inputs(spark, small_dir), persist=False)
    found = {(r.table_name, r.column_name, r.problem): r.rows for r in A.contract_violations(m).collect()}
    staged = m.conformed_transactions
    assert found.get(("card_transactions", "trans_date", "missing"), 0) == staged.where("trans_date is null").count() > 0
    assert all(n > 0 for n in found.values())
    monkeypatch.setitem(S.TEXT_WIDTHS, "cards", {"card_num": 3})
    cut = {(r.table_name, r.column_name): r.rows for r in A.contract_violations(m).where("problem = 'too_long'").collect()}
    assert cut["cards", "card_num"] == m.inputs.cards().where("length(rtrim(card_num)) > 3").count() > 0


def test_terminals_before_probing(spark, small_dir):
    begun = {}
    for run in q.probing_runs(spark, small_dir).collect():
        begun[run.card_num] = min(run.run_start, begun.get(run.card_num, run.run_start))
    cards, probed = {}, {}
    for t in q.transaction_fact(spark, small_dir).collect():
        if t.terminal is not None and t.card_num is not None:
            cards.setdefault(t.terminal, set()).add(t.card_num)
            if t.card_num in begun and t.trans_date < begun[t.card_num]:
                probed.setdefault(t.terminal, set()).add(t.card_num)
    found = q.terminals_before_probing(spark, small_dir).collect()
    assert probed and len(found) == len(cards)
    for row in found:
        n, early = len(cards[row.terminal]), len(probed.get(row.terminal, ()))
        assert (row.cards, row.probed_cards, row.share) == (n, early, early / n)


def test_false_city_alerts(spark, small_dir):
    """Counted again from the pairs, one by one."""
    days = {r.report_day for r in q.report_days(spark, small_dir).collect()}
    known = {r.trans_id for r in q.transactions_with_client(spark, small_dir).collect()}
    terminal = {r.trans_id: r.terminal for r in q.transaction_fact(spark, small_dir).collect()}
    want, pairs = {}, 0
    for p in q.city_change_pairs(spark, small_dir).collect():
        if p.trans_date2.date() not in days or p.trans_id2 not in known:
            continue
        pairs += 1
        ends = [(terminal[p.trans_id1], p.city1), (terminal[p.trans_id2], p.city2)]
        respelt = None not in (p.city1, p.city2) and p.city1.strip().lower() == p.city2.strip().lower()
        for t in {t for t, _ in ends}:
            counts = want.setdefault(t, [0, 0, 0])
            counts[0] += 1
            counts[1] += (t, None) in ends
            counts[2] += respelt
    found = {r.terminal: [r.alerts, r.unknown_city, r.respelt] for r in q.false_city_alerts(spark, small_dir).collect()}
    assert found == want
    assert pairs == q.rule_city_change(spark, small_dir).count() > 0


def test_rules_go_through_the_fact_once(spark, tmp_path):
    b = CaseBuilder(spark)
    b.add_tx(b.case(), "2021-03-01 10:00:00")
    b.terminal("T0", "Oslo")
    inputs = b.inputs([dt.date(2021, 3, 1)])
    inputs.fact.write.parquet(f"{tmp_path}/fact")
    report = R.fraud_report(replace(inputs, fact=spark.read.parquet(f"{tmp_path}/fact")), dt.datetime(2021, 3, 2))
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_run_ends_of_several_settings_are_counted_in_one_pass(spark):
    day = dt.date(2021, 3, 1)
    rows = spark.createDataFrame([("c", day, 5, True, False), ("c", day, 5, True, True), ("c", day, 9, False, True)],
                                 "card_num string, _eval date, _us bigint, short boolean, long boolean")
    counted = probing_tie_counts(rows, {"n_short": "short", "n_long": "long"})
    assert sorted((r._us, r.n_short, r.n_long) for r in counted.collect()) == [(5, 2, 1), (5, 2, 1), (9, 0, 1)]
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1


def test_window_rules_pass_each_cards_day_four_times(spark, small_dir):
    counted = R.rule_counts(q.model(spark, small_dir).rule_inputs())
    plan = counted._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0]
    assert plan.count("Window [") == 4
