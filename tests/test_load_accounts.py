"""What loads record and replace, worked out again row by row from the delivered data."""

from collections import Counter, defaultdict

import pytest

from cardwatch.operators import rules as R
from cardwatch.plans import job_queries as j
from cardwatch.plans import queries as q

from helpers import spark_bag


def compared(extracts, empty_first=False):
    """{(key, date): change} between neighbouring extracts {date: {key: values}}."""
    dates = sorted(extracts)
    before = dict(zip(dates[1:], dates)) | ({dates[0]: None} if empty_first else {})
    out = {}
    for date, previous in before.items():
        old, new = extracts.get(previous, {}), extracts[date]
        for key in old.keys() | new.keys():
            both = "same" if old.get(key) == new.get(key) else "changed"
            out[key, date] = "new" if key not in old else "gone" if key not in new else both
    return out


def test_extract_changes(spark, small_dir):
    tracked = {
        "cards": ("card_num", ["account"]), "accounts": ("account", ["valid_to", "client"]),
        "cardholders": ("client_id", ["last_name", "first_name", "patronymic", "date_of_birth", "passport_num", "passport_valid_to", "phone"])}
    want = {}
    for source, (key, columns) in tracked.items():
        extracts = defaultdict(dict)
        for r in spark.read.parquet(f"{small_dir}/{source}.parquet").collect():
            extracts[r.extract_dt][r[key]] = [r[c] for c in columns]
        want |= {(source, *k): change for k, change in compared(extracts).items()}
    found = q.extract_changes(spark, small_dir).collect()
    assert {(r.source, r.key_value, r.extract_dt): r.change for r in found} == want
    assert len(found) == len(want) and set(want.values()) == {"new", "gone", "changed", "same"}


def test_terminal_snapshot_changes(spark, small_dir):
    accepted = {r.file_name: r.file_dt for r in q.model(spark, small_dir).snapshots_up_to().collect()}
    snapshots = defaultdict(dict)
    for r in spark.read.parquet(f"{small_dir}/terminal_snapshots.parquet").collect():
        if r.file_name in accepted:
            snapshots[accepted[r.file_name]][r.terminal_id] = (r.terminal_type, r.terminal_city, r.terminal_address)
    found = q.terminal_snapshot_changes(spark, small_dir).collect()
    assert {(r.terminal_id, r.file_dt): r.change for r in found} == compared(snapshots, empty_first=True)


def test_every_line_of_a_file_is_accounted_for(spark, small_dir):
    lines = Counter(r.file_name for r in spark.read.parquet(f"{small_dir}/card_transactions.parquet").select("file_name").collect())
    m = q.model(spark, small_dir)
    good, first = m.loadable_transactions.select("file_dt", "file_name", "line_no", "trans_id").collect(), {}
    for r in sorted(good):
        first.setdefault(r.trans_id, r.file_name)
    loaded, usable = Counter(first.values()), Counter(r.file_name for r in good)
    found = q.load_audit_by_file(spark, small_dir).collect()
    assert sum(r.loaded for r in found) == len(first)
    for r in found:
        want = (lines[r.file_name] - usable[r.file_name], loaded[r.file_name], usable[r.file_name] - loaded[r.file_name])
        assert (r.lines, r.quarantined, r.loaded, r.repeats) == (lines[r.file_name], *(want if r.complete else (0, 0, 0)))


def test_ledger_after_a_run(spark, small_dir):
    m = q.model(spark, small_dir)
    old = m.inputs.load_ledger().collect()
    loads = {(feed, r.file_name): r.file_dt for feed in ("terminals", "passport_blacklist", "transactions") for r in m.loadable_files(feed).collect()}
    accepted = {r.file_name for r in m.snapshots_up_to().collect()}
    loads = {k: d for k, d in loads.items() if k[0] != "terminals" or k[1] in accepted}
    known = {(r.source_name, r.filename) for r in old}
    new = {(*k, d, "DONE", q.REPORT_TIME) for k, d in loads.items() if k not in known}
    found = Counter((r.source_name, r.filename, r.file_dt, r.status, r.processed_at) for r in j.record_loaded_files(spark, small_dir).collect())
    assert new and found == Counter(new) + Counter((r.source_name, r.filename, r.file_dt, r.status, r.processed_at) for r in old)


@pytest.mark.parametrize("job", [j.refresh_report_days, j.backfill_missing_reports])
def test_only_the_chosen_report_days_change(spark, small_dir, job):
    m = q.model(spark, small_dir)
    past = m.inputs.past_reports()
    refresh = job is j.refresh_report_days
    days = q.REFRESH_DAYS if refresh else [r[0] for r in q.missing_report_days(spark, small_dir).collect()]
    fresh = spark_bag(R.fraud_report(m.rule_inputs(m.days_frame(days)), q.REPORT_TIME))
    kept = Counter({row: n for row, n in spark_bag(past.select("event_dt", "passport", "fio", "phone", "event_type", "report_dt")).items()
                    if not refresh or row[0].date() not in days})
    assert fresh and kept and spark_bag(job(spark, small_dir)) == kept + fresh
