"""The set-based daily-run report against a brute-force replay, one day at a time."""

import collections
import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from cardwatch.functions import file_date
from cardwatch.operators import rules as R
from cardwatch.plans import queries as q
from cardwatch.plans.frames import date_frame
from cardwatch.plans.model import WarehouseModel
from cardwatch.sources.inputs import Inputs


@dataclasses.dataclass(frozen=True)
class InputsUntil(Inputs):
    """The inputs as a run on ``until`` saw them: only files dated up to that day."""

    until: dt.date = dt.date.max

    def feed_files(self):
        day = file_date("file_name")
        return super().feed_files().where(day.isNull() | (day <= F.lit(self.until)))


def test_set_based_daily_runs_equal_replay(spark, small_dir):
    days = sorted(r[0] for r in q.report_days(spark, small_dir).collect())[:8]
    together = q.daily_run_report_rows(spark, small_dir).where(F.to_date("event_dt").isin(days))
    replay = collections.Counter()
    for d in days:
        model = WarehouseModel(InputsUntil(spark, small_dir, until=d))
        rows = R.fraud_report(model.rule_inputs(date_frame(spark, [d])), q.REPORT_TIME)
        replay.update(tuple(r) for r in rows.collect())
    assert collections.Counter(tuple(r) for r in together.collect()) == replay
    assert sum(replay.values()) > 0
