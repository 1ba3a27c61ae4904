"""Per-card sequence logic of the city-change and amount-probing rules.

Both rules judge one calendar day of a card and look back a bounded time along
its transactions. Rows are split by (card, evaluation day): each row serves its
own day and, in the last minutes before midnight, the next day too. Every
look-back so stays inside one partition, and a heavily used card spreads over
as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardwatch import schemas as S
from cardwatch.functions import MICROS_PER_HOUR, city_key, epoch_micros

PROBING_SPAN_MICROS = 20 * 60 * 1_000_000
PROBING_MIN_ROWS = 4
CITY_WINDOW_MICROS = MICROS_PER_HOUR
_DAY_MICROS = 24 * MICROS_PER_HOUR


def card_days(rows: DataFrame, days: DataFrame, span_micros: int = 0,
              known_on: Callable[[Column], Column] = lambda day: day) -> DataFrame:
    """``rows`` keyed by (card_num, _eval), the report day on which each counts.

    ``rows`` has card_num, trans_date and ``visible_from`` (date from which the
    row is loaded, NULL for always). A row counts on its own day, where
    ``_primary`` is true, and on the next day if that begins within
    ``span_micros``; each only if it is a report day by which the row is
    visible. A report day is judged with what was loaded by the date that
    ``known_on`` gives for it. Adds ``_us``, the epoch microseconds of the row, and ``_own``, 1 on primary rows.
    """
    day = F.to_date("trans_date")
    served = F.array(day)
    if span_micros:
        served = F.array_distinct(F.array(day, F.to_date(F.col("trans_date") + F.expr(f"INTERVAL {span_micros // 1_000_000} SECONDS"))))
    report_days = F.broadcast(days.select(F.col("report_day").alias("_eval")).distinct())
    return (rows.withColumn("_eval", F.explode(served)).join(report_days, "_eval", "left_semi")
            .where(F.col("visible_from").isNull() | (F.col("visible_from") <= known_on(F.col("_eval"))))
            .repartition("card_num", "_eval")  # before columns are added, so that these are not moved
            .transform(_with_group)
            .withColumns({"_primary": F.col("_eval") == day, "_own": F.when(F.col("_eval") == day, 1),
                          "_us": epoch_micros("trans_date")}))


def _with_group(rows: DataFrame) -> DataFrame:
    """Add ``_group``, a hash of card and day that leads the sort keys: card numbers begin alike, so comparing them is slow."""
    return rows if "_group" in rows.columns else rows.withColumn("_group", F.xxhash64("card_num", "_eval"))


def _card_day(*keys: str) -> WindowSpec:
    return Window.partitionBy("_group", "card_num", "_eval", *keys)


def _up_to(micros_before: int, *keys: str) -> WindowSpec:
    """Rows of the card's day, and of equal ``keys``, that are at least ``micros_before`` older than the current one."""
    return _card_day(*keys).orderBy("_us").rangeBetween(Window.unboundedPreceding, -micros_before)


def city_change_counts(rows: DataFrame, windows: dict[str, int] | None = None) -> DataFrame:
    """Add ``n_city``: earlier same-day rows of the card within one hour in another city.

    ``windows`` names other columns and the microseconds each looks back. Rows within a window are all earlier rows
    less those before it. Both are running counts, so a busy card costs no more per row than a quiet one.
    """
    def within(micros: int, *keys: str) -> Column:
        return F.count("_own").over(_up_to(1, *keys)) - F.count("_own").over(_up_to(micros + 1, *keys))

    windows = windows or {"n_city": CITY_WINDOW_MICROS}
    rows = rows.withColumn("_city_key", city_key("city")).withColumns({f"_all_{name}": within(m) for name, m in windows.items()})
    rows = rows.withColumns({name: (F.col(f"_all_{name}") - within(m, "_city_key")).cast("int") for name, m in windows.items()})
    return rows.drop("_city_key", *[f"_all_{name}" for name in windows])


def probing_ends(rows: DataFrame, span_micros: int = PROBING_SPAN_MICROS,
                 min_rows: int = PROBING_MIN_ROWS) -> DataFrame:
    """Mark amount-probing run ends on primary rows.

    Per card and evaluation day d (the day of the run's last row) runs form
    over rows with d - 20 min <= trans_date, ordered by (trans_date,
    trans_id): a row continues the run when the previous row is a REJECT
    with a strictly larger non-NULL amount. A run qualifies with at least
    ``min_rows`` rows, a final SUCCESS and a span of at most 20 minutes.
    Adds _run_end (bool), _run_start (timestamp), _run_rows.
    """
    w = _card_day().orderBy("_us", "trans_id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    window_start = F.datediff("_eval", F.lit("1970-01-01")) * F.lit(_DAY_MICROS) - F.lit(span_micros)
    continues = F.coalesce((F.lag("oper_result").over(w) == S.REJECT) & (F.col("amt") < F.lag("amt").over(w))
                           & (F.lag("_us").over(w) >= window_start), F.lit(False))
    marked = rows.withColumn("_rn", F.row_number().over(w)).withColumn("_is_start", ~continues & (F.col("_us") >= window_start))
    marked = marked.withColumns({name: F.max(F.when(F.col("_is_start"), F.col(c))).over(upto)
                                 for name, c in (("_start_rn", "_rn"), ("_run_start", "trans_date"))})
    run_rows = F.col("_rn") - F.col("_start_rn") + 1
    is_end = (F.col("_primary") & (F.col("oper_result") == S.SUCCESS) & (run_rows >= min_rows)
              & (F.col("_us") - epoch_micros("_run_start") <= span_micros))
    return (marked.withColumn("_run_end", F.coalesce(is_end, F.lit(False)))
            .withColumn("_run_rows", run_rows.cast("bigint")).drop("_rn", "_is_start", "_start_rn"))


def probing_tie_counts(marked: DataFrame, ends: Mapping[str, str] = MappingProxyType({"n_probe": "_run_end"})) -> DataFrame:
    """Add ``n_probe``: how many qualifying runs of the card end at exactly the row's time.

    ``ends`` names other columns to add, each with the boolean column that marks its
    run ends. All are counted in one pass.
    """
    found = {name: F.when(F.col(end), F.lit(1)) for name, end in ends.items()}
    return _with_group(marked).withColumns({name: (F.count(end).over(_up_to(0)) - F.count(end).over(_up_to(1))).cast("int")
                               for name, end in found.items()})
