"""Dimension and fact maintenance as set-based plans.

Instead of applying extracts or snapshots one at a time, each merge orders a
key's rows by their extract or snapshot sequence with one window partitioned
by the key. A key holds at most one row per extract or snapshot, so no
partition grows with the data volume of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import schemas as S
from cardwatch.functions import ntz_literal
from cardwatch.operators.sizing import file_catalog

MARKS = 1 << 26  # places for marks of repeated keys


def any_differs(cols: Sequence[str], left: str = "", right: str = "_prev_") -> Column:
    """NULL-safe: true if any tracked column differs between two column sets."""
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(left + c).eqNullSafe(F.col(right + c))
    return out


def first_occurrence(rows: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of its first row in ``order``.

    Written as a min over a struct so the aggregation combines map-side; a
    key repeated many times never gathers its copies in one task.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in values])
    first = rows.groupBy(key).agg(F.min(packed).alias("_first"))
    return first.select(key, *[F.col(f"_first._v_{c}").alias(c) for c in values],
                        *[F.col(f"_first.{c}").alias(f"first_{c}") for c in order])


def repeat_marks(*tables: DataFrame) -> DataFrame:
    """Marks for the keys that come more than once in these one-column tables.

    A key's hash points to one of 2^26 marks, kept as numbers of 64 bits. So the
    result has at most a million rows for any input, and fits every task. A
    key that comes once can share the mark of another; rows are never taken for
    single ones by mistake. NULL keys are not marked.
    """
    hashes = [t.where(F.col(t.columns[0]).isNotNull()).select(F.xxhash64(t.columns[0]).alias("_hash")) for t in tables]
    # Moved before they are counted: few keys repeat, so counting ahead of the shuffle would only take memory.
    repeated = reduce(DataFrame.unionByName, hashes).repartition("_hash").groupBy("_hash").count().where("count > 1")
    return (repeated.groupBy(_mark_word("_hash").alias("_word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), _mark_bit("_hash"))).alias("_marks")))


def _mark_word(hashed: str) -> Column:
    return F.shiftright(F.col(hashed).bitwiseAND(MARKS - 1), 6)


def _mark_bit(hashed: str) -> Column:
    return F.col(hashed).bitwiseAND(63).cast("int")


def by_mark(rows: DataFrame, key: Column, marks: DataFrame, repeated: bool, or_where: Column | None = None) -> DataFrame:
    """The rows whose key has a mark (``repeated``), or those whose key surely comes once.

    Rows that fulfil ``or_where`` count as marked, whatever their key.
    """
    hit = F.coalesce(F.getbit("_marks", _mark_bit("_hash")), F.lit(0)) == 1
    if or_where is not None:
        hit = F.coalesce(or_where, F.lit(False)) | hit
    found = rows.withColumn("_hash", F.xxhash64(key)).withColumn("_word", _mark_word("_hash"))
    return found.join(F.broadcast(marks), "_word", "left").where(hit if repeated else ~hit).select(*rows.columns)


def single_rows(once: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``first_occurrence`` of rows whose key comes once: each row is the first."""
    return once.select(key, *values, *[F.col(c).alias(f"first_{c}") for c in order])


def failed_extracts(rows: DataFrame, key: str, extract_col: str = "extract_dt") -> DataFrame:
    """Extracts in which one key has two different rows (after removing identical repeats)."""
    return (rows.groupBy(extract_col, key).count().where("count > 1")
            .select(extract_col).distinct())


def scd1_merge(current: DataFrame | None, extracts: DataFrame, key: str, tracked: Sequence[str],
               extract_col: str = "extract_dt") -> DataFrame:
    """Type-1 dimension after applying extracts in ascending ``extract_col``.

    Each extract applies at its midnight T: a new key is inserted with
    create_dt T and NULL update_dt; a key whose tracked values differ
    (NULL-safe) is overwritten with update_dt T; absent keys keep their row.
    Identical repeated rows count once; an extract where one key has two
    different rows is skipped whole. ``current`` is the dimension so far
    (key, tracked..., create_dt, update_dt) or None for an empty start.
    """
    cols = [key, *tracked]
    rows = extracts.select(*cols, extract_col).distinct()
    bad = failed_extracts(rows, key, extract_col)
    rows = rows.join(file_catalog(bad), extract_col, "left_anti")
    incoming = rows.select(*cols, F.col(extract_col).cast("timestamp_ntz").alias("_t"),
                           F.lit(1).alias("_src"), F.lit(None).cast("timestamp_ntz").alias("create_dt"),
                           F.lit(None).cast("timestamp_ntz").alias("update_dt"))
    if current is not None:
        existing = current.select(*cols, F.lit(None).cast("timestamp_ntz").alias("_t"), F.lit(0).alias("_src"),
                                  "create_dt", "update_dt")
        incoming = existing.unionByName(incoming)
    w = Window.partitionBy(key).orderBy("_src", "_t")
    marked = incoming
    for c in tracked:
        marked = marked.withColumn(f"_prev_{c}", F.lag(c).over(w))
    marked = marked.withColumn("_has_prev", F.lag(F.lit(1)).over(w).isNotNull())
    changed = F.col("_has_prev") & any_differs(tracked)
    marked = marked.withColumn("_change_t", F.when((F.col("_src") == 1) & changed, F.col("_t")))
    order = F.struct("_src", "_t")
    agg = marked.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in tracked]), order).alias("_last"),
        F.min_by(F.coalesce("create_dt", "_t"), order).alias("create_dt"),
        F.max("_change_t").alias("_changed_at"),
        F.max_by("update_dt", order).alias("_update_dt"),
        F.max(F.col("_src") == 0).alias("_had_row"),
    )
    existing_update = F.when(F.col("_had_row"), F.col("_update_dt"))
    return agg.select(key, *[F.col(f"_last.{c}").alias(c) for c in tracked], "create_dt",
                      F.coalesce(F.col("_changed_at"), existing_update).alias("update_dt"))


def number_snapshots(snapshots: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sequence numbers 1..k for the snapshots to apply (one row per file, so one small sort)."""
    w = Window.orderBy(*order)
    return (snapshots.withColumn("seq", F.row_number().over(w))
            .withColumn("next_dt", F.lead("file_dt").over(w)))


def scd2_apply(history: DataFrame | None, rows: DataFrame, snapshots: DataFrame,
               key: str = S.TERMINAL_KEY, tracked: Sequence[str] = S.TERMINAL_TRACKED) -> DataFrame:
    """Type-2 history after applying full snapshots in sequence.

    ``snapshots`` has file_name, file_dt, seq (1..k in application order,
    empty snapshots included) and next_dt (date of snapshot seq+1).
    ``rows`` are the snapshot rows (file_name, key, tracked...). For each
    snapshot dated D: a listed key without an open version opens
    [D, OPEN]; a changed open version closes at D - 1 s and a new one opens;
    an open version whose key is not listed closes at D - 1 s with
    deleted_flg 1. Runs of consecutive snapshots with equal values
    (NULL-safe) form one version, so all snapshots apply in one pass.
    """
    open_end = ntz_literal(S.OPEN_END)
    snaps = snapshots.select("file_name", "file_dt", "seq", "next_dt")
    listed = (rows.select("file_name", key, *tracked).join(file_catalog(snaps), "file_name")
              .select(key, *tracked, "seq", F.col("file_dt").cast("timestamp_ntz").alias("_from")))
    closed = None
    if history is not None:
        is_open = F.col("effective_to") == open_end
        closed = history.where(~is_open)
        state = history.where(is_open).select(key, *tracked, F.lit(0).alias("seq"),
                                              F.col("effective_from").alias("_from"))
        listed = state.unionByName(listed)
    w = Window.partitionBy(key).orderBy("seq")
    marked = listed.withColumn("_prev_seq", F.lag("seq").over(w)).withColumn("_next_seq", F.lead("seq").over(w))
    for c in tracked:
        marked = marked.withColumn(f"_prev_{c}", F.lag(c).over(w))
    starts = (F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq") - 1) | any_differs(tracked))
    marked = marked.withColumn("_run", F.sum(starts.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = marked.groupBy(key, "_run").agg(
        F.min_by(F.struct("_from", *[F.col(c) for c in tracked]), "seq").alias("_first"),
        F.max("seq").alias("_last_seq"),
        F.max_by("_next_seq", "seq").alias("_after"),
    )
    nexts = file_catalog(snaps.select((F.col("seq") - 1).alias("_last_seq"), F.col("file_dt").alias("_end_dt")))
    runs = runs.join(nexts, "_last_seq", "left")
    ended = F.col("_end_dt").isNotNull()
    versions = runs.select(
        key, *[F.col(f"_first.{c}").alias(c) for c in tracked],
        F.col("_first._from").alias("effective_from"),
        F.when(ended, F.col("_end_dt").cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND"))
        .otherwise(open_end).alias("effective_to"),
        F.when(ended & (F.col("_after").isNull() | (F.col("_after") != F.col("_last_seq") + 1)), 1)
        .otherwise(0).cast("int").alias("deleted_flg"),
    )
    return versions if closed is None else closed.select(*versions.columns).unionByName(versions)


def snapshot_changes(rows: DataFrame, snapshots: DataFrame, key: str, tracked: Sequence[str],
                     first_seq: int = 1) -> DataFrame:
    """Tag each key of snapshot s against snapshot s-1: new, changed, same or gone.

    ``rows`` has file_name, key, tracked...; ``snapshots`` has file_name,
    file_dt and consecutive seq. Repeated identical rows count once; a key
    with several different rows in one snapshot compares as a set. Rows are
    reported for seq >= ``first_seq`` (1 compares the first with an empty one).
    """
    snaps = snapshots.select("file_name", "file_dt", "seq")
    values = F.array_sort(F.collect_set(F.struct(*[F.col(c) for c in tracked])))
    per_key = (rows.select("file_name", key, *tracked).join(file_catalog(snaps), "file_name")
               .groupBy(key, "seq").agg(values.alias("_vals")))
    w = Window.partitionBy(key).orderBy("seq")
    marked = (per_key.withColumn("_prev_seq", F.lag("seq").over(w))
              .withColumn("_prev_vals", F.lag("_vals").over(w))
              .withColumn("_next_seq", F.lead("seq").over(w)))
    present = marked.select(
        key, "seq",
        F.when(F.col("_prev_seq") != F.col("seq") - 1, "new").when(F.col("_prev_seq").isNull(), "new")
        .when(F.col("_vals").eqNullSafe(F.col("_prev_vals")), "same").otherwise("changed").alias("change"))
    # A key missing from the next snapshot is gone there; the inner join with
    # the snapshot list drops the "next" of the last snapshot.
    gone = (marked.where(F.col("_next_seq").isNull() | (F.col("_next_seq") != F.col("seq") + 1))
            .select(key, (F.col("seq") + 1).alias("seq"), F.lit("gone").alias("change")))
    tagged = present.unionByName(gone).where(F.col("seq") >= first_seq)
    return (tagged.join(file_catalog(snaps.select("seq", "file_dt")), "seq")
            .select(key, "file_dt", "change"))
