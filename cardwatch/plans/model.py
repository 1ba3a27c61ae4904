"""The warehouse derived from raw inputs as one lazy DataFrame plan.

``WarehouseModel`` rebuilds every warehouse table from the raw feeds and
extracts without writing anything: the fact, the blacklist, the three type-1
dimensions and the terminal history. Load jobs write the same tables; this
model serves the read-only reports and audits, and lets Catalyst prune and
push filters through the whole chain.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch import schemas as S
from cardwatch.functions import clean_id
from cardwatch.operators import conform as C
from cardwatch.operators import merge as M
from cardwatch.operators.rules import RuleInputs
from cardwatch.plans.frames import date_frame
from cardwatch.sources import feeds
from cardwatch.sources.inputs import Inputs

FACT_COLUMNS = ("trans_id", "trans_date", "card_num", "oper_type", "amt", "oper_result", "terminal")
RULE_COLUMNS = ("trans_date", "card_num", "amt", "oper_result", "terminal")  # what the rules read of a transaction
LOAD_ORDER = ("file_dt", "file_name", "line_no")


def dimension_cards(extracts: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Card dimension; extract rows with a NULL account are rejected."""
    return M.scd1_merge(current, extracts.where(F.col("account_num").isNotNull()), S.CARD_KEY, S.CARD_TRACKED)


def dimension_accounts(extracts: DataFrame, current: DataFrame | None = None) -> DataFrame:
    return M.scd1_merge(current, extracts, S.ACCOUNT_KEY, S.ACCOUNT_TRACKED)


def dimension_clients(extracts: DataFrame, current: DataFrame | None = None) -> DataFrame:
    return M.scd1_merge(current, extracts, S.CLIENT_KEY, S.CLIENT_TRACKED)


def first_transactions(loadable_rows: DataFrame, order: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
    """One row per trans_id from its first loadable occurrence in load order, with the place of that (first_file_dt, ...)."""
    return M.first_occurrence(loadable_rows, "trans_id", order, FACT_COLUMNS[1:])


def blacklist_fact(conformed: DataFrame) -> DataFrame:
    """Distinct (passport_num, entry_dt) pairs of loadable blacklist rows."""
    return conformed.where(F.col("reason").isNull()).select("passport_num", "entry_dt").distinct()


class WarehouseModel:
    """All warehouse tables of one data folder.

    With ``persist`` (the default) the shared smaller tables (file catalog,
    blacklist, dimensions, history) are persisted (memory, spilling to disk)
    when first computed; a lost executor's blocks are recomputed from lineage.
    Transactions are not: plans read just the columns they need of them, and
    the rules go through the fact once.
    """

    def __init__(self, inputs: Inputs, persist: bool = True):
        self.inputs = inputs
        self.spark = inputs.spark
        self.persist = persist

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.persist(StorageLevel.MEMORY_AND_DISK) if self.persist else df

    @cached_property
    def feed_files(self) -> DataFrame:
        return self.inputs.feed_files()

    @cached_property
    def classified(self) -> DataFrame:
        return self._keep(feeds.classify_files(self.feed_files))

    @cached_property
    def headers(self) -> DataFrame:
        return self._keep(feeds.check_headers(self.classified, self.feed_files))

    def loadable_files(self, feed: str) -> DataFrame:
        return feeds.loadable_files(self.classified, self.headers, feed)

    @cached_property
    def conformed_transactions(self) -> DataFrame:
        return C.conform_transactions(self.inputs.card_transactions(), self.loadable_files(S.FEED_TRANSACTIONS))

    @cached_property
    def loadable_transactions(self) -> DataFrame:
        return C.loadable(self.conformed_transactions)

    @cached_property
    def repeat_marks(self) -> DataFrame:
        """Marks for the transaction ids that come more than once."""
        return self._keep(M.repeat_marks(self.inputs.card_transactions().select(clean_id("trans_id").alias("trans_id"))))

    def first_transactions(self, *columns: str) -> DataFrame:
        """One row per trans_id with these columns of its first loadable occurrence, and the place of that (first_file_dt, ...).

        Only rows whose id may come again are moved to be compared.
        """
        raw, files = self.inputs.card_transactions(), self.loadable_files(S.FEED_TRANSACTIONS)
        once, again = (C.conform_transactions(M.by_mark(raw, clean_id("trans_id"), self.repeat_marks, repeated), files)
                       for repeated in (False, True))
        once, again = (C.loadable_values(rows, ("trans_id", *columns, *LOAD_ORDER)) for rows in (once, again))
        return M.single_rows(once, "trans_id", LOAD_ORDER, columns).unionByName(
            M.first_occurrence(again, "trans_id", LOAD_ORDER, columns))

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_with(*FACT_COLUMNS[1:])

    def fact_with(self, *columns: str) -> DataFrame:
        """The fact with only these columns besides trans_id."""
        return self.first_transactions(*columns).select("trans_id", *columns)

    @cached_property
    def terminal_validation(self) -> DataFrame:
        files = self.classified.where(F.col("accepted") & (F.col("feed") == S.FEED_TERMINALS))
        return self._keep(C.validate_terminal_files(self.inputs.terminal_snapshots(), files, self.headers))

    @cached_property
    def accepted_snapshots(self) -> DataFrame:
        accepted = self.terminal_validation.where(F.col("status") == "accepted").select("file_name", "file_dt")
        return accepted.join(self.feed_files.select("file_name", "received_at"), "file_name")

    def snapshots_up_to(self, day: dt.date | None = None, order: tuple[str, ...] = ("file_dt",)) -> DataFrame:
        snaps = self.accepted_snapshots
        if day is not None:
            snaps = snaps.where(F.col("file_dt") <= F.lit(day))
        return M.number_snapshots(snaps, order)

    def history_of(self, snapshots: DataFrame) -> DataFrame:
        return M.scd2_apply(None, self.inputs.terminal_snapshots(), snapshots)

    @cached_property
    def history(self) -> DataFrame:
        return self._keep(self.history_of(self.snapshots_up_to()))

    @cached_property
    def conformed_blacklist(self) -> DataFrame:
        return self._keep(C.conform_blacklist(self.inputs.blacklist_entries(),
                                              self.loadable_files(S.FEED_BLACKLIST)))

    @cached_property
    def blacklist(self) -> DataFrame:
        return self._keep(blacklist_fact(self.conformed_blacklist))

    @cached_property
    def cards(self) -> DataFrame:
        return self._keep(dimension_cards(self.inputs.cards()))

    @cached_property
    def accounts(self) -> DataFrame:
        return self._keep(dimension_accounts(self.inputs.accounts()))

    @cached_property
    def clients(self) -> DataFrame:
        return self._keep(dimension_clients(self.inputs.cardholders()))

    @cached_property
    def report_days(self) -> DataFrame:
        return self._keep(feeds.report_days(self.classified, self.headers))

    def rule_inputs(self, days: DataFrame | None = None) -> RuleInputs:
        return RuleInputs(fact=self.fact_with(*RULE_COLUMNS), cards=self.cards, accounts=self.accounts, clients=self.clients,
                          blacklist=self.blacklist, history=self.history,
                          days=self.report_days if days is None else days)

    def days_frame(self, days) -> DataFrame:
        """A report_day frame from Python dates."""
        return date_frame(self.spark, days)
