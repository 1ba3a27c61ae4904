"""Small warehouse states for rule tests: one card, account and client per case."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cardwatch import schemas as S
from cardwatch.operators.rules import RuleInputs

OPEN = S.OPEN_END


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


class CaseBuilder:
    def __init__(self, spark):
        self.spark = spark
        self.tx, self.cards, self.accounts, self.clients, self.blacklist, self.history = [], [], [], [], [], []
        self.n = 0

    def case(self, *, passport_valid_to=None, valid_to=None, listed=(), card_in_dim=True) -> str:
        self.n += 1
        card, acc, cli, pas = f"C{self.n}", f"A{self.n}", f"K{self.n}", f"P{self.n}"
        if card_in_dim:
            self.cards.append((card, acc, None, None))
        self.accounts.append((acc, valid_to, cli, None, None))
        self.clients.append((cli, f"Last{self.n}", "First", None, dt.date(1980, 1, 1), pas, passport_valid_to,
                             f"+0{self.n}", None, None))
        for d in listed:
            self.blacklist.append((pas, d))
        return card

    def add_tx(self, card: str, when: str, result: str = "SUCCESS", amt=None, terminal: str = "T0",
               trans_id: str | None = None) -> None:
        tid = trans_id or f"{card}-{len(self.tx):04d}"
        amount = None if amt is None else Decimal(str(amt)).quantize(Decimal("0.01"))
        self.tx.append((tid, ts(when), card, "PAYMENT", amount, result, terminal))

    def terminal(self, terminal_id: str, city, start: str = "2021-01-01 00:00:00") -> None:
        self.history.append((terminal_id, "POS", city, "addr", ts(start), OPEN, 0))

    def inputs(self, days) -> RuleInputs:
        sp = self.spark
        return RuleInputs(
            fact=sp.createDataFrame(self.tx, S.FACT_TRANSACTIONS),
            cards=sp.createDataFrame(self.cards, S.DIM_CARDS),
            accounts=sp.createDataFrame(self.accounts, S.DIM_ACCOUNTS),
            clients=sp.createDataFrame(self.clients, S.DIM_CLIENTS),
            blacklist=sp.createDataFrame(self.blacklist, S.FACT_BLACKLIST),
            history=sp.createDataFrame(self.history, S.TERMINAL_HISTORY),
            days=sp.createDataFrame([(d,) for d in days], "report_day date"))
