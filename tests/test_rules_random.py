"""Window rules against a brute-force evaluation on random busy cards."""

import collections
import datetime as dt
import random

from cardwatch import schemas as S
from cardwatch.operators import rules as R

from rule_cases import CaseBuilder

DAYS = [dt.date(2021, 3, 1), dt.date(2021, 3, 2), dt.date(2021, 3, 3)]
NOW = dt.datetime(2021, 3, 10)


def random_events(rng, n):
    """Bursts of falling amounts and random noise, dense around midnights and hour edges."""
    out, t = [], dt.datetime(2021, 2, 28, 22, 0, 0)
    while len(out) < n:
        t += dt.timedelta(seconds=rng.choice([1, 30, 90, 240, 400, 1300, 3500, 4000]))
        if rng.random() < 0.3:
            amt = rng.randint(300, 900)
            for k in range(rng.randint(2, 5)):
                out.append((t, "REJECT", amt))
                t += dt.timedelta(seconds=rng.choice([0, 60, 200, 300]))
                amt -= rng.randint(0, 120)
            out.append((t, rng.choice(["SUCCESS", "SUCCESS", "REJECT", None]), max(amt - 10, 1)))
        else:
            out.append((t, rng.choice(["SUCCESS", "REJECT", "PENDING", None]), rng.choice([None, 50, 100, 200])))
    return out


def brute_city(tx, days):
    hits = collections.Counter()
    for t2 in tx:
        if t2["ts"].date() not in days:
            continue
        n = sum(1 for t1 in tx if t1["card"] == t2["card"] and t1["ts"].date() == t2["ts"].date()
                and t1["ts"] < t2["ts"] <= t1["ts"] + dt.timedelta(hours=1)
                and (t1["city"] or "?") != (t2["city"] or "?"))
        hits[(t2["ts"], t2["card"])] += n
    return +hits


def brute_probing(tx, days):
    hits = collections.Counter()
    for d in days:
        start = dt.datetime.combine(d, dt.time()) - dt.timedelta(minutes=20)
        end = dt.datetime.combine(d, dt.time()) + dt.timedelta(days=1)
        for card in {t["card"] for t in tx}:
            rows = sorted((t for t in tx if t["card"] == card and start <= t["ts"] < end),
                          key=lambda t: (t["ts"], t["id"]))
            runs, cur = [], []
            for r in rows:
                p = cur[-1] if cur else None
                if p and p["res"] == "REJECT" and r["amt"] is not None and p["amt"] is not None and r["amt"] < p["amt"]:
                    cur.append(r)
                else:
                    if cur:
                        runs.append(cur)
                    cur = [r]
            if cur:
                runs.append(cur)
            for run in runs:
                last = run[-1]
                if (len(run) >= 4 and all(x["res"] == "REJECT" for x in run[:-1]) and last["res"] == "SUCCESS"
                        and last["ts"] - run[0]["ts"] <= dt.timedelta(minutes=20) and last["ts"].date() == d):
                    for t in tx:
                        if t["card"] == card and t["ts"] == last["ts"]:
                            hits[(t["ts"], card)] += 1
    return hits


def test_window_rules_match_brute_force(spark):
    for seed in (1, 2, 3):
        rng = random.Random(seed)
        b = CaseBuilder(spark)
        for tid, city in (("TA", "A"), ("TB", "B"), ("TC", None)):
            b.terminal(tid, city)
        tx = []
        for c in range(3):
            card = b.case()
            for k, (ts, res, amt) in enumerate(random_events(rng, 160)):
                term = rng.choice(["TA", "TA", "TB", "TC", "TX"])
                tid = f"{card}-{k:04d}"
                b.add_tx(card, ts.isoformat(sep=" "), res, amt, terminal=term, trans_id=tid)
                tx.append({"card": card, "id": tid, "ts": ts, "res": res, "amt": amt,
                           "city": {"TA": "A", "TB": "B"}.get(term)})
        report = R.fraud_report(b.inputs(DAYS), NOW, (R.CITY_CHANGE, R.AMOUNT_PROBING)).collect()
        card_of = {f"P{i + 1}": f"C{i + 1}" for i in range(3)}
        got = {label: collections.Counter((r.event_dt, card_of[r.passport]) for r in report if r.event_type == label)
               for label in (S.LABEL_CITY_CHANGE, S.LABEL_AMOUNT_PROBING)}
        assert got[S.LABEL_CITY_CHANGE] == brute_city(tx, set(DAYS)), seed
        assert got[S.LABEL_AMOUNT_PROBING] == brute_probing(tx, DAYS), seed
        assert sum(got[S.LABEL_AMOUNT_PROBING].values()) > 0
