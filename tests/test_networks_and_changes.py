"""Propagated risk, linked identities, change dates and reach against brute force. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens import jobs
from fraudlens.plans import change_points, identities, network, reach, rules
from tests.conftest import data_root, make_warehouse, txn


def solved(rows):
    """Every node's score from the equations themselves."""
    ends = defaultdict(list)
    for account, merchant, flag in rows:
        ends["ACCOUNT", account].append((("MERCHANT", merchant), flag == 1))
        ends["MERCHANT", merchant].append((("ACCOUNT", account), flag == 1))
    at = {node: i for i, node in enumerate(ends)}
    left, right = np.eye(len(at)), np.zeros(len(at))
    for node, others in ends.items():
        for other, hit in others:
            left[at[node], at[other]] -= 0.5 / len(others)
            right[at[node]] += 0.5 * hit / len(others)
    score = np.linalg.solve(left, right)
    return {node: (len(ends[node]), sum(hit for _, hit in ends[node]), score[i]) for node, i in at.items()}


def test_risk_equals_the_solved_equations(spark):
    draw = random.Random(2)
    rows = [(draw.randint(1, 20), draw.randint(1, 8), draw.choice([0, 0, 0, 1, None])) for _ in range(60)]
    rows += [(100 + i // 2, 100 + (i + 1) // 2, int(i == 0)) for i in range(16)]  # risk travels a long way from one flag
    rows += [(200, 200, 0), (201, 200, None)]
    fact = [txn(i, account_key=a, merchant_key=m, is_flagged=f) for i, (a, m, f) in enumerate(rows)]
    fact += [txn(99, account_key=None, merchant_key=1, is_flagged=1), txn(99, account_key=1, merchant_key=None, is_flagged=1)]
    found = {(r.node_type, r.node_key): r for r in network.risk_propagation(make_warehouse(spark, fact=fact)).collect()}
    want = solved(rows)
    assert found.keys() == want.keys()
    for node, (n, hits, score) in want.items():
        assert (found[node].transactions, found[node].flagged) == (n, hits)
        assert found[node].risk_score == pytest.approx(score, rel=0.001, abs=1e-15)
    assert found["ACCOUNT", 201].risk_score == 0
    assert network.risk_propagation(make_warehouse(spark)).count() == 0


def apart(a, b):
    """0 for equal texts, 1 for texts one edit apart, else None."""
    if not a or not b or abs(len(a) - len(b)) > 1:
        return None
    if a == b:
        return 0
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return 1 if a[i + (len(a) == len(b)) :] == b[i + 1 :] else None


@pytest.mark.parametrize("crowd", [50, 3])
def test_linked_identities_equal_all_pairs(spark, crowd):
    draw = random.Random(3)

    def edited(text):
        i = draw.randrange(len(text) + 1)
        return draw.choice([text, text[:i] + text[i + 1 :], text[:i] + "ø" + text[i:], text[:i] + "x" + text[i + 1 :]])

    people = []
    for key in range(150):
        name, email, phone = draw.choice(["anna berg", "ana bergh", "li"]), draw.choice(["a@b.c", "anna@mail.example", "li@x.y"]), draw.choice(["5550100", "5550199"])
        people.append((key, *(draw.choice([edited(t), edited(edited(t)), None]) for t in (name, email, phone))))
    shown = [(k, n and f"  {n.upper().replace(' ', '   ')} ", e, p and f"+{p[:3]} {p[3:]}") for k, n, e, p in people]
    table = spark.createDataFrame(shown + shown[:3] + [(None, "li", "li@x.y", "5550100"), (900, " ", "", "-"), (901, " ", "", "-")], "customer_key long, full_name string, email string, phone string")
    digits = lambda p: p and "".join(c for c in p if c in "0123456789")
    want = set()
    for a, b in itertools.combinations(people, 2):
        edits = (apart(a[1] and a[1].strip(), b[1] and b[1].strip()), apart(a[2], b[2]), apart(digits(a[3]), digits(b[3])))
        if sum(e is not None for e in edits) >= 2:
            want.add((a[0], b[0], *edits))
    found = [tuple(r) for r in identities.linked_identities(table, crowd).collect()]
    assert len(want) > 100 and len(found) == len(set(found)) and set(found) == want


def best_split(rows):
    """The change date by trying every date."""
    logs = lambda part: [math.log(a) for _, a in part]
    error = lambda part: sum((x - sum(logs(part)) / len(part)) ** 2 for x in logs(part))
    tried = []
    for day in sorted({d for d, _ in rows}):
        early, late = [r for r in rows if r[0] < day], [r for r in rows if r[0] >= day]
        if min(len(early), len(late)) >= 3:
            tried.append((error(early) + error(late), day, len(early)))
    if not tried or len({a for _, a in rows}) < 2:
        return None
    limit = min(tried)[0] + 1e-9 * error(rows)
    left, day, early = min((t for t in tried if t[0] < limit), key=lambda t: t[1])
    return day, early, 100 * (1 - left / error(rows))


def test_change_dates_equal_trying_every_date(spark):
    draw = random.Random(4)
    fact, rows = [], defaultdict(list)
    for who in range(40):
        for _ in range(draw.randint(2, 25)):
            day = dt.date(2024, 1, 1) + dt.timedelta(days=draw.randint(0, 20))
            amount = 20 if who < 2 else draw.choice([10, 20, 40]) * (9 if who % 3 and day.day > 12 else 1)
            rows[who].append((day, amount))
            fact.append(txn(len(fact), who, f"{day} 10:00:00", str(amount)))
    rows[50] = [(dt.date(2024, 1, d), a) for d, a in enumerate([5, 9, 5, 5, 9, 5], 1)]  # one date only leaves three rows on each side
    fact += [txn(0, 50, f"{d} 00:00:00", str(a)) for d, a in rows[50]] + [txn(1, 3, None), txn(1, 3, amount="0.00"), txn(1, 3, amount=None)]
    found = {r.customer_key: (r.change_date, r.early_txn, float(r.explained_pct)) for r in change_points.spend_change_points(make_warehouse(spark, fact=fact)).collect()}
    want = {who: best_split(r) for who, r in rows.items() if best_split(r)}
    assert found.keys() == want.keys() and len(want) > 25
    for who, (day, early, explained) in want.items():
        assert found[who][:2] == (day, early) and found[who][2] == pytest.approx(explained, abs=0.006)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_is_close_to_exact_counts(spark, folder):
    root = f"{data_root()}/{folder}"
    found = {(r.merchant_key, r.from_month, r.to_month): (r.transactions, r.approx_customers) for r in jobs.reach_by_period(spark, root).collect()}
    months = defaultdict(lambda: defaultdict(list))
    for r in spark.read.parquet(f"{root}/fact_transactions.parquet").where("merchant_key is not null and transaction_date is not null").collect():
        months[r.merchant_key][r.transaction_date.replace(day=1)].append(r.customer_key)
    spans = {(m, a, b) for m, by in months.items() for a in by for b in by if a <= b}
    assert found.keys() == spans
    for m, a, b in spans:
        who = [c for month, cs in months[m].items() if a <= month <= b for c in cs]
        exact = len(set(who) - {None})
        n, customers = found[m, a, b]
        assert n == len(who) and abs(customers - exact) <= (0 if not exact else 2 if exact < 40 else 0.05 * exact)


def test_spans_read_the_summaries_alone(spark, wh):
    summaries = spark.createDataFrame(reach.monthly_reach(wh).limit(0).collect(), reach.monthly_reach(wh).schema)
    assert reach.reach_by_period(summaries).count() == 0


def test_an_account_freezes_at_the_limit_and_stays_frozen(spark):
    day = lambda d, hour=9: f"2024-01-{d:02d} {hour:02d}:00:00"
    fact = [txn(i, when=day(1, i), amount="1.00", account_key=1) for i in range(3)]
    fact += [txn(10 + i, when=day(2, i), amount="7142.86", account_key=1, is_flagged=1) for i in range(7)]  # 70%, and 50,000.02 in all
    fact += [txn(20, when=day(2, 6), amount=None, account_key=1, is_flagged=1), txn(21, when=day(3), amount="5.00", account_key=1, is_flagged=None)]
    fact += [txn(22, when=day(4), amount="6.00", account_key=1, is_flagged=1), txn(30, amount="49999.99", account_key=2, is_flagged=1)]
    (row,) = rules.freeze_backtest(make_warehouse(spark, fact=fact)).collect()
    assert [str(v) for v in row] == ["1", "2024-01-02 06:00:00", "8", "50000.02", "1", "6.00", "1", "5.00"]


def test_simple_rules_hide_longer_ones(spark):
    fact = [txn(i, channel="A", transaction_type="xy"[i % 2], is_flagged=int(i > 0)) for i in range(10)]
    fact += [txn(i, channel="B", transaction_type=None, is_flagged=int(i < 5)) for i in range(20)]
    found = rules.detection_rules(make_warehouse(spark, fact=fact)).select("channel", "transaction_type", "transactions", F.col("flagged_pct").cast("string")).collect()
    assert sorted(map(tuple, found), key=str) == [("A", None, 10, "90.00"), (None, "y", 5, "100.00")]
