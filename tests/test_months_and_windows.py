"""Tables written by month, and the windows over recent rows. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from fraudlens import schema as S
from fraudlens.operators.sequence import trailing_distinct
from fraudlens.plans import baseline, merchant, scoring
from fraudlens.sources import feed
from fraudlens.sources.tables import publish
from fraudlens.warehouse import open_warehouse, scratch_path
from tests.conftest import make_warehouse, txn
from tests.test_plans import plan_of


def test_fact_by_month_skips_files_and_keeps_every_row(spark, wh_odd):
    root = scratch_path(spark, "months")
    publish(spark, root, {name: wh_odd.table(name) for name in S.TABLE_ORDER})
    wh = open_warehouse(spark, root)
    assert wh.fact.schema == wh_odd.fact.schema and wh.fact.where("transaction_date is null").count() > 0
    assert wh.fact.exceptAll(wh_odd.fact).count() == 0 and wh_odd.fact.exceptAll(wh.fact).count() == 0

    first, last = dt.date(2024, 5, 10), dt.date(2024, 6, 2)
    may = wh.between(first, last)
    assert {f.split("month_of_file=")[1][:6] for f in map(lambda r: r.f, may.fact.selectExpr("input_file_name() f").distinct().collect())} == {"202405", "202406"}
    assert "PartitionFilters: [isnotnull(month_of_file" in plan_of(may.fact)
    want = wh_odd.between(first, last)
    assert baseline.portfolio_stats(may).collect() == baseline.portfolio_stats(want).collect()


def test_trailing_distinct_equals_brute_force_with_a_hot_entity(spark):
    draw = random.Random(1)
    start = dt.datetime(2024, 1, 1)
    rows = [(i, 1 if i % 2 else draw.randint(2, 9), start + dt.timedelta(seconds=draw.randint(0, 20_000)), draw.choice("abcdef")) for i in range(1200)]
    df = spark.createDataFrame(rows + rows[:50], "id long, who long, at timestamp_ntz, what string")
    found = trailing_distinct(df, "who", "at", "what", 60_000_000, "n", windows_per_slice=3).collect()
    near = lambda r: {s[3] for s in rows if s[1] == r[1] and 0 <= (r[2] - s[2]).total_seconds() <= 60}
    assert sorted((r.id, r.n) for r in found) == sorted((r[0], len(near(r))) for r in rows + rows[:50])


def test_compromise_at_the_moment_of_the_first_flag(spark):
    rows = [
        txn(1, 1, "2024-01-01 10:00:00", merchant_key=7), txn(2, 1, "2024-01-02 10:00:00", merchant_key=8),
        txn(3, 1, "2024-01-02 10:00:00", merchant_key=None, is_flagged=1), txn(4, 1, "2024-01-03 10:00:00", merchant_key=9),
        txn(5, 2, "2024-01-01 10:00:00", merchant_key=7), txn(5, 2, "2024-01-01 10:00:00", merchant_key=7),
        txn(6, 3, "2024-01-01 10:00:00", merchant_key=None), txn(7, 4, None, merchant_key=8, is_flagged=1),
    ]
    found = merchant.compromise_points(make_warehouse(spark, fact=rows)).collect()
    assert [tuple(r) for r in found] == [(7, None, 2, 1, Decimal("50.00"), Decimal("1.50"))]


def test_one_wrong_date_adds_one_day_to_the_history(spark):
    rows = [txn(1, 1, "2024-01-01 10:00:00"), txn(2, 2, "2024-01-05 10:00:00"), txn(3, 2, "9999-12-31 10:00:00")]
    found = scoring.watchlist_history(make_warehouse(spark, fact=rows)).collect()
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 5), dt.date(9999, 12, 31)]
    assert sorted((r.as_of_date, r.customer_key) for r in found) == [(days[0], 1), (days[1], 1), (days[1], 2), (days[2], 1), (days[2], 2)]


@pytest.mark.parametrize("quoted", ['""', ""])
def test_quoted_empty_feed_fields_are_null(spark, quoted):
    values = {"transaction_key": "5", "customer_key": quoted, "fraud_type": quoted}
    line = ",".join(values.get(name, "") for name in S.FACT_NAMES)
    lines = spark.createDataFrame([("f", 1, "header"), ("f", 2, line)], "file_name string, line_number long, line string")
    (row,) = feed.load_transaction_feed(lines).collect()
    assert row.transaction_key == 5 and row.customer_key is None and row.fraud_type is None
