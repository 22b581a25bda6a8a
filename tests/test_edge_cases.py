"""Hand-built cases for thresholds, boundaries, ties and odd keys (all rows are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fraudlens.plans import baseline, behaviour, executive, merchant, scoring

from tests.conftest import make_warehouse, txn

D = Decimal


def test_integer_division_rates(spark):
    rows = [txn(1, merchant_key=7, is_flagged=1, is_off_hours=1), txn(2, merchant_key=7, is_flagged=1), txn(3, merchant_key=7)]
    wh = make_warehouse(spark, fact=rows, merchants=[{"merchant_key": 7, "merchant_name": "M", "is_shell_merchant": 0}])
    r = merchant.merchant_risk(wh).collect()[0]
    assert (r.flagged_rate_pct, r.off_hours_pct) == (D("0.00"), D("33.00"))
    e = merchant.merchant_risk_exact_rates(wh).collect()[0]
    assert (e.flagged_rate_pct, e.off_hours_pct) == (D("66.67"), D("33.33"))


def test_tier_severity_order(spark):
    wl = spark.createDataFrame(
        [(1, 4, "LOW"), (2, 35, "MEDIUM"), (3, 55, "HIGH"), (4, 80, "CRITICAL")],
        "customer_key bigint, total_risk_score int, risk_tier string",
    )
    tiers = [r.risk_tier for r in scoring.risk_tier_summary(wl).collect()]
    assert tiers == ["CRITICAL", "HIGH", "MEDIUM", "LOW"]


def test_idle_customer_counts_once(spark):
    custs = [{"customer_key": 1, "kyc_status": "Verified"}, {"customer_key": 2, "kyc_status": "Verified"}]
    wh = make_warehouse(spark, fact=[txn(1, customer=1), txn(2, customer=1)], customers=custs)
    assert baseline.kyc_distribution(wh).collect()[0].total_transactions == 3
    assert baseline.kyc_distribution_active_only(wh).collect()[0].total_transactions == 2


def _dates():
    return [
        {"date_key": 20240115, "year_number": 2024, "month_number": 1, "month_name": "January", "quarter_name": "Q1"},
        {"date_key": 20240215, "year_number": 2024, "month_number": 2, "month_name": "February", "quarter_name": "Q1"},
        {"date_key": 20240315, "year_number": 2024, "month_number": 3, "month_name": "March", "quarter_name": "Q1"},
    ]


def test_missing_month_and_zero_base(spark):
    wh = make_warehouse(
        spark, fact=[txn(1, date_key=20240115, amount="100.00"), txn(2, date_key=20240315, amount="150.00")], dates=_dates()
    )
    march = monthly(wh)[-1]
    assert (march.prevs_month_volume, march.mom_volume_change, march.mom_change_pct) == (D("100.00"), D("50.00"), D("50.00"))
    wh = make_warehouse(
        spark, fact=[txn(1, date_key=20240115, amount="0.00"), txn(2, date_key=20240215, amount="10.00")], dates=_dates()
    )
    assert monthly(wh)[-1].mom_change_pct is None


def monthly(wh):
    return baseline.monthly_trend(wh).collect()


def _six(gap_seconds, n=6):
    start = dt.datetime(2024, 3, 1, 9, 0, 0)
    return [
        txn(i + 1, when=(start + dt.timedelta(seconds=gap_seconds * i)).isoformat(sep=" "), amount="10.00")
        for i in range(n)
    ]


def test_hour_band_edges(spark):
    rows = [txn(i, transaction_hour=h) for i, h in enumerate([0, 1, 4, 5, 7, 8, 18, 19, None], start=1)]
    got = {r.time_window: r.total_transactions for r in baseline.time_window_activity(make_warehouse(spark, fact=rows)).collect()}
    assert got == {"Off_Hours [1AM-4AM]": 2, "Business_Hours [8AM-6PM]": 2, "Other Hours": 5}


def test_two_multipliers(spark):
    early = [txn(i, when=f"2024-02-{i:02d} 10:00:00", amount="100.00") for i in range(1, 5)]
    late = [txn(10 + i, when=f"2024-06-{i:02d} 10:00:00", amount="100.00") for i in range(1, 9)]
    wh = make_warehouse(spark, fact=early + late)
    assert behaviour.behavior_shift(wh).collect()[0].spend_multiplier == D("1.00")
    wl = scoring.customer_watchlist(wh).collect()[0]
    assert (wl.spend_multiplier, wl.spend_multiplier_score) == (D("2.00"), 10)
    wl3 = scoring.customer_watchlist(make_warehouse(spark, fact=early[:3] + late)).collect()[0]
    assert (wl3.spend_multiplier, wl3.spend_multiplier_score) == (None, 0)


def test_two_freeze_rules(spark):
    rows = [txn(i, account_key=5, is_flagged=1, amount="30000.00") for i in (1, 2)]
    wh = make_warehouse(spark, fact=rows)
    assert executive.account_actions(wh).count() == 0
    kpis = dict(executive.executive_kpis(wh).collect())
    assert kpis["ACCOUNTS RECOMMENDED FOR FREEZE"] == "1"


def test_nothing_flagged(spark):
    wh = make_warehouse(spark, fact=[txn(1), txn(2)])
    assert executive.fraud_summary(wh).collect()[0].flagged_volume is None
    assert merchant.channel_risk(wh).collect()[0].flagged_volume == D("0.00")
    kpis = executive.executive_kpis(wh).collect()
    assert [k.metric for k in kpis] == [
        "TOTAL TRANSACTIONS REVIEWED",
        "TOTAL FRAUD EXPOSURE (USD)",
        "FRAUD RATE (%)",
        "ACCOUNTS RECOMMENDED FOR FREEZE",
    ]
    assert kpis[1].value is None


def test_null_multiplier_sorts_first(spark):
    zero = [txn(i, customer=1, when=f"2024-02-{i:02d} 10:00:00", amount="0.00") for i in range(1, 4)]
    late = [txn(10 + i, customer=1, when=f"2024-06-{i:02d} 10:00:00", amount="5.00") for i in range(1, 4)]
    other = [txn(20 + i, customer=2, when=f"2024-02-{i:02d} 10:00:00", amount="1.00") for i in range(1, 4)]
    other += [txn(30 + i, customer=2, when=f"2024-06-{i:02d} 10:00:00", amount="9.00") for i in range(1, 4)]
    first = behaviour.behavior_shift(make_warehouse(spark, fact=zero + late + other)).first()
    assert (first.customer_key, first.spend_multiplier) == (1, None)


def test_orphan_merchants_form_one_group(spark):
    rows = [txn(1, merchant_key=900), txn(2, merchant_key=901), txn(3, merchant_key=7)]
    wh = make_warehouse(spark, fact=rows, merchants=[{"merchant_key": 7, "merchant_name": "M", "is_shell_merchant": 1}])
    out = {r.merchant_key: (r.total_transactions, r.is_shell_merchant) for r in merchant.merchant_risk(wh).collect()}
    assert out == {None: (2, "No"), 7: (1, "Yes")}


def test_null_customer_scores_26(spark):
    rows = [txn(i, customer=None, merchant_key=7, is_off_hours=1) for i in range(1, 4)]
    wh = make_warehouse(spark, fact=rows, merchants=[{"merchant_key": 7, "is_shell_merchant": 1}])
    r = scoring.customer_watchlist(wh).collect()[0]
    assert (r.customer_key, r.total_risk_score, r.shell_rate_pct) == (None, 26, None)


def test_score_range(spark):
    calm = [txn(i, customer=1, when=f"2024-03-{i:02d} 10:00:00") for i in range(1, 3)]
    early = [txn(10 + i, customer=2, when=f"2024-02-{i:02d} 02:00:00", amount="1.00", merchant_key=7, location_key=3,
                 is_off_hours=1) for i in range(1, 5)]
    late = [txn(20 + i, customer=2, when=f"2024-06-{i:02d} 02:00:00", amount="100.00", merchant_key=7, location_key=3,
                is_off_hours=1) for i in range(1, 5)]
    wh = make_warehouse(
        spark,
        fact=calm + early + late,
        customers=[{"customer_key": 1, "kyc_status": "Verified"}, {"customer_key": 2, "kyc_status": "Expired"}],
        merchants=[{"merchant_key": 7, "is_shell_merchant": 1}],
        locations=[{"location_key": 3, "country": "X", "is_high_risk_country": 1}],
    )
    got = {r.customer_key: (r.total_risk_score, r.risk_percentile) for r in scoring.customer_watchlist(wh).collect()}
    assert got == {1: (4, D("0.00")), 2: (100, D("100.00"))}


def test_rounding_cases(spark):
    rows = [txn(i, is_flagged=1 if i <= 23 else 0) for i in range(1, 161)]
    assert executive.fraud_summary(make_warehouse(spark, fact=rows)).collect()[0].flagged_pct == D("14.38")
    cents = [txn(i, amount="0.01") for i in range(1, 10_001)] + [txn(20_000 + i, amount="0.00") for i in range(1, 10_002)]
    assert baseline.portfolio_stats(make_warehouse(spark, fact=cents)).collect()[0].avg_transaction_amount == D("0.00")
    exposure = [txn(1, is_flagged=1, amount="1234.50")]
    kpis = dict(executive.executive_kpis(make_warehouse(spark, fact=exposure)).collect())
    assert kpis["TOTAL FRAUD EXPOSURE (USD)"] == "$1,235"


def test_channel_shift_bounds(spark):
    def rows(customer, early_channels, late_channels, start):
        out = []
        for i, ch in enumerate(early_channels):
            out.append(txn(start + i, customer=customer, when=f"2024-02-{i + 1:02d} 10:00:00", channel=ch))
        for i, ch in enumerate(late_channels):
            out.append(txn(start + 50 + i, customer=customer, when=f"2024-06-{i + 1:02d} 10:00:00", channel=ch))
        return out

    fact = rows(1, ["POS"] * 3, ["POS"] * 4, 100) + rows(2, ["POS"] * 3, ["ATM", "Web Banking", "ATM"], 200)
    fact += rows(3, ["POS", "ATM", "ATM", "ATM"], ["POS", "POS", "ATM", "ATM"], 300)
    got = {r.customer_key: (r.channel_shift_pct, r.late_new_channels) for r in behaviour.channel_switch_alerts(make_warehouse(spark, fact=fact)).collect()}
    assert got == {1: (D("0.00"), 0), 2: (D("100.00"), 2), 3: (D("25.00"), 0)}
