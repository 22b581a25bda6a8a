"""Baseline analyses against their DuckDB check queries."""

from __future__ import annotations

from fraudlens.plans import baseline, check_sql

from tests.conftest import assert_same_rows


def test_channel_share_matches_duckdb(wh, duck):
    n = assert_same_rows(baseline.channel_share(wh), duck, check_sql("channel_share"))
    assert n >= 5


def test_channel_share_odd_rows(wh_odd, duck_odd):
    assert_same_rows(baseline.channel_share(wh_odd), duck_odd, check_sql("channel_share"))


def test_channel_share_sums_to_100(wh):
    rows = baseline.channel_share(wh).collect()
    assert abs(sum(r.transaction_pct for r in rows) - 100) <= len(rows) * 0.005 + 1e-9
