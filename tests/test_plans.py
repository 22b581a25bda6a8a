"""Physical-plan checks: built-in expressions only, pruned and filtered scans, one scan where promised."""

from __future__ import annotations

import re

import pytest

from fraudlens.plans import audits, baseline, executive, merchant, scoring, wide


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        baseline.channel_share,
        scoring.customer_watchlist,
        merchant.merchant_risk,
        executive.account_actions,
    ],
)
def test_no_python_in_plans(wh, build):
    text = plan_of(build(wh))
    assert "PythonUDF" not in text and "EvalPython" not in text and "ArrowEvalPython" not in text


def test_signals_scan_the_fact_once(wh):
    text = plan_of(scoring.customer_risk_signals(wh))
    assert text.count("fact_transactions.parquet") == 1


def test_flagged_filter_reaches_the_scan(wh):
    text = plan_of(executive.fraud_type_impact(wh))
    assert "PushedFilters: [IsNotNull(is_flagged), EqualTo(is_flagged,1)]" in text


def test_scans_read_only_needed_columns(wh):
    text = plan_of(baseline.channel_share(wh))
    assert "ReadSchema: struct<customer_key:bigint,channel:string,amount_usd:decimal(12,2)>" in text


def test_investigation_runs_in_order_and_releases(spark):
    from fraudlens.plans.investigation import run_investigation
    from fraudlens.warehouse import open_warehouse

    from tests.conftest import sf_dir

    wh = open_warehouse(spark, sf_dir("0.001"), register=True)
    steps = run_investigation(wh).orderBy("step").collect()
    assert len(steps) == 22 and steps[0].analysis == "portfolio_stats" and steps[-1].analysis == "executive_kpis"
    assert all(s.row_count > 0 for s in steps)
    views = {t.name for t in spark.catalog.listTables()}
    assert "temp_customer_watchlist" not in views and "temp_fraud_summary" not in views


def test_command_line_lists_jobs(capsys):
    from fraudlens.__main__ import main

    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "customer_watchlist" in names and "stream_feed_ingest" in names


def test_command_line_writes_a_result(spark):
    import tempfile

    from fraudlens.__main__ import main

    from tests.conftest import sf_dir

    out = tempfile.mkdtemp(prefix="fl-test-cli-") + "/channel_share"
    assert main(["channel_share", sf_dir("0.001"), "--out", out, "--format", "json"]) == 0
    written = spark.read.json(out)
    assert written.count() >= 5 and "volume_pct" in written.columns


def test_repeated_rows_are_compared_only_where_they_meet(wh):
    text = plan_of(audits.dedup_transactions(wh))
    assert text.rindex("Aggregate") < text.index("Exchange")


def test_customers_are_not_copied_for_each_subtotal(wh):
    copying = [line for line in plan_of(executive.exposure_rollup(wh)).splitlines() if "Expand" in line]
    assert copying and not any("customer_key" in line for line in copying)


def test_customers_and_accounts_are_looked_up_per_pair(wh):
    assert re.search(r"Aggregate\(keys=\[account_key#\d+L, customer_key#\d+L\]", plan_of(wide.enrich_transactions(wh)))
