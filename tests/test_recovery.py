"""Stops part-way, changed files, kept results and awkward lines. All files and rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fraudlens import jobs, warehouse
from fraudlens import schema as S
from fraudlens.config import DEFAULT_ACTIONS
from fraudlens.plans import executive, investigation, rings, scoring
from fraudlens.sources import csv_load, lines
from fraudlens.sources.tables import publish
from fraudlens.streaming.ledger import BatchLedger
from fraudlens.warehouse import read_table
from tests.conftest import make_warehouse, sf_dir, txn
from tests.test_sources import MERCHANT_HEADER, _write


def half_written(folder):
    """What a stopped writer leaves: the folder and an unfinished file, without a success mark."""
    os.makedirs(f"{folder}/_temporary/0")


def test_load_after_a_half_written_manifest(spark):
    root = tempfile.mkdtemp(prefix="fl-test-stop-")
    csv = _write(root, "m.csv", [MERCHANT_HEADER + "\n", "1,A,Retail,0,Low,X\n"])
    csv_load.load_merchants(spark, csv, f"{root}/wh")
    half_written(f"{root}/wh/_manifests/0000000002")
    assert read_table(spark, f"{root}/wh", "dim_merchant").count() == 1
    csv = _write(root, "m2.csv", [MERCHANT_HEADER + "\n", "1,A,Retail,0,Low,X\n", "2,B,Retail,0,Low,X\n"])
    assert csv_load.load_merchants(spark, csv, f"{root}/wh").count() == 2
    assert csv_load.load_merchants(spark, csv, f"{root}/wh").count() == 2


def test_batch_after_a_half_written_marker(spark):
    root = tempfile.mkdtemp(prefix="fl-test-stop-")
    ledger = BatchLedger(spark, root)
    ledger.commit(0, {"n": spark.range(3)})
    half_written(f"{root}/_commits/000000000001-abc")
    assert not ledger.committed(1) and ledger.read("n", "id long").count() == 3
    for _ in range(2):  # the second time as a replay
        ledger.commit(1, {"n": spark.range(4)})
    assert ledger.read("n", "id long").count() == 7


def test_any_first_line_is_the_header_and_no_other(spark):
    root = tempfile.mkdtemp(prefix="fl-test-head-")
    csv = _write(root, "m.csv", ["Key, NAME,Category,Shell,Rating,Country\r\n", "1,A,Retail,2,Low,X\n"])
    assert csv_load.load_merchants(spark, csv, f"{root}/wh").first().is_shell_merchant == 2
    again = _write(root, "again.csv", [MERCHANT_HEADER + "\n", "1,A,Retail,0,Low,X\n", MERCHANT_HEADER + "\n"])
    with pytest.raises(csv_load.LoadError):
        csv_load.load_merchants(spark, again, f"{root}/wh")


@pytest.mark.parametrize(
    "line, fields",
    [
        ("a,b,c", ["a", "b", "c"]),
        ('a,"b,c",', ["a", "b,c", None]),
        ('a,b,c"', ["a", "b", "c"]),
        ('a,"b,c', ["a", "b,c"]),
        ('P"O"S,"say ""hi, you""",""', ["POS", 'say "hi, you"', ""]),
        ('"""",x\r', ['"', "x"]),
        ("", [None]),
        ('"' + "," * 50_000, ["," * 50_000]),
    ],
)
def test_quotes_are_read_from_the_left(spark, line, fields):
    raw = spark.createDataFrame([(line,)], "line string").select(lines.split_fields(F.col("line")).alias("f"))
    assert [r.v for r in raw.select(F.explode("f").alias("r")).select(lines.field_value(F.col("r")).alias("v")).collect()] == fields


def test_numbers_end_where_the_field_ends(spark):
    row = spark.createDataFrame([("1\r",)], "t string").select(lines.typed_value(F.col("t"), S.TABLES["dim_merchant"][0][0][1]).alias("n"))
    assert row.first().n is None


def test_changed_tables_change_the_watchlist(spark):
    root = tempfile.mkdtemp(prefix="fl-test-stale-")
    given = warehouse.open_warehouse(spark, sf_dir("0.001"), register=False)
    publish(spark, root, {name: given.table(name) for name in S.TABLE_ORDER})
    assert jobs.customer_watchlist(spark, root).count() > 1
    publish(spark, root, {"fact_transactions": given.fact.where("customer_key = 1000000")})
    assert [r.customer_key for r in jobs.customer_watchlist(spark, root).collect()] == [1000000]
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == 0


def test_release_leaves_no_files(spark):
    kept = warehouse.materialize(spark.range(5), "kept_numbers")
    folder = kept.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
    assert spark.table("kept_numbers").count() == 5 and os.path.exists(folder)
    warehouse.release(spark, "kept_numbers")
    assert not os.path.exists(folder) and not spark.catalog.tableExists("kept_numbers")


def test_only_one_process_may_use_a_local_folder():
    assert warehouse.runs_in_one_process("local[8]") and warehouse.runs_in_one_process("local")
    assert not any(map(warehouse.runs_in_one_process, ["local-cluster[2,1,1024]", "yarn", "spark://host:7077"]))


@pytest.fixture(scope="module")
def small(spark):
    """Customer 1 turns from calm to off-hours and high-risk activity; customer 2 stays calm."""
    calm = [txn(i, c, f"2024-03-0{d} 12:00:00", "10.00", account_key=c, merchant_key=1, location_key=1) for i, (c, d) in enumerate([(1, 1), (2, 1), (2, 3)])]
    wild = [txn(10 + i, 1, f"2024-06-0{i + 1} 02:00:00", "900.00", account_key=1, merchant_key=2, location_key=2, is_flagged=1, is_off_hours=1) for i in range(3)]
    return make_warehouse(
        spark, fact=calm + wild,
        customers=[{"customer_key": 1, "full_name": "A", "country": "Norway", "kyc_status": "Expired"}, {"customer_key": 2, "country": "Norway"}],
        merchants=[{"merchant_key": 1, "is_shell_merchant": 0}, {"merchant_key": 2, "is_shell_merchant": 1}],
        locations=[{"location_key": 1, "country": "Norway", "is_high_risk_country": 0}, {"location_key": 2, "country": "X", "is_high_risk_country": 1}],
        accounts=[{"account_key": 1, "customer_key": 1}, {"account_key": 2, "customer_key": 2}],
    )


def test_scores_and_what_is_built_on_them(small):
    # Customer 1: 75 % off-hours 25, too few rows for a spend multiplier 0, shell 75 % 20, high-risk 75 % 20, Expired 10.
    scores = {r.customer_key: (r.total_risk_score, r.risk_tier) for r in scoring.customer_watchlist(small).collect()}
    assert scores[1] == (75, "CRITICAL") and scores[2][1] == "LOW"
    backtest = {r.risk_tier: r for r in investigation.tier_flag_backtest(small).collect()}
    assert (backtest["CRITICAL"].flagged_customers, float(backtest["CRITICAL"].volume_share_pct)) == (1, 100.0)
    assert (backtest["LOW"].customers, backtest["LOW"].flagged_customers) == (1, 0)
    profile = {r.customer_key: r for r in investigation.customer_risk_profile(small).collect()}
    assert (profile[1].high_risk_countries, profile[1].flagged_transactions, float(profile[1].flagged_volume)) == (1, 3, 2700.0)
    assert profile[2].high_risk_countries == 0


def test_every_action_falls_in_a_tier(wh):
    overlap = investigation.tier_freeze_overlap(wh).collect()
    assert sum(r.pairs for r in overlap) == executive.account_pairs(wh, DEFAULT_ACTIONS).count() > 0
    assert {r.risk_tier for r in overlap} <= {"CRITICAL", "HIGH", "MEDIUM", "LOW"}


def test_history_ends_at_the_watchlist(small):
    history = scoring.watchlist_history(small).collect()
    days = sorted({r.as_of_date for r in history})
    assert len(days) == 5 and len(history) == 10  # both customers are present from the first day on
    latest = {r.customer_key: (r.total_risk_score, r.risk_tier) for r in history if r.as_of_date == days[-1]}
    assert latest == {r.customer_key: (r.total_risk_score, r.risk_tier) for r in scoring.customer_watchlist(small).collect()}
    assert len({r.total_risk_score for r in history if r.customer_key == 1}) > 1


def test_rings_of_shared_accounts(spark):
    uses = [(10, 1), (11, 1), (11, 2), (12, 2), (13, 3), (14, 14), (15, 14), (10, 10), (12, None), (99, 1)]  # account, customer
    wh = make_warehouse(
        spark, fact=[txn(i, c, account_key=a, amount="1.50") for i, (a, c) in enumerate(uses)] + [txn(90, 1, account_key=10, amount="1.50")],
        accounts=[{"account_key": a, "customer_key": a} for a in range(10, 16)],
    )
    found = {r.account_key: tuple(r)[1:5] + (float(r.ring_volume),) for r in rings.mule_account_rings(wh).collect()}
    assert found == {10: (10, 1, 3, 2, 7.5), 11: (10, 2, 3, 2, 7.5), 12: (10, 1, 3, 2, 7.5)}


def test_empty_fact_is_audited(spark):
    assert [r.total_rows for r in jobs.audits.orphan_key_audit(make_warehouse(spark)).collect()] == [0] * 5
