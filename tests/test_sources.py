"""CSV loads, publishing and the delivery feed, on small files the tests write (all made up)."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.sources import csv_load, feed
from fraudlens.warehouse import open_warehouse, read_feed_lines, read_table

from tests.conftest import sf_dir

MERCHANT_HEADER = "merchant_key,merchant_name,merchant_category,is_shell_merchant,risk_rating,country"


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(lines))
    return path


def test_round_trip_keeps_text_nulls_and_quotes(spark):
    root = tempfile.mkdtemp(prefix="fl-test-load-")
    lines = [
        MERCHANT_HEADER + "\n",
        '1,"Smith & Sons, Ltd",Retail,0,Low,Norway\n',
        '2,"Quote ""Q"" Shop",Retail,0,,  Spain \r\n',
        '3,"",Shell Merchant,1,High,\n',
    ]
    csv = _write(root, "m.csv", lines)
    out = csv_load.load_merchants(spark, csv, f"{root}/wh").orderBy("merchant_key").collect()
    assert [r.merchant_name for r in out] == ["Smith & Sons, Ltd", 'Quote "Q" Shop', ""]
    assert out[1].risk_rating is None and out[1].country == "  Spain "
    assert out[2].country is None and out[2].is_shell_merchant == 1


def test_bad_file_keeps_previous_table(spark):
    root = tempfile.mkdtemp(prefix="fl-test-load-")
    good = _write(root, "good.csv", [MERCHANT_HEADER + "\n", "1,A,Retail,0,Low,X\n"])
    csv_load.load_merchants(spark, good, f"{root}/wh")
    bad_lines = {
        "type": "x1,B,Retail,0,Low,X\n",
        "flag": "2,B,Retail,yes,Low,X\n",
        "length": "2,B,Retail,0,TooLongRating,X\n",
        "fields": "2,B,Retail,0,Low\n",
    }
    for reason, line in bad_lines.items():
        bad = _write(root, f"bad-{reason}.csv", [MERCHANT_HEADER + "\n", "1,A,Retail,0,Low,X\n", line])
        with pytest.raises(csv_load.LoadError):
            csv_load.load_merchants(spark, bad, f"{root}/wh")
        assert [r.merchant_name for r in read_table(spark, f"{root}/wh", "dim_merchant").collect()] == ["A"]


def test_repeated_dimension_key_rejected(spark):
    root = tempfile.mkdtemp(prefix="fl-test-load-")
    dup = _write(root, "dup.csv", [MERCHANT_HEADER + "\n", "1,A,Retail,0,Low,X\n", "1,B,Retail,0,Low,Y\n"])
    with pytest.raises(csv_load.LoadError) as err:
        csv_load.load_merchants(spark, dup, f"{root}/wh")
    assert err.value.problems[0].repeated_keys == 1


def test_repeated_fact_rows_are_kept(spark):
    root = tempfile.mkdtemp(prefix="fl-test-load-")
    header = ",".join(S.FACT_NAMES) + "\n"
    line = "5,TXN5,1,2,3,4,20240301,2024-03-01 10:00:00.5,2024-03-01,10,Payment,POS,1.005,USD,0,,0,Completed\n"
    out = csv_load.load_transactions(spark, _write(root, "f.csv", [header, line, line]), f"{root}/wh").collect()
    assert len(out) == 2 and out[0].amount_usd == Decimal("1.01")


def test_refresh_replaces_all_tables_or_none(spark):
    root = tempfile.mkdtemp(prefix="fl-test-refresh-")
    wh = open_warehouse(spark, sf_dir("0.001"), register=False)
    paths = {}
    for name in S.TABLE_ORDER:
        folder = f"{root}/csv/{name}"
        wh.table(name).coalesce(1).write.option("header", True).option("escape", '"').option(
            "ignoreLeadingWhiteSpace", False
        ).option("ignoreTrailingWhiteSpace", False).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(folder)
        paths[name] = folder
    counts = {r.table_name: r.row_count for r in csv_load.refresh_warehouse(spark, paths, f"{root}/wh").collect()}
    assert counts == {name: wh.table(name).count() for name in S.TABLE_ORDER}
    loaded = open_warehouse(spark, f"{root}/wh", register=False)
    for name in S.TABLE_ORDER:
        assert loaded.table(name).exceptAll(wh.table(name)).count() == 0
    broken = dict(paths, dim_location=_write(root, "loc.csv", ["location_key,country,city,region,is_high_risk_country\n", "x,A,B,C,1\n"]))
    with pytest.raises(csv_load.LoadError):
        csv_load.refresh_warehouse(spark, broken, f"{root}/wh")
    again = open_warehouse(spark, f"{root}/wh", register=False)
    assert again.location.count() == wh.location.count() and again.fact.count() == wh.fact.count()


def test_create_warehouse_declares_66_columns(spark):
    root = tempfile.mkdtemp(prefix="fl-test-create-")
    cols = csv_load.create_warehouse(spark, f"{root}/wh")
    assert cols.count() == 66
    types = {(r.table_name, r.column_name): r.data_type for r in cols.collect()}
    assert types[("fact_transactions", "amount_usd")] == "decimal(12,2)"
    assert types[("fact_transactions", "transaction_datetime")] == "timestamp_ntz"
    assert types[("dim_account", "current_balance")] == "decimal(10,2)"
    created = open_warehouse(spark, f"{root}/wh", register=False)
    assert all(created.table(n).count() == 0 for n in S.TABLE_ORDER)


FEED_HEADER = ",".join(S.FACT_NAMES)
GOOD = "1,TXN1,1,2,3,4,20240924,2024-09-24 10:00:00,2024-09-24,10,Payment,POS,1.50,USD,0,,0,Completed"


def _feed(spark, files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate([FEED_HEADER, *lines], start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "file_name string, line_number bigint, line string")


def test_feed_rejects_name_first_bad_column(spark):
    # Made-up delivery lines, one per kind of bad export.
    bad = {
        "fields": GOOD.rsplit(",", 1)[0],
        "amount": GOOD.replace("1.50", '"1,234.50"'),
        "date": GOOD.replace("2024-09-24,10", "2024-02-30,10"),
        "key": GOOD.replace("1,TXN1,1", "1,TXN1,x"),
        "id": GOOD.replace("TXN1", "TXN" + "9" * 30),
        "flag": GOOD.replace("USD,0", "USD,yes"),
    }
    files = {"good.csv": [GOOD, GOOD + "\r", '2,TXN2,1,2,3,4,20240924,2024-09-24 10:00:00.123456,2024-09-24,10,Payment,POS,2,USD,1,"Mule, layered ""fast"" cash-out",0,Completed']}
    files.update({f"{k}.csv": [GOOD, v] for k, v in bad.items()})
    lines = _feed(spark, files)
    rejects = {r.file_name: (r.line_number, r.field_count, r.bad_column) for r in feed.feed_rejects(lines).collect()}
    assert rejects == {
        "fields.csv": (3, 17, None),
        "amount.csv": (3, 18, "amount_usd"),
        "date.csv": (3, 18, "transaction_date"),
        "key.csv": (3, 18, "customer_key"),
        "id.csv": (3, 18, "transaction_id"),
        "flag.csv": (3, 18, "is_flagged"),
    }
    loaded = feed.load_transaction_feed(lines).collect()
    assert len(loaded) == 3
    assert sorted(r.fraud_type or "" for r in loaded) == ["", "", 'Mule, layered "fast" cash-out']


def test_feed_rejects_name_exactly_the_left_out_files(spark):
    lines = read_feed_lines(spark, sf_dir("0.01"))
    rejected = {r.file_name for r in feed.feed_rejects(lines).select("file_name").distinct().collect()}
    every = {r.file_name for r in lines.select("file_name").distinct().collect()}
    assert rejected and rejected < every
    data_lines = lines.where(F.col("line_number") > 1)
    kept = data_lines.where(~F.col("file_name").isin(*rejected))
    assert feed.load_transaction_feed(lines).count() == kept.count()
    assert feed.parsed_feed(kept).where(~F.col("_valid")).count() == 0


def test_stored_schema_must_match_declared(spark):
    from fraudlens.warehouse import SchemaMismatch

    root = tempfile.mkdtemp(prefix="fl-test-schema-")
    wrong = spark.createDataFrame([(1, "A", 2.5)], "location_key bigint, country string, is_high_risk_country double")
    wrong.write.parquet(f"{root}/dim_location.parquet")
    with pytest.raises(SchemaMismatch):
        open_warehouse(spark, root).location
    right = open_warehouse(spark, sf_dir("0.001")).location
    assert [f.name for f in right.schema.fields] == S.column_names("dim_location")
