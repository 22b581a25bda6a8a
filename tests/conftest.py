"""Shared fixtures: one local Spark session, DuckDB over the same tables, result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from fraudlens import schema as S
from fraudlens.warehouse import open_warehouse


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("fraudlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        local = tempfile.mkdtemp(prefix="fraudlens-test-ckpt-")
        session.sparkContext.setCheckpointDir(local)
        session.conf.set("spark.checkpoint.dir", local)
    return session


@pytest.fixture(scope="session")
def wh(spark):
    return open_warehouse(spark, sf_dir("0.01"))


@pytest.fixture(scope="session")
def wh_odd(spark):
    return open_warehouse(spark, os.path.join(data_root(), "odd"), register=False)


def duck_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in [*S.TABLE_ORDER, "feed_lines"]:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_over(sf_dir("0.01"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_over(os.path.join(data_root(), "odd"))


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize() if v == v.to_integral_value() else v.normalize())
    if isinstance(v, bool):
        return ("n", decimal.Decimal(int(v)))
    if isinstance(v, int):
        return ("n", decimal.Decimal(v))
    if isinstance(v, float):
        return ("n", decimal.Decimal(repr(round(v, 9))))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if v is None:
        return ("0", "")
    return ("s", str(v))


def canon(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, duck_con, sql: str, ordered_by: int | None = None) -> int:
    """Spark's result equals DuckDB's as a multiset of rows; returns the row count."""
    got = [tuple(r) for r in spark_df.collect()]
    want = duck_con.sql(sql).fetchall()
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g, w = canon(got), canon(want)
    if g != w:
        missing = [r for r in w if r not in g][:5]
        extra = [r for r in g if r not in w][:5]
        raise AssertionError(f"rows differ; expected but missing {missing}; unexpected {extra}")
    return len(got)


def make_warehouse(spark, fact=(), customers=(), accounts=(), merchants=(), locations=(), dates=()):
    """A warehouse of made-up rows; each row is a dict of the columns it sets, the rest NULL."""
    from fraudlens.warehouse import Warehouse

    def frame(table, rows):
        st = S.table_schema(table)
        data = [tuple(r.get(f.name) for f in st.fields) for r in rows]
        return spark.createDataFrame(data, st)

    return Warehouse(
        fact=frame("fact_transactions", fact),
        customer=frame("dim_customer", customers),
        account=frame("dim_account", accounts),
        merchant=frame("dim_merchant", merchants),
        location=frame("dim_location", locations),
        date=frame("dim_date", dates),
    )


def txn(key, customer=1, when="2024-03-01 10:00:00", amount="10.00", **extra):
    """A made-up fact row; `when` is a wall-clock timestamp string or None."""
    ts = dt.datetime.fromisoformat(when) if when else None
    row = {
        "transaction_key": key,
        "transaction_id": f"TXN{key:013d}",
        "customer_key": customer,
        "transaction_datetime": ts,
        "transaction_date": ts.date() if ts else None,
        "transaction_hour": ts.hour if ts else None,
        "amount_usd": decimal.Decimal(amount) if amount is not None else None,
        "is_flagged": 0,
        "is_off_hours": 0,
    }
    row.update(extra)
    return row
