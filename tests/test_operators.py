"""Operators against brute-force versions on made-up rows with a hot key, NULL keys and ties."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from fraudlens.functions.numeric import ratio2
from fraudlens.operators.sequence import global_rank, previous_rows, run_sessions, trailing_ratio


def _events(spark, n=600, seed=7):
    """Made-up events: customer 1 holds half the rows, some NULL customers and timestamps, tied times."""
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for key in range(1, n + 1):
        customer = 1 if rnd.random() < 0.5 else rnd.choice([2, 3, 4, None])
        minutes = rnd.randrange(0, 60 * 24 * 10)
        ts = None if rnd.random() < 0.05 else base + dt.timedelta(minutes=minutes, seconds=rnd.choice([0, 0, 30]))
        rows.append((key, customer, ts, rnd.randrange(1, 500)))
    rows += [rows[10], rows[20]]  # repeated rows
    return spark.createDataFrame(rows, "k bigint, c bigint, ts timestamp_ntz, v int")


def _brute_previous(pdf):
    pdf = pdf.copy()
    pdf["c_"] = pdf["c"].fillna(-1)
    pdf = pdf.sort_values(["c_", "ts", "k", "v"], na_position="last", kind="mergesort")
    pdf["prev_k"] = pdf.groupby("c_")["k"].shift(1)
    return sorted(
        (int(r.k), None if pd.isna(r.c) else int(r.c), None if pd.isna(r.prev_k) else int(r.prev_k))
        for r in pdf.itertuples()
    )


def test_previous_rows_matches_plain_sort(spark):
    df = _events(spark)
    got = previous_rows(df, "c", "ts", ["k"], carry=["v"], slice_seconds=3600)
    got = sorted((r.k, r.c, r.prev_k) for r in got.collect())
    assert got == _brute_previous(df.toPandas())


def test_previous_rows_independent_of_slice_width(spark):
    df = _events(spark, seed=11)
    a = previous_rows(df, "c", "ts", ["k"], slice_seconds=600).select("k", "c", "prev_k", "prev_ts")
    b = previous_rows(df, "c", "ts", ["k"], slice_seconds=86400 * 30).select("k", "c", "prev_k", "prev_ts")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_run_sessions_matches_plain_scan(spark):
    df = _events(spark, seed=3).where("c is not null and ts is not null")
    got = run_sessions(df, "c", "ts", ["k"], max_gap_micros=45 * 60 * 1_000_000, slice_seconds=1800)
    got = sorted((r.k, r.c, r.session_start) for r in got.collect())
    pdf = df.toPandas().sort_values(["c", "ts", "k"], kind="mergesort")
    expected = []
    for _, g in pdf.groupby("c"):
        start, last = None, None
        for r in g.itertuples():
            if last is None or (r.ts - last) > pd.Timedelta(minutes=45):
                start = r.ts
            last = r.ts
            expected.append((int(r.k), int(r.c), start.to_pydatetime()))
    assert got == sorted(expected)


def test_global_rank_equals_builtin(spark):
    rnd = random.Random(5)
    df = spark.createDataFrame([(i, rnd.choice([None, 1, 2, 2, 3, 9])) for i in range(200)], "id int, s int")
    got = global_rank(df, "s", "r", kind="rank_desc")
    ref = df.withColumn("r2", F.rank().over(Window.orderBy(F.col("s").desc_nulls_first())))
    j = got.join(ref, "id").where("r != r2")
    assert j.count() == 0
    pr = global_rank(df.where("s is not null"), "s", "p", kind="percent_rank_asc")
    ref = df.where("s is not null").withColumn("p2", F.round(F.percent_rank().over(Window.orderBy("s")) * 100, 2))
    assert pr.join(ref, "id").where("abs(p - p2) > 0.001").count() == 0


def test_trailing_ratio_matches_brute_force(spark):
    vals = [Decimal(x) for x in ["100.00", "0.00", "50.00", "300.00", "20.00", "20.00", "20.00", "900.00", "5.00"]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "d int, v decimal(22,2)")
    got = {r.d: (r.rolling_avg, r.spike_ratio) for r in trailing_ratio(df, "v", [F.col("d")], rows=3).collect()}
    for i in range(len(vals)):
        window = vals[max(0, i - 2): i + 1]
        mean = sum(window) / len(window)
        ratio = None if mean == 0 else (vals[i] / mean).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert got[i] == (mean.quantize(Decimal("0.01"), ROUND_HALF_UP), ratio)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-10**12, 10**12), st.integers(-10**9, 10**9)),
        min_size=1,
        max_size=20,
    )
)
def test_ratio2_is_exact_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = [r.q for r in df.select(ratio2("a", "b", times=100).alias("q")).collect()]
    for (a, b), q in zip(pairs, got):
        if b == 0:
            assert q is None
        else:
            exact = (Decimal(a) * 100 / Decimal(b)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            assert q == exact, (a, b, q, exact)
