"""Data-quality audits of the fact: orphan keys, loaded-versus-derived columns, re-sent records,
and account-status gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.operators.aggregates import flagged_amount, zero_money
from fraudlens.operators.labels import in_band
from fraudlens.plans._output import conform
from fraudlens.warehouse import Warehouse

ORPHAN_KEY_AUDIT = (
    "key_column string, total_rows bigint, null_rows bigint, orphan_rows bigint, orphan_keys bigint, matched_rows bigint"
)

# Fact key -> warehouse dimension holding the same-named key.
_KEY_DIMS = [
    ("customer_key", "customer"),
    ("account_key", "account"),
    ("merchant_key", "merchant"),
    ("location_key", "location"),
    ("date_key", "date"),
]


def orphan_key_audit(wh: Warehouse) -> DataFrame:
    """Per dimension key of the fact: NULL rows, rows pointing to no dimension row, matched rows.

    The fact is scanned once: its five keys are unpivoted into (key_column, key_value)
    and counted per distinct value (map-side combined), so only distinct key values
    meet the dimension keys.
    """
    stack = "stack(5, " + ", ".join(f"'{k}', {k}" for k, _ in _KEY_DIMS) + ") as (key_column, key_value)"
    per_value = wh.fact.selectExpr(stack).groupBy("key_column", "key_value").agg(F.count(F.lit(1)).alias("_rows"))
    dims = None
    for key, attr in _KEY_DIMS:
        part = getattr(wh, attr).select(F.lit(key).alias("key_column"), F.col(key).alias("key_value")).distinct()
        dims = part if dims is None else dims.unionByName(part)
    dims = dims.withColumn("_known", F.lit(True))
    j = per_value.join(dims, on=["key_column", "key_value"], how="left")
    null = F.col("key_value").isNull()
    orphan = F.col("key_value").isNotNull() & F.col("_known").isNull()
    # A row without counts for each key, so that an empty fact reports five zero rows.
    every = wh.spark.createDataFrame([(k, 0) for k, _ in _KEY_DIMS], "key_column string, _rows bigint")
    j = j.unionByName(every.withColumn("_none", F.lit(True)), allowMissingColumns=True)
    null, orphan = null & F.col("_none").isNull(), orphan & F.col("_none").isNull()
    g = j.groupBy("key_column").agg(
        F.sum("_rows").alias("total_rows"),
        F.coalesce(F.sum(F.when(null, F.col("_rows"))), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
    )
    g = g.withColumn("matched_rows", F.col("total_rows") - F.col("null_rows") - F.col("orphan_rows"))
    position = F.array_position(F.array(*[F.lit(k) for k, _ in _KEY_DIMS]), F.col("key_column"))
    return conform(g.orderBy(position), ORPHAN_KEY_AUDIT)


FACT_CONSISTENCY_AUDIT = "check_name string, checked_rows bigint, mismatched_rows bigint, null_rows bigint"


def fact_consistency_audit(wh: Warehouse) -> DataFrame:
    """Rows whose loaded calendar and hour columns disagree with each other or the timestamp."""
    d, ts, hour = F.col("transaction_date"), F.col("transaction_datetime"), F.col("transaction_hour")
    checks = {
        "date_key_vs_date": (
            F.col("date_key"),
            (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint"),
        ),
        "date_vs_timestamp": (d, F.to_date(ts)),
        "hour_vs_timestamp": (hour, F.hour(ts)),
        "off_hours_vs_band": (F.col("is_off_hours"), F.when(in_band(hour, (1, 4)), 1).when(hour.isNotNull(), 0)),
    }
    aggs = []
    for name, (a, b) in checks.items():
        both = a.isNotNull() & b.isNotNull()
        aggs += [
            F.count_if(both).alias(f"{name}__checked"),
            F.count_if(both & (a != b)).alias(f"{name}__mismatched"),
            F.count_if(~both).alias(f"{name}__null"),
        ]
    wide = wh.fact.agg(*aggs)
    stack = "stack({n}, {items}) as (check_name, checked_rows, mismatched_rows, null_rows)".format(
        n=len(checks),
        items=", ".join(f"'{c}', {c}__checked, {c}__mismatched, {c}__null" for c in checks),
    )
    return conform(wide.selectExpr(stack), FACT_CONSISTENCY_AUDIT)


def distinct_rows(wh: Warehouse) -> DataFrame:
    """One row per distinct fact row (all eighteen columns, NULL equal to NULL).

    Rows are dealt out by their key first: few are repeated, so a task that compared those it reads would
    hold nearly all of them in memory and combine next to none.
    """
    return wh.fact.select(*S.FACT_NAMES).repartition("transaction_key").distinct()


DUPLICATE_TRANSACTIONS = (
    "transaction_id string, copies bigint, distinct_versions bigint, first_date date, last_date date"
)


def duplicate_transactions(wh: Warehouse) -> DataFrame:
    """Transaction ids held by more than one row, with copies and distinct versions.

    Rows are first counted per distinct full row, then per id; both steps combine
    map-side, so an id with very many copies does not gather its rows in one task.
    """
    versions = (
        wh.fact.where(F.col("transaction_id").isNotNull())
        .groupBy(*S.FACT_NAMES)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    g = (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("_copies").alias("copies"),
            F.count(F.lit(1)).alias("distinct_versions"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
        .where(F.col("copies") > 1)
    )
    return conform(g, DUPLICATE_TRANSACTIONS)


def dedup_transactions(wh: Warehouse) -> DataFrame:
    """The fact with re-sent records collapsed: each distinct full row once."""
    return conform(distinct_rows(wh), ", ".join(f"{c} {t.simpleString()}" for c, t, _ in S.FACT_COLUMNS))


def write_dedup_transactions(wh: Warehouse, dest: str) -> DataFrame:
    """Write the deduplicated fact to `dest` (Parquet, replacing it) and return it read back."""
    dedup_transactions(wh).write.mode("overwrite").parquet(dest)
    return wh.spark.read.schema(S.FACT_SCHEMA).parquet(dest)


def _pairs(wh: Warehouse) -> DataFrame:
    """The fact aggregated per (account_key, customer_key), combined map-side."""
    return wh.fact.where(F.col("account_key").isNotNull()).groupBy("account_key", "customer_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("is_flagged").alias("_flagged"),
        F.sum("amount_usd").alias("_volume"),
        F.sum(flagged_amount()).alias("_flagged_volume"),
        F.min("transaction_date").alias("_first"),
        F.max("transaction_date").alias("_last"),
    )


CLOSED_ACCOUNT_ACTIVITY = (
    "account_key bigint, account_id string, owner_customer_key bigint, transactions bigint, "
    "flagged_transactions bigint, total_volume decimal(22,2), flagged_volume decimal(22,2), "
    "first_date date, last_date date, other_customer_rows bigint"
)


def closed_account_activity(wh: Warehouse, closed_status: str = "Closed") -> DataFrame:
    """Accounts marked closed that still carry transactions."""
    closed = wh.account.where(F.col("account_status") == closed_status).select(
        "account_key", "account_id", F.col("customer_key").alias("owner_customer_key")
    )
    j = _pairs(wh).join(closed, "account_key")
    other = F.col("customer_key").isNotNull() & (F.col("customer_key") != F.col("owner_customer_key"))
    g = j.groupBy("account_key", "account_id", "owner_customer_key").agg(
        F.sum("_n").alias("transactions"),
        F.sum("_flagged").alias("flagged_transactions"),
        F.sum("_volume").alias("total_volume"),
        F.coalesce(F.sum("_flagged_volume"), zero_money()).alias("flagged_volume"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
        F.coalesce(F.sum(F.when(other, F.col("_n"))), F.lit(0)).alias("other_customer_rows"),
    )
    return conform(g, CLOSED_ACCOUNT_ACTIVITY)


ACCOUNT_OWNER_MISMATCH = (
    "account_key bigint, owner_customer_key bigint, account_status string, mismatched_rows bigint, "
    "other_customers bigint, mismatched_volume decimal(22,2), flagged_mismatched bigint, "
    "first_date date, last_date date"
)


def account_owner_mismatch(wh: Warehouse) -> DataFrame:
    """Accounts used by customers other than their registered owner."""
    owners = wh.account.select(
        "account_key", F.col("customer_key").alias("owner_customer_key"), "account_status"
    )
    j = _pairs(wh).join(owners, "account_key").where(
        F.col("customer_key").isNotNull()
        & F.col("owner_customer_key").isNotNull()
        & (F.col("customer_key") != F.col("owner_customer_key"))
    )
    g = j.groupBy("account_key", "owner_customer_key", "account_status").agg(
        F.sum("_n").alias("mismatched_rows"),
        F.count(F.lit(1)).alias("other_customers"),
        F.sum("_volume").alias("mismatched_volume"),
        F.sum("_flagged").alias("flagged_mismatched"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
    )
    return conform(g, ACCOUNT_OWNER_MISMATCH)
