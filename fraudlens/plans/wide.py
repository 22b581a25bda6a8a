"""The wide transaction table: every fact row with its dimension attributes, orphans kept.

The three small fixed dimensions are broadcast by size. Customers and accounts grow with the bank, so
their attributes are first looked up for each pair of an account and a customer that occurs. The fact is then joined
with these pairs, in one shuffle of its own columns, where adaptive execution splits the hot customer's
partition (skew join) instead of giving it to one task. Every join is a left join on a unique key, so the
output has exactly the fact's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.operators.enrich import enrich
from fraudlens.plans._output import conform
from fraudlens.warehouse import Warehouse

ENRICH_TRANSACTIONS = ", ".join(f"{c} {t.simpleString()}" for c, t, _ in S.FACT_COLUMNS) + (
    ", full_name string, customer_country string, kyc_status string, customer_segment string, "
    "account_type string, account_status string, merchant_name string, merchant_category string, "
    "is_shell_merchant int, merchant_country string, location_country string, is_high_risk_country int, "
    "day_of_week string, month_name string, year_number int, is_weekend int"
)


def enrich_transactions(wh: Warehouse) -> DataFrame:
    """Every fact row, unchanged, with customer, account, merchant, location and calendar attributes."""
    pairs = enrich(
        wh.fact.select("account_key", "customer_key").distinct(),
        wh,
        customer={
            "full_name": "full_name",
            "customer_country": "country",
            "kyc_status": "kyc_status",
            "customer_segment": "customer_segment",
        },
        account={"account_type": "account_type", "account_status": "account_status"},
    ).withColumnsRenamed({"account_key": "_account", "customer_key": "_customer"})
    same = F.col("account_key").eqNullSafe(F.col("_account")) & F.col("customer_key").eqNullSafe(F.col("_customer"))
    wide = enrich(
        wh.fact.join(pairs, same, "left"),
        wh,
        merchant={
            "merchant_name": "merchant_name",
            "merchant_category": "merchant_category",
            "is_shell_merchant": "is_shell_merchant",
            "merchant_country": "country",
        },
        location={"location_country": "country", "is_high_risk_country": "is_high_risk_country"},
        date={"day_of_week": "day_of_week", "month_name": "month_name", "year_number": "year_number", "is_weekend": "is_weekend"},
    )
    return conform(wide, ENRICH_TRANSACTIONS)


def write_enriched_transactions(wh: Warehouse, dest: str) -> DataFrame:
    """Write the wide table to `dest` (a new Parquet folder) and return it read back."""
    enrich_transactions(wh).write.mode("errorifexists").parquet(dest)
    return wh.spark.read.schema(ENRICH_TRANSACTIONS).parquet(dest)
