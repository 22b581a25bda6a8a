"""Declared schemas of the six warehouse tables.

Each table is a list of (column, Spark type, maximum text length). Text lengths are the
declared VARCHAR sizes; loaders reject longer values. Every column is nullable: the
warehouse declares no keys or NOT NULL constraints, so loaders validate types, lengths
and dimension-key uniqueness themselves.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TS = TimestampNTZType()
MONEY = DecimalType(12, 2)
BALANCE = DecimalType(10, 2)

FACT_COLUMNS: list[tuple[str, DataType, int | None]] = [
    ("transaction_key", BIGINT, None),
    ("transaction_id", TEXT, 25),
    ("customer_key", BIGINT, None),
    ("account_key", BIGINT, None),
    ("merchant_key", BIGINT, None),
    ("location_key", BIGINT, None),
    ("date_key", BIGINT, None),
    ("transaction_datetime", TS, None),
    ("transaction_date", DATE, None),
    ("transaction_hour", INT, None),
    ("transaction_type", TEXT, 30),
    ("channel", TEXT, 30),
    ("amount_usd", MONEY, None),
    ("currency", TEXT, 5),
    ("is_flagged", INT, None),
    ("fraud_type", TEXT, 50),
    ("is_off_hours", INT, None),
    ("status", TEXT, 20),
]

CUSTOMER_COLUMNS: list[tuple[str, DataType, int | None]] = [
    ("customer_key", BIGINT, None),
    ("customer_id", TEXT, 25),
    ("first_name", TEXT, 25),
    ("last_name", TEXT, 25),
    ("full_name", TEXT, 50),
    ("email", TEXT, 100),
    ("phone", TEXT, 20),
    ("country", TEXT, 50),
    ("city", TEXT, 50),
    ("location_key", BIGINT, None),
    ("kyc_status", TEXT, 25),
    ("preferred_channel", TEXT, 50),
    ("join_date", DATE, None),
    ("customer_segment", TEXT, 50),
    ("is_fraud_target", INT, None),
]

ACCOUNT_COLUMNS: list[tuple[str, DataType, int | None]] = [
    ("account_key", BIGINT, None),
    ("account_id", TEXT, 25),
    ("customer_key", BIGINT, None),
    ("account_type", TEXT, 25),
    ("currency", TEXT, 5),
    ("credit_limit", BALANCE, None),
    ("current_balance", BALANCE, None),
    ("account_status", TEXT, 25),
    ("open_date", DATE, None),
    ("balance_tier", TEXT, 10),
]

MERCHANT_COLUMNS: list[tuple[str, DataType, int | None]] = [
    ("merchant_key", BIGINT, None),
    ("merchant_name", TEXT, 50),
    ("merchant_category", TEXT, 50),
    ("is_shell_merchant", INT, None),
    ("risk_rating", TEXT, 10),
    ("country", TEXT, 50),
]

LOCATION_COLUMNS: list[tuple[str, DataType, int | None]] = [
    ("location_key", BIGINT, None),
    ("country", TEXT, 50),
    ("city", TEXT, 50),
    ("region", TEXT, 50),
    ("is_high_risk_country", INT, None),
]

DATE_COLUMNS: list[tuple[str, DataType, int | None]] = [
    ("date_key", BIGINT, None),
    ("full_date", DATE, None),
    ("day_of_week", TEXT, 15),
    ("day_number", INT, None),
    ("week_number", INT, None),
    ("month_number", INT, None),
    ("month_name", TEXT, 15),
    ("quarter_number", INT, None),
    ("quarter_name", TEXT, 5),
    ("year_number", INT, None),
    ("is_weekend", INT, None),
    ("is_month_end", INT, None),
]

# Table name -> (columns, unique key column or None). Dimension keys must be unique.
TABLES: dict[str, tuple[list[tuple[str, DataType, int | None]], str | None]] = {
    "fact_transactions": (FACT_COLUMNS, None),
    "dim_customer": (CUSTOMER_COLUMNS, "customer_key"),
    "dim_account": (ACCOUNT_COLUMNS, "account_key"),
    "dim_merchant": (MERCHANT_COLUMNS, "merchant_key"),
    "dim_location": (LOCATION_COLUMNS, "location_key"),
    "dim_date": (DATE_COLUMNS, "date_key"),
}

TABLE_ORDER = list(TABLES)


def struct_of(columns: list[tuple[str, DataType, int | None]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype, _ in columns])


def table_schema(name: str) -> StructType:
    return struct_of(TABLES[name][0])


def column_names(name: str) -> list[str]:
    return [c for c, _, _ in TABLES[name][0]]


FACT_SCHEMA = table_schema("fact_transactions")
FACT_NAMES = column_names("fact_transactions")
