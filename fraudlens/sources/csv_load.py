"""Full refresh of warehouse tables from comma-delimited files with a header.

Fields are matched to the declared columns by position; each file's first line is its
header and is skipped, whatever it says. Every field of every line is validated (type, range, length)
and dimension keys must be unique. Each file is parsed once, into a staging folder made
by this run; validation then reads only the staged flag and key columns. Only when
every file of a load is valid are the tables written, as new versions published
together (see `tables.publish`), so a failed load leaves the previous tables in place
and a refresh replaces all its tables or none. The staging folders are removed at the
end of the run.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.sources.lines import parse_lines
from fraudlens.sources.tables import publish, remove_own_folder
from fraudlens.warehouse import read_table


@dataclass
class FileProblems:
    table: str
    rows: int
    bad_lines: int
    repeated_keys: int
    examples: list[tuple]

    @property
    def ok(self) -> bool:
        return self.bad_lines == 0 and self.repeated_keys == 0


class LoadError(ValueError):
    """A load found invalid lines or repeated keys; nothing was written."""

    def __init__(self, problems: list[FileProblems]):
        self.problems = problems
        text = "; ".join(
            f"{p.table}: {p.bad_lines} bad lines, {p.repeated_keys} repeated keys, e.g. {p.examples[:3]}"
            for p in problems
        )
        super().__init__(f"load rejected, nothing written: {text}")


def parsed_file(spark: SparkSession, csv_path: str, table: str) -> DataFrame:
    """The data lines of a CSV file parsed against the table's declared columns.

    Whole lines are read as one field, with a separator and quote that text doesn't hold, since
    Spark's CSV reader knows which line is a file's first. Blank lines are no data.
    """
    whole = spark.read.schema("value string").option("header", True).option("sep", "\x01\x02").option("quote", "\x03").option("escape", "\x03")
    return parse_lines(whole.csv(csv_path), S.TABLES[table][0], line_col="value")


def typed_rows(parsed: DataFrame, table: str) -> DataFrame:
    return parsed.select(*S.column_names(table))


def stage_file(spark: SparkSession, csv_path: str, table: str, stage_path: str) -> DataFrame:
    """Parse a file once and write typed fields, validity and reasons to `stage_path`."""
    parsed = parsed_file(spark, csv_path, table)
    keep = [*S.column_names(table), "_valid", "_field_count", "_bad_column"]
    staged = parsed.select(*keep, F.when(~F.col("_valid"), F.col("value")).alias("value"))
    staged.write.mode("errorifexists").parquet(stage_path)
    return spark.read.parquet(stage_path)


def check_file(parsed: DataFrame, table: str) -> FileProblems:
    """Count bad lines and repeated dimension keys in one aggregation."""
    key = S.TABLES[table][1]
    if key is None:
        stats = parsed.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("_valid")).alias("bad"))
        row = stats.collect()[0]
        rows, bad, repeated = row.rows, row.bad, 0
    else:
        per_key = parsed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.count_if(~F.col("_valid")).alias("_bad"))
        row = per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum("_bad"), F.lit(0)).alias("bad"),
            F.count_if(F.col("_n") > 1).alias("repeated"),
        ).collect()[0]
        rows, bad, repeated = row.rows, row.bad, row.repeated
    examples = []
    if bad:
        examples = [
            tuple(r)
            for r in parsed.where(~F.col("_valid")).select("value", "_field_count", "_bad_column").limit(5).collect()
        ]
    return FileProblems(table, int(rows), int(bad), int(repeated), examples)


def load_tables(spark: SparkSession, csv_paths: dict[str, str], dest_root: str) -> DataFrame:
    """Validate every file, then publish all tables together; one row per table with its row count."""
    staging = f"{dest_root.rstrip('/')}/_staging/{os.urandom(8).hex()}"
    try:
        staged = {table: stage_file(spark, path, table, f"{staging}/{table}") for table, path in csv_paths.items()}
        problems = [check_file(df, table) for table, df in staged.items()]
        failed = [p for p in problems if not p.ok]
        if failed:
            raise LoadError(failed)
        publish(spark, dest_root, {table: typed_rows(df, table) for table, df in staged.items()})
    finally:
        remove_own_folder(spark, staging)
    counts = [(p.table, p.rows) for p in problems]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_table(spark: SparkSession, csv_path: str, dest_root: str, table: str) -> DataFrame:
    """Full refresh of one table; returns the new table as published."""
    load_tables(spark, {table: csv_path}, dest_root)
    return read_table(spark, dest_root, table)


def load_accounts(spark: SparkSession, csv_path: str, dest_root: str) -> DataFrame:
    return load_table(spark, csv_path, dest_root, "dim_account")


def load_customers(spark: SparkSession, csv_path: str, dest_root: str) -> DataFrame:
    return load_table(spark, csv_path, dest_root, "dim_customer")


def load_dates(spark: SparkSession, csv_path: str, dest_root: str) -> DataFrame:
    return load_table(spark, csv_path, dest_root, "dim_date")


def load_locations(spark: SparkSession, csv_path: str, dest_root: str) -> DataFrame:
    return load_table(spark, csv_path, dest_root, "dim_location")


def load_merchants(spark: SparkSession, csv_path: str, dest_root: str) -> DataFrame:
    return load_table(spark, csv_path, dest_root, "dim_merchant")


def load_transactions(spark: SparkSession, csv_path: str, dest_root: str) -> DataFrame:
    return load_table(spark, csv_path, dest_root, "fact_transactions")


def refresh_warehouse(spark: SparkSession, csv_paths: dict[str, str], dest_root: str) -> DataFrame:
    """Full refresh of all six tables from their files: all validated, then all replaced."""
    missing = set(S.TABLE_ORDER) - set(csv_paths)
    if missing:
        raise ValueError(f"refresh needs a file for every table; missing {sorted(missing)}")
    return load_tables(spark, {t: csv_paths[t] for t in S.TABLE_ORDER}, dest_root)


def create_warehouse(spark: SparkSession, dest_root: str) -> DataFrame:
    """Create the six tables empty with their declared schemas, replacing any published ones.

    Returns one row per column of the created tables, read back from what was written.
    """
    empty = {name: spark.createDataFrame([], S.table_schema(name)) for name in S.TABLE_ORDER}
    locations = publish(spark, dest_root, empty)
    rows = []
    for name in S.TABLE_ORDER:
        written = spark.read.parquet(locations[name]).schema
        for pos, field in enumerate(written.fields, start=1):
            rows.append((name, field.name, pos, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")
