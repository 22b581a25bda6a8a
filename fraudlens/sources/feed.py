"""Raw CSV lines of a transaction delivery: typed rows of clean files and rejected lines.

The delivery arrives as lines (`file_name`, `line_number`, `line`); line 1 of each
file is its header. A file is loaded only when all of its data lines are valid, so a
bad export is held back whole and can be resent. Files are judged independently, so
the work partitions by file and needs one shuffle of the (few) bad file names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.sources.lines import parse_lines


def parsed_feed(feed_lines: DataFrame) -> DataFrame:
    """Data lines (header lines dropped) with their typed fields and validity."""
    data = feed_lines.where(F.col("line_number") > 1)
    return parse_lines(data, S.FACT_COLUMNS, line_col="line", flags=("is_flagged", "is_off_hours"), quoted_empty=False)


def feed_rejects(feed_lines: DataFrame) -> DataFrame:
    """One row per invalid data line: file, line number, fields found, first bad column."""
    return reject_rows(parsed_feed(feed_lines))


def bad_files(parsed: DataFrame) -> DataFrame:
    """Names of files with at least one invalid data line (one row per file)."""
    return parsed.where(~F.col("_valid")).select("file_name").distinct()


def clean_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the files in `parsed` whose data lines are all valid."""
    clean = parsed.join(bad_files(parsed), on="file_name", how="left_anti")
    return clean.select(*S.FACT_NAMES)


def reject_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("_valid")).select(
        "file_name",
        "line_number",
        F.col("_field_count").cast("int").alias("field_count"),
        F.col("_bad_column").alias("bad_column"),
    )


def load_transaction_feed(feed_lines: DataFrame) -> DataFrame:
    """Typed fact rows of every file whose data lines are all valid (repeated lines kept)."""
    return clean_rows(parsed_feed(feed_lines))


def write_transaction_feed(feed_lines: DataFrame, dest: str) -> DataFrame:
    """Write the loaded rows to `dest` (a new Parquet folder) and return them read back.

    The lines are parsed once and kept while the bad files are found and the clean rows
    written.
    """
    parsed = parsed_feed(feed_lines).persist()
    try:
        clean_rows(parsed).write.mode("errorifexists").parquet(dest)
    finally:
        parsed.unpersist()
    return feed_lines.sparkSession.read.schema(S.FACT_SCHEMA).parquet(dest)
