"""Publish warehouse tables all-or-nothing, and resolve where each table lives.

A load never overwrites a live table in place. Each load writes its tables into new
folders (`<root>/tables/<name>/<version>`) and then commits one small manifest
(`<root>/_manifests/<sequence>`) naming the folder of every table. A manifest
counts once Spark's output committer has marked it as complete, and readers use the newest
such manifest. What a stopped load leaves of one is passed over, and the next takes a later number. A load that fails validation writes nothing; a load that is
stopped part-way leaves only unreferenced folders, and the previous tables stay live.
Running it again publishes the same tables.

A root without manifests is read as `<root>/<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: The folders of a table that is written by month: yyyymm of the given date column, NULL for rows without a date.
MONTH = "month_of_file"
BY_MONTH = {"fact_transactions": "transaction_date"}

_MANIFEST_SCHEMA = StructType([StructField("table_name", StringType()), StructField("path", StringType())])


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _sequences(spark: SparkSession, root: str, committed: bool = True) -> list[str]:
    """Manifest folders in order; those of interrupted loads, which have no success mark, only on request."""
    fs, base = filesystem(spark, f"{root.rstrip('/')}/_manifests")
    if not fs.exists(base):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.isdigit() and (not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            out.append(name)
    return sorted(out)


def table_locations(spark: SparkSession, root: str) -> dict[str, str]:
    """Table name -> location, from the newest committed manifest; empty when there is none."""
    seqs = _sequences(spark, root)
    if not seqs:
        return {}
    rows = spark.read.schema(_MANIFEST_SCHEMA).json(f"{root.rstrip('/')}/_manifests/{seqs[-1]}").collect()
    return {r.table_name: r.path for r in rows}


def write_table(df: DataFrame, name: str, path: str) -> None:
    """Write a table to a new folder, by month where it has a date, so that dated reads skip the other months' files."""
    if name in BY_MONTH and not df.isEmpty():  # an empty table has no months, but still columns to be read
        day = F.col(BY_MONTH[name])
        # Rebalancing gives each month a few files of even size, and splits the large months.
        df = df.withColumn(MONTH, F.year(day) * 100 + F.month(day)).hint("rebalance", MONTH)
        df.write.mode("errorifexists").partitionBy(MONTH).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)


def publish(spark: SparkSession, root: str, frames: dict[str, DataFrame]) -> dict[str, str]:
    """Write each frame to a new folder, then commit a manifest naming them (others unchanged)."""
    root = root.rstrip("/")
    version = os.urandom(8).hex()
    current = table_locations(spark, root)
    written = {}
    for name, df in frames.items():
        path = f"{root}/tables/{name}/{version}"
        write_table(df, name, path)
        written[name] = path
    manifest = {**current, **written}
    seqs = _sequences(spark, root, committed=False)
    seq = f"{(int(seqs[-1]) + 1 if seqs else 1):010d}"
    rows = sorted(manifest.items())
    spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").json(
        f"{root}/_manifests/{seq}"
    )
    return manifest


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder this run created (never a table, an input or a setting)."""
    fs, p = filesystem(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
