"""Open the warehouse tables with their declared schemas, and keep intermediate results.

`open_warehouse` reads the six tables by name. Each table's stored Parquet schema is
compared with the declared one first; a mismatch fails the job rather than reading the
data under another schema. The tables are then read with the declared schema and
registered as temporary views under their own names.

`materialize` keeps a result for later reports in the same session (the watchlist and
the fraud summary) and `release` drops it again.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudlens import schema as S
from fraudlens.sources.tables import BY_MONTH, MONTH, filesystem, remove_own_folder, table_locations


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


_ATTRS = {
    "fact": "fact_transactions",
    "customer": "dim_customer",
    "account": "dim_account",
    "merchant": "dim_merchant",
    "location": "dim_location",
    "date": "dim_date",
}


class Warehouse:
    """The six warehouse tables as DataFrames.

    Tables can be given directly, or read on first use by `loader`, so a job reads
    (and schema-checks) only the tables it touches.
    """

    def __init__(
        self,
        fact: DataFrame | None = None,
        customer: DataFrame | None = None,
        account: DataFrame | None = None,
        merchant: DataFrame | None = None,
        location: DataFrame | None = None,
        date: DataFrame | None = None,
        loader: Callable[..., DataFrame] | None = None,
        spark: SparkSession | None = None,
    ):
        given = {"fact": fact, "customer": customer, "account": account, "merchant": merchant,
                 "location": location, "date": date}
        self._frames = {_ATTRS[k]: v for k, v in given.items() if v is not None}
        self._loader = loader
        self._spark = spark

    def between(self, first: dt.date, last: dt.date) -> Warehouse:
        """The same warehouse with only the transactions posted from `first` to `last`, both included.

        Every analysis can run on it. Of a fact written by month, the files of other months aren't read.
        """

        def restricted(name: str) -> DataFrame:
            if name not in BY_MONTH:
                return self.table(name)
            if self._loader is not None:
                return self._loader(name, (first, last))
            return self.table(name).where(F.col(BY_MONTH[name]).between(first, last))

        return Warehouse(loader=restricted, spark=self._spark)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None:
                raise KeyError(f"warehouse has no table {name}")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    fact = property(lambda self: self.table("fact_transactions"))
    customer = property(lambda self: self.table("dim_customer"))
    account = property(lambda self: self.table("dim_account"))
    merchant = property(lambda self: self.table("dim_merchant"))
    location = property(lambda self: self.table("dim_location"))
    date = property(lambda self: self.table("dim_date"))

    @property
    def spark(self) -> SparkSession:
        if self._spark is not None:
            return self._spark
        return next(iter(self._frames.values())).sparkSession


def table_path(root: str, name: str) -> str:
    """Location of a table: `<root>/<name>.parquet` (a file or a folder of part files)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _shape(st: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in st.fields if f.name != MONTH]


def check_schema(stored: StructType, name: str) -> None:
    declared = S.table_schema(name)
    if _shape(stored) != _shape(declared):
        raise SchemaMismatch(
            f"{name}: stored columns {_shape(stored)} differ from declared {_shape(declared)}"
        )


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    check: bool = True,
    locations: dict[str, str] | None = None,
    days: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Read one warehouse table with its declared schema, after checking the stored one.

    `days` limits a table with a date to the rows from the first to the last day.

    The table's location comes from the newest published manifest under `root`, if
    any, else it is `<root>/<name>.parquet`.
    """
    if locations is None:
        locations = table_locations(spark, root)
    path = locations.get(name, table_path(root, name))
    if check:
        stamp = _file_stamp(spark, path, immutable=name in locations)
        if stamp is None or _CHECKED.get((name, path)) != stamp:
            check_schema(spark.read.parquet(path).schema, name)
            if stamp is not None:
                _CHECKED[(name, path)] = stamp
    rows = spark.read.schema(S.table_schema(name)).parquet(path)
    if days:
        rows = rows.where(F.col(BY_MONTH[name]).between(*days))
        if MONTH in rows.columns:
            rows = rows.where(F.col(MONTH).between(*(100 * day.year + day.month for day in days)))
    return rows.drop(MONTH)


# Stored schemas already checked in this process: (table, path) -> file stamp.
_CHECKED: dict[tuple[str, str], tuple] = {}


def _file_stamp(spark: SparkSession, path: str, immutable: bool) -> tuple | None:
    """What identifies a table's stored version: its path when it is a published (never
    rewritten) version, else a single file's length and modification time. None when the
    version cannot be told cheaply (a folder that may change), so it is checked again."""
    if immutable:
        return ("published",)
    fs, p = filesystem(spark, path)
    if not fs.exists(p):
        return None
    status = fs.getFileStatus(p)
    if not status.isFile():
        return None
    return (status.getLen(), status.getModificationTime())


def open_warehouse(
    spark: SparkSession, root: str, register: bool = False, check: bool = True
) -> Warehouse:
    """Open the six tables under `root`.

    Each table is read with its declared schema when first used, after its stored schema
    is checked. With `register`, all six are read and checked now and registered as temp
    views under their own names, for SQL in the same session.
    """
    locations = table_locations(spark, root)
    wh = Warehouse(loader=lambda name, days=None: read_table(spark, root, name, check=check, locations=locations, days=days), spark=spark)
    if register:
        for name in S.TABLE_ORDER:
            wh.table(name).createOrReplaceTempView(name)
    return wh


def table_counts(wh: Warehouse) -> DataFrame:
    """One row per table: table_name and row_count (repeated rows included)."""
    parts = [
        wh.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in S.TABLE_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FEED_SCHEMA = "file_name string, line_number bigint, line string"


def read_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw lines of a transaction delivery (`<root>/feed_lines.parquet`)."""
    path = table_path(root, "feed_lines")
    stored = [(f.name, f.dataType.simpleString()) for f in spark.read.parquet(path).schema.fields]
    if stored != [("file_name", "string"), ("line_number", "bigint"), ("line", "string")]:
        raise SchemaMismatch(f"feed_lines: stored columns {stored} differ from declared {FEED_SCHEMA}")
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def open_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """Open and register the six tables, reporting each table's row count."""
    return table_counts(open_warehouse(spark, root, register=True))


# --------------------------------------------------------------------------- shared folder


def runs_in_one_process(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from the session (`spark.checkpoint.dir`, or the SparkContext's
    checkpoint directory). When neither is set, a session in one process gets a fresh local
    folder, and a cluster an error, as its executors would each write to their own disk.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not runs_in_one_process(spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="fraudlens-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    base = shared_dir(spark)
    token = os.urandom(6).hex()
    return f"{base}/fraudlens-{label}-{token}"


# --------------------------------------------------------------------------- intermediate results


def stored(df: DataFrame) -> DataFrame:
    """`df` computed now, kept in a new folder of the shared one and read back.

    Steps that build on each other in a loop need this instead of a checkpoint, which keeps the estimated size of
    its plan. A join multiplies these estimates, so after some rounds they are numbers of millions of digits.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Folders of the results kept in this process, by session and view name.
_KEPT: dict[tuple[str, str], str] = {}


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Keep `df` for later queries of this session under the temp view `name`.

    The result is written to a new folder in the shared one, so it survives the loss of the
    executors that computed it and no longer depends on its inputs.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "kept")
    df.write.parquet(path)
    release(spark, name)
    _KEPT[spark.sparkContext.applicationId, name] = path
    kept = spark.read.schema(df.schema).parquet(path)
    kept.createOrReplaceTempView(name)
    return kept


def release(spark: SparkSession, name: str) -> None:
    """Drop a result kept by `materialize`, its view and its files; nothing happens if there is none."""
    path = _KEPT.pop((spark.sparkContext.applicationId, name), None)
    if path:
        spark.catalog.dropTempView(name)
        remove_own_folder(spark, path)
