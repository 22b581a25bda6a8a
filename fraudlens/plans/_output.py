"""Project a result onto its declared output columns and types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns of a DDL string ('a bigint, b string') in order, cast to their types.

    Casts only widen or restate types (a bigint count, a decimal(22,2) sum); values are
    never rounded here.
    """
    st = StructType.fromDDL(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])
