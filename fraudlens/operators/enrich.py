"""Attach dimension attributes to fact rows by key, keeping every fact row.

Only the requested dimensions are joined, each with only the requested attributes,
so Catalyst prunes every other column from the dimension scans. Joins are left joins:
a NULL or unknown key gives NULL attributes and the fact row stays. The warehouse's
dimension keys are unique, so no join multiplies fact rows.

No broadcast is forced: Catalyst and adaptive execution broadcast a dimension only
when its measured size is below `spark.sql.autoBroadcastJoinThreshold`, and fall back
to a shuffled join beyond it. The merchant, location and date dimensions are small and
fixed in size; customers and accounts grow with the bank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fraudlens.warehouse import Warehouse

# Dimension -> (fact key, warehouse attribute of the dimension table).
_DIMS = {
    "customer": ("customer_key", "customer"),
    "account": ("account_key", "account"),
    "merchant": ("merchant_key", "merchant"),
    "location": ("location_key", "location"),
    "date": ("date_key", "date"),
}


def lookup(wh: Warehouse, dim: str, attributes: dict[str, str]) -> DataFrame:
    """A dimension's key and the attributes renamed as `{output name: dimension column}`."""
    key, attr = _DIMS[dim]
    table: DataFrame = getattr(wh, attr)
    return table.select(key, *[table[src].alias(out) for out, src in attributes.items()])


def enrich(df: DataFrame, wh: Warehouse, **dims: dict[str, str]) -> DataFrame:
    """Left-join each named dimension's attributes onto `df` by its key.

    Example: `enrich(fact, wh, location={"country": "country"})`.
    """
    out = df
    for dim, attributes in dims.items():
        key, _ = _DIMS[dim]
        out = out.join(lookup(wh, dim, attributes), on=key, how="left")
    return out
