"""Groups of accounts that the same outsiders use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.operators.components import connected_components
from fraudlens.plans._output import conform
from fraudlens.warehouse import Warehouse, stored

MULE_ACCOUNT_RINGS = (
    "account_key bigint, ring_id bigint, outside_users bigint, ring_accounts bigint, ring_users bigint, "
    "ring_volume decimal(22,2)"
)


def mule_account_rings(wh: Warehouse) -> DataFrame:
    """Accounts connected through customers who use them without owning them.

    An outside user is a customer other than the account's owner. Rows are added up per account
    and user first, and each such pair is a link of a graph of accounts and users, so the accounts of one user
    are never paired with each other. A ring has at least two accounts.
    """
    owners = wh.account.select("account_key", F.col("customer_key").alias("owner"))
    pairs = stored(
        wh.fact.groupBy("account_key", "customer_key").agg(F.sum("amount_usd").alias("volume"))
        .join(owners, "account_key").where(F.col("customer_key") != F.col("owner"))
        .select("account_key", "customer_key", "volume")
    )
    node = lambda kind, key: F.concat(F.lit(kind), F.col(key).cast("string"))
    members = connected_components(pairs.select(node("account ", "account_key").alias("a"), node("user ", "customer_key").alias("b")))
    placed = pairs.withColumn("node", node("account ", "account_key")).join(members, "node")
    accounts = placed.groupBy("component", "account_key").agg(F.count("*").alias("outside_users"), F.sum("volume").alias("volume"))
    users = placed.groupBy("component").agg(F.count_distinct("customer_key").alias("ring_users"))
    rings = accounts.groupBy("component").agg(
        F.min("account_key").alias("ring_id"), F.count("*").alias("ring_accounts"), F.sum("volume").alias("ring_volume")
    ).where("ring_accounts > 1")
    return conform(accounts.drop("volume").join(rings.join(users, "component"), "component"), MULE_ACCOUNT_RINGS)
