"""Customers registered more than once under slightly different details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.plans._output import conform
from fraudlens.warehouse import shared_dir

LINKED_IDENTITIES = "customer_key bigint, other_customer_key bigint, name_edits int, email_edits int, phone_edits int"
DETAILS = ("name", "email", "phone")


def _forms(detail: str) -> Column:
    """Hashes of a text and of all it can become by leaving out one character; none for NULL.

    Texts that one insertion, deletion or replacement makes equal have a form in common.
    """
    text = F.col(detail)
    without = lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text)))
    every = F.concat(F.array(text), F.transform(F.sequence(F.lit(1), F.length(text)), without))
    hashes = F.transform(F.array_distinct(every), lambda form: F.xxhash64(F.lit(detail), form))
    return F.coalesce(hashes, F.array().cast("array<bigint>"))


def linked_identities(customers: DataFrame, crowd: int = 50) -> DataFrame:
    """Pairs of customers with at least two of name, e-mail and phone equal or one character apart.

    Names and e-mails are compared in lower case with single spaces, phones by their digits; missing details agree with
    nothing. The edits are 0 or 1, or NULL where a detail doesn't agree. Of a customer_key with several rows, each detail's
    closest forms count.

    Two details out of three include the e-mail or the phone, so pairs are looked for among customers who share a form of
    one of these. Where more than `crowd` customers share one, such as the phone of a call centre, they must share
    a form of a second detail too; so nearly all pairs that are compared belong in the result.
    """
    shared_dir(customers.sparkSession)
    plain = lambda c: F.trim(F.regexp_replace(F.lower(c), r"(?U)\s+", " "))
    filled = lambda c: F.when(c != "", c)
    people = customers.where("customer_key is not null").select(
        "customer_key", filled(plain(F.col("full_name"))).alias("name"), filled(plain(F.col("email"))).alias("email"),
        filled(F.regexp_replace("phone", "[^0-9]", "")).alias("phone"),
    ).distinct().checkpoint()

    placed = people.select("customer_key", F.explode(F.concat(_forms("email"), _forms("phone"))).alias("form")).distinct()
    sizes = placed.groupBy("form").agg(F.count("*").alias("n")).where("n > 1")
    shared = placed.join(sizes, "form").checkpoint()
    second = people.select("customer_key", F.explode(F.concat(*map(_forms, DETAILS))).alias("second"))
    crowded = (
        shared.where(F.col("n") > crowd).join(second, "customer_key").where("form != second")
        .select("customer_key", F.xxhash64(F.least("form", "second"), F.greatest("form", "second")).alias("form")).distinct()
    )
    members = shared.where(F.col("n") <= crowd).select("customer_key", "form").union(crowded)
    pairs = (
        members.join(members.select("form", F.col("customer_key").alias("other_customer_key")), "form")
        .where("customer_key < other_customer_key").select("customer_key", "other_customer_key").distinct()
    )

    other = people.select(*(F.col(c).alias(f"other_{c}") for c in people.columns))
    edits = {f"{d}_edits": F.levenshtein(d, f"other_{d}", 1) for d in DETAILS}
    compared = pairs.join(people, "customer_key").join(other, "other_customer_key").withColumns(edits)
    agree = {c: F.when(F.col(c) >= 0, F.col(c)) for c in edits}
    linked = compared.withColumns(agree).where(sum(F.col(c).isNotNull().cast("int") for c in edits) >= 2)
    return conform(linked.groupBy("customer_key", "other_customer_key").agg(*(F.min(c).alias(c) for c in edits)), LINKED_IDENTITIES)
