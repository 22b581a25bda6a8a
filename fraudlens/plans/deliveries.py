"""Take transaction deliveries into a scored warehouse, and tell whose risk tier each one changed.

The warehouse's fact is kept as one set of files for each delivery, next to the sums that the risk signals are
made of. A delivery adds its own files and sums; what is there is neither rewritten nor scored again. Everything a delivery
writes counts only once its marker is complete, so a stopped run can be repeated, and a repeated run adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.config import DEFAULT_SCORECARD, Scorecard
from fraudlens.operators.enrich import enrich
from fraudlens.plans import scoring
from fraudlens.plans._output import conform
from fraudlens.sources import feed
from fraudlens.streaming.ledger import BatchLedger
from fraudlens.warehouse import Warehouse

SUMS = (
    "customer_key bigint, _n bigint, _off bigint, _shell bigint, _high_risk bigint, _early_rows bigint, "
    "_late_rows bigint, _early_sum decimal(22,2), _late_sum decimal(22,2), _early_null bigint, _late_null bigint"
)
REJECTS = "file_name string, line_number bigint, field_count int, bad_column string"
TIER_CHANGES = (
    "customer_key bigint, old_score int, old_tier string, new_score int, new_tier string, delivered_rows bigint"
)


class ScoredWarehouse:
    """A growing fact table with each customer's signal sums, under one folder."""

    def __init__(self, wh: Warehouse, root: str, card: Scorecard = DEFAULT_SCORECARD):
        self.wh, self.card = wh, card
        self.ledger = BatchLedger(wh.spark, root)

    def start(self) -> None:
        """Take in the warehouse's present fact, as number 0; nothing happens if that was done before."""
        self._add(0, lambda: self.wh.fact)

    def deliver(self, number: int, feed_lines: DataFrame) -> None:
        """Take in delivery `number` (from 1): the rows of its clean files, and the bad lines of others as rejects."""
        if self.ledger.committed(number):
            return
        parsed = feed.parsed_feed(feed_lines).persist()
        try:
            self._add(number, lambda: feed.clean_rows(parsed), rejects=feed.reject_rows(parsed))
        finally:
            parsed.unpersist()

    def _add(self, number: int, rows, **others: DataFrame) -> None:
        if not self.ledger.committed(number):
            sums = scoring.signal_parts(scoring.signal_rows(rows(), self.wh), self.card)
            self.ledger.commit(number, {"rows": rows(), "sums": conform(sums, SUMS), **others})

    def fact(self) -> DataFrame:
        """Every row taken in so far."""
        return self.ledger.read("rows", S.FACT_SCHEMA)

    def rejects(self, number: int) -> DataFrame:
        """The bad lines of a delivery, each with the first column that fails."""
        return self.ledger.read("rejects", REJECTS, range(number, number + 1))

    def _scored(self, sums: DataFrame, prefix: str) -> DataFrame:
        signals = enrich(scoring.signals_from_parts(scoring.merge_parts(sums), self.card), self.wh, customer={"kyc_status": "kyc_status"})
        return scoring.score(signals, self.card).select(
            F.col("customer_key").alias(f"{prefix}key"), F.col("total_risk_score").alias(f"{prefix}score"), F.col("risk_tier").alias(f"{prefix}tier")
        )

    def tier_changes(self, number: int) -> DataFrame:
        """Customers whose tier delivery `number` changed, or who were scored for the first time with it.

        Only the delivery's own customers can change, so only they are scored: from their stored sums, before
        and after. The rows without a customer are one.
        """
        delivered = scoring.merge_parts(self.ledger.read("sums", SUMS, range(number, number + 1)))
        keys = delivered.select(F.col("customer_key").alias("key"), F.col("_n").alias("delivered_rows"))
        stored = self.ledger.read("sums", SUMS, range(number))
        before = stored.join(keys, F.col("customer_key").eqNullSafe(F.col("key")), "left_semi")
        old, new = self._scored(before, "old_"), self._scored(before.unionByName(delivered), "new_")
        both = new.join(old, F.col("new_key").eqNullSafe(F.col("old_key")), "left").join(keys, F.col("new_key").eqNullSafe(F.col("key")))
        changed = both.where(F.col("old_tier").isNull() | (F.col("old_tier") != F.col("new_tier")))
        return conform(changed.withColumnRenamed("new_key", "customer_key"), TIER_CHANGES)
