"""Taking deliveries into a scored warehouse: right tiers, no row twice, no row lost."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fraudlens.plans import scoring
from fraudlens.plans.deliveries import ScoredWarehouse
from fraudlens.sources import feed
from fraudlens.streaming.ledger import BatchLedger
from fraudlens.warehouse import Warehouse, open_warehouse, read_feed_lines, scratch_path
from tests.conftest import data_root, sf_dir


def expected(wh, lines):
    """Both watchlists in full, over all rows, and the customers that differ between them."""
    rows = feed.load_transaction_feed(lines)
    whole = Warehouse(wh.fact.union(rows), wh.customer, wh.account, wh.merchant, wh.location, wh.date)
    listed = lambda w: {r.customer_key: (r.total_risk_score, r.risk_tier) for r in scoring.customer_watchlist(w).collect()}
    old, new = listed(wh), listed(whole)
    counts = {r.customer_key: r["count"] for r in rows.groupBy("customer_key").count().collect()}
    return {(k, *old.get(k, (None, None)), *v, counts.get(k)) for k, v in new.items() if old.get(k, (0, None))[1] != v[1]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_equal_two_full_watchlists(spark, folder):
    root = f"{data_root()}/{folder}"
    wh, lines = open_warehouse(spark, root), read_feed_lines(spark, root)
    scored = ScoredWarehouse(wh, scratch_path(spark, "test"))
    scored.start()
    scored.deliver(1, lines)
    found = scored.tier_changes(1).collect()
    assert {tuple(r) for r in found} == expected(wh, lines) and len(found) > 0
    assert scored.rejects(1).count() == feed.feed_rejects(lines).count() > 0


def test_a_stop_at_any_point_adds_nothing_twice(spark, monkeypatch):
    wh, lines = open_warehouse(spark, sf_dir("0.001")), read_feed_lines(spark, sf_dir("0.001"))
    scored = ScoredWarehouse(wh, scratch_path(spark, "test"))
    scored.start()
    write, writes = BatchLedger.commit, []

    def stopped(self, number, outputs):
        """Writes the first outputs and then stops, as a lost driver would."""
        name, rows = next(iter(outputs.items()))
        rows.write.parquet(f"{self.root}/{name}/{number:012d}-stopped")
        writes.append(number)
        raise RuntimeError("stopped")

    monkeypatch.setattr(BatchLedger, "commit", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        scored.deliver(1, lines)
    assert writes == [1] and scored.fact().count() == wh.fact.count() and scored.tier_changes(1).count() == 0
    monkeypatch.setattr(BatchLedger, "commit", write)
    for _ in range(2):
        scored.start()
        scored.deliver(1, lines)
    want = wh.fact.union(feed.load_transaction_feed(lines))
    assert scored.fact().exceptAll(want).count() == 0 and want.exceptAll(scored.fact()).count() == 0


def test_a_delivery_without_a_clean_file_changes_nothing(spark):
    wh = open_warehouse(spark, sf_dir("0.001"))
    scored = ScoredWarehouse(wh, scratch_path(spark, "test"))
    scored.start()
    scored.deliver(1, read_feed_lines(spark, sf_dir("0.001")).where(F.col("line_number") < 0))
    assert scored.tier_changes(1).collect() == []
