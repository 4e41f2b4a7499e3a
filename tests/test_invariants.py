"""Invariants: re-runs only add, and partitioning never changes a result."""

import glob
import os
from collections import Counter

from compare import rows
from datasets import data_dir
from feedlens.operators import silver
from feedlens.plans import capture_log
from feedlens.plans.store import FeedStore
from feedlens.sources.tables import FeedTables


def _as_rows(df):
    return rows(df.toPandas(), list(df.columns))


def test_deduplicated_log_is_partitioned_by_poll_date(spark, scratch):
    out = capture_log.bronze_dedup(spark, data_dir("odd"), scratch)
    assert out.count() == out.select("ingest_seq").distinct().count()
    folders = glob.glob(os.path.join(scratch, "bronze_items", "batch=*", "poll_date=*"))
    assert folders
    dates = {os.path.basename(f).split("=", 1)[1] for f in folders}
    expected = {r[0].isoformat() for r in out.selectExpr("to_date(polled_at)").distinct().collect()}
    assert dates == expected


def test_merges_quarantine_rejects_with_reasons(spark, scratch):
    folder = data_dir("sf0.1")
    store = FeedStore(spark, scratch, base_dir=folder)
    bronze = FeedTables(spark, folder).bronze_items
    capture_log.merge_snapshots(store, bronze)
    capture_log.merge_comments(store, bronze)
    quarantined = {(r["ingest_seq"], r["reason"]) for t in ("story_snapshots", "comments")
                   for r in store.rejects(t).select("ingest_seq", "reason").collect()}
    checked = {(r["ingest_seq"], r["reason"]) for r in silver.check_contract(bronze).where("reason IS NOT NULL").collect()
}
    assert quarantined
    assert quarantined <= checked
