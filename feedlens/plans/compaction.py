"""Rewriting the raw log and the stores by day, so that reads stay fast after months of small polls."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.plans.store import PARTITIONS, FeedStore
from feedlens.session import fresh_folder

STORES = ("bronze_items", "story_snapshots", "comments")


def compact(store: FeedStore, tables: Iterable[str] = STORES) -> None:
    """Write some of the store's tables anew by day, with the rows of the base tables, and switch to the result in one step.

    The day is the UTC date of the time that partitions the table.  Equal rows are kept once.  A day's
    rows are brought together and its files are as large as the session's advisory partition size: small
    days get one file, and large ones are split.  Batches that were added meanwhile stay as they are,
    and the old folders stay for readers that still use them.
    """
    before, batch = store.manifest(), f"compacted-{uuid.uuid4().hex[:12]}"
    written = {}
    for name in tables:
        day, time = PARTITIONS[name]
        rows = store.read(name).distinct().withColumn(day, F.to_date(time)).hint("rebalance", day)
        days = store.summarise(store.write(rows, name, batch), name, by_day=True)
        written[name] = {f"{batch}/{d}": entry for d, entry in days.items()}

    def switch(live: dict) -> None:
        for name, entries in written.items():
            added = {b: e for b, e in live.get(name, {}).items() if before.get(name, {}).get(b) != e}
            live[name] = entries | added
            live.setdefault("base", {})[name] = {"replaced": True}

    store.change(switch)


def _rows_by_day(store: FeedStore, measure: str) -> DataFrame:
    report = None
    for name in STORES:
        rows = store.read(name).groupBy(F.lit(name).alias("store"), F.to_date(PARTITIONS[name][1]).alias("day")).agg(F.count("*").alias(measure))
        report = rows if report is None else report.unionByName(rows)
    return report


def compact_stores(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Rewrite the raw log, the snapshots and the comments by day; returns each day's rows before and after.

    The store lies under ``store_root`` and starts as the tables in ``tables_dir``.
    """
    store = FeedStore(spark, store_root or fresh_folder(spark, "compacted"), base_dir=tables_dir)
    before = _rows_by_day(store, "rows_before")
    compact(store)
    return before.join(_rows_by_day(store, "rows_after"), ["store", "day"])
