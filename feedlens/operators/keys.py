"""Per-key selection: the newest or first row of each key, and time windows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[str | Column], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.desc() if descending else c.asc())
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = ("polled_at", "poll_id")) -> DataFrame:
    """Keep each key's newest row by ``order`` (greatest wins), columns unchanged.

    Planned as a ranking window with a filter on rank 1; Spark turns it into
    a per-partition top-1 before the shuffle and a final top-1 after it, so a
    key with many rows costs one row per map partition on the wire.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending=True))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep each key's first row by ``order`` (smallest wins), columns unchanged."""
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending=False))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def ts_literal(t: dt.datetime) -> Column:
    """A timestamp literal for an aware datetime (naive ones are taken as UTC)."""
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return F.lit(t).cast("timestamp")


def between_instants(ts: str | Column, lo: dt.datetime, hi: dt.datetime) -> Column:
    """``lo <= ts <= hi``: both bounds inclusive."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= ts_literal(lo)) & (ts <= ts_literal(hi))


def trailing_window(df: DataFrame, ts_col: str, as_of: dt.datetime, hours: float) -> DataFrame:
    """Rows with ``as_of - hours <= ts_col <= as_of``.

    The lower bound is inclusive; rows after ``as_of`` are left out so that a
    job re-run for an earlier instant never sees later data.
    """
    return df.where(between_instants(ts_col, as_of - dt.timedelta(hours=hours), as_of))
