"""A Parquet store for the feed's tables with insert-if-absent semantics.

Each table is a set of batches under the store's root, each a folder of Parquet files
partitioned by a date so that windowed reads prune whole days.  One small file, the
store's manifest, lists the batches that count, with the time span and the keys' marks
(polls, or blocks of comment ids) of each.  A reader takes the list once and opens only the batches
that can hold what it looks for, so a poll costs the same however old the store is.

Every change, also one of several tables at once, replaces the manifest in one step:
readers see the store before it or after it.  A retried batch takes the place of its own
first attempt.  Replaced folders stay for readers that still use them.

A store may sit on top of a base folder of existing tables (read-only).  Inserts add
only keys the table does not hold yet and never change a stored row.  One process
writes to a store at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import threading
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.config import UTC
from feedlens.operators.responses import POLL_SHIFT
from feedlens.schemas import TABLE_KEYS, TABLE_SCHEMAS
from feedlens.sources.tables import path_exists, read_small_text, read_table, replace_small_text, table_path

# Column each stored table is partitioned by, and how it is derived.
PARTITIONS = {
    "api_responses": ("poll_date", "polled_at"),
    "bronze_items": ("poll_date", "polled_at"),
    "story_snapshots": ("poll_date", "polled_at"),
    "comments": ("submitted_date", "submitted_at"),
    "trending_keywords": ("computed_date", "computed_at"),
    "story_velocity": ("computed_date", "computed_at"),
    "domain_stats": ("computed_date", "computed_at"),
    "comment_keyword_hours": ("hour_date", "submitted_hour"),
}

# A column that any two rows sharing a key agree on, by which a base table's side
# of an insert is narrowed: a poll's rows share its poll time, and a comment
# id is its own key (ids grow with time, so row-group statistics prune well).
RANGE_COLUMNS = {
    "story_snapshots": "polled_at",
    "bronze_items": "polled_at",
    "comments": "comment_id",
}

# Rows with one key have one mark, so a key can only be in a batch that has its mark.
_ID_BLOCK = 4096
MOST_MARKS = 20_000  # of a batch; one with more is opened for every key


def _mark(name: str, columns: list[str]) -> Column | None:
    if name == "comments":
        return F.floor(F.col("comment_id") / _ID_BLOCK).cast("string")
    return F.col("poll_id") if "poll_id" in columns else None


def _instant(t: dt.datetime | None) -> dt.datetime | None:
    return t if t is None or t.tzinfo else t.replace(tzinfo=UTC)


@dataclass
class Extent:
    """What rows to be inserted can clash with: a range of the table's range column, and their keys' marks (null: any)."""

    lo: object = None
    hi: object = None
    marks: frozenset[str] | None = None

    @classmethod
    def of_poll(cls, poll_id: str, polled_at: dt.datetime) -> Extent:
        return cls(polled_at, polled_at, frozenset([poll_id]))


@dataclass
class InsertResult:
    """Rows one insert added to a table, read back from what was written."""

    table: str
    batch: str
    rows: DataFrame
    count: int


_changing = threading.Lock()  # jobs of one pass may change different tables side by side


class FeedStore:
    """Tables under ``root``, optionally layered over the tables in ``base_dir``."""

    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_dir = base_dir

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    # --- the manifest ---------------------------------------------------------

    def manifest(self) -> dict[str, dict[str, dict]]:
        """The batches that count, by table and batch id.

        Each has its ``folder``, ``lo`` and ``hi`` (seconds of the partitioning time) and ``marks``;
        comments also have ``seen``, the second in which the last one was first seen.  Table
        ``base`` tells what has become of the base tables.
        """
        text = read_small_text(self.spark, self.path("manifest.json"))
        return json.loads(text) if text else {}

    def change(self, step: Callable[[dict], None]) -> None:
        """Let ``step`` alter the manifest, and put the result in its place at once."""
        with _changing:
            live = self.manifest()
            step(live)
            replace_small_text(self.spark, self.path("manifest.json"), json.dumps(live))

    def forget(self, batch: str) -> None:
        """Take a batch out of all tables, as if it had never been written."""
        def drop(live: dict) -> None:
            for name in live.keys() - {"base"}:
                live[name].pop(batch, None)

        self.change(drop)

    def has_base(self, name: str, live: dict | None = None) -> bool:
        """Whether reads of table ``name`` include a base table."""
        live = self.manifest() if live is None else live
        replaced = live.get("base", {}).get(name, {}).get("replaced", False)
        return self.base_dir is not None and not replaced and path_exists(self.spark, table_path(self.base_dir, name))

    def summarise(self, folder: str, name: str, by_day: bool = False) -> dict[str, dict]:
        """Manifest entries of the rows written to ``folder``: one for all, or one for each day's partition."""
        here = os.path.relpath(folder, self.root)
        df = self.open(name, [{"folder": here}])
        part_col, time = PARTITIONS.get(name, (None, None))
        mark = _mark(name, df.columns)
        measures = [
            F.count("*").alias("rows"),
            (F.min(F.unix_seconds(time)) if time else F.lit(None)).alias("lo"),
            (F.max(F.unix_seconds(time)) if time else F.lit(None)).alias("hi"),
            (F.collect_set(F.coalesce(mark, F.lit(""))) if mark is not None else F.lit(None)).alias("marks"),
            (F.max(F.unix_seconds("first_seen_at")) if name == "comments" else F.lit(None)).alias("seen"),
        ]
        rows = (df.groupBy(F.col(part_col).cast("string").alias("day")).agg(*measures) if by_day else df.select("*", F.lit("").alias("day")).groupBy("day").agg(*measures)).collect()
        return {
            r["day"] or "": {
                "folder": here + (f"/{part_col}={r['day']}" if by_day else ""),
                "rows": r["rows"], "lo": r["lo"], "hi": r["hi"], "seen": r["seen"], "marks": sorted(r["marks"]) if r["marks"] is not None and len(r["marks"]) <= MOST_MARKS else None,
            }
            for r in rows
        }

    # --- reading --------------------------------------------------------------

    def batches(self, name: str, live: dict | None = None, bounds: tuple | None = None, since=None, marks: Iterable[str] | None = None) -> dict[str, dict]:
        """The batches of table ``name`` that can hold rows of a time range or with one of ``marks``."""
        live = self.manifest() if live is None else live
        time = PARTITIONS.get(name, (None, None))[1]
        lo, hi = since, None
        if bounds is not None and RANGE_COLUMNS.get(name, time) == time:
            lo, hi = bounds
        lo, hi = (None if t is None else int(_instant(t).timestamp()) for t in (lo, hi))
        wanted = None if marks is None else frozenset(marks)

        def may_hold(entry: dict) -> bool:
            if entry["lo"] is not None and (lo is not None and entry["hi"] < lo or hi is not None and entry["lo"] > hi):
                return False
            return wanted is None or entry["marks"] is None or not wanted.isdisjoint(entry["marks"])

        return {batch: entry for batch, entry in live.get(name, {}).items() if may_hold(entry)}

    def open(self, name: str, entries: Iterable[dict]) -> DataFrame | None:
        """The rows of some batches of table ``name``, with the date that partitions them."""
        folders = [self.path(e["folder"]) for e in entries]
        if not folders:
            return None
        reader = self.spark.read.option("basePath", self.path(name))
        if name in TABLE_SCHEMAS:
            stored = T.StructType([*TABLE_SCHEMAS[name].fields, T.StructField("batch", T.StringType())])
            part_col = PARTITIONS.get(name, (None, None))[0]
            reader = reader.schema(stored.add(part_col, T.DateType()) if part_col else stored)
        return reader.parquet(*folders)

    def _filtered(self, df: DataFrame, name: str, bounds: tuple | None, since, partitioned: bool) -> DataFrame:
        """Rows within ``bounds`` of the range column and not older than ``since``; both reach the date partitions."""
        part_col, time = PARTITIONS.get(name, (None, None))
        if bounds is not None:
            col = RANGE_COLUMNS.get(name, time)
            df = df.where(F.col(col).between(*map(F.lit, bounds)))
            if partitioned and col == time:
                df = df.where(F.col(part_col).between(*(F.to_date(F.lit(b)) for b in bounds)))
        if since is not None:
            df = df.where(F.col(time) >= F.lit(since))
            df = df.where(F.col(part_col) >= F.to_date(F.lit(since))) if partitioned else df
        return df

    def appended(self, name: str, exclude_batch: str | None = None, bounds: tuple | None = None, since=None, marks: Iterable[str] | None = None, live: dict | None = None) -> DataFrame:
        """Only the rows appended to table ``name`` through this store (not the base rows); see :meth:`read`."""
        entries = self.batches(name, live, bounds, since, marks)
        df = self.open(name, (e for b, e in entries.items() if b.split("/")[0] != exclude_batch))
        if df is None:
            return self._empty(name)
        return self._filtered(df, name, bounds, since, partitioned=True).select(*TABLE_SCHEMAS[name].fieldNames())

    def read(self, name: str, exclude_batch: str | None = None, bounds: tuple | None = None, since=None, marks: Iterable[str] | None = None) -> DataFrame:
        """Table ``name``: the base rows plus every row appended to the store.

        ``exclude_batch`` leaves out one batch's rows, so that a retried batch
        is checked against the table as it was before its first attempt.
        ``bounds`` keeps only rows whose range column (see ``RANGE_COLUMNS``)
        lies within ``(low, high)``, ``since`` only rows from that instant on
        (see ``PARTITIONS``); both filters reach the Parquet scans and the
        date partitions.  ``marks`` opens only batches that can hold these
        polls (or blocks of comment ids); it doesn't filter rows.
        """
        live = self.manifest()
        appended = self.appended(name, exclude_batch, bounds, since, marks, live)
        if not self.has_base(name, live):
            return appended
        base = self._filtered(read_table(self.spark, self.base_dir, name), name, bounds, since, partitioned=False)
        return base.unionByName(appended) if live.get(name) else base

    def _empty(self, name: str) -> DataFrame:
        """An empty table the optimizer knows is empty, so joins against it fold away."""
        cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS[name].fields]
        return self.spark.range(1).select(*cols).where(F.lit(False))

    # --- numbering polls ------------------------------------------------------

    def number_polls(self, polls: list[tuple[str, dt.datetime]]) -> dict[str, int]:
        """A number for each poll that no other poll has: its earlier one, or the next free one in order of time.

        Numbers begin after those that the raw log holds in the upper bits of its sequence numbers.
        """
        register = self.path("poll_numbers.json")
        with _changing:
            known = json.loads(read_small_text(self.spark, register) or "{}")
            new = sorted((at, poll) for poll, at in polls if poll not in known)
            if new:
                top = 0 if known else self.read("bronze_items").agg(F.max("ingest_seq")).first()[0] or 0
                free = max(known.values(), default=top >> POLL_SHIFT) + 1
                known |= {poll: free + i for i, (_, poll) in enumerate(new)}
                replace_small_text(self.spark, register, json.dumps(known))
        return {poll: known[poll] for poll, _ in polls}

    # --- writing --------------------------------------------------------------

    def write(self, df: DataFrame, name: str, batch: str) -> str:
        """Write ``df`` to a new folder of table ``name``, partitioned by its date; it doesn't count until the manifest lists it."""
        part_col, time = PARTITIONS.get(name, (None, None))
        folder = os.path.join(self.path(name), f"batch={batch}.{uuid.uuid4().hex[:8]}")
        writer = (df.withColumn(part_col, F.to_date(time)) if part_col else df).write
        (writer.partitionBy(part_col) if part_col else writer).parquet(folder)
        return folder

    def append(self, df: DataFrame, name: str, batch: str | None = None) -> InsertResult:
        """Write ``df`` as one batch of table ``name``; a repeated batch id replaces its rows."""
        batch = batch or uuid.uuid4().hex
        folder = self.write(df.select(*TABLE_SCHEMAS[name].fieldNames()), name, batch)
        entry = self.summarise(folder, name).get("")
        self.change(lambda live: self._put(live, name, batch, entry))
        rows = self.open(name, [entry] if entry else [])
        return InsertResult(name, batch, self._empty(name) if rows is None else rows.select(*TABLE_SCHEMAS[name].fieldNames()), entry["rows"] if entry else 0)

    @staticmethod
    def _put(live: dict, name: str, batch: str, entry: dict | None) -> None:
        live.setdefault(name, {}).pop(batch, None)
        if entry:
            live[name][batch] = entry

    def extent(self, df: DataFrame, name: str) -> Extent:
        """The extent of ``df``, which has the key of table ``name`` and its range column.

        Pass the table that the inserted rows come from, so that their own plan runs only once.
        """
        col, mark = RANGE_COLUMNS.get(name), _mark(name, df.columns)
        if col is None and mark is None:
            return Extent()
        lo, hi = (F.min(col), F.max(col)) if col else (F.lit(None), F.lit(None))
        row = df.agg(lo.alias("lo"), hi.alias("hi"), (F.collect_set(F.coalesce(mark, F.lit(""))) if mark is not None else F.lit(None)).alias("marks")).first()
        few = row["marks"] is not None and len(row["marks"]) <= MOST_MARKS
        return Extent(row["lo"], row["hi"], frozenset(row["marks"]) if few else None)

    def insert_if_absent(self, df: DataFrame, name: str, batch: str | None = None, extent: Extent | None = None) -> InsertResult:
        """Append the rows of ``df`` whose key table ``name`` does not hold yet.

        Existing rows are never changed; the result counts only new rows.  The
        key check is an anti-join on the table's key columns; of the stored side only
        these are read, and only from batches that can hold one of the keys (``extent``,
        computed from ``df`` when not given).
        """
        batch = batch or uuid.uuid4().hex
        keys = list(TABLE_KEYS[name])
        extent = extent or self.extent(df, name)
        bounds = (extent.lo, extent.hi) if name in RANGE_COLUMNS and extent.lo is not None else None
        existing = self.read(name, exclude_batch=batch, bounds=bounds, marks=extent.marks).select(*keys)
        new_rows = df.dropDuplicates(keys).join(existing, on=keys, how="left_anti")
        return self.append(new_rows, name, batch)

    def quarantine(self, rejects: DataFrame, name: str, batch: str | None = None, polls: Iterable[str] | None = None) -> None:
        """Keep rejected rows, with their reason, in table ``_rejects/<name>``.

        Rows that another batch has put there already are left out; ``polls`` are those that
        ``rejects`` can be from, if they are known.
        """
        batch, table = batch or uuid.uuid4().hex, f"_rejects/{name}"
        row = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in rejects.columns])
        rejects = rejects.distinct()
        earlier = self.open(table, (e for b, e in self.batches(table, marks=polls).items() if b != batch))
        if earlier is not None:
            rejects = rejects.withColumn("_row", row).join(earlier.select(row.alias("_row")), "_row", "left_anti").drop("_row")
        folder = self.write(rejects, table, batch)
        entry = self.summarise(folder, table).get("")

        def keep(live: dict) -> None:
            self._put(live, table, batch, entry)
            if not live[table]:  # the first batch stays even if it has no rows, for its columns
                live[table][batch] = {"folder": os.path.relpath(folder, self.root), "rows": 0, "lo": None, "hi": None, "seen": None, "marks": []}

        self.change(keep)

    def rejects(self, name: str) -> DataFrame | None:
        """All quarantined rows of table ``name``."""
        return self.open(f"_rejects/{name}", self.batches(f"_rejects/{name}").values())
