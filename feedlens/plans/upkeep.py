"""Checking the stores against the raw log, and taking a faulty poll out of them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import silver
from feedlens.plans.store import FeedStore
from feedlens.session import fresh_folder
from feedlens.sources.tables import FeedTables, read_table

_TOUCHED = ("story_id", "author", "text", "submitted_at", "first_poll_id", "first_seen_at")
_POLL_TABLES = ("bronze_items", "story_snapshots", "trending_keywords", "story_velocity", "domain_stats")


def _rewritten(store: FeedStore, live: dict, name: str, holds, marks, batch: str, keep) -> tuple[list[str], dict[str, dict]]:
    """Write the batches that can hold ``marks``, and do hold a row with ``holds``, anew as ``keep`` leaves them.

    Returns the batches to be replaced (``base`` for the base table) and the new entries.
    """
    old = {b: store.open(name, [e]) for b, e in store.batches(name, live, marks=marks).items()}
    if store.has_base(name, live):
        old["base"] = read_table(store.spark, store.base_dir, name)
    columns = store.read(name).columns
    hit = {b: df.select(*columns) for b, df in old.items() if not df.where(holds).isEmpty()}
    new = {}
    for i, (_, df) in enumerate(hit.items()):
        days = store.summarise(store.write(keep(df), name, f"{batch}-{i}"), name, by_day=True)
        new |= {f"{batch}-{i}/{day}": entry for day, entry in days.items()}
    return list(hit), new


def retract(store: FeedStore, poll_id: str) -> DataFrame:
    """Take a poll out of the store, as if it had never been captured; returns what was touched.

    Its rows leave the raw log, the snapshots and the results of the analyses.  A comment first seen by it
    takes its values from its earliest storable capture in the rest of the log, or goes if there is none.  Only
    batches that hold rows of the poll are written anew, and all tables change in one step.

    One row per snapshot or comment: ``store, id, outcome`` (``removed`` or ``replaced``) and the replaced comment's new values.
    """
    live, batch = store.manifest(), f"without-{uuid.uuid4().hex[:12]}"
    of_poll = F.col("poll_id") == poll_id
    snapshots = store.read("story_snapshots", marks=[poll_id]).where(of_poll)
    orphans = store.read("comments").where(F.col("first_poll_id") == poll_id).select("comment_id")
    ids = orphans.select(F.col("comment_id").alias("entity_id"))
    rest = store.read("bronze_items").where(~of_poll & (F.col("entity_type") == "comment")).join(ids, "entity_id", "left_semi")
    replaced = silver.normalise_comments(rest)

    nothing = [F.lit(None).cast(t).alias(c) for c, t in replaced.select(*_TOUCHED).dtypes]
    removed = snapshots.select(F.lit("story_snapshots").alias("store"), F.col("story_id").alias("id"), F.lit("removed").alias("outcome"), *nothing)
    new = replaced.withColumn("found", F.lit(True))
    outcome = F.when(F.col("found"), "replaced").otherwise("removed").alias("outcome")
    comments = orphans.join(new, "comment_id", "left").select(F.lit("comments").alias("store"), F.col("comment_id").alias("id"), outcome, *_TOUCHED)
    # Written before the tables change, as it is made from the old ones.
    path = fresh_folder(store.spark, "retracted")
    removed.unionByName(comments).write.parquet(path)
    report = store.spark.read.parquet(path)

    steps = {name: _rewritten(store, live, name, of_poll, [poll_id], batch, lambda df: df.where(~of_poll)) for name in _POLL_TABLES}
    touched = report.where("store = 'comments'")
    if not touched.isEmpty():
        values = touched.where("outcome = 'replaced'").select(F.col("id").alias("comment_id"), *_TOUCHED)
        marks = store.extent(touched.select(F.col("id").alias("comment_id")), "comments").marks
        first = F.col("first_poll_id") == poll_id
        gone, entries = _rewritten(store, live, "comments", first, marks, batch, lambda df: df.where(~first))
        days = store.summarise(store.write(values, "comments", batch), "comments", by_day=True)
        steps["comments"] = gone, entries | {f"{batch}/{day}": entry for day, entry in days.items()}

    def switch(live: dict) -> None:
        for name, (gone, entries) in steps.items():
            for old in gone:
                live.get(name, {}).pop(old, None)
            if "base" in gone:
                live.setdefault("base", {})[name] = {"replaced": True}
            live[name] = live.get(name, {}) | entries

    if any(gone for gone, _ in steps.values()):
        store.change(switch)
    return report


def retract_poll(spark: SparkSession, tables_dir: str, poll_id: str | None = None, store_root: str | None = None) -> DataFrame:
    """:func:`retract` a poll (by default the earliest in the raw log) from a store that starts as the tables in ``tables_dir``."""
    store = FeedStore(spark, store_root or fresh_folder(spark, "retracting"), base_dir=tables_dir)
    if poll_id is None:
        poll_id = store.read("bronze_items").agg(F.min_by("poll_id", F.struct("polled_at", "poll_id"))).first()[0]
    return retract(store, poll_id)


def _sorted_join(left: DataFrame, right: DataFrame, on, how: str) -> DataFrame:
    """A join that sorts both sides.

    Stores compress well, so their files look small enough to be sent whole to every task, through the driver; their rows are not.
    """
    return left.join(right.hint("merge"), on, how)


def _faults(stored: DataFrame, valid: DataFrame, store: str, key: str, columns: list[str]) -> DataFrame:
    """Rows of ``stored`` that have no valid capture in their poll, or another one; both sides have ``key`` and ``poll_id``."""
    captured = valid.select(F.col(key).alias("k"), F.col("poll_id").alias("p"), F.struct(*columns).alias("captured"))
    joined = _sorted_join(stored, captured, (F.col(key) == F.col("k")) & (F.col("poll_id") == F.col("p")), "left")
    unequal = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"captured.{c}")), c) for c in sorted(columns)]))
    unbacked = F.col("k").isNull()
    checked = joined.select(
        F.lit(store).alias("store"), F.col(key).alias("id"), "poll_id", F.when(unbacked, "unbacked").otherwise("differs").alias("issue"),
        F.when(unbacked, F.array().cast("array<string>")).otherwise(unequal).alias("fields"),
    )
    return checked.where("issue = 'unbacked' or size(fields) > 0")


def audit(bronze: DataFrame, snapshots: DataFrame, comments: DataFrame) -> DataFrame:
    """Every row of the stores that is missing, unbacked or different, going by the raw log.

    Polls that both the log and the snapshots have are audited.  Of several captures of an item in one poll the first
    storable one counts.  ``issue`` is ``missing`` (a storable capture isn't in the store; a comment is
    named once, with its earliest poll), ``unbacked`` (a stored row has no storable capture in its poll) or ``differs``
    (``fields`` names the unequal columns).  The key is ``store, id, poll_id``.
    """
    polls = bronze.select("poll_id").intersect(snapshots.select("poll_id"))
    log = bronze.join(polls, "poll_id", "left_semi")
    stories = silver.normalise_stories(log)
    first = silver.first_valid(silver.classify(log, "comment"), ["entity_id", "poll_id"], ["ingest_seq"])
    written = silver.typed_comments(first).drop("ingest_seq").withColumn("poll_id", F.col("first_poll_id"))

    empty = F.array().cast("array<string>").alias("fields")
    lost = _sorted_join(stories, snapshots, ["story_id", "poll_id"], "left_anti").select(F.lit("story_snapshots").alias("store"), F.col("story_id").alias("id"), "poll_id", F.lit("missing").alias("issue"), empty)
    unseen = _sorted_join(written, comments, "comment_id", "left_anti").groupBy("comment_id").agg(F.min_by("poll_id", F.struct("first_seen_at", "poll_id")).alias("poll_id"))
    lost = lost.unionByName(unseen.select(F.lit("comments").alias("store"), F.col("comment_id").alias("id"), "poll_id", F.lit("missing").alias("issue"), empty))

    stored = snapshots.join(polls, "poll_id", "left_semi")
    seen = comments.withColumn("poll_id", F.col("first_poll_id")).join(polls, "poll_id", "left_semi")
    own = [c for c in silver.SNAPSHOT_COLUMNS if c not in ("story_id", "poll_id")]
    said = [c for c in silver.COMMENT_COLUMNS if c not in ("comment_id", "first_poll_id")]
    return lost.unionByName(_faults(stored, stories, "story_snapshots", "story_id", own)).unionByName(_faults(seen, written, "comments", "comment_id", said))


def audit_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`audit` the tables in ``tables_dir``."""
    t = FeedTables(spark, tables_dir)
    return audit(t.bronze_items, t.story_snapshots, t.comments)
