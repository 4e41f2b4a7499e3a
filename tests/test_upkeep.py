"""Audits and retracted polls, on a small store made up for these tests."""

import datetime as dt
import json

from compare import rows
from datasets import data_dir
from feedlens.operators import silver
from feedlens.plans import upkeep
from feedlens.plans.store import FeedStore
from feedlens.schemas import BRONZE_ITEMS, COMMENTS, STORY_SNAPSHOTS

NOON = dt.datetime(2026, 11, 20, 12)
LATER = NOON + dt.timedelta(minutes=30)


def _comment(seq, item, poll, at, text, **other):
    return (seq, "comment", item, None, poll, at, json.dumps({"id": item, "parent": 1, "by": "x", "time": 1_790_000_000, "text": text} | other))


def _log(spark):
    story = json.dumps({"id": 1, "title": "A title", "by": "x", "time": 1_790_000_000, "score": 2})
    rows = [(i, "story", 1, "top", p, at, story) for i, (p, at) in enumerate([("a", NOON), ("b", LATER)])]
    rows += [_comment(10, 5, "a", NOON, "first"), _comment(11, 5, "b", LATER, "edited"), _comment(12, 6, "a", NOON, "only once"), _comment(13, 7, "b", LATER, "new"), _comment(14, 8, "a", NOON, "bad", time=None)]
    return spark.createDataFrame(rows, BRONZE_ITEMS)


def test_audit_names_each_fault(spark):
    log = _log(spark)
    snapshots, comments = silver.normalise_stories(log), silver.normalise_comments(log)
    assert upkeep.audit(log, snapshots, comments).isEmpty()
    changed = snapshots.where("poll_id = 'a'").withColumns({"score": snapshots.score + 1, "author": snapshots.url})
    foreign = spark.createDataFrame([(9, "b", LATER, "No capture", None, None, None, 0, 0, "new", NOON), (9, "c", LATER, "Other poll", None, None, None, 0, 0, "new", NOON)], STORY_SNAPSHOTS)
    extra = spark.createDataFrame([(8, 1, "x", "bad", NOON, "a", NOON)], COMMENTS)
    found = upkeep.audit(log, changed.union(foreign), comments.where("comment_id <> 5").union(extra)).collect()
    assert sorted(map(tuple, found)) == [
        ("comments", 5, "a", "missing", []), ("comments", 8, "a", "unbacked", []), ("story_snapshots", 1, "a", "differs", ["author", "score"]),
        ("story_snapshots", 1, "b", "missing", []), ("story_snapshots", 9, "b", "unbacked", []),
    ]


def test_an_audit_never_sends_a_store_whole_to_every_task(spark):
    log = _log(spark)
    plan = upkeep.audit(log, silver.normalise_stories(log), silver.normalise_comments(log))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortMergeJoin") >= 4
    assert "LeftOuter, BuildRight" not in plan and "LeftAnti, BuildRight" not in plan


def _state(store):
    tables = {name: store.read(name) for name in ("bronze_items", "story_snapshots", "comments")}
    return {name: rows(df.toPandas(), df.columns) for name, df in tables.items()}


def test_a_retracted_poll_leaves_no_trace(spark, scratch):
    log = _log(spark)
    states = []
    for order in ("ab", "ba"):
        store = FeedStore(spark, f"{scratch}/{order}")
        store.append(log.where("poll_id = 'a'"), "bronze_items", "one")
        store.append(log.where("poll_id = 'b'"), "bronze_items", "two")
        store.append(silver.normalise_stories(log), "story_snapshots")
        store.append(silver.normalise_comments(log), "comments")
        if order == "ab":
            earlier = store.read("comments")
            touched = {(r["store"], r["id"]): (r["outcome"], r["text"], r["first_poll_id"]) for r in upkeep.retract(store, "a").collect()}
            assert touched == {("story_snapshots", 1): ("removed", None, None), ("comments", 5): ("replaced", "edited", "b"), ("comments", 6): ("removed", None, None)}
            assert list(store.manifest()["bronze_items"])[0] == "two"  # other polls' files stay
            assert earlier.count() == 3  # readers of the old state go on
            without = log.where("poll_id = 'b'")
            expected = {"bronze_items": without, "story_snapshots": silver.normalise_stories(without), "comments": silver.normalise_comments(without)}
            assert _state(store) == {name: rows(df.toPandas(), df.columns) for name, df in expected.items()}
            before = store.manifest()
            assert upkeep.retract(store, "a").isEmpty() and store.manifest() == before
        for poll in order:
            upkeep.retract(store, poll)
        states.append(_state(store))
    assert states[0] == states[1] and not any(states[0].values())


def test_retracting_from_landed_tables(spark, scratch):
    folder = data_dir("odd")
    touched = upkeep.retract_poll(spark, folder, store_root=scratch)
    store = FeedStore(spark, scratch, base_dir=folder)
    base = FeedStore(spark, f"{scratch}/none", base_dir=folder)
    poll = base.read("bronze_items").orderBy("polled_at", "poll_id").first()["poll_id"]
    assert store.read("bronze_items").count() == base.read("bronze_items").where(f"poll_id <> '{poll}'").count()
    gone = touched.where("store = 'comments' and outcome = 'removed'").count()
    assert store.read("comments").count() == base.read("comments").count() - gone
