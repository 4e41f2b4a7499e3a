"""The store's manifest: one-step changes, reads that open few batches, poll numbers, keyword hours and failing polls.

The responses, snapshots and comments are made up for these tests.
"""

import datetime as dt
import json

import pytest

from compare import rows
from feedlens.plans.store import Extent, FeedStore
from feedlens.schemas import API_RESPONSES, COMMENTS

NOON = dt.datetime(2026, 11, 20, 12, 0, 10, tzinfo=dt.timezone.utc)


def _poll(poll_id, at, story=1, title="A title", extra=()):
    item = json.dumps({"id": story, "title": title, "time": int(at.timestamp()) - 60, "url": "https://a.org", "score": 3, "kids": [story + 500]})
    comment = json.dumps({"id": story + 500, "parent": story, "time": int(at.timestamp()) - 30, "text": f"about spark {poll_id}"})
    landed = [("/topstories.json", f"[{story}]"), (f"/item/{story}.json", item), (f"/item/{story + 500}.json", comment), *extra]
    return [(poll_id, at, path, 200, body) for path, body in landed]


def _responses(spark, polls):
    return spark.createDataFrame([r for p in polls for r in p], API_RESPONSES)


def test_inserts_open_only_batches_that_can_hold_their_keys(spark, scratch):
    store = FeedStore(spark, scratch)
    def comments(ids):
        return spark.createDataFrame([(i, 1, "x", "t", NOON - dt.timedelta(days=i // 100_000), "p", NOON) for i in ids], COMMENTS)

    for k in range(6):
        store.insert_if_absent(comments(range(k * 100_000, k * 100_000 + 5)), "comments", batch=f"b{k}")
    again = comments([300_002, 300_009])
    marks = store.extent(again, "comments").marks
    assert list(store.batches("comments", marks=marks)) == ["b3"]
    assert [r["comment_id"] for r in store.insert_if_absent(again, "comments").rows.collect()] == [300_009]


def test_extent_of_a_poll():
    assert Extent.of_poll("a", NOON) == Extent(NOON, NOON, frozenset("a"))
