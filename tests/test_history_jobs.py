"""Jobs over threads, first spikes, topics and compacted stores."""

import datetime as dt
import json

from pyspark.sql import functions as F

from datasets import data_dir
from feedlens.plans import  compaction, topics
from feedlens.plans.store import FeedStore
from feedlens.operators import keywords
from feedlens.operators import responses as R

T = dt.datetime(2026, 11, 30, 12, tzinfo=dt.timezone.utc)


def accepted(spark, bodies):
    """Accepted responses of one poll; the payloads are made up for the test."""
    rows = [("p", T, path, 200, body if isinstance(body, str) else json.dumps(body)) for path, body in bodies]
    return R.read_responses(spark.createDataFrame(rows, "poll_id string, polled_at timestamp, path string, status int, body string"))


def test_topic_shares_of_a_day_add_up(spark):
    out = topics.discussion_topics(spark, data_dir("sf0.001"), topics=4).cache()
    assert out.select("topic").distinct().count() == 4
    assert all(len(set(r.terms)) == len(r.terms) > 0 for r in out.collect())
    assert out.groupBy("day").agg(F.sum("share").alias("s")).where("abs(s - 1) > 1e-6").isEmpty()


def test_compacting_again_changes_nothing(spark, scratch):
    store = FeedStore(spark, scratch, base_dir=data_dir("odd"))
    first = {tuple(r) for r in compaction.compact_stores(spark, data_dir("odd"), scratch).collect()}
    earlier = store.read("comments")
    again = {tuple(r) for r in compaction.compact_stores(spark, data_dir("odd"), scratch).collect()}
    assert any(before > after for _, _, before, after in first)
    assert again == {(store, day, after, after) for store, day, _, after in first}
    assert not set(earlier.inputFiles()) & set(store.read("comments").inputFiles())
    assert earlier.count() == store.read("comments").count()  # readers of the old folders go on


def test_texts_of_rare_keywords_take_the_topics_of_texts_that_share_them(spark):
    rows = [
        ("a", ["common", "rare"], [0.75, 0.25]), ("b", ["common", "rare", "rare"], [0.25, 0.75]), ("c", ["common", "odd"], [0.5, 0.5]), ("d", ["common"], [1.0, 0.0]),
        ("e", ["rare", "odd", "own"], [0.0, 0.0]), ("f", ["odd"], [0.0, 0.0]), ("g", ["alone"], [0.0, 0.0]),
    ]
    texts = spark.createDataFrame([(i, T.date(), words, parts) for i, words, parts in rows], "text_id string, day date, keywords array<string>, parts array<double>")
    parts = {r["text_id"]: r["parts"] for r in topics.placed_texts(texts, 2).collect()}
    assert parts == {**{i: p for i, _, p in rows[:4]}, "e": [0.5, 0.5], "f": [0.5, 0.5], "g": [0.625, 0.375]}
