"""Payloads and repeats that must not stop a job or lose rows; all rows here are made up for the tests."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import rows
from feedlens.functions import json as J
from feedlens.operators import responses, silver
from feedlens.plans.store import FeedStore
from feedlens.schemas import API_RESPONSES, BRONZE_ITEMS, COMMENTS

T = dt.datetime(2026, 11, 3, 12, 0)
COMPLETE = ['{"a":1}', ' [1] ', "null", "1", '"x"', "true", '{"a":[{"b":2}]}\n']
BROKEN = ['{"a":1} {"b":2}', "null x", "1 2", '1,"end":2', "1],[2", "", "{", '{"a":1}}', "[1]]", '"x" y']


def test_only_one_complete_value_is_json(spark):
    texts = spark.createDataFrame([(t,) for t in COMPLETE + BROKEN], "t string")
    valid = {r["t"] for r in texts.where(J.parse(F.col("t")).isNotNull()).collect()}
    assert valid == set(COMPLETE)


def _bronze(*payloads, kind="story"):
    return [(i, kind, i, "top", "p", T, p if isinstance(p, str) else json.dumps(p)) for i, p in enumerate(payloads, 1)]


def test_extreme_numbers_are_judged_and_do_not_stop_the_job(spark):
    story = {"title": "t", "time": 1_700_000_000}
    made = [story, {**story, "time": -(2**63)}, {**story, "score": "42\n"}, {**story, "time": 10**13}, {**story, "time": 2**63}]
    names = [f.name for f in BRONZE_ITEMS.fields]
    order = ["ingest_seq", "entity_type", "entity_id", "source_listing", "poll_id", "polled_at", "raw_json"]
    bronze = spark.createDataFrame(_bronze(*made), order).select(*[F.col(f.name).cast(f.dataType) for f in BRONZE_ITEMS.fields])
    assert set(names) == set(order)
    reasons = {r["ingest_seq"]: r["reason"] for r in silver.check_contract(bronze).collect()}
    assert reasons == {1: None, 2: None, 3: "bad_number", 4: None, 5: "bad_number"}
    assert [r["story_id"] for r in silver.normalise_stories(bronze).collect()] == [1]


def test_every_usable_entry_of_kids_counts(spark):
    bodies = {"/topstories.json": [1], "/item/1.json": {"id": 1, "kids": [2, None, 3, "4"]}, "/item/2.json": {"id": 2}, "/item/3.json": {"id": 3}}
    made = [{f.name: None for f in API_RESPONSES.fields} | {"poll_id": "p", "polled_at": T, "path": k, "status": 200, "body": json.dumps(v)} for k, v in bodies.items()]
    landed = spark.createDataFrame([tuple(r[f.name] for f in API_RESPONSES.fields) for r in made], API_RESPONSES)
    accepted = responses.read_responses(landed)
    items = responses.item_payloads(accepted)
    kids = responses.expand_comments(responses.select_stories(responses.parse_listings(accepted), items), items)
    assert sorted((r["kid_pos"], r["comment_id"]) for r in kids.collect()) == [(1, 2), (3, 3)]


def test_insert_keeps_one_row_of_a_repeated_key(spark, scratch):
    twice = spark.createDataFrame([(1, 10, "a", "x", T, "p1", T)] * 2, COMMENTS)
    assert FeedStore(spark, scratch).insert_if_absent(twice, "comments").count == 1
