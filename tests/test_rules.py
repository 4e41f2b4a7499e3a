"""The feed's rules on small rows built here (all ids, names and texts are made up for the tests)."""

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from feedlens.functions.text import WORD_SEPARATORS, cleaned_words, extract_domain
from feedlens.operators import keywords as kw
from feedlens.operators import responses, silver
from feedlens.plans.store import FeedStore
from feedlens.schemas import API_RESPONSES, BRONZE_ITEMS, COMMENTS, STORY_SNAPSHOTS

UTC = dt.timezone.utc
T = dt.datetime(2024, 1, 31, tzinfo=UTC)
H = dt.timedelta(hours=1)


def snap(story_id, polled_at, title="title", url=None, domain=None, score=0, comments=0, submitted_at=None,
         poll_id=None, listing="top", author="someone"):
    return (story_id, poll_id or f"p-{polled_at.timestamp():.0f}", polled_at, title, url, domain, author, score,
            comments, listing, submitted_at or polled_at)


def snapshots(spark, rows):
    return spark.createDataFrame(rows, STORY_SNAPSHOTS)


def no_comments(spark):
    return spark.createDataFrame([], COMMENTS)


def no_extra(spark):
    return kw.load_stopwords(spark, None)


DOMAIN_CASES = [
    ("http://blog.example.com:8080/a", "blog.example.com"),
    ("www.example.com/a", "example.com"),
    ("https://www.www.example.com/", "www.example.com"),
    ("https://WWW.Example.com/", "WWW.Example.com"),
    ("https://example.com?x=1", "example.com?x=1"),
    ("HTTPS://example.com/", "HTTPS"),
    ("ftp://example.com/", "ftp"),
    ("https://user:pw@example.com/", "user"),
    ("/relative", None),
    ("", None),
    (None, None),
    ("https://www.example.com", "example.com"),
]


def test_domain_rule(spark):
    df = spark.createDataFrame([(u,) for u, _ in DOMAIN_CASES], "url string")
    got = dict(df.select("url", extract_domain(F.col("url")).alias("d")).collect())
    for url, expected in DOMAIN_CASES:
        assert got[url] == expected, url


TOKEN_CASES = [
    ("Show HN: Real-time Rust, rust!", ["realtime", "rust", "rust"]),
    ("C++ Go AI 2024", ["2024"]),
    ("don&#x27;t", ["donx27t"]),
    ("end.<p>Next", ["endpnext"]),
    ("café It's", ["caf"]),
    ("a\u000bvertical\ttab nbsp", ["vertical", "tabnbsp"]),
    (None, []),
]


def test_tokens(spark):
    rows = [(i, text) for i, (text, _) in enumerate(TOKEN_CASES)]
    df = spark.createDataFrame(rows, "id long, text string")
    toks = kw.remove_stopwords(kw.tokenize(df), no_extra(spark))
    got = {}
    for r in toks.collect():
        got.setdefault(r["id"], []).append(r["keyword"])
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert sorted(got.get(i, [])) == sorted(expected), TOKEN_CASES[i]


def test_spike_and_custom_stopword(spark):
    rows = [snap(i, T - H, title="Quantum widgets quantumly", submitted_at=T - H) for i in (1, 2, 3)]
    extra = spark.createDataFrame([("quantumly",)], "word string")
    out = kw.compute_trending_keywords(snapshots(spark, rows), no_comments(spark), kw.load_stopwords(spark, extra), "p", T)
    got = {r["keyword"]: r for r in out.collect()}
    assert "quantumly" not in got
    assert got["quantum"]["recent_count"] == 3 and got["quantum"]["baseline_count"] == 0
    assert got["quantum"]["spike_score"] == pytest.approx(0.125)


def test_spike_can_be_negative(spark):
    recent = [snap(1, T - H, title="zebra", submitted_at=T - H)]
    older = [snap(10 + i, T - H, title="zebra", submitted_at=T - 48 * H) for i in range(14)]
    out = kw.compute_trending_keywords(snapshots(spark, recent + older), no_comments(spark), no_extra(spark), "p", T)
    row = out.where("keyword = 'zebra'").first()
    assert (row["recent_count"], row["baseline_count"]) == (1, 14)
    assert row["spike_score"] == pytest.approx(-0.041667, abs=1e-6)


def test_window_edges_and_sources(spark):
    day, week = 24 * H, 7 * 24 * H
    us = dt.timedelta(microseconds=1)
    comments = spark.createDataFrame(
        [
            (1, 99, "a", "edgea", T - day, "p", T - H),
            (2, 99, "a", "edgeb", T - day - us, "p", T - H),
            (3, 99, "a", "edgec", T - week, "p", T - H),
            (4, 99, "a", "edged", T - week - us, "p", T - H),
            (5, 99, "a", "oldcomment", T - 30 * day, "p", T - H),
            (6, 99, "a", "seenlater", T - H, "p", T + H),
        ],
        COMMENTS,
    )
    old_story = [snap(7, T - H, title="oldtitle", submitted_at=T - 30 * day)]
    out = kw.compute_trending_keywords(snapshots(spark, old_story), comments, no_extra(spark), "p", T)
    counts = {r["keyword"]: (r["recent_count"], r["baseline_count"]) for r in kw.keyword_counts(
        kw.keyword_tokens(kw.keyword_corpus(snapshots(spark, old_story), comments, T), no_extra(spark)), T).collect()}
    assert counts["edgea"] == (1, 0)
    assert counts["edgeb"] == (0, 1)
    assert counts["edgec"] == (0, 1)
    assert "edged" not in counts
    assert "oldcomment" not in counts
    assert counts["oldtitle"] == (0, 1)
    assert "seenlater" not in counts
    assert out.where("keyword = 'edgea'").count() == 1


def test_only_latest_title_counts(spark):
    rows = [snap(1, T - 2 * H, title="before", submitted_at=T - 3 * H), snap(1, T - H, title="after", submitted_at=T - 3 * H)]
    corpus = kw.keyword_corpus(snapshots(spark, rows), no_comments(spark), T)
    assert [r["text"] for r in corpus.collect()] == ["after"]


def bronze_row(seq, entity_type, entity_id, payload, poll="p1", at=T, listing=None):
    raw = payload if isinstance(payload, str) else json.dumps(payload)
    return (seq, entity_type, entity_id, listing, poll, at, raw)


def test_snapshot_fields_and_second_listing(spark):
    story = {"id": 5, "type": "story", "by": "ann", "time": 1755000000, "title": "Hello", "url": "https://www.example.com/a",
             "score": 42, "descendants": 5}
    bare = {"id": 6, "type": "job", "time": 1755000000, "title": "Hiring", "score": "7"}
    rows = [bronze_row(1, "story", 5, story, listing="top"), bronze_row(2, "story", 5, story, listing="show"),
            bronze_row(3, "story", 6, bare, listing="new"), bronze_row(3, "story", 6, bare, listing="new")]
    out = {r["story_id"]: r for r in silver.normalise_stories(spark.createDataFrame(rows, BRONZE_ITEMS)).collect()}
    assert len(out) == 2
    s = out[5]
    assert (s["score"], s["comment_count"], s["story_type"], s["domain"]) == (42, 5, "top", "example.com")
    assert s["submitted_at"].replace(tzinfo=UTC) == dt.datetime(2025, 8, 12, 12, 0, tzinfo=UTC)
    assert (out[6]["score"], out[6]["comment_count"], out[6]["story_type"]) == (7, 0, "new")


def test_comment_first_version_and_deleted(spark):
    rows = [
        bronze_row(1, "comment", 50, {"id": 50, "parent": 999, "by": "bo", "text": "first", "time": 1755000100}, poll="p1", at=T),
        bronze_row(9, "comment", 50, {"id": 50, "parent": 999, "by": "bo", "text": "edited", "time": 1755000100}, poll="p2", at=T + H),
        bronze_row(2, "comment", 51, {"id": 51, "parent": "999", "deleted": True, "time": 1755000200}, poll="p1", at=T),
    ]
    out = {r["comment_id"]: r for r in silver.normalise_comments(spark.createDataFrame(rows, BRONZE_ITEMS)).collect()}
    assert out[50]["text"] == "first" and out[50]["story_id"] == 999 and out[50]["first_poll_id"] == "p1"
    assert out[51]["text"] is None and out[51]["author"] is None and out[51]["story_id"] == 999


REJECT_CASES = [
    ("story", "null", "not_object"),
    ("story", '{"id": 1, "title": "x", "time": 1', "bad_json"),
    ("story", '{"id": 1, "time": 1}', "missing_title"),
    ("story", '{"id": 1, "title": null, "time": 1}', "missing_title"),
    ("comment", '{"id": 1, "parent": 2}', "missing_time"),
    ("comment", '{"id": 1, "time": 5}', "missing_parent"),
    ("story", '{"id": 1, "title": "x", "time": 1, "score": "12a"}', "bad_number"),
    ("story", '{"id": 1, "title": "x", "time": 1, "score": 3000000000}', "bad_number"),
    ("story", '{"id": 1, "title": "x", "time": 1.5}', "bad_number"),
    ("story", '{"id": 1, "title": "x", "time": "+17", "score": "-3"}', None),
    ("story", '{"id": 1, "title": "x", "time": 1} trailing', "bad_json"),
]


def test_contract_reasons(spark):
    rows = [bronze_row(i, kind, 1, body) for i, (kind, body, _) in enumerate(REJECT_CASES)]
    got = {r["ingest_seq"]: r["reason"] for r in silver.check_contract(spark.createDataFrame(rows, BRONZE_ITEMS)).collect()}
    for i, (_, body, reason) in enumerate(REJECT_CASES):
        assert got[i] == reason, body


def test_strict_mode_fails(spark):
    rows = [bronze_row(1, "story", 1, "null")]
    with pytest.raises(Exception, match="rejected ingest_seq 1"):
        silver.check_contract(spark.createDataFrame(rows, BRONZE_ITEMS), strict=True).collect()


def response(path, body, status=200, poll="p1", at=T):
    return (poll, at, path, status, body if body is None or isinstance(body, str) else json.dumps(body))


def test_response_checks_and_listing_paths(spark):
    rows = [
        response("/topstories.json", [11, 12, 13, 14, 15]),
        response("/newstories.json", [12, None]),
        response("/askstories.json", {"error": "x"}),
        response("/showstories.json", []),
        response("/item/11.json", None, status=429),
        response("/item/11.json", {"id": 11, "title": "t", "kids": [21, 22], "time": 1}),
        response("/item/12.json", {"id": "abc"}),
        response("/item/13.json", None),
        response("/item/21.json", {"id": 21, "parent": 11, "kids": [31], "text": "hi", "time": 2}),
        response("/item/22.json", '{"id": 22, "text": '),
        response("/item/31.json", {"id": 31, "parent": 21, "text": "reply", "time": 3}),
        response("/updates.json", "not json"),
    ]
    df = spark.createDataFrame(rows, API_RESPONSES)
    reasons = {(r["path"], r["status"]): r["reason"] for r in responses.response_rejects(df).collect()}
    assert reasons == {
        ("/newstories.json", 200): "not_id_array",
        ("/askstories.json", 200): "not_id_array",
        ("/item/11.json", 429): "status",
        ("/item/12.json", 200): "bad_id",
        ("/item/13.json", 200): "null_body",
        ("/item/22.json", 200): "bad_json",
    }
    accepted = responses.read_responses(df)
    kinds = {r["path"]: (r["kind"], r["listing"], r["item_id"]) for r in accepted.collect()}
    assert kinds["/topstories.json"] == ("listing", "top", None)
    assert kinds["/showstories.json"] == ("listing", "show", None)
    assert kinds["/item/31.json"] == ("item", None, 31)
    assert kinds["/updates.json"] == ("other", None, None)
    listed = responses.parse_listings(accepted)
    assert sorted((r["listing"], r["rank"], r["item_id"]) for r in listed.collect()) == [
        ("top", 1, 11), ("top", 2, 12), ("top", 3, 13), ("top", 4, 14), ("top", 5, 15)]
    items = responses.item_payloads(accepted)
    stories = responses.select_stories(listed, items)
    assert [(r["story_id"], r["rank"]) for r in stories.collect()] == [(11, 1)]
    kids = responses.expand_comments(stories, items)
    assert [(r["kid_pos"], r["comment_id"]) for r in kids.collect()] == [(1, 21)]
    captured = responses.capture_rows(stories, items, {r["poll_id"]: 1 for r in stories.collect()}).orderBy("ingest_seq").collect()
    assert [(r["entity_type"], r["entity_id"]) for r in captured] == [("story", 11), ("comment", 21)]


def test_decode_items(spark):
    link = {"id": 501, "type": "story", "by": "made-up-a", "time": 1175000000, "title": "A link", "url": "http://x.com/",
            "score": 111, "descendants": 71, "kids": [511, 512]}
    comment = {"id": 502, "type": "comment", "by": "made-up-b", "parent": 503, "text": "words", "time": 1314000000,
               "kids": [521]}
    text_story = {"id": 504, "type": "story", "by": "made-up-c", "time": 1203000000, "title": "Ask: x", "text": "body", "score": 25,
                  "descendants": 16}
    rows = [response(f"/item/{d['id']}.json", d) for d in (link, comment, text_story)]
    rows.append(response("/item/5.json", {"id": "5"}))
    rows.append(response("/item/6.json", {"id": 6, "score": "7"}))
    out = {r["id"]: r for r in responses.decode_items(responses.read_responses(spark.createDataFrame(rows, API_RESPONSES))).collect()}
    assert set(out) == {501, 502, 504}
    assert out[501]["kids"] == [511, 512] and out[501]["score"] == 111 and out[501]["parent"] is None
    assert out[502]["parent"] == 503 and out[502]["score"] is None
    assert out[504]["kids"] is None


def test_insert_if_absent(spark, scratch):
    store = FeedStore(spark, scratch)
    first = spark.createDataFrame([(1, 10, "a", "x", T, "p1", T)], COMMENTS)
    assert store.insert_if_absent(first, "comments").count == 1
    assert store.insert_if_absent(first, "comments").count == 0
    both = spark.createDataFrame([(1, 10, "a", "changed", T, "p2", T + H), (2, 10, "b", "y", T, "p2", T + H)], COMMENTS)
    result = store.insert_if_absent(both, "comments")
    assert result.count == 1 and result.rows.first()["comment_id"] == 2
    stored = {r["comment_id"]: r["text"] for r in store.read("comments").collect()}
    assert stored == {1: "x", 2: "y"}


def test_retried_batch_replaces_its_own_rows(spark, scratch):
    store = FeedStore(spark, scratch)
    rows = spark.createDataFrame([(1, 10, "a", "x", T, "p1", T)], COMMENTS)
    assert store.insert_if_absent(rows, "comments", batch="b1").count == 1
    assert store.insert_if_absent(rows, "comments", batch="b1").count == 1
    assert store.read("comments").count() == 1


def test_cleaning_long_texts_costs_little_more_than_splitting_them(spark):
    texts = spark.range(0, 4000, 1, 8).select(F.concat(F.col("id").cast("string"), F.repeat(F.lit("Plain words, real-time (C++) "), 200)).alias("text"))

    def seconds(words):
        taken = []
        for _ in range(3):
            start = time.perf_counter()
            texts.select(F.size(words)).write.format("noop").mode("overwrite").save()
            taken.append(time.perf_counter() - start)
        return min(taken)

    assert seconds(cleaned_words(F.col("text"))) < 5 * seconds(F.split(F.lower("text"), WORD_SEPARATORS))
