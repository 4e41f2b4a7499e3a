"""Jobs over small tables made up for these tests, against rows worked out by hand."""

import datetime as dt
import os

from feedlens.plans import capture_log, history
from feedlens.schemas import TABLE_SCHEMAS


def at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 11, 30, hour, tzinfo=dt.timezone.utc)


def table(spark, folder, name, rows):
    """Write ``rows``, given by column name, as table ``name``; other columns are null."""
    schema = TABLE_SCHEMAS[name]
    spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_payloads_are_rejected_for_their_first_fault(spark, scratch):
    cases = [
        ("story", '{"title": "a", "time": 5}', None),
        ("story", '{"title": "", "time": "5", "score": "-3", "descendants": null}', None),
        ("comment", '{"time": 5, "parent": "+7"}', None),
        ("story", '{"title": "a", "time": 5', "bad_json"),
        ("story", '{"title": "a", "time": 5} x', "bad_json"),
        ("story", "null", "not_object"),
        ("comment", "[1]", "not_object"),
        ("story", '{"time": "x"}', "missing_title"),
        ("story", '{"title": null}', "missing_title"),
        ("story", '{"title": "a", "time": null, "score": "x"}', "missing_time"),
        ("comment", '{"time": "x"}', "missing_parent"),
        ("comment", '{"time": "x", "parent": 7}', "bad_number"),
        ("story", '{"title": "a", "time": 1.5}', "bad_number"),
        ("story", '{"title": "a", "time": 5, "score": 2147483648}', "bad_number"),
        ("comment", '{"time": 5, "parent": 9223372036854775808}', "bad_number"),
    ]
    captured = [{"ingest_seq": i, "entity_type": kind, "entity_id": i, "poll_id": "p", "polled_at": at(1), "raw_json": text} for i, (kind, text, _) in enumerate(cases)]
    table(spark, scratch, "bronze_items", captured + captured[:4])
    found = capture_log.check_bronze_contract(spark, scratch).collect()
    assert sorted((r["ingest_seq"], r["reason"]) for r in found) == [(i, reason) for i, (_, _, reason) in enumerate(cases)]


def test_edited_comments_have_their_first_and_latest_text(spark, scratch):
    captures = [
        (1, 1, '{"text": "a"}'), (1, 2, '{"text": "b"}'), (1, 3, '{"text": "a"}'),  # edited and edited back
        (2, 2, "{}"), (2, 1, '{"text": "x"}'),  # captured out of order, text gone
        (3, 1, '{"text": "same"}'), (3, 2, '{"text": "same"}'),
        (4, 1, '{"text": "x"}'), (4, 2, "[1]"),  # no object
        (5, 1, '{"text": "x"}'), (5, 1, '{"text": "x "}'),  # twice in one poll
    ]
    rows = [{"ingest_seq": i, "entity_type": "comment", "entity_id": c, "poll_id": f"p{h}", "polled_at": at(h), "raw_json": text} for i, (c, h, text) in enumerate(captures)]
    rows += [{**r, "entity_type": "story", "entity_id": 9} for r in rows]
    table(spark, scratch, "bronze_items", rows)
    columns = ["comment_id", "first_poll_id", "first_text", "last_poll_id", "last_text", "versions"]
    found = capture_log.comment_edit_log(spark, scratch).select(columns).orderBy("comment_id").collect()
    assert [tuple(r) for r in found] == [(1, "p1", "a", "p3", "a", 2), (2, "p1", "x", "p2", None, 2), (5, "p1", "x", "p1", "x ", 2)]


def test_listing_churn_between_polls(spark, scratch):
    polls = {"b": (1, [1, 2]), "a": (2, [2, 3]), "c": (2, [1, 3, 4]), "d": (5, [9])}
    table(spark, scratch, "story_snapshots", [{"story_id": s, "poll_id": p, "polled_at": at(h)} for p, (h, stories) in polls.items() for s in stories])
    found = history.listing_overlap(spark, scratch).select("poll_id", "stories", "kept", "new_stories", "dropped").collect()
    assert {tuple(r) for r in found} == {("b", 2, 0, 2, 0), ("a", 2, 1, 1, 1), ("c", 3, 1, 1, 1), ("d", 1, 0, 1, 3)}
