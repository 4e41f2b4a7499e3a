"""Schemas of the feed's tables and of a decoded item payload."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _TS, _B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Landed HTTP responses of the polled API.
API_RESPONSES = _struct(
    ("poll_id", _S), ("polled_at", _TS), ("path", _S), ("status", _I), ("body", _S),
)

# Responses of a poller whose polls are delivered late and in pieces.
RESPONSE_BACKLOG = T.StructType([T.StructField("delivery", _L, True), *API_RESPONSES.fields])

# The raw capture log: one row per captured payload.
BRONZE_ITEMS = _struct(
    ("ingest_seq", _L), ("entity_type", _S), ("entity_id", _L), ("source_listing", _S),
    ("poll_id", _S), ("polled_at", _TS), ("raw_json", _S),
)

# One row per story per poll.
STORY_SNAPSHOTS = _struct(
    ("story_id", _L), ("poll_id", _S), ("polled_at", _TS), ("title", _S), ("url", _S),
    ("domain", _S), ("author", _S), ("score", _I), ("comment_count", _I),
    ("story_type", _S), ("submitted_at", _TS),
)

# One row per comment ever captured, as first seen.
COMMENTS = _struct(
    ("comment_id", _L), ("story_id", _L), ("author", _S), ("text", _S),
    ("submitted_at", _TS), ("first_poll_id", _S), ("first_seen_at", _TS),
)

EXTRA_STOPWORDS = _struct(("word", _S))

# Result tables of the three analyses.
TRENDING_KEYWORDS = _struct(
    ("keyword", _S), ("poll_id", _S), ("recent_count", _L), ("baseline_count", _L),
    ("spike_score", T.DoubleType()), ("computed_at", _TS),
)
STORY_VELOCITY = _struct(
    ("story_id", _L), ("poll_id", _S), ("points_per_hour", T.DoubleType()),
    ("comments_per_hour", T.DoubleType()), ("computed_at", _TS),
)
DOMAIN_STATS = _struct(
    ("domain", _S), ("poll_id", _S), ("window_start", _TS), ("window_end", _TS),
    ("story_count", _L), ("avg_score", T.DoubleType()), ("trend_direction", _S),
    ("computed_at", _TS),
)

# The thirteen fields of an item payload.
ITEM = _struct(
    ("id", _L), ("type", _S), ("by", _S), ("time", _L), ("text", _S), ("dead", _B),
    ("deleted", _B), ("parent", _L), ("kids", T.ArrayType(_L)), ("url", _S),
    ("score", _I), ("title", _S), ("descendants", _I),
)

# Keyword occurrences in comments by the hours they were written and first seen in.
COMMENT_KEYWORD_HOURS = _struct(("keyword", _S), ("submitted_hour", _TS), ("seen_hour", _TS), ("occurrences", _L))

TABLE_SCHEMAS = {
    "comment_keyword_hours": COMMENT_KEYWORD_HOURS,
    "api_responses": API_RESPONSES,
    "response_backlog": RESPONSE_BACKLOG,
    "bronze_items": BRONZE_ITEMS,
    "story_snapshots": STORY_SNAPSHOTS,
    "comments": COMMENTS,
    "extra_stopwords": EXTRA_STOPWORDS,
    "trending_keywords": TRENDING_KEYWORDS,
    "story_velocity": STORY_VELOCITY,
    "domain_stats": DOMAIN_STATS,
}

# Unique keys of the stored tables; inserts never replace an existing key.
TABLE_KEYS = {
    "story_snapshots": ("story_id", "poll_id"),
    "comments": ("comment_id",),
    "bronze_items": ("poll_id", "ingest_seq"),
    "trending_keywords": ("keyword", "poll_id"),
    "story_velocity": ("story_id", "poll_id"),
    "domain_stats": ("domain", "poll_id"),
}

# One row per poll processed by the incremental job.
POLL_LOG = _struct(
    ("poll_id", _S), ("polled_at", _TS), ("run_id", _S), ("status", _S), ("error", _S),
    ("bronze_rows", _L), ("snapshots", _L), ("comments", _L), ("keywords", _L), ("velocity", _L), ("domains", _L),
)
TABLE_SCHEMAS["poll_log"] = POLL_LOG

# Running totals kept by the streaming jobs.
KEYWORD_TOTALS = _struct(("keyword", _S), ("occurrences", _L), ("comments", _L), ("last_at", _TS))
DOMAIN_TOTALS = _struct(("domain", _S), ("snapshots", _L), ("stories", _L), ("last_polled_at", _TS))
DOMAIN_TOTAL_DELTAS = _struct(("domain", _S), ("snapshots", _L), ("stories", _L), ("last_polled_at", _TS))
# Entries into the head of the top listing, as announced; a later batch's row for an item corrects earlier ones.
TOP_STORY_ENTRIES = _struct(("item_id", _L), ("poll_id", _S), ("entered_at", _TS), ("rank", _I), ("title", _S), ("announced_in", _L))
TABLE_SCHEMAS["top_story_entries"] = TOP_STORY_ENTRIES
TABLE_SCHEMAS["keyword_totals"] = KEYWORD_TOTALS
TABLE_SCHEMAS["domain_total_deltas"] = DOMAIN_TOTAL_DELTAS
