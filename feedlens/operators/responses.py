"""Landed API responses to listings, items and raw captures.

The poller lands every HTTP response it receives (listing bodies and item
bodies) with its poll id.  These operators replay what one poll captures:
take the first ids of each listing, attach each story's payload from the same
poll, then attach the payload of each of its direct comments.  Each request
becomes a join on ``(poll_id, item id)`` instead of a network call, so a whole
backlog of polls is captured in one distributed pass.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.config import LISTINGS, STORIES_PER_LISTING
from feedlens.functions import json as J
from feedlens.operators.keys import first_per_key

LISTING_PATH = r"^/(top|new|ask|show)stories\.json\z"
ITEM_PATH = r"^/item/([0-9]+)\.json\z"

# ``ingest_seq`` holds the number of the poll, the story's slot in it and the comment's
# position (a story has 0 and its kids 1, 2, ...), from the highest bits down.
POLL_SHIFT = 31
_SLOT_SHIFT = 23


def accepted(status: Column, body: Column) -> Column:
    """A response that carries a usable body: 2xx status and a body."""
    return status.between(200, 299) & body.isNotNull()


def with_path_kind(df: DataFrame) -> DataFrame:
    """Add ``kind`` (listing, item or other), ``listing`` and ``item_id`` from ``path``."""
    listing = F.regexp_extract("path", LISTING_PATH, 1)
    item = F.regexp_extract("path", ITEM_PATH, 1)
    kind = F.when(listing != "", "listing").when(item != "", "item").otherwise("other")
    return (
        df.withColumn("kind", kind)
        .withColumn("listing", F.when(listing != "", listing))
        .withColumn("item_id", F.when(item != "", item.try_cast("bigint")))
    )


def read_responses(responses: DataFrame) -> DataFrame:
    """Accepted responses, each distinct landed row once, with kind, listing and item id."""
    rows = responses.where(accepted(F.col("status"), F.col("body"))).distinct()
    return with_path_kind(rows).select("poll_id", "polled_at", "path", "status", "kind", "listing", "item_id", "body")


def _with_body(df: DataFrame) -> DataFrame:
    """Add ``_v``, the parsed body, from a generator: filters on it then stay above and don't parse the body again."""
    return df.select("*", F.explode(F.array(J.parse(F.col("body")))).alias("_v"))


def response_rejects(responses: DataFrame) -> DataFrame:
    """Landed responses that cannot be used, each distinct row once, with a reason.

    Reasons, first that applies: ``status`` (not 2xx), ``null_body``,
    ``bad_json``, ``not_id_array`` (listing body not an array of integers),
    ``not_object`` (item body not an object), ``bad_id`` (item id missing or
    not an integer).  Responses of other paths are only rejected for status.
    """
    rows = _with_body(with_path_kind(responses.distinct()))
    v, body, kind = F.col("_v"), F.col("body"), F.col("kind")
    reason = (
        F.when(~F.col("status").between(200, 299), "status")
        .when(kind == "other", F.lit(None))
        .when(body.isNull(), "null_body")
        .when(v.isNull(), "bad_json")
        .when((kind == "listing") & J.strict_long_array(v).isNull(), "not_id_array")
        .when((kind == "item") & ~J.is_object(body, v), "not_object")
        .when((kind == "item") & J.strict_int(J.field(v, "id")).isNull(), "bad_id")
    )
    out = rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return out.select("poll_id", "path", "status", "reason")


def parse_listings(accepted_responses: DataFrame) -> DataFrame:
    """One row per position of each usable listing: ``(poll_id, polled_at, listing, rank, item_id)``.

    A body that is not a JSON array of integers gives no rows.  If a poll got several
    usable bodies for one listing, the first in binary order counts.
    """
    listings = _with_body(accepted_responses.where(F.col("kind") == "listing"))
    ids = listings.select("poll_id", "polled_at", "listing", "body", J.strict_long_array(F.col("_v")).alias("ids"))
    ids = first_per_key(ids.where("ids is not null"), ["poll_id", "listing"], ["body"])
    return ids.select(
        "poll_id", "polled_at", "listing", F.posexplode("ids").alias("pos", "item_id")
    ).select("poll_id", "polled_at", "listing", (F.col("pos") + 1).cast("int").alias("rank"), "item_id")


def usable_listings(accepted_responses: DataFrame) -> DataFrame:
    """Listing responses whose body is a JSON array of integers (possibly empty)."""
    listings = _with_body(accepted_responses.where(F.col("kind") == "listing"))
    return listings.where(J.strict_long_array(F.col("_v")).isNotNull()).select("poll_id", "polled_at", "listing")


ITEM_TYPES = {
    "type": "string", "by": "string", "text": "string", "url": "string", "title": "string",
    "time": "long", "parent": "long", "score": "int", "descendants": "int",
    "dead": "boolean", "deleted": "boolean", "kids": "array",
}


def _typed(fv: Column, kind_name: Column, kind: str) -> Column:
    """A field's value when its JSON type matches ``kind``, else null."""
    if kind == "string":
        return F.when(kind_name == "STRING", F.try_variant_get(fv, "$", "string"))
    if kind == "long":
        return F.when(kind_name == "BIGINT", F.try_variant_get(fv, "$", "bigint"))
    if kind == "int":
        return J.fits(F.when(kind_name == "BIGINT", F.try_variant_get(fv, "$", "bigint")), J.INT32).cast("int")
    if kind == "boolean":
        return F.when(kind_name == "BOOLEAN", F.try_variant_get(fv, "$", "boolean"))
    return J.strict_long_array(fv)


def decode_items(accepted_responses: DataFrame) -> DataFrame:
    """Item bodies decoded into the thirteen typed item fields.

    A body decodes when it is a JSON object with an integer ``id`` and every
    other known key is absent, JSON null, or of its type; unknown keys are
    ignored.  Absent keys give null; an absent ``kids`` is null, not empty.
    Numeric strings are not integers here.  Fields are read in stages (raw
    field, its type, its typed value) so each is computed once per row.
    """
    items = _with_body(accepted_responses.where(F.col("kind") == "item"))
    items = items.where(J.is_object(F.col("body"), F.col("_v")))
    names = ["id", *ITEM_TYPES]
    raw = items.select("poll_id", "item_id", *[J.field(F.col("_v"), n).alias(f"_f_{n}") for n in names])
    typed = raw.select(
        "*", *[J.json_type(F.col(f"_f_{n}")).alias(f"_k_{n}") for n in names]
    ).select(
        "poll_id",
        "item_id",
        *[J.present(F.col(f"_f_{n}")).alias(f"_p_{n}") for n in ITEM_TYPES],
        _typed(F.col("_f_id"), F.col("_k_id"), "long").alias("id"),
        *[_typed(F.col(f"_f_{n}"), F.col(f"_k_{n}"), kind).alias(n) for n, kind in ITEM_TYPES.items()],
    )
    ok = F.col("id").isNotNull()
    for name in ITEM_TYPES:
        ok = ok & (~F.col(f"_p_{name}") | F.col(name).isNotNull())
    return typed.where(ok).select(
        "poll_id", F.col("item_id").alias("path_id"), "id", "type", "by", "time", "text", "dead", "deleted",
        "parent", "kids", "url", "score", "title", "descendants",
    )


def item_payloads(accepted_responses: DataFrame) -> DataFrame:
    """Accepted item responses with their parse: ``(poll_id, item_id, body, valid, story_ok)``.

    ``valid`` is true for any valid JSON; ``story_ok`` for a JSON object with
    an integer ``id``, the least a story payload must be.  There is one row for each
    item of a poll: of several bodies, one fit for a story goes before one that is only
    valid, and then the first in binary order counts.
    """
    items = _with_body(accepted_responses.where(F.col("kind") == "item"))
    v = F.col("_v")
    payloads = items.select(
        "poll_id",
        "item_id",
        "body",
        v.isNotNull().alias("valid"),
        (J.is_object(F.col("body"), v) & J.strict_int(J.field(v, "id")).isNotNull()).alias("story_ok"),
        J.long_entries(J.field(v, "kids")).alias("kids"),
    )
    return first_per_key(payloads, ["poll_id", "item_id"], [~F.col("story_ok"), ~F.col("valid"), "body"])


def select_stories(listing_rows: DataFrame, items: DataFrame, per_listing: int = STORIES_PER_LISTING) -> DataFrame:
    """The first ``per_listing`` ids of each listing joined to their payloads in the same poll.

    Heads whose payload is missing or unusable give no row; an id in two
    listings gives two rows.  Carries the payload's ``kids`` for expansion.
    """
    heads = listing_rows.where(F.col("rank") <= per_listing)
    stories = items.where("story_ok").select("poll_id", "item_id", "body", "kids")
    joined = heads.join(stories, on=["poll_id", "item_id"], how="inner")
    return joined.select(
        "poll_id", "polled_at", "listing", "rank", F.col("item_id").alias("story_id"), "body", "kids"
    )


def comment_captures(stories: DataFrame, items: DataFrame) -> DataFrame:
    """Direct comments of selected stories with payloads, keeping the story's rank and poll time."""
    kids = stories.select(
        "poll_id", "polled_at", "listing", "rank", "story_id", F.posexplode("kids").alias("pos", "item_id")
    ).withColumn("kid_pos", (F.col("pos") + 1).cast("int"))
    payloads = items.where("valid").select("poll_id", "item_id", "body")
    return kids.join(payloads, on=["poll_id", "item_id"], how="inner").withColumnRenamed("item_id", "comment_id")


def expand_comments(stories: DataFrame, items: DataFrame) -> DataFrame:
    """Every direct comment of each selected story, with its payload from the same poll.

    One row per position of the story's ``kids`` (``kid_pos`` from 1) whose
    id has a valid JSON response in that poll.  Replies to comments are never
    followed.
    """
    return comment_captures(stories, items).select("poll_id", "listing", "story_id", "kid_pos", "comment_id", "body")


def listing_index(listing: Column) -> Column:
    """Position of a listing in the polling order (top, new, ask, show)."""
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(LISTINGS))):
        expr = F.when(listing == name, F.lit(i)).otherwise(expr)
    return expr


def capture_seq(poll_number: Column, listing: Column, rank: Column, kid_pos: Column, per_listing: int = STORIES_PER_LISTING) -> Column:
    """Capture order: the poll's number, then listing order, rank and kid position.

    Computed from the row itself, so no shuffle is needed to number captures.  The
    numbers are unique over all polls, with up to 64 stories of a listing and 8 million comments of a story.
    """
    slot = listing_index(listing) * F.lit(per_listing) + (rank - 1)
    return F.shiftleft(poll_number.cast("bigint"), POLL_SHIFT) + F.shiftleft(slot.cast("bigint"), _SLOT_SHIFT) + kid_pos.cast("bigint")


def capture_rows(stories: DataFrame, items: DataFrame, numbers: dict[str, int], per_listing: int = STORIES_PER_LISTING) -> DataFrame:
    """Raw capture rows of selected stories and their direct comments; ``numbers`` has each poll's own number."""
    spark = stories.sparkSession
    # A one-row range exploded into the polls is a relation whose size the planner knows.
    numbered = spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(numbers)), "map<string, bigint>")).alias("poll_id", "poll_number"))

    def seq(rows: DataFrame, kid_pos: Column) -> DataFrame:
        order = capture_seq(F.col("poll_number"), F.col("listing"), F.col("rank"), kid_pos, per_listing)
        return rows.join(numbered, "poll_id").withColumn("ingest_seq", order)

    story_rows = seq(stories, F.lit(0)).select(
        "poll_id", "polled_at", F.lit("story").alias("entity_type"), F.col("story_id").alias("entity_id"),
        F.col("listing").alias("source_listing"), F.col("body").alias("raw_json"), "ingest_seq",
    )
    comment_rows = seq(comment_captures(stories, items), F.col("kid_pos")).select(
        "poll_id", "polled_at", F.lit("comment").alias("entity_type"), F.col("comment_id").alias("entity_id"),
        F.lit(None).cast("string").alias("source_listing"), F.col("body").alias("raw_json"), "ingest_seq",
    )
    return story_rows.unionByName(comment_rows)
