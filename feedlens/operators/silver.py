"""Raw capture log (bronze) to typed snapshots and comments (silver).

Payloads are parsed once; each row gets either its typed fields or the first
reason it cannot be stored.  Rows that cannot be stored go to a quarantine
table instead of failing the whole batch, unless the caller asks for strict
mode, where the first reject fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import json as J
from feedlens.functions.text import extract_domain
from feedlens.operators.keys import first_per_key

# Largest magnitude, in seconds, that a timestamp can hold.  A later time is a valid number but cannot be stored.
_MAX_EPOCH_SECONDS = 9_000_000_000_000

# Reject reasons, in the order they are tested.
REASONS = ("bad_json", "not_object", "missing_title", "missing_time", "missing_parent", "bad_number")

STORY_CHECKS = ("time", "score", "descendants")
COMMENT_CHECKS = ("time", "parent")

BRONZE_COLUMNS = ("ingest_seq", "entity_type", "entity_id", "source_listing", "poll_id", "polled_at", "raw_json")

_NUMBER_FIELDS = {"time": J.INT64, "parent": J.INT64, "score": J.INT32, "descendants": J.INT32}


def with_payload(df: DataFrame, col: str = "raw_json", fields: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``col`` once and expose what the checks and field readers need.

    Adds ``_v`` (the parsed payload, null when not valid JSON) and ``_obj``.
    For each name in ``fields`` adds ``_f_<name>`` (the raw field),
    ``_p_<name>`` (present and not JSON null), ``_s_<name>`` (its text) and
    ``_k_<name>`` (its JSON type).  Each is computed once, in its own stage,
    so later expressions reference columns instead of re-reading the payload.
    """
    out = df.withColumn("_v", J.parse(F.col(col)))
    out = out.withColumn("_obj", J.is_object(F.col(col), F.col("_v")))
    if not fields:
        return out
    out = out.select("*", *[J.field(F.col("_v"), f).alias(f"_f_{f}") for f in fields])
    return out.select(
        "*",
        *[J.present(F.col(f"_f_{f}")).alias(f"_p_{f}") for f in fields],
        *[F.try_variant_get(F.col(f"_f_{f}"), "$", "string").alias(f"_s_{f}") for f in fields],
        *[J.json_type(F.col(f"_f_{f}")).alias(f"_k_{f}") for f in fields],
    )


_PAYLOAD_FIELDS = ("title", "url", "by", "text", "time", "parent", "score", "descendants")


def _with_numbers(df: DataFrame) -> DataFrame:
    """Add ``_n_<name>``: the lenient integer value of each number field, within its column's range."""
    nums = [
        J.fits(J.lenient_long(F.col(f"_k_{name}"), F.col(f"_s_{name}")), bounds).alias(f"_n_{name}")
        for name, bounds in _NUMBER_FIELDS.items()
    ]
    return df.select("*", *nums)


def _number_ok(name: str, storable: bool) -> Column:
    ok = F.col(f"_n_{name}").isNotNull()
    if name == "time" and storable:
        ok = ok & F.col("_n_time").between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return ~F.col(f"_p_{name}") | ok


def reject_reason(
    entity_type: Column, check_numbers: tuple[str, ...] = ("time", "parent", "score", "descendants"), storable: bool = False
) -> Column:
    """The first reason a prepared payload cannot be stored, or null.

    With ``storable`` a time must also fit a timestamp.  Expects the columns of :func:`with_payload` (with all payload fields)
    and of ``_with_numbers``.
    """
    is_story, is_comment = entity_type == "story", entity_type == "comment"
    numbers_ok = F.lit(True)
    for name in check_numbers:
        numbers_ok = numbers_ok & _number_ok(name, storable)
    return (
        F.when(F.col("_v").isNull(), "bad_json")
        .when(~F.col("_obj"), "not_object")
        .when(is_story & ~F.col("_p_title"), "missing_title")
        .when(~F.col("_p_time"), "missing_time")
        .when(is_comment & ~F.col("_p_parent"), "missing_parent")
        .when(~numbers_ok, "bad_number")
    )


def prepared(bronze: DataFrame) -> DataFrame:
    """Bronze rows with the parsed payload, its fields and its numbers."""
    return _with_numbers(with_payload(bronze, fields=_PAYLOAD_FIELDS))


def _drop_work(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def check_contract(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """One row per captured payload with the first reason it cannot be stored.

    ``reason`` is null for a valid row.  Replayed copies (same ``ingest_seq``)
    are checked once.  With ``strict``, evaluating the result fails on the
    first rejected row.
    """
    rows = prepared(bronze.dropDuplicates(["ingest_seq"]))
    out = rows.select("ingest_seq", "entity_type", "entity_id", "poll_id", reject_reason(F.col("entity_type")).alias("reason"))
    if strict:
        out = fail_on_reject(out, "ingest_seq")
    return out


def fail_on_reject(checked: DataFrame, key: str) -> DataFrame:
    """Make evaluation of ``checked`` fail at its first row with a reason."""
    message = F.concat(F.lit(f"rejected {key} "), F.col(key).cast("string"), F.lit(": "), F.col("reason"))
    return checked.withColumn(
        "reason", F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.col("reason"))
    )


def _story_fields() -> list[Column]:
    url = F.col("_s_url")
    return [
        F.col("entity_id").alias("story_id"),
        "poll_id",
        "polled_at",
        F.col("_s_title").alias("title"),
        url.alias("url"),
        extract_domain(url).alias("domain"),
        F.col("_s_by").alias("author"),
        F.coalesce(F.col("_n_score"), F.lit(0)).cast("int").alias("score"),
        F.coalesce(F.col("_n_descendants"), F.lit(0)).cast("int").alias("comment_count"),
        F.col("source_listing").alias("story_type"),
        F.timestamp_seconds(F.col("_n_time")).alias("submitted_at"),
    ]


def _comment_fields() -> list[Column]:
    return [
        F.col("entity_id").alias("comment_id"),
        F.col("_n_parent").alias("story_id"),
        F.col("_s_by").alias("author"),
        F.col("_s_text").alias("text"),
        F.timestamp_seconds(F.col("_n_time")).alias("submitted_at"),
        F.col("poll_id").alias("first_poll_id"),
        F.col("polled_at").alias("first_seen_at"),
    ]


_KEPT_WORK = (
    "_s_title", "_s_url", "_s_by", "_s_text", "_n_time", "_n_parent", "_n_score", "_n_descendants",
)


def classify(bronze: DataFrame, entity_type: str) -> DataFrame:
    """Bronze rows of one entity type with ``reason`` and the typed field values.

    Keeps the bronze columns, ``reason`` (null for a storable row) and the
    extracted text and number columns, all plain types, so the result can be
    persisted and read twice (rejects and typed rows) from one parse.  These
    columns pass through a generator: a later filter on ``reason`` would else be
    moved below it and parse each payload anew for every field it tests.
    """
    checks = STORY_CHECKS if entity_type == "story" else COMMENT_CHECKS
    parsed = prepared(bronze.where(F.col("entity_type") == entity_type))
    parsed = parsed.withColumn("reason", reject_reason(F.col("entity_type"), checks, storable=True))
    return parsed.select(*BRONZE_COLUMNS, F.inline(F.array(F.struct("reason", *_KEPT_WORK))))


def typed_stories(classified: DataFrame) -> DataFrame:
    """Storable story rows of :func:`classify`, typed, with ``ingest_seq``."""
    return classified.where(F.col("reason").isNull()).select("ingest_seq", *_story_fields())


def typed_comments(classified: DataFrame) -> DataFrame:
    """Storable comment rows of :func:`classify`, typed, with ``ingest_seq``."""
    return classified.where(F.col("reason").isNull()).select("ingest_seq", *_comment_fields())


def rejects(classified: DataFrame) -> DataFrame:
    """Rejected rows of :func:`classify`: the bronze columns and ``reason``."""
    return _drop_work(classified.where(F.col("reason").isNotNull()))


def story_rows(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed story rows and rejects, before any de-duplication.

    Returns ``(rows, rejects)``; rows keep ``ingest_seq`` for ordering, rejects
    carry the bronze row with a ``reason``.
    """
    classified = classify(bronze, "story")
    return typed_stories(classified), rejects(classified)


def comment_rows(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed comment rows and rejects, before any de-duplication."""
    classified = classify(bronze, "comment")
    return typed_comments(classified), rejects(classified)


SNAPSHOT_COLUMNS = (
    "story_id", "poll_id", "polled_at", "title", "url", "domain", "author", "score",
    "comment_count", "story_type", "submitted_at",
)
COMMENT_COLUMNS = ("comment_id", "story_id", "author", "text", "submitted_at", "first_poll_id", "first_seen_at")


def first_valid(classified: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Each key's first storable row of :func:`classify`, by ``order``.

    Storable rows rank before rejected ones, and the rank-1 row is kept only
    if storable.  The filter sits above the ranking window, which it cannot
    be pushed below, so every payload field is extracted once per row.
    """
    ranked = first_per_key(classified, keys, [F.col("reason").isNotNull(), *order])
    return ranked.where(F.col("reason").isNull())


def normalise_stories(bronze: DataFrame) -> DataFrame:
    """One typed snapshot per story per poll; the smallest ``ingest_seq`` wins.

    A story taken from two listings in one poll keeps its first listing.
    """
    first = first_valid(classify(bronze, "story"), ["entity_id", "poll_id"], ["ingest_seq"])
    return first.select(*_story_fields()).select(*SNAPSHOT_COLUMNS)


def normalise_comments(bronze: DataFrame, arrival_order: bool = False) -> DataFrame:
    """One typed row per comment: its first capture, so later edits are ignored.

    First is by ``(polled_at, ingest_seq)``; with ``arrival_order`` it is by
    ``ingest_seq`` alone, the order rows reached the log.  Deleted and dead
    comments are kept, with null author and text.
    """
    order = ["ingest_seq"] if arrival_order else ["polled_at", "ingest_seq"]
    first = first_valid(classify(bronze, "comment"), ["entity_id"], order)
    return first.select(*_comment_fields()).select(*COMMENT_COLUMNS)
