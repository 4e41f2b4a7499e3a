"""Jobs over the raw capture log: checks, normalisation and store merges."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import json as J
from feedlens.functions.text import extract_domain as domain_of
from feedlens.operators import silver
from feedlens.operators.keys import first_per_key
from feedlens.plans.store import Extent, FeedStore, InsertResult
from feedlens.session import fresh_folder
from feedlens.sources.tables import FeedTables

log = logging.getLogger(__name__)


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeedTables(spark, tables_dir).bronze_items


def check_bronze_contract(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Each captured payload with the first reason it cannot be stored (null if it can)."""
    return silver.check_contract(_bronze(spark, tables_dir), strict=strict)


def normalise_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed story snapshots from every captured story payload, one per story per poll."""
    return silver.normalise_stories(_bronze(spark, tables_dir))


def normalise_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed comments from every captured comment payload, first capture winning."""
    return silver.normalise_comments(_bronze(spark, tables_dir))


def _merge(store: FeedStore, bronze: DataFrame, entity_type: str, table: str, to_rows, batch: str | None, extent: Extent) -> InsertResult:
    """Classify one entity type once, quarantine its rejects, insert its new rows.

    The classified rows feed two writes, so they are persisted (memory, then
    disk) between them instead of parsing every payload twice; a lost
    executor only recomputes its own part from the source.
    """
    polls = extent.marks if table == "story_snapshots" else None
    classified = silver.classify(bronze, entity_type).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.quarantine(silver.rejects(classified).dropDuplicates(["poll_id", "ingest_seq"]), table, batch, polls)
        inserted = store.insert_if_absent(to_rows(classified), table, batch, extent)
        log.info("%d new rows in %s", inserted.count, table)
        return inserted
    finally:
        classified.unpersist()


def merge_snapshots(store: FeedStore, bronze: DataFrame, batch: str | None = None, extent: Extent | None = None) -> InsertResult:
    """Normalise captured stories and insert the snapshots the store lacks.

    Rejected payloads are quarantined with their reason.  Per story and poll
    the capture with the smallest ``ingest_seq`` wins.  ``extent`` is that of
    the polls in ``bronze`` when the caller knows it.
    """
    def to_rows(classified: DataFrame) -> DataFrame:
        good = silver.typed_stories(classified)
        return first_per_key(good, ["story_id", "poll_id"], ["ingest_seq"]).select(*silver.SNAPSHOT_COLUMNS)

    return _merge(store, bronze, "story", "story_snapshots", to_rows, batch, extent or store.extent(bronze, "story_snapshots"))


def merge_comments(
    store: FeedStore, bronze: DataFrame, batch: str | None = None, order: tuple[str, ...] = ("first_seen_at", "ingest_seq")
) -> InsertResult:
    """Normalise captured comments and insert those whose id the store lacks.

    The first capture of a comment, by ``order``, wins, so later edits never replace it.
    """

    ids = bronze.where("entity_type = 'comment'").select(F.col("entity_id").alias("comment_id"))
    extent = store.extent(ids, "comments")

    def to_rows(classified: DataFrame) -> DataFrame:
        good = silver.typed_comments(classified)
        return first_per_key(good, ["comment_id"], order).select(*silver.COMMENT_COLUMNS)

    return _merge(store, bronze, "comment", "comments", to_rows, batch, extent)


def snapshots_from_bronze_merge(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Snapshots inserted by merging the capture log into the snapshot store.

    The store starts as the tables in ``tables_dir``; new rows go under
    ``store_root`` (a fresh folder under the work root by default).  Returns
    the inserted rows as written.
    """
    store = FeedStore(spark, store_root or fresh_folder(spark, "store"), base_dir=tables_dir)
    return merge_snapshots(store, _bronze(spark, tables_dir)).rows


def comments_from_bronze_merge(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Comments inserted by merging the capture log into the comment store."""
    store = FeedStore(spark, store_root or fresh_folder(spark, "store"), base_dir=tables_dir)
    return merge_comments(store, _bronze(spark, tables_dir)).rows


def bronze_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The capture log with replayed rows removed, written partitioned by poll date.

    Rows sharing an ``ingest_seq`` are copies of one capture and are kept
    once; second-listing copies of a story are separate captures and stay.
    """
    store = FeedStore(spark, out_dir or fresh_folder(spark, "bronze-dedup"))
    deduped = _bronze(spark, tables_dir).dropDuplicates(["ingest_seq"])
    return store.append(deduped, "bronze_items").rows


def bronze_replay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per captured poll: rows written, distinct captures, repeats, entities, second listings."""
    bronze = _bronze(spark, tables_dir)
    per_capture = bronze.groupBy("poll_id", "ingest_seq", "entity_type", "entity_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("polled_at").alias("polled_at"),
        F.min("source_listing").alias("lo_listing"),
        F.max("source_listing").alias("hi_listing"),
    )
    per_entity = per_capture.groupBy("poll_id", "entity_type", "entity_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("captures"),
        F.max("polled_at").alias("polled_at"),
        (F.min("lo_listing") != F.max("hi_listing")).alias("two_listings"),
    )
    story, comment = F.col("entity_type") == "story", F.col("entity_type") == "comment"
    return per_entity.groupBy("poll_id").agg(
        F.max("polled_at").alias("polled_at"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("captures").cast("bigint").alias("distinct_rows"),
        (F.sum("rows") - F.sum("captures")).cast("bigint").alias("repeated"),
        F.count_if(story).alias("stories"),
        F.count_if(comment).alias("comments"),
        F.count_if(story & F.coalesce(F.col("two_listings"), F.lit(False))).alias("second_listing"),
    )


def first_arrival_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's first capture within each poll (smallest ``ingest_seq``)."""
    bronze = _bronze(spark, tables_dir)
    first = first_per_key(bronze, ["poll_id", "entity_type", "entity_id"], ["ingest_seq"])
    return first.select("poll_id", "entity_type", "entity_id", "ingest_seq", "source_listing", "polled_at", "raw_json")


def newest_poll(bronze: DataFrame):
    """The poll id of the capture with the greatest ``polled_at``, as a scalar subquery."""
    return bronze.select(F.max_by("poll_id", F.struct("polled_at", "poll_id"))).scalar()


def scan_poll(spark: SparkSession, tables_dir: str, poll_id: str | None = None, entity_type: str = "story") -> DataFrame:
    """Every captured row of one poll and entity type, repeats included.

    ``poll_id`` defaults to the newest captured poll.  On a store partitioned
    by poll date, pass the poll's date filter too so whole days are pruned.
    """
    bronze = _bronze(spark, tables_dir)
    poll = F.lit(poll_id) if poll_id is not None else newest_poll(bronze)
    return bronze.where((F.col("poll_id") == poll) & (F.col("entity_type") == entity_type))


def extract_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The link domain of every distinct story URL in the capture log."""
    bronze = silver.with_payload(_bronze(spark, tables_dir).where(F.col("entity_type") == "story"))
    urls = bronze.where(F.col("_obj")).select(J.strict_string(J.field(F.col("_v"), "url")).alias("url"))
    return urls.where(F.col("url").isNotNull()).distinct().select("url", domain_of(F.col("url")).alias("domain"))


def _comment_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = silver.with_payload(_bronze(spark, tables_dir).where(F.col("entity_type") == "comment"))
    return bronze.where(F.col("_obj"))


def comment_edit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments whose captured text changed between polls: first and latest versions."""
    caps = _comment_captures(spark, tables_dir).select(
        "entity_id", "poll_id", "polled_at", "ingest_seq", J.as_string(F.col("_v"), "text").alias("text")
    )
    order = F.struct("polled_at", "ingest_seq")
    version = F.struct("text", "poll_id")
    per = caps.groupBy("entity_id").agg(
        F.min_by(version, order).alias("_first"),
        F.max_by(version, order).alias("_last"),
        (F.count_distinct("text") + F.max(F.when(F.col("text").isNull(), 1).otherwise(0))).alias("versions"),
    )
    return per.where(F.col("versions") >= 2).select(
        F.col("entity_id").alias("comment_id"),
        F.col("_first.poll_id").alias("first_poll_id"),
        F.col("_first.text").alias("first_text"),
        F.col("_last.poll_id").alias("last_poll_id"),
        F.col("_last.text").alias("last_text"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def deleted_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments whose latest capture marks them deleted or dead."""
    v = F.col("_v")
    caps = _comment_captures(spark, tables_dir).select(
        "entity_id",
        "poll_id",
        "polled_at",
        "ingest_seq",
        J.lenient_int(J.field(v, "parent")).alias("parent"),
        F.coalesce(J.strict_bool(J.field(v, "deleted")), F.lit(False)).alias("deleted"),
        F.coalesce(J.strict_bool(J.field(v, "dead")), F.lit(False)).alias("dead"),
    )
    order = F.struct("polled_at", "ingest_seq")
    latest = caps.groupBy("entity_id").agg(F.max_by(F.struct("parent", "deleted", "dead", "poll_id"), order).alias("_l"))
    return latest.where(F.col("_l.deleted") | F.col("_l.dead")).select(
        F.col("entity_id").alias("comment_id"),
        F.col("_l.parent").alias("parent"),
        F.col("_l.deleted").alias("deleted"),
        F.col("_l.dead").alias("dead"),
        F.col("_l.poll_id").alias("poll_id"),
    )
