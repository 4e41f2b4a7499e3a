"""The three analyses and their building blocks, as jobs over a table folder.

Each job takes a session and the folder holding the feed's tables and returns
a DataFrame; nothing runs until the caller acts on it.  ``as_of`` is the
analysis instant; ``poll_id`` labels the result rows and defaults to the
newest poll at or before ``as_of`` in the snapshot store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.config import DEFAULT_AS_OF, RECENT_HOURS, TOP_N
from feedlens.operators import domains as dom
from feedlens.operators import keywords as kw
from feedlens.operators import ranking
from feedlens.operators import velocity as vel
from feedlens.operators.keys import latest_per_key, trailing_window, ts_literal
from feedlens.plans.store import FeedStore
from feedlens.session import fresh_folder
from feedlens.sources.tables import FeedTables


def poll_label(snapshots: DataFrame, as_of: dt.datetime) -> Column:
    """The newest poll id at or before ``as_of``, as a scalar subquery column."""
    newest = snapshots.where(F.col("polled_at") <= ts_literal(as_of)).select(
        F.max_by("poll_id", F.struct("polled_at", "poll_id"))
    )
    return newest.scalar()


def _relabel(df: DataFrame, poll_id, snapshots: DataFrame, as_of: dt.datetime) -> DataFrame:
    if poll_id is not None:
        return df
    return df.withColumn("poll_id", poll_label(snapshots, as_of))


def load_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default stopwords plus the user's extra words, each once."""
    return kw.load_stopwords(spark, FeedTables(spark, tables_dir).extra_stopwords)


def recent_snapshots(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, hours: float = RECENT_HOURS) -> DataFrame:
    """Snapshots polled in ``[as_of - hours, as_of]``."""
    return trailing_window(FeedTables(spark, tables_dir).story_snapshots, "polled_at", as_of, hours)


def latest_snapshot_per_story(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each story's newest snapshot polled at or before ``as_of``."""
    snaps = FeedTables(spark, tables_dir).story_snapshots
    return latest_per_key(snaps.where(F.col("polled_at") <= ts_literal(as_of)), ["story_id"])


def keyword_corpus(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = FeedTables(spark, tables_dir)
    return kw.keyword_corpus(t.story_snapshots, t.comments, as_of)


def keyword_tokens(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = FeedTables(spark, tables_dir)
    corpus = kw.keyword_corpus(t.story_snapshots, t.comments, as_of)
    return kw.keyword_tokens(corpus, kw.load_stopwords(spark, t.extra_stopwords))


def keyword_counts(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return kw.keyword_counts(keyword_tokens(spark, tables_dir, as_of), as_of)


def keyword_spike_sources(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per trending keyword, the stories whose title or comments it comes from, with their shares.

    Counts the occurrences of the last 24 hours; a keyword's counts add up to its
    ``recent_count`` in :func:`trending_keywords`.
    """
    t = FeedTables(spark, tables_dir)
    corpus = kw.corpus_by_story(t.story_snapshots, t.comments, as_of)
    recent = corpus.where(F.col("ts") >= ts_literal(as_of - dt.timedelta(hours=RECENT_HOURS))).select("source", "story_id", "text")
    tokens = kw.remove_stopwords(kw.tokenize(recent), kw.load_stopwords(spark, t.extra_stopwords))
    per_story = tokens.groupBy("keyword", "story_id").agg(
        F.count_if(F.col("source") == "title").alias("title_count"), F.count_if(F.col("source") == "comment").alias("comment_count")
    )
    both = F.col("title_count") + F.col("comment_count")
    totals = per_story.groupBy("keyword").agg(F.sum(both).alias("total"))
    return per_story.join(totals, "keyword").select(
        "keyword", "story_id", "title_count", "comment_count", (both / F.col("total")).alias("share")
    )


def trending_keywords(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, poll_id: str | None = None
) -> DataFrame:
    """Spike score per keyword with a mention in the last 24 hours."""
    t = FeedTables(spark, tables_dir)
    snaps = t.story_snapshots
    out = kw.compute_trending_keywords(snaps, t.comments, kw.load_stopwords(spark, t.extra_stopwords), poll_id, as_of)
    return _relabel(out, poll_id, snaps, as_of)


def story_endpoints(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return vel.story_endpoints(FeedTables(spark, tables_dir).story_snapshots, as_of)


def story_velocity(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, poll_id: str | None = None
) -> DataFrame:
    """Points and comments per hour of age for stories seen twice in 24 hours."""
    snaps = FeedTables(spark, tables_dir).story_snapshots
    return _relabel(vel.compute_story_velocity(snaps, poll_id, as_of), poll_id, snaps, as_of)


def domain_counts(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return dom.domain_counts(FeedTables(spark, tables_dir).story_snapshots, as_of)


def domain_stats(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, poll_id: str | None = None
) -> DataFrame:
    """Rising, flat or falling label per domain with a story in the last 24 hours."""
    snaps = FeedTables(spark, tables_dir).story_snapshots
    return _relabel(dom.compute_domain_stats(snaps, poll_id, as_of), poll_id, snaps, as_of)


def top_keywords(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, n: int = TOP_N) -> DataFrame:
    t = FeedTables(spark, tables_dir)
    trending = kw.compute_trending_keywords(
        t.story_snapshots, t.comments, kw.load_stopwords(spark, t.extra_stopwords), None, as_of
    )
    return ranking.top_keywords(trending, n)


def top_velocity(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, n: int = TOP_N) -> DataFrame:
    snaps = FeedTables(spark, tables_dir).story_snapshots
    return ranking.top_velocity(vel.compute_story_velocity(snaps, None, as_of), n)


def top_domains(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, n: int = TOP_N) -> DataFrame:
    snaps = FeedTables(spark, tables_dir).story_snapshots
    return ranking.top_domains(dom.compute_domain_stats(snaps, None, as_of), n)


def _insert(spark: SparkSession, tables_dir: str, name: str, results: DataFrame, store_root: str | None) -> DataFrame:
    store = FeedStore(spark, store_root or fresh_folder(spark, name), base_dir=tables_dir)
    return store.insert_if_absent(results, name).rows


def store_trending_keywords(spark: SparkSession, tables_dir: str, store_root: str | None = None, **when) -> DataFrame:
    """Insert the spike scores that the result store lacks for this poll; returns the inserted rows."""
    return _insert(spark, tables_dir, "trending_keywords", trending_keywords(spark, tables_dir, **when), store_root)


def store_story_velocity(spark: SparkSession, tables_dir: str, store_root: str | None = None, **when) -> DataFrame:
    """Insert the story velocities that the result store lacks for this poll; returns the inserted rows."""
    return _insert(spark, tables_dir, "story_velocity", story_velocity(spark, tables_dir, **when), store_root)


def store_domain_stats(spark: SparkSession, tables_dir: str, store_root: str | None = None, **when) -> DataFrame:
    """Insert the domain labels that the result store lacks for this poll; returns the inserted rows."""
    return _insert(spark, tables_dir, "domain_stats", domain_stats(spark, tables_dir, **when), store_root)
