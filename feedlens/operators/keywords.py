"""Keyword analysis: corpus, tokens, counts and spike scores.

A keyword is a cleaned word of a story title or a comment.  Each story counts
once, by its latest title, timed by its submission; each comment counts by
its text, timed by its submission.  A keyword spikes when its rate over the
last 24 hours beats its rate over the week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.config import BASELINE_DAYS, DEFAULT_AS_OF, MIN_KEYWORD_LENGTH, RECENT_HOURS
from feedlens.functions.text import DEFAULT_STOPWORDS, cleaned_words, keyword_filter
from feedlens.operators.keys import latest_per_key, trailing_window, ts_literal


def load_stopwords(spark: SparkSession, extra: DataFrame | None = None) -> DataFrame:
    """The default stopwords plus the user's words, each once.

    User words are taken exactly as stored: no trimming, case folding or
    Unicode normalisation.  The defaults are a one-row range exploded into
    words, a relation whose size the planner knows, so joins against the
    stopwords pass the planner's broadcast size check instead of shuffling
    the tokens.
    """
    words = spark.range(1).select(F.explode(F.array(*[F.lit(w) for w in DEFAULT_STOPWORDS])).alias("word"))
    if extra is not None:
        words = words.unionByName(extra.select(F.col("word").cast("string")))
    return words.distinct()


def corpus_by_story(snapshots: DataFrame, comments: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The texts the keyword analysis reads, as ``(source, id, story_id, text, ts)``.

    Titles: one row per story polled in ``[as_of - 7d, as_of]``, the title of
    its latest such snapshot, timed by submission.  Comments: one row per
    comment submitted at or after ``as_of - 7d`` and first seen by ``as_of``.
    """
    week_start = as_of - dt.timedelta(days=BASELINE_DAYS)
    titles = latest_per_key(
        trailing_window(snapshots, "polled_at", as_of, BASELINE_DAYS * 24)
        .select("story_id", "poll_id", "polled_at", "title", "submitted_at"),
        ["story_id"],
    ).select(
        F.lit("title").alias("source"),
        F.col("story_id").alias("id"),
        "story_id",
        F.col("title").alias("text"),
        F.col("submitted_at").alias("ts"),
    )
    texts = comments.where(
        (F.col("submitted_at") >= ts_literal(week_start)) & (F.col("first_seen_at") <= ts_literal(as_of))
    ).select(
        F.lit("comment").alias("source"),
        F.col("comment_id").alias("id"),
        "story_id",
        F.col("text"),
        F.col("submitted_at").alias("ts"),
    )
    return titles.unionByName(texts)


def keyword_corpus(snapshots: DataFrame, comments: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """:func:`corpus_by_story` without the story: ``(source, id, text, ts)``."""
    return corpus_by_story(snapshots, comments, as_of).drop("story_id")


def tokenize(df: DataFrame, text_col: str = "text", min_length: int = MIN_KEYWORD_LENGTH) -> DataFrame:
    """One row per cleaned word occurrence of ``text_col``, as column ``keyword``.

    Other columns are carried along.  A null text gives no rows.
    """
    others = [c for c in df.columns if c != text_col]
    return (
        df.select(*others, F.explode(cleaned_words(F.col(text_col))).alias("keyword"))
        .where(keyword_filter(F.col("keyword"), min_length))
    )


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame, col: str = "keyword") -> DataFrame:
    """Drop tokens equal to a stopword.

    The stopword table is small (defaults plus user words); the planner's
    size check makes this a broadcast anti-join, so tokens never shuffle here.
    """
    return tokens.join(stopwords.withColumnRenamed("word", col), on=col, how="left_anti")


def keyword_tokens(corpus: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Every kept keyword occurrence of a corpus: ``(source, id, keyword, ts)``."""
    return remove_stopwords(tokenize(corpus), stopwords).select("source", "id", "keyword", "ts")


def keyword_counts(tokens: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per keyword: occurrences timed in the last 24 h and before that.

    One pass with conditional counts; partial aggregation before the shuffle
    absorbs very frequent keywords.
    """
    recent_start = ts_literal(as_of - dt.timedelta(hours=RECENT_HOURS))
    return tokens.groupBy("keyword").agg(
        F.count_if(F.col("ts") >= recent_start).alias("recent_count"),
        F.count_if(F.col("ts") < recent_start).alias("baseline_count"),
    )


def spike_score(recent: str = "recent_count", baseline: str = "baseline_count"):
    """``recent / 24 - baseline / 168`` as one exact division: ``(7 r - b) / 168``."""
    return (F.lit(7) * F.col(recent) - F.col(baseline)).cast("double") / F.lit(168.0)


def trending_keywords(counts: DataFrame, poll_id: str | None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Spike score of each keyword seen in the last 24 h, labelled with ``poll_id``."""
    return counts.where(F.col("recent_count") > 0).select(
        "keyword",
        F.lit(poll_id).cast("string").alias("poll_id"),
        F.col("recent_count").cast("bigint").alias("recent_count"),
        F.col("baseline_count").cast("bigint").alias("baseline_count"),
        spike_score().alias("spike_score"),
        ts_literal(as_of).alias("computed_at"),
    )


def compute_trending_keywords(
    snapshots: DataFrame,
    comments: DataFrame,
    stopwords: DataFrame,
    poll_id: str | None,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Corpus, tokens, counts and scores in one plan."""
    tokens = keyword_tokens(keyword_corpus(snapshots, comments, as_of), stopwords)
    return trending_keywords(keyword_counts(tokens, as_of), poll_id, as_of)
