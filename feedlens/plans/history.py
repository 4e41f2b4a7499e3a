"""Jobs over the stored history: stories, comments, authors, days and domains."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.config import DEFAULT_AS_OF, RECENT_HOURS, TOP_N
from feedlens.operators import keywords as kw
from feedlens.operators import ranking, series
from feedlens.operators import velocity as vel
from feedlens.operators.keys import latest_per_key, trailing_window, ts_literal
from feedlens.operators.velocity import hours_between
from feedlens.sources.tables import FeedTables



def _order():
    """Snapshot order: by poll time, then poll id."""
    return F.struct("polled_at", "poll_id")


def story_score_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: points and comments gained since the previous one and the hours between."""
    return series.score_deltas(FeedTables(spark, tables_dir).story_snapshots)


def score_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots where a story's score fell below its previous snapshot's."""
    return series.score_drops(FeedTables(spark, tables_dir).story_snapshots)


def title_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a story's title between consecutive snapshots."""
    return series.title_changes(FeedTables(spark, tables_dir).story_snapshots)


def listing_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll: stories listed, kept from the previous poll, new, and dropped since.

    Each snapshot learns the story's previous sighting from a per-story
    window; the global poll order is taken over distinct polls only (one row
    per poll), so no step gathers snapshots into one task.
    """
    snaps = FeedTables(spark, tables_dir).story_snapshots.select("story_id", "poll_id", "polled_at")
    seen = series.with_previous(snaps, ("poll_id",))
    polls = snaps.select("poll_id", "polled_at").distinct()
    poll_order = Window.orderBy("polled_at", "poll_id")
    polls = polls.withColumn("prev_poll", F.lag("poll_id").over(poll_order))
    per_poll = (
        seen.join(polls.select("poll_id", "prev_poll"), "poll_id")
        .groupBy("poll_id", "polled_at")
        .agg(
            F.count(F.lit(1)).alias("stories"),
            F.count_if(F.col("prev_poll_id") == F.col("prev_poll")).alias("kept"),
            F.count_if(F.col("prev_poll_id").isNull()).alias("new_stories"),
        )
    )
    prev_stories = F.lag("stories").over(Window.orderBy("polled_at", "poll_id"))
    return per_poll.select(
        "poll_id",
        "polled_at",
        "stories",
        "kept",
        "new_stories",
        (F.coalesce(prev_stories, F.lit(0)) - F.col("kept")).cast("bigint").alias("dropped"),
    )


def url_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories whose newest snapshot lost the URL an earlier snapshot had."""
    snaps = FeedTables(spark, tables_dir).story_snapshots
    has_url = F.col("url").isNotNull()
    per = snaps.groupBy("story_id").agg(
        F.max_by(F.struct("url", "polled_at"), _order()).alias("_latest"),
        F.max_by(F.struct("url", "domain"), F.when(has_url, _order())).alias("_with_url"),
    )
    return per.where(F.col("_latest.url").isNull() & F.col("_with_url.url").isNotNull()).select(
        "story_id",
        F.col("_with_url.url").alias("last_url"),
        F.col("_with_url.domain").alias("last_domain"),
        F.col("_latest.polled_at").alias("lost_at"),
    )


def story_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per story: first and last sighting, sightings, peak and final score, listings, hours listed."""
    snaps = FeedTables(spark, tables_dir).story_snapshots
    per = snaps.groupBy("story_id").agg(
        F.min("polled_at").alias("first_seen_at"),
        F.max("polled_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("sightings"),
        F.max("score").alias("peak_score"),
        F.max_by(F.struct("score", "comment_count"), _order()).alias("_final"),
        F.count_distinct("story_type").alias("listings"),
        F.min_by("submitted_at", _order()).alias("_submitted"),
    )
    return per.select(
        "story_id",
        "first_seen_at",
        "last_seen_at",
        "sightings",
        "peak_score",
        F.col("_final.score").alias("final_score"),
        F.col("_final.comment_count").alias("final_comments"),
        F.col("listings").cast("bigint").alias("listings"),
        hours_between("last_seen_at", "first_seen_at").alias("hours_listed"),
        hours_between("first_seen_at", "_submitted").alias("submit_to_first_hours"),
    )


def latest_per_story(snapshots: DataFrame) -> DataFrame:
    """Each story's newest snapshot over the whole store."""
    return latest_per_key(snapshots, ["story_id"])


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: stories, total and best latest score, comments, first and last activity.

    Stories and comments are stacked into one activity table and aggregated
    in one shuffle by author.
    """
    t = FeedTables(spark, tables_dir)
    stories = latest_per_story(t.story_snapshots.select("story_id", "poll_id", "polled_at", "author", "score", "submitted_at"))
    activity = stories.where(F.col("author").isNotNull()).select(
        "author", F.lit(True).alias("is_story"), "score", F.col("submitted_at").alias("at")
    ).unionByName(
        t.comments.where(F.col("author").isNotNull()).select(
            "author", F.lit(False).alias("is_story"), F.lit(None).cast("int").alias("score"), F.col("submitted_at").alias("at")
        )
    )
    return activity.groupBy("author").agg(
        F.count_if("is_story").alias("stories"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("total_score"),
        F.max("score").alias("best_score"),
        F.count_if(~F.col("is_story")).alias("comments"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
    )


def thread_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per story: the comment count it reports against the comments stored for it."""
    t = FeedTables(spark, tables_dir)
    reported = latest_per_story(t.story_snapshots.select("story_id", "poll_id", "polled_at", "comment_count"))
    stored = t.comments.groupBy("story_id").agg(
        F.count(F.lit(1)).alias("stored"),
        F.count("text").alias("stored_with_text"),
        F.count_distinct("author").alias("authors"),
    )
    out = reported.join(stored, "story_id", "left")
    return out.select(
        "story_id",
        F.col("comment_count").alias("reported"),
        F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"),
        F.coalesce("stored_with_text", F.lit(0)).cast("bigint").alias("stored_with_text"),
        F.coalesce("authors", F.lit(0)).cast("bigint").alias("authors"),
    )


def orphan_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments whose parent story has no snapshot in the store."""
    t = FeedTables(spark, tables_dir)
    stories = t.story_snapshots.select("story_id").distinct()
    return t.comments.join(stories, "story_id", "left_anti").select(
        "comment_id", "story_id", "submitted_at", "first_seen_at"
    )


def _lag_seconds():
    return (F.unix_micros("first_seen_at") - F.unix_micros("submitted_at")).cast("double") / F.lit(1_000_000.0)


def late_comments(spark: SparkSession, tables_dir: str, hours: float = RECENT_HOURS) -> DataFrame:
    """Comments first captured more than ``hours`` after they were written."""
    comments = FeedTables(spark, tables_dir).comments
    lag = _lag_seconds()
    return comments.where(lag > F.lit(hours * 3600.0)).select(
        "comment_id", "story_id", "submitted_at", "first_seen_at", (lag / F.lit(3600.0)).alias("lag_hours")
    )


def comment_capture_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of first capture: comments, mean and largest lag, early and day-late counts."""
    comments = FeedTables(spark, tables_dir).comments
    lag = _lag_seconds()
    return comments.groupBy(F.to_date("first_seen_at").alias("day")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.avg(lag).alias("mean_lag_s"),
        F.max(lag).cast("bigint").alias("max_lag_s"),
        F.count_if(lag < 0).alias("negative"),
        F.count_if(lag > 86400).alias("over_24h"),
    )


def _stopwords(spark: SparkSession, t: FeedTables) -> DataFrame:
    return kw.load_stopwords(spark, t.extra_stopwords)


def keyword_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword occurrences per UTC day over the whole store, from latest titles and all comments."""
    t = FeedTables(spark, tables_dir)
    titles = latest_per_story(t.story_snapshots.select("story_id", "poll_id", "polled_at", "title", "submitted_at")).select(
        F.lit(True).alias("is_title"), F.col("title").alias("text"), F.col("submitted_at").alias("ts")
    )
    texts = t.comments.select(F.lit(False).alias("is_title"), "text", F.col("submitted_at").alias("ts"))
    tokens = kw.remove_stopwords(kw.tokenize(titles.unionByName(texts)), _stopwords(spark, t))
    return tokens.groupBy(F.to_date("ts").alias("day"), "keyword").agg(
        F.count_if("is_title").alias("title_count"),
        F.count_if(~F.col("is_title")).alias("comment_count"),
    )


def domain_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories submitted per UTC day and domain, with the mean and best score of their latest snapshot."""
    snaps = FeedTables(spark, tables_dir).story_snapshots
    latest = latest_per_story(
        snaps.where(F.col("domain").isNotNull()).select("story_id", "poll_id", "polled_at", "domain", "score", "submitted_at")
    )
    return latest.groupBy(F.to_date("submitted_at").alias("day"), "domain").agg(
        F.count(F.lit(1)).alias("stories"),
        F.avg("score").alias("avg_score"),
        F.max("score").alias("max_score"),
    )


def _story_days():
    """Each story's days in order."""
    return Window.partitionBy("story_id").orderBy("day")


def _day_gain():
    """Points a story gained on a day, from its ``first`` and ``last`` score of each day."""
    return F.greatest(F.col("last") - F.coalesce(F.lag("last").over(_story_days()), "first"), F.lit(0))


def daily_digest(spark: SparkSession, tables_dir: str, stories: int = TOP_N, keywords: int = TOP_N) -> DataFrame:
    """Per UTC day, the stories that gained most points, and the commonest keywords of what was said about them that day.

    Gains are those of :func:`domain_point_share`; stories that gained nothing are left out.  ``comments`` are those
    written on the day, whenever they were first seen.  Only comments on a day's leading stories are split into words.
    """
    t = FeedTables(spark, tables_dir)
    daily = t.story_snapshots.groupBy("story_id", F.to_date("polled_at").alias("day")).agg(
        F.min_by("score", _order()).cast("bigint").alias("first"),
        F.max_by("score", _order()).cast("bigint").alias("last"),
        F.max_by(F.struct("title", "url"), _order()).alias("shown"),
    )
    gains = daily.select("day", "story_id", "shown", _day_gain().alias("points")).where("points > 0")
    leading = ranking.top_n(gains, [F.desc("points"), F.asc("story_id")], stories, partition_by=["day"])

    said = t.comments.select("story_id", F.to_date("submitted_at").alias("day"), "text").join(leading.select("day", "story_id"), ["day", "story_id"])
    comments = said.groupBy("day", "story_id").agg(F.count("*").alias("comments"))
    tokens = kw.remove_stopwords(kw.tokenize(said), kw.load_stopwords(spark, t.extra_stopwords))
    counts = tokens.groupBy("day", "story_id", "keyword").agg(F.count("*").alias("n"))
    common = ranking.top_n(counts, [F.desc("n"), F.asc("keyword")], keywords, partition_by=["day", "story_id"])
    listed = common.groupBy("day", "story_id").agg(F.array_sort(F.collect_list(F.struct("rank", "keyword")))["keyword"].alias("keywords"))
    told = leading.join(comments, ["day", "story_id"], "left").join(listed, ["day", "story_id"], "left")
    return told.select(
        "day", F.col("rank").cast("int").alias("rank"), "story_id", "shown.title", "shown.url", "points",
        F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"), F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"),
    )


def domain_point_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and domain: stories polled, points they gained, and the share of all points gained that day.

    A story's gain on a day runs from its last score before that day, or else its first one that day;
    a loss counts as 0.  A story that lost its URL stays with the last domain it had.
    Snapshots are first reduced to a row per story and day.
    """
    snaps = FeedTables(spark, tables_dir).story_snapshots
    daily = snaps.groupBy("story_id", F.to_date("polled_at").alias("day")).agg(
        F.min_by("score", _order()).cast("bigint").alias("first"),
        F.max_by("score", _order()).cast("bigint").alias("last"),
        F.max_by("domain", F.when(F.col("domain").isNotNull(), _order())).alias("domain"),
    )
    gains = daily.select("day", F.last("domain", ignorenulls=True).over(_story_days()).alias("domain"), _day_gain().alias("gain"))
    per_domain = gains.groupBy("day", "domain").agg(F.count(F.lit(1)).alias("stories"), F.sum("gain").alias("points"))
    per_day = per_domain.groupBy("day").agg(F.sum("points").alias("day_points"))
    share = F.when(F.col("day_points") > 0, F.col("points") / F.col("day_points"))
    return per_domain.where(F.col("domain").isNotNull()).join(per_day, "day").select(
        "day", "domain", "stories", "points", "day_points", share.alias("share")
    )


def submission_time_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC weekday (1 is Monday) and hour of submission: stories, their mean peaks, and the share that reached ``top``."""
    per_story = FeedTables(spark, tables_dir).story_snapshots.groupBy("story_id").agg(
        F.max_by("submitted_at", _order()).alias("submitted_at"),
        F.max("score").alias("peak_score"),
        F.max("comment_count").alias("peak_comments"),
        F.max((F.col("story_type") == "top").cast("int")).alias("reached_top"),
    )
    return per_story.groupBy((F.weekday("submitted_at") + 1).alias("weekday"), F.hour("submitted_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("stories"),
        F.avg("peak_score").alias("mean_peak_score"),
        F.avg("peak_comments").alias("mean_peak_comments"),
        F.avg("reached_top").alias("top_share"),
    )


def keyword_cooccurrence(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, min_titles: int = 3
) -> DataFrame:
    """Pairs of keywords found together in at least ``min_titles`` of the week's latest titles.

    Only keywords that are themselves in ``min_titles`` titles can form such
    a pair, so titles are first reduced to those keywords; pairs are then
    formed within each title's (short) keyword set and counted with partial
    aggregation.
    """
    t = FeedTables(spark, tables_dir)
    corpus = kw.keyword_corpus(t.story_snapshots, t.comments, as_of).where(F.col("source") == "title")
    words = kw.keyword_tokens(corpus, _stopwords(spark, t)).select("id", "keyword", "ts").distinct()
    frequent = words.groupBy("keyword").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_titles)
    kept = words.join(frequent.select("keyword"), "keyword", "left_semi")
    sets = kept.groupBy("id").agg(F.array_sort(F.collect_list("keyword")).alias("kws"), F.max("ts").alias("ts"))
    pairs = sets.select(
        "ts",
        F.explode(
            F.flatten(
                F.transform(
                    "kws",
                    lambda a, i: F.transform(F.slice("kws", i + 2, F.greatest(F.size("kws") - i - 1, F.lit(0))),
                                             lambda b: F.struct(a.alias("a"), b.alias("b"))),
                )
            )
        ).alias("pair"),
    )
    recent = F.col("ts") >= ts_literal(as_of - dt.timedelta(hours=RECENT_HOURS))
    counted = pairs.groupBy(F.col("pair.a").alias("a"), F.col("pair.b").alias("b")).agg(
        F.count(F.lit(1)).alias("titles"), F.count_if(recent).alias("recent_titles")
    )
    return counted.where(F.col("titles") >= min_titles)


def _comment_word_counts(spark: SparkSession, t: FeedTables) -> DataFrame:
    """Per (keyword, comment): occurrences of each kept keyword in each comment."""
    tokens = kw.remove_stopwords(kw.tokenize(t.comments.select("comment_id", "text")), _stopwords(spark, t))
    return tokens.groupBy("keyword", "comment_id").agg(F.count(F.lit(1)).alias("n"))


def stopword_candidates(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` cleaned words found in the most comments, as stopword candidates."""
    t = FeedTables(spark, tables_dir)
    per_word = _comment_word_counts(spark, t).groupBy("keyword").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("n").cast("bigint").alias("occurrences")
    ).withColumnRenamed("keyword", "word")
    top = ranking.top_n(per_word, [F.desc("docs"), F.desc("occurrences"), F.asc("word")], n)
    return top.select("rank", "word", "docs", "occurrences")


def hot_thread_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword counts inside the story with the most stored comments.

    That story may hold a large share of all comments; its comments are
    tokenised in parallel and counted with partial aggregation, so its size
    never lands on one task.
    """
    t = FeedTables(spark, tables_dir)
    counts = t.comments.groupBy("story_id").agg(F.count(F.lit(1)).alias("n"))
    hottest = counts.select(F.min_by("story_id", F.struct(-F.col("n"), F.col("story_id")))).scalar()
    thread = t.comments.where(F.col("story_id") == hottest).select("story_id", "comment_id", "text")
    tokens = kw.remove_stopwords(kw.tokenize(thread), _stopwords(spark, t))
    per_comment = tokens.groupBy("story_id", "keyword", "comment_id").agg(F.count(F.lit(1)).alias("n"))
    return per_comment.groupBy("story_id", "keyword").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("comments")
    )


def domain_velocity(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per domain: how fast its stories gained points over the last 24 hours."""
    snaps = FeedTables(spark, tables_dir).story_snapshots
    rates = vel.compute_story_velocity(snaps, None, as_of)
    recent = trailing_window(snaps, "polled_at", as_of, RECENT_HOURS).where(F.col("domain").isNotNull())
    domains = latest_per_key(recent.select("story_id", "poll_id", "polled_at", "domain"), ["story_id"])
    joined = rates.join(domains.select("story_id", "domain"), "story_id")
    return joined.groupBy("domain").agg(
        F.count(F.lit(1)).alias("stories"),
        F.avg("points_per_hour").alias("mean_pph"),
        F.max("points_per_hour").alias("max_pph"),
        F.avg("comments_per_hour").alias("mean_cph"),
    )


def poll_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll: snapshots stored, comments first seen, raw rows and distinct raw captures.

    The three tables are reduced to per-poll counts in their own partial
    aggregates, stacked, and summed in one shuffle by poll.
    """
    t = FeedTables(spark, tables_dir)
    zero = F.lit(0).cast("bigint")
    snaps = t.story_snapshots.groupBy("poll_id").agg(
        F.max("polled_at").alias("polled_at"), F.count(F.lit(1)).alias("snapshots")
    ).select("poll_id", "polled_at", "snapshots", zero.alias("new_comments"), zero.alias("bronze_rows"), zero.alias("bronze_distinct"))
    comments = t.comments.groupBy(F.col("first_poll_id").alias("poll_id")).agg(
        F.max("first_seen_at").alias("polled_at"), F.count(F.lit(1)).alias("new_comments")
    ).select("poll_id", "polled_at", zero.alias("snapshots"), "new_comments", zero.alias("bronze_rows"), zero.alias("bronze_distinct"))
    captures = t.bronze_items.groupBy("poll_id", "ingest_seq").agg(
        F.max("polled_at").alias("polled_at"), F.count(F.lit(1)).alias("copies")
    )
    bronze = captures.groupBy("poll_id").agg(
        F.max("polled_at").alias("polled_at"), F.sum("copies").alias("bronze_rows"), F.count(F.lit(1)).alias("bronze_distinct")
    ).select("poll_id", "polled_at", zero.alias("snapshots"), zero.alias("new_comments"), "bronze_rows", "bronze_distinct")
    stacked = snaps.unionByName(comments).unionByName(bronze)
    return stacked.groupBy("poll_id").agg(
        F.max("polled_at").alias("polled_at"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("snapshots", "new_comments", "bronze_rows", "bronze_distinct")],
    )
