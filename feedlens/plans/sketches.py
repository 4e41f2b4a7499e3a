"""Approximate answers for the questions where an estimate is enough.

Distinct counts use Spark's HyperLogLog++ aggregate, which merges fixed-size
sketches instead of shuffling every distinct value; quantiles use Spark's
streaming percentile summaries.  Heavy hitters are counted exactly with
partial aggregation, which is already cheaper than a sketch here and meets
any error bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.config import DEFAULT_AS_OF
from feedlens.operators import keywords as kw
from feedlens.operators import velocity as vel
from feedlens.sources.tables import FeedTables

# Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.01

# Accuracy parameter of the percentile summaries (1 / relative rank error).
QUANTILE_ACCURACY = 10_000


def approx_distinct_commenters(spark: SparkSession, tables_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct commenters (non-null authors) per story."""
    comments = FeedTables(spark, tables_dir).comments
    return comments.groupBy("story_id").agg(F.approx_count_distinct("author", rsd).alias("commenters"))


def approx_domain_authors(spark: SparkSession, tables_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct submitters per link domain over the whole store."""
    snaps = FeedTables(spark, tables_dir).story_snapshots
    return snaps.where(F.col("domain").isNotNull()).groupBy("domain").agg(
        F.approx_count_distinct("author", rsd).alias("authors")
    )


def approx_keyword_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.005) -> DataFrame:
    """Comment keywords making up at least ``share`` of all kept comment keyword occurrences.

    The total is a scalar subquery over the per-keyword counts, so the
    threshold is applied without collecting anything to the driver.
    """
    t = FeedTables(spark, tables_dir)
    tokens = kw.remove_stopwords(kw.tokenize(t.comments.select("text")), kw.load_stopwords(spark, t.extra_stopwords))
    counts = tokens.groupBy("keyword").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= F.lit(share) * total)


def approx_velocity_quantiles(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Median, 90th and 99th percentile of points per hour over one velocity run."""
    snaps = FeedTables(spark, tables_dir).story_snapshots
    rates = vel.compute_story_velocity(snaps, None, as_of)
    qs = [0.5, 0.9, 0.99]
    summary = rates.agg(F.percentile_approx("points_per_hour", qs, accuracy).alias("values"))
    return summary.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.value").alias("value")).where(F.col("value").isNotNull())
