"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is
its source's repetition rate, so every source reaches its target share in
expectation without counting off rows.  The count comes from inverting the
Poisson distribution at a number hashed from the document and a seed: a retried
task gives the same copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import read_corpus, row_key, stored

# By default a source's weight is its size to this power, which takes from large sources and gives to small ones.
SMOOTHING = 0.7
# A Poisson number with a larger mean is the sum of several, each with an equal part of the mean of at most this.
_LARGEST_MEAN = 8.0
# The chance that a Poisson number with a mean of _LARGEST_MEAN exceeds this is below one in 10^30.
_LARGEST_COUNT = 80


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, budget: float = 1.0) -> DataFrame:
    """Per source, the mean number of copies of its documents: ``(source, rate)``.

    ``weights`` has a ``source`` and a ``weight`` of at least 0 for each source;
    sources it does not name get none.  ``budget`` is the size of the mixed
    corpus as a multiple of the present one, in characters.  A null source is a
    source of its own.
    """
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)) + F.lit(1)).cast("double")
    sizes = docs.groupBy("source").agg(size.alias("size"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(SMOOTHING)))
    else:
        named = weights.select(F.col("source").alias("_named"), F.col("weight").cast("double").alias("weight"))
        weighed = sizes.join(named, F.col("source").eqNullSafe(F.col("_named")), "left").drop("_named").na.fill(0.0, ["weight"])
    weighed = stored(weighed, "source-sizes")
    all_weight, all_size = weighed.agg(F.sum("weight"), F.sum("size")).first()
    rate = F.col("weight") / F.lit(all_weight or 1.0) * F.lit((all_size or 0.0) * budget) / F.col("size")
    return weighed.select("source", rate.alias("rate"))


def _distribution(mean):
    """The Poisson distribution function at 0, 1, 2, ... as an array."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("upto"))

    def step(a, k):
        p = a["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(a["upto"], F.array(F.element_at(a["upto"], -1) + p)).alias("upto"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_LARGEST_COUNT)), start, step, lambda a: a["upto"])


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated a Poisson number of times, in a global random order.

    Adds ``copy`` (from 1).  The order and the counts depend on ``doc_id`` and
    ``seed`` alone, and on the text where ``doc_id`` is null.  Rows that share a
    ``doc_id``, or a text without one, are repeated equally often;
    documents of a source without a rate are left out.  A column of ``docs`` named
    ``copy`` gives way to the new one.
    """
    parts = F.greatest(F.ceil(F.col("rate") / _LARGEST_MEAN), F.lit(1)).cast("int")
    tables = rates.select(F.col("source").alias("_source"), parts.alias("_parts"), _distribution(F.col("rate") / parts).alias("_upto"))
    tables = stored(tables, "poisson-tables")

    key = F.when(F.col("row.doc_id").isNull(), row_key("row.doc_id", "row.text")).otherwise(F.xxhash64("row.doc_id"))

    def uniform(part):
        return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_key", part), 11).cast("double") + 0.5) / float(1 << 53)

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))  # keeps their names apart from ours
    joined = rows.withColumn("_key", key).join(tables, F.col("row.source").eqNullSafe(F.col("_source")))
    draws = F.transform(F.sequence(F.lit(1), F.col("_parts")), uniform)
    count = F.aggregate(draws, F.lit(0), lambda n, u: n + F.size(F.filter("_upto", lambda below: below <= u)))
    copies = joined.withColumn("_n", count).where("_n > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    placed = copies.select("row", "copy", F.xxhash64(F.lit(seed + 1), "_key", "copy").alias("_place"))
    shuffled = placed.repartition("_place").sortWithinPartitions(F.xxhash64("_place"))
    return shuffled.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != "copy"], "copy")


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` mixed to smoothed source sizes, keeping the corpus's size; columns as before, and ``copy``."""
    return replicate(docs, repetition_rates(docs))


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus mixed to smoothed source sizes: whole documents, once per copy."""
    return mix_documents(read_corpus(spark, tables_dir, "documents"))
