"""Quality classification of documents by their text and by where they come from.

A logistic model gives each document's own evidence.  Sites give a prior:
the average evidence of a site's documents, and of each path within it, is shrunk
toward the level above by empirical Bayes, so a site with few documents
says little more than the whole corpus does.  A document is accepted if both
together make it more likely good than not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import read_corpus, stored

# The classifier is fitted on this many labelled documents at most, chosen by a hash of their number.
TRAINING_DOCUMENTS = 12_000
# Words count as evidence if at least this share of the training documents hold them.
KNOWN_IN = 0.002
VOCABULARY = 1 << 15
LEVELS = ("source", "lang")  # stand for the site and the path within it in documents without an address
_SHAPE = ["length", "variety", "symbols", "capitals", "digits", "lines"]


def _evidence(docs: DataFrame) -> DataFrame:
    """Adds ``words`` and a few measures of the text's shape; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "[\\x20\\x09-\\x0D.,;:!?\"()]+", -1), "")
    characters = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return F.sqrt((F.size(F.split(text, pattern, -1)) - 1) / characters)

    split = docs.withColumn("words", words)
    number = F.greatest(F.size("words"), F.lit(1))
    return split.withColumns(
        {
            "length": F.log1p(F.size("words")),
            "variety": F.size(F.array_distinct("words")) / F.pow(number, F.lit(0.8)),
            "symbols": share("[#*$%&|<>]"),
            "capitals": share("[A-Z]"),
            "digits": share("[0-9]"),
            "lines": share("\n"),
        }
    )


def fit_classifier(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> PipelineModel | None:
    """A logistic model of which documents are good: labelled of quality and not toxic.

    None if the labels do not hold both kinds.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    known = labels.where("quality is not null").select(F.col("doc_id"), good.cast("double").alias("good")).dropDuplicates(["doc_id"])
    chosen = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_documents), "training-labels")
    training = stored(_evidence(docs.select("doc_id", "text").join(chosen, "doc_id")).select("good", "words", *_SHAPE), "training-documents")
    if training.select("good").distinct().count() < 2:
        return None
    steps = [
        CountVectorizer(inputCol="words", outputCol="known_words", vocabSize=VOCABULARY, minDF=max(2.0, KNOWN_IN * training.count()), binary=True),
        VectorAssembler(inputCols=["known_words", *_SHAPE], outputCol="evidence"),
        LogisticRegression(featuresCol="evidence", labelCol="good", regParam=2e-3, elasticNetParam=0.5, maxIter=60),
    ]
    return Pipeline(stages=steps).fit(training)


def _same(levels: tuple[str, ...]) -> Column:
    return reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in levels])


def site_posteriors(evidence: DataFrame, levels: tuple[str, ...] = LEVELS) -> tuple[DataFrame, float]:
    """The share of good documents in each site and path, and in the whole corpus.

    ``evidence`` has the columns ``levels``, outermost first, and ``good``: each
    document's probability.  Each level's shares are drawn toward the level
    above with the weight that the variance between groups calls for.
    """
    table = stored(evidence.groupBy(*levels).agg(F.count("*").alias("n"), F.sum("good").alias("good")), "site-evidence")
    total = table.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = (total["good"] or 0.0) / total["n"] if total["n"] else 0.5
    above, posterior = None, F.lit(overall)
    for depth in range(1, len(levels) + 1):
        by = levels[:depth]
        groups = table.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if above is not None:
            outer = above.select(*[F.col(c).alias(f"_{c}") for c in levels[: depth - 1]], F.col("posterior").alias("outer"))
            groups, posterior = groups.join(outer, _same(levels[: depth - 1])), F.col("outer")
        groups = groups.select(*by, "n", "good", posterior.alias("prior"))
        # Method of moments: the spread between groups beyond what their sizes explain sets how many documents the prior is worth.
        noise = F.col("prior") * (1 - F.col("prior"))
        moments = groups.agg(
            F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("prior"), F.lit(2))).alias("seen"), F.sum(noise).alias("chance"), F.sum(F.col("n") * noise).alias("most")
        ).first()
        between = max((moments["seen"] or 0.0) - (moments["chance"] or 0.0), 0.0) / (moments["most"] or 1.0)
        worth = min(1 / between - 1, 1e6) if between > 0 else 1e6
        above = stored(groups.select(*by, ((F.col("good") + worth * F.col("prior")) / (F.col("n") + worth)).alias("posterior")), "site-posteriors")
    return above, overall


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def classify(docs: DataFrame, labels: DataFrame, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """``(doc_id, text_score, site_share, score, accepted)`` for every row of ``docs``.

    ``score`` is the probability that the document is good, given its text and
    its site.  ``levels`` are the columns that name the site and the path within
    it, outermost first.  Null sites and paths are groups of their own.  Without labels of
    both kinds every document is accepted.
    """
    model = fit_classifier(docs, labels)
    if model is None:
        half = F.lit(0.5)
        return docs.select("doc_id", half.alias("text_score"), half.alias("site_share"), half.alias("score"), F.lit(True).alias("accepted"))
    judged = model.transform(_evidence(docs.select("doc_id", *levels, "text")))
    evidence = stored(judged.select("doc_id", *levels, vector_to_array("probability")[1].alias("good")), "document-evidence")
    posteriors, overall = site_posteriors(evidence, levels)
    named = posteriors.select(*[F.col(c).alias(f"_{c}") for c in levels], F.col("posterior").alias("site_share"))
    score = 1 / (1 + F.exp(-(_log_odds(F.col("good")) + _log_odds(F.col("site_share")) - _log_odds(F.lit(overall)))))
    scored = evidence.join(named, _same(levels)).withColumn("score", score)
    return scored.select("doc_id", F.col("good").alias("text_score"), "site_share", "score", (F.col("score") >= 0.5).alias("accepted"))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are accepted."""
    kept = classify(docs, labels).where("accepted").select("doc_id").distinct()
    return docs.alias("docs").join(kept.alias("kept"), F.col("docs.doc_id").eqNullSafe(F.col("kept.doc_id")), "left_semi")


def classified_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document of the corpus."""
    return classify(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels"))
