"""Quality rules for documents: fixed limits, and outliers among documents of the same kind.

Texts are described by a few statistics.  Within each language and source, most
documents agree on these, and the minimum-covariance-determinant estimate finds the
centre and the spread of that majority without being drawn by the rest: it
starts from medians, keeps the three quarters of the documents nearest to the centre,
estimates again from these alone, and repeats.  Documents far outside, by their
Mahalanobis distance, are rejected.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import WHITE_SPACE, read_corpus, stored

SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words
FEWEST_WORDS = 20
MOST_REPEATED = 30  # percent of the words
CORE = 0.75  # of a group's documents that its estimate rests on
STEPS = 3
PRIOR_DOCUMENTS = 50  # how many documents the estimate of all groups together counts for in each group
# The squared distance that one in a million of normally distributed vectors with four components exceeds.
FARTHEST = 33.4

_SPACES = "[\\x20\\x09-\\x0D]+"


def _repeated_words(text_hashes: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: the words covered by windows of eight that occur more than once in ``hashes``."""
    windows = F.when(F.size("hashes") > WINDOW, F.transform(F.sequence(F.lit(1), F.size("hashes") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("hashes", i, WINDOW))))
    seen = text_hashes.withColumn("windows", F.coalesce(windows, F.array().cast("array<bigint>")))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    seen = seen.withColumn("placed", placed).drop("windows", "hashes")
    same = lambda x, i: (x["h"] == F.get("placed", i - 1)["h"]) | (x["h"] == F.get("placed", i + 1)["h"])
    starts = F.sort_array(F.transform(F.filter("placed", same), lambda x: x["i"]))

    def cover(a: Column, start: Column) -> Column:
        return F.struct((a["n"] + start + WINDOW - F.greatest(start, a["upto"])).alias("n"), (start + WINDOW).alias("upto"))

    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")), cover, lambda a: a["n"])
    return seen.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("placed")


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of every document with the statistics of its whole text; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.btrim(line, F.lit(WHITE_SPACE))) > 0)
    split = docs.select(*keep, text.alias("text"), F.array_remove(F.split(text, _SPACES, -1), "").alias("words"), lines.alias("lines"))
    counted = split.select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size(F.split("text", f"[{SYMBOLS}]", -1)) - 1).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    return _repeated_words(counted)


def transformed() -> list[Column]:
    """The statistics as numbers that are about normal, whatever a text's length.

    A share of a short text varies more than that of a long one, so each difference from what is usual is
    damped by the root of a number of words that is small against a long text's.
    """
    words = F.greatest("n_words", F.lit(1))
    damped = F.sqrt(words / (words + 200))
    return [
        damped * F.log(F.greatest("word_chars", F.lit(1)) / words / 5),
        damped * F.sqrt(F.col("n_symbols") / words),
        damped * F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        damped * F.sqrt(F.col("n_repeat_words") / words),
    ]


DIMENSIONS = 4
# Added to the variances, so that a statistic that is the same in all documents of the majority still leaves some room.
LEAST_DEVIATION = (0.05, 0.05, 0.1, 0.1)
_PAIRS = list(combinations_with_replacement(range(DIMENSIONS), 2))


def _moments(core: DataFrame, *by: str) -> DataFrame:
    sums = [F.avg(f"x{i}").alias(f"m{i}") for i in range(DIMENSIONS)]
    sums += [F.avg(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i, j in _PAIRS]
    return core.groupBy(*by).agg(F.count("*").alias("n"), *sums)


def _estimates(core: DataFrame) -> DataFrame:
    """Per language and source: the centre and the factors of the covariance, leaning on all groups where documents are few."""
    names = [f"m{i}" for i in range(DIMENSIONS)] + [f"s{i}{j}" for i, j in _PAIRS]
    own = stored(_moments(core, "lang", "source"), "group-moments")
    everywhere = own.agg(*[(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in names]).first()
    leaned = [((F.col(c) * F.col("n") + F.lit(everywhere[c]) * PRIOR_DOCUMENTS) / (F.col("n") + PRIOR_DOCUMENTS)).alias(c) for c in names]
    table = own.select("lang", "source", *leaned)
    # Covariance = L D L': each statistic in turn is predicted from the earlier ones (L), and D is what is left of its variance.
    for j in range(DIMENSIONS):
        for i in range(j, DIMENSIONS):
            c = F.col(f"s{j}{i}") - F.col(f"m{i}") * F.col(f"m{j}") + (LEAST_DEVIATION[j] ** 2 if i == j else 0.0)
            for k in range(j):
                c = c - F.col(f"l{i}{k}") * F.col(f"l{j}{k}") * F.col(f"d{k}")
            table = table.withColumn(f"d{j}" if i == j else f"l{i}{j}", F.greatest(c, F.lit(1e-9)) if i == j else c / F.col(f"d{j}"))
    return stored(table.select("lang", "source", *[c for c in table.columns if c[0] in "mld" and c != "lang"]), "group-estimates")


def _distances(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds ``distance``, the squared Mahalanobis distance from the estimate of the document's group."""
    left, total = [], F.lit(0.0)
    named = estimates.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = vectors.join(named, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")))
    for i in range(DIMENSIONS):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"r{k}")
        joined = joined.withColumn(f"r{i}", rest)
        total = total + F.col(f"r{i}") * F.col(f"r{i}") / F.col(f"d{i}")
        left.append(f"r{i}")
    return joined.withColumn("distance", total).select(*vectors.columns, "distance")


def _nearest(measured: DataFrame) -> DataFrame:
    """The ``CORE`` share of each group's documents with the smallest distances, and all that tie with them."""
    limit = stored(measured.groupBy("lang", "source").agg(F.percentile_approx("distance", F.lit(CORE), F.lit(1000)).alias("limit")), "group-limits")
    named = limit.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return measured.join(named, same).where("distance <= limit").drop("_lang", "_source", "limit", "distance")


def outlier_distances(vectors: DataFrame) -> DataFrame:
    """``vectors`` (``lang``, ``source``, ``x0``, ``x1`` ...) with their robust squared distances."""
    columns = [f"x{i}" for i in range(DIMENSIONS)]
    middle = [F.percentile_approx(c, F.lit(0.5), F.lit(1000)).alias(f"_{c}") for c in columns]
    medians = stored(vectors.groupBy("lang", "source").agg(*middle), "group-medians").withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    away = sum(F.pow((F.col(c) - F.col(f"_{c}")) / F.lit(s), F.lit(2)) for c, s in zip(columns, LEAST_DEVIATION, strict=True))
    measured = vectors.join(medians, same).withColumn("distance", away).select(*vectors.columns, "distance")
    for _ in range(STEPS):
        measured = _distances(vectors, _estimates(_nearest(measured)))
    return measured


def judge_documents(docs: DataFrame) -> DataFrame:
    """Every document's statistics and whether it is kept.

    ``base_failed``: fewer than 20 words, or over 30 percent of them in repeated
    passages.  Of the others, those are kept that are no outliers among the
    documents of their language and source; null names a group of its own.
    """
    found = stored(text_statistics(docs, "doc_id", "lang", "source"), "text-statistics")
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    found = found.withColumn("base_failed", failed)
    vectors = found.where("not base_failed").withColumns({f"x{i}": x for i, x in enumerate(transformed())})
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = outlier_distances(vectors).select(*columns, (F.col("distance") <= FARTHEST).alias("kept"), "distance")
    return judged.union(found.where("base_failed").select(*columns, F.lit(False), F.lit(None).cast("double")))


def judged_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict for every document of the corpus."""
    return judge_documents(read_corpus(spark, tables_dir, "documents"))
