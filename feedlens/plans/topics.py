"""What stories and their comments are about, and how that changes from day to day."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import cleaned_words, keyword_filter
from feedlens.operators.keys import latest_per_key
from feedlens.operators.keywords import load_stopwords
from feedlens.session import fresh_folder
from feedlens.sources.tables import FeedTables

TOPICS = 10
TERMS = 10  # that describe a topic
VOCABULARY = 20_000  # commonest keywords, from which the topics are learned
SEED = 42


def discussion_topics(spark: SparkSession, tables_dir: str, topics: int = TOPICS) -> DataFrame:
    """Per UTC day and topic: its share of the day's keywords, and the terms that describe it.

    Topics are found by latent Dirichlet allocation over each story's latest title
    and all comments, a text each.  Every text spreads its keywords over the topics (one of
    rare keywords alone does so by :func:`placed_texts`); a day's shares add up to 1.  Columns: ``day, topic, terms, texts, share``, where
    ``texts`` counts the day's texts in which the topic is the strongest.
    """
    t = FeedTables(spark, tables_dir)
    titles = latest_per_key(t.story_snapshots.select("story_id", "poll_id", "polled_at", "title", "submitted_at"), ["story_id"])
    texts = titles.select("submitted_at", F.col("title").alias("text")).unionByName(t.comments.select("submitted_at", "text"))
    words = texts.where("text is not null").select(F.to_date("submitted_at").alias("day"), F.filter(cleaned_words(F.col("text")), keyword_filter).alias("words"))
    stopwords = [r["word"] for r in load_stopwords(spark, t.extra_stopwords).where("word is not null").toLocalIterator()]
    kept = StopWordsRemover(inputCol="words", outputCol="keywords", stopWords=stopwords, caseSensitive=True).transform(words)
    # The fit goes over the texts many times.
    folder = fresh_folder(spark, "topic-texts")
    kept.where(F.size("keywords") > 0).select(F.uuid().alias("text_id"), "day", "keywords").write.parquet(folder)
    kept = spark.read.parquet(folder)
    vocabulary = CountVectorizer(inputCol="keywords", outputCol="features", vocabSize=VOCABULARY, minDF=2).fit(kept)
    counted = vocabulary.transform(kept)
    model = LDA(k=topics, maxIter=20, seed=SEED).fit(counted)
    # Placing a text is the dearest step, and what follows reads the parts several times.
    parts_folder = fresh_folder(spark, "topic-parts")
    model.transform(counted).select("text_id", "day", "keywords", vector_to_array("topicDistribution").alias("parts")).write.parquet(parts_folder)
    learned = spark.read.parquet(parts_folder)
    spread = placed_texts(learned, topics).withColumn("n", F.size("keywords"))
    strongest = F.array_position("parts", F.array_max("parts")) - 1
    by_topic = spread.select("day", "n", strongest.alias("strongest"), F.posexplode("parts").alias("topic", "part"))
    daily = by_topic.groupBy("day", "topic").agg(
        F.count_if(F.col("topic") == F.col("strongest")).alias("texts"), F.sum(F.col("n") * F.col("part")).alias("weight"), F.sum(F.col("n") * 1.0).alias("total")
    )
    described = [(r["topic"], [vocabulary.vocabulary[i] for i in r["termIndices"]]) for r in model.describeTopics(TERMS).collect()]  # a row per topic
    terms = spark.createDataFrame(described, "topic int, terms array<string>")
    return daily.join(F.broadcast(terms), "topic").select("day", "topic", "terms", "texts", (F.col("weight") / F.col("total")).alias("share"))


def placed_texts(texts: DataFrame, topics: int) -> DataFrame:
    """``texts`` (``text_id, day, keywords, parts``) with topic parts for those that have only zeros.

    Such a text holds no keyword that the topics were learned from.  Each of its keywords
    stands for the mean parts of the other texts that have it, and the text for the
    mean of its keywords; where none is found elsewhere, it has the mean parts of all texts.
    """
    known = F.exists("parts", lambda x: x > 0)
    placed, open_ = texts.where(known), texts.where(~known)

    def mean_parts(parts: str):
        return F.array(*[F.avg(F.col(parts)[i]) for i in range(topics)]).alias("parts")

    asked = open_.select("text_id", F.explode(F.array_distinct("keywords")).alias("keyword"))
    seen = placed.select("parts", F.explode(F.array_distinct("keywords")).alias("keyword"))
    by_keyword = seen.join(asked.select("keyword").distinct(), "keyword", "left_semi").groupBy("keyword").agg(mean_parts("parts"))
    by_text = asked.join(by_keyword, "keyword").groupBy("text_id").agg(mean_parts("parts").alias("found"))
    overall = placed.agg(mean_parts("parts")).scalar()
    found = open_.drop("parts").join(by_text, "text_id", "left")
    return placed.unionByName(found.select("text_id", "day", "keywords", F.coalesce("found", overall).alias("parts")))
