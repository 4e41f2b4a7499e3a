"""From a document corpus to packed training sequences, in five stages.

Each stage works on all documents that the one before it kept.  Its result is
written to the shared work folder and read again, so a failure repeats one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.llm import line_dedup, mixing, packing, simhash, site_quality
from feedlens.llm.tables import read_corpus, stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, accepts."""
    return site_quality.accepted_documents(docs, read_corpus(spark, tables_dir, "labels"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the lines that ten documents or more share; one document keeps each of them."""
    return line_dedup.remove_common_lines(docs, keep_first=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles are linked at three bits or fewer."""
    return simhash.one_of_each(docs, words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that the sources reach their weights, in random order."""
    return mixing.mix_documents(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token pieces, each with its sequence and its place there."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_common_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the corpus's documents through all stages."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
