"""Reading the corpus tables, and writing intermediate ones to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import fresh_folder
from feedlens.sources.tables import table_path

# Characters that separate words: space and the ASCII controls from tab to carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A corpus table, with whatever columns it has."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    This cuts the lineage: later steps, and retries after an executor is lost,
    read the files instead of repeating the work.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.options(**{"compression": "zstd", **options}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(*columns: str):
    """A 64-bit key of a document row; null ids are allowed and repeated rows share one key."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in columns])
