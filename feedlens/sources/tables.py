"""Readers for the feed's Parquet tables, batch and streaming.

Tables are read with their declared schemas, never inferred, so a job fails
fast on a wrong column type and Parquet can prune columns and push filters.
A table lives at ``<root>/<name>.parquet``, either one file or a folder of
part files (possibly partitioned).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedlens.schemas import TABLE_SCHEMAS
from feedlens.session import apply_required_conf


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, on whatever file system it names."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file on any file system Spark knows; null if there is none."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Put ``text`` in a file's place in one step: readers find the old text or the new one."""
    jvm = spark.sparkContext._jvm
    fs_package = jvm.org.apache.hadoop.fs
    target, new = fs_package.Path(path), fs_package.Path(f"{path}.{uuid.uuid4().hex}")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stream = target.getFileSystem(conf).create(new)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    rename = getattr(fs_package, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    where = target.getFileSystem(conf).makeQualified(target)
    fs_package.FileContext.getFileContext(where.toUri(), conf).rename(new, target, options)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    apply_required_conf(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """Read the files of table ``name`` landing in ``folder`` as a stream.

    Files are taken oldest first, ``files_per_batch`` per micro-batch, so a
    file landed as one unit (one poll, say) is never split across batches.
    A table lands either as files named ``<name>*.parquet`` directly in
    ``folder`` (several tables may share it) or as any Parquet files under
    ``folder/<name>/``.  The part files of a folder ``<name>.parquet`` were written
    together and in no order, so all that are there make up one batch.
    """
    apply_required_conf(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if is_folder(spark, table_path(folder, name)):
        return reader.parquet(table_path(folder, name))
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    own_folder = os.path.join(folder, name)
    if path_exists(spark, own_folder):
        return reader.option("recursiveFileLookup", "true").parquet(own_folder)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


class FeedTables:
    """The five feed tables under one folder, read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
