"""Token ids of a corpus as Parquet list columns, in document order.

Each row holds a document's ids as one list of integers.  Parquet writes the
lists dictionary-encoded (a vocabulary fits one dictionary page, so an id takes
about two bytes before compression), in row groups and pages of set sizes with a
page index.  Reading the token counts, or a few documents, therefore touches
only their columns and pages.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import read_corpus, stored
from feedlens.llm.token_ids import encoder_for, read_tokenizer, slices

LAYOUT = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(1 << 20),
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.page.row.count.limit": "2000",
}


def token_table(docs: DataFrame, tokenizer_json: str, splits_on: str, end_id: int, purpose: str = "token-lists") -> DataFrame:
    """Write every document's ids, each list closed by ``end_id``, in ascending ``doc_id`` order.

    Returns the table read back: ``doc_id``, ``file_part`` (parts are in
    document order), ``part_start`` (ids before the document in its part),
    ``n_tokens`` (how many ids it has) and ``ids``.  A null or empty text gives the end id alone; rows with the same
    ``doc_id`` each keep a list of their own; null ids come first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_json, splits_on)
        part, before = TaskContext.get().partitionId(), 0
        for rows in slices(batches, "text"):
            ids, bounds = encoder.encode(rows.column("text"))
            closed = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").cast(pa.int64()),
                    pa.array(np.full(rows.num_rows, part, np.int32)),
                    pa.array(before + bounds[:-1]),
                    pa.array(np.diff(bounds).astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(closed.astype(np.int32))),
                ],
                ["doc_id", "file_part", "part_start", "n_tokens", "ids"],
            )
            before += int(bounds[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return stored(ordered.mapInArrow(encode, "doc_id long, file_part int, part_start long, n_tokens long, ids array<int>"), purpose, **LAYOUT)


def part_offsets(table: DataFrame) -> DataFrame:
    """Ids before each part, from the written counts alone and one row per part."""
    parts = table.groupBy("file_part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("file_part")) - F.col("n")
    return parts.select("file_part", before.alias("part_offset"))


def token_counts(table: DataFrame) -> DataFrame:
    """Per stored document: its place among all ids and its count of ids, without reading the ids."""
    return _placed(table.select("doc_id", "file_part", "part_start", "n_tokens"), table)


def _placed(rows: DataFrame, table: DataFrame) -> DataFrame:
    start = (F.col("part_offset") + F.col("part_start")).alias("start")
    rest = [c for c in rows.columns if c not in ("doc_id", "file_part", "part_start")]
    return rows.join(F.broadcast(part_offsets(table)), "file_part").select("doc_id", start, *rest)


def token_digests(table: DataFrame) -> DataFrame:
    """Per stored document: its place among all ids, its count of ids and their CRC-32."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lists = rows.column("ids")
            bounds = np.asarray(lists.offsets)
            ids = np.asarray(lists.values)  # 32-bit numbers, little-endian in memory
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
            kept = ["doc_id", "file_part", "part_start", "n_tokens"]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), pa.array(crc, pa.int64())], [*kept, "ids_crc32"])

    return _placed(table.mapInArrow(digest, "doc_id long, file_part int, part_start long, n_tokens long, ids_crc32 long"), table)


def write_and_read_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode all documents, write the token files, and report on every document from what was written."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_corpus(spark, tables_dir, "documents")
    return token_digests(token_table(docs, read_tokenizer(path), "leading space", end_id=0))
