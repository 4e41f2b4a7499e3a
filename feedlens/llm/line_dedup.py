"""Removing lines that many documents share.

Lines are hashed, range-partitioned by hash and sorted by document and position,
so one pass over each partition sees every line's occurrences in order.  A line
found everywhere is spread over several partitions, because the range key also
holds the document: the runs at a partition's ends are settled by adding up
their few partial counts.  The job returns a compressed bitmap of the lines to
keep per document; texts never pass through that sort.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import read_corpus, row_key, stored

COMMON_IN = 10  # documents


def line_hashes(docs: DataFrame, shortest: int = 1) -> DataFrame:
    """``(hash, doc, position)`` of every line whose key has ``shortest`` code points or more.

    A line's key is the line without surrounding white space, A-Z lower-cased.
    """

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for a in range(0, rows.num_rows, 1000):
                part = rows.slice(a, 1000)
                hashes, docs_, positions = [], [], []
                for doc, text in zip(part.column("doc").to_pylist(), part.column("text").cast(pa.large_binary()).to_pylist()):
                    for i, line in enumerate((text or b"").split(b"\n")):
                        key = line.strip().lower()
                        if key and (shortest <= 1 or len(key.decode()) >= shortest):
                            hashes.append(xxhash.xxh3_64_intdigest(key))
                            docs_.append(doc)
                            positions.append(i)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(docs_, pa.int64()), pa.array(positions, pa.int32())],
                    ["hash", "doc", "position"],
                )

    return docs.select("doc", "text").mapInArrow(lines, "hash long, doc long, position int")


def _mark_runs(common_in: int):
    """Stream sorted lines; yield those of common runs, and all of a run that may go on in another partition."""

    def settle(run: list[np.ndarray], edge: bool):
        h, doc, position = (np.concatenate(c) for c in zip(*run, strict=True))
        n = len(np.unique(doc))
        if edge or n >= common_in:
            first = np.zeros(len(h), bool)
            first[0] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array(h), pa.array(doc), pa.array(position), pa.array(first), pa.array(np.where(first, n, 0)), pa.array(np.full(len(h), edge))],
                ["hash", "doc", "position", "first", "docs", "edge"],
            )

    def inside(h, doc, position):
        """All runs of a stretch that begins and ends with whole runs, at once."""
        new_run = np.concatenate([[True], h[1:] != h[:-1]])
        new_doc = new_run | np.concatenate([[True], doc[1:] != doc[:-1]])
        run = np.cumsum(new_run) - 1
        n = np.bincount(run, new_doc).astype(np.int64)[run]
        common = n >= common_in
        if common.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[common]) for x in (h, doc, position, new_run, np.where(new_run, n, 0), np.zeros(len(h), bool))],
                ["hash", "doc", "position", "first", "docs", "edge"],
            )

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_run: list = []  # pieces of the run that the last batch ended with
        at_start = True
        for rows in batches:
            if not rows.num_rows:
                continue
            h, doc, position = (rows.column(i).to_numpy() for i in range(3))
            if open_run and open_run[0][0][0] == h[0]:
                end = int(np.searchsorted(h, h[0], "right"))
                open_run.append((h[:end], doc[:end], position[:end]))
                h, doc, position = h[end:], doc[end:], position[end:]
                if not len(h):
                    continue
            if open_run:
                yield from settle(open_run, edge=at_start)
                at_start = False
            last = int(np.searchsorted(h, h[-1], "left"))
            if at_start and last:
                end = int(np.searchsorted(h, h[0], "right"))
                yield from settle([(h[:end], doc[:end], position[:end])], edge=True)
                h, doc, position, last, at_start = h[end:], doc[end:], position[end:], last - end, False
            if last:
                yield from inside(h[:last], doc[:last], position[:last])
            open_run = [(h[last:], doc[last:], position[last:])]
        if open_run:
            yield from settle(open_run, edge=True)

    return mark


def dropped_lines(lines: DataFrame, common_in: int = COMMON_IN, keep_first: bool = False) -> DataFrame:
    """``(doc, position)`` of the lines whose key is in ``common_in`` documents or more.

    ``keep_first`` leaves each key's first line (smallest document, then
    position) where it is.
    """
    marked = lines.repartitionByRange("hash", "doc").sortWithinPartitions("hash", "doc", "position")
    marked = stored(marked.mapInArrow(_mark_runs(common_in), "hash long, doc long, position int, first boolean, docs long, edge boolean"), "common-lines")
    ends = marked.where("edge")
    # One row per partition end: a run's documents never span two partitions, so their counts add up.
    totals = ends.where("first").groupBy("hash").agg(F.sum("docs").alias("in_docs"), F.min(F.struct("doc", "position")).alias("earliest"))
    # There are two rows for each partition at most, so they fit everywhere, and the lines of a hot run stay where they are.
    settled = ends.join(F.broadcast(totals), "hash").where(F.col("in_docs") >= common_in)
    earliest = (F.col("doc") == F.col("earliest.doc")) & (F.col("position") == F.col("earliest.position"))
    dropped = marked.where("not edge").select("doc", "position", "first").union(settled.select("doc", "position", earliest))
    return (dropped.where("not first") if keep_first else dropped).select("doc", "position")


def _pack_bitmap(positions: DataFrame) -> DataFrame:
    """One zlib-compressed bitmap per document; bit i (most significant first) is 1 where line i stays.

    Lines after the last bit stay too.
    """

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for dropped in rows.column("dropped"):
                at = np.asarray(dropped.values)
                keep = np.ones(int(at.max()) // 8 * 8 + 8, bool)
                keep[at] = False
                out.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays([rows.column("doc"), pa.array(out, pa.binary())], ["doc", "keep"])

    return positions.groupBy("doc").agg(F.collect_set("position").alias("dropped")).mapInArrow(bitmaps, "doc long, keep binary")


def keep_bitmaps(docs: DataFrame, common_in: int = COMMON_IN, shortest: int = 1, keep_first: bool = False) -> DataFrame:
    """``(doc, keep)``: bitmaps of the lines to keep, for documents that lose any; ``docs`` has ``doc`` and ``text``."""
    return _pack_bitmap(dropped_lines(line_hashes(docs, shortest), common_in, keep_first))


def kept_lines(text: str | None, keep: bytes | None) -> tuple[list[str], int]:
    """The lines of a text that its bitmap keeps, and the number of all its lines."""
    lines = (text or "").split("\n")
    if keep is None:
        return lines, len(lines)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    gone = set(np.flatnonzero(bits == 0).tolist())
    return [line for i, line in enumerate(lines) if i not in gone], len(lines)


def _with_bitmaps(docs: DataFrame, **rules) -> DataFrame:
    """``(row, keep)``: each row of ``docs`` as a struct, whose names can't clash with ours, and its bitmap."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), row_key("doc_id", "text").alias("doc"))
    keep = keep_bitmaps(rows.select("doc", "row.text"), **rules)
    return rows.join(keep, "doc", "left").select("row", "keep")


def remove_common_lines(docs: DataFrame, **rules) -> DataFrame:
    """``docs`` with the texts that remain; rows and other columns stay, a null text stays null.

    Documents left without a line have an empty text.
    """

    at = docs.columns.index("text")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            *columns, keep = rows.columns
            texts = [t if k is None else "\n".join(kept_lines(t, k)[0]) for t, k in zip(columns[at].to_pylist(), keep.to_pylist())]
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names)

    names = docs.columns
    columns = [F.col(f"row.`{c}`").alias(f"c{i}") for i, c in enumerate(names)]
    return _with_bitmaps(docs, **rules).select(*columns, "keep").mapInArrow(rebuild, docs.schema)


def common_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many are shared by ten documents or more, and a SHA-256 of what stays."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            n_lines, n_dropped, sha = [], [], []
            for text, keep in zip(rows.column("text").to_pylist(), rows.column("keep").to_pylist()):
                kept, n = kept_lines(text, keep)
                n_lines.append(n)
                n_dropped.append(n - len(kept))
                sha.append(hashlib.sha256("\n".join(kept).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(sha, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "kept_sha256"],
            )

    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return _with_bitmaps(docs).select("row.doc_id", "row.text", "keep").mapInArrow(digest, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
