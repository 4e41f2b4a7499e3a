"""Packing token sequences of a fixed length from whole documents.

Only documents longer than a sequence are cut.  The pieces are dealt at random
into lots of a bounded size and each lot is packed by itself: a best-fit start,
then a local search that exchanges documents between sequences with room left.
A lot leaves about one sequence part empty, so lots of thousands of pieces cost
a small fraction of a percent against packing everything together.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import read_corpus, stored
from feedlens.llm.token_ids import encoder_for, read_tokenizer, slices

SEQUENCE_TOKENS = 4096
LOT_PIECES = 16_384


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Longest first, each piece into the fullest bin that still holds it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when a bin has exactly r tokens of room
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[b].append(i)
        else:
            b, room = len(bins), capacity
            bins.append([i])
        by_room[room - need].append(b)
        rooms |= 1 << (room - need)
    return bins


def _best_exchange(lengths, item_bin, fill, donor, given, capacity):
    """The exchange of ``given`` (docs of the donor) that adds most squared fill: (gain, bin, doc or -1)."""
    size = int(lengths[given].sum())
    room = capacity - fill
    gain = np.where((room >= size) & (fill > 0), 2 * size * (fill - fill[donor] + size), 0)
    gain[donor] = 0
    best = (int(gain.max()), int(gain.argmax()), -1)
    more = size - lengths  # what the other bin grows by when it gives this document back
    to = item_bin
    gain = np.where((more > 0) & (more <= room[to]) & (to != donor), 2 * more * (fill[to] - fill[donor] + more), 0)
    at = int(gain.argmax())
    return max(best, (int(gain[at]), int(to[at]), at))


def exchange(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Move, or swap one for one or two for one, between underfull bins until no exchange adds squared fill.

    Starting from the emptiest bin, its documents are traded for shorter ones
    of fuller bins.  Every exchange raises the sum of squared fills, so the
    search ends; bins that run empty are dropped.
    """
    fills = [int(lengths[b].sum()) for b in bins]
    full = [b for b, f in zip(bins, fills, strict=True) if f >= capacity]
    loose = [b for b, f in zip(bins, fills, strict=True) if f < capacity]
    if len(loose) < 2:
        return bins
    docs = np.concatenate([np.array(b) for b in loose])
    size = lengths[docs].astype(np.int64)
    where = np.repeat(np.arange(len(loose)), [len(b) for b in loose])
    fill = np.bincount(where, size, len(loose)).astype(np.int64)
    settled = np.zeros(len(loose), bool)
    changed = False  # since the bins were last all unsettled
    while True:
        donors = np.flatnonzero(~settled & (fill > 0) & (fill < capacity))
        if not len(donors):
            if not changed:
                break
            settled[:], changed = False, False
            continue
        donor = int(donors[fill[donors].argmin()])
        own = np.flatnonzero(where == donor)
        own = own[np.unique(size[own], return_index=True)[1]][::-1]  # one of each length is enough to try
        given, best = None, (0, 0, -1)
        for i in own:
            found = _best_exchange(size, where, fill, donor, np.array([i]), capacity)
            if found[0] > best[0]:
                given, best = np.array([i]), found
        if given is None:
            for a, i in enumerate(own):
                for j in own[a + 1 :]:
                    found = _best_exchange(size, where, fill, donor, np.array([i, j]), capacity)
                    if found[0] > best[0]:
                        given, best = np.array([i, j]), found
                if given is not None:
                    break
        if given is None:
            settled[donor] = True
            continue
        changed = True
        _, to, back = best
        where[given] = to
        moved = int(size[given].sum())
        if back >= 0:
            where[back] = donor
            moved -= int(size[back])
        fill[to] += moved
        fill[donor] -= moved
    order = np.argsort(where, kind="stable")
    groups = np.split(docs[order], np.cumsum(np.bincount(where, minlength=len(loose)))[:-1])
    return full + [g.tolist() for g in groups if len(g)]


def document_pieces(docs: DataFrame, tokenizer_json: str, splits_on: str, end_id: int, capacity: int) -> DataFrame:
    """Every document's ids with an end id, cut only where it is longer than a sequence."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_json, splits_on)
        chance = np.random.default_rng(TaskContext.get().partitionId())
        for rows in slices(batches, "text"):
            ids, bounds = encoder.encode(rows.column("text"))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            total = np.diff(bounds)
            n = -(-total // capacity)
            row = np.repeat(np.arange(rows.num_rows), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * capacity
            length = np.minimum(capacity, total[row] - start)
            first = bounds[row] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(first, first + length)]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").cast(pa.int64()).take(pa.array(row)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start.astype(np.int64)),
                    pa.array(length.astype(np.int64)),
                    pa.array(crc, pa.int64()),
                    pa.array(chance.integers(0, 1 << 31, len(row), np.int64)),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ticket"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ticket long")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, lot_pieces: int = LOT_PIECES) -> DataFrame:
    """Give every piece (``length`` up to ``capacity``, and a random ``ticket``) a sequence and a place in it.

    Adds ``sequence_id`` and ``offset``; the pieces of a sequence follow each
    other from offset 0 without a gap.  Repeated rows are packed each by itself.
    """
    lots = -(-pieces.count() // lot_pieces) or 1

    def pack_lot(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["ticket", "doc_id", "piece"], ignore_index=True)
        lengths = rows["length"].to_numpy(np.int64)
        bins = exchange(best_fit(lengths, capacity), lengths, capacity)
        order = np.concatenate([np.array(b) for b in bins])
        which = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        ends = np.cumsum(lengths[order])
        opened = np.flatnonzero(np.diff(which, prepend=-1))
        offset = ends - lengths[order]
        offset = offset - np.repeat(offset[opened], [len(b) for b in bins])
        packed = rows.iloc[order].reset_index(drop=True)
        return packed.assign(sequence_id=(packed["lot"].to_numpy(np.int64) << 32) + which, offset=offset)[columns]

    columns = [*(c for c in pieces.columns if c != "ticket"), "sequence_id", "offset"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "ticket")
    dealt = pieces.withColumn("lot", F.pmod("ticket", F.lit(lots)))
    return dealt.groupBy("lot").applyInPandas(pack_lot, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all of ``docs`` into sequences of 4096 tokens; a null text counts as empty (its end id alone)."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = document_pieces(docs, read_tokenizer(path), "white space", end_id=1, capacity=SEQUENCE_TOKENS)
    return pack(stored(pieces, "document-pieces"))


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus's documents packed into token sequences."""
    return pack_documents(read_corpus(spark, tables_dir, "documents"))
