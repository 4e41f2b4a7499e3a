"""SimHash near-duplicate documents by bit-sliced comparison.

Every text gets a 64-bit fingerprint of its word shingles.  Two fingerprints
within ``radius`` bits agree in at least one of the choices of ``parts - radius``
out of ``parts`` stretches of bits, so only fingerprints that agree in such a
choice meet.  Those that meet are compared 64 at a time: bit planes are stored
vertically, one word per plane and block, and bitwise counters add up many
distances at once until all in a block exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.components import component_roots
from feedlens.llm.tables import read_corpus, stored

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 3
PARTS = 5
SEED = 42
TILE = 20_000  # fingerprints of one key that a task compares with as many others
_ROUND = 1 << 17  # blocks compared at once
_ALL = np.uint64(0xFFFF_FFFF_FFFF_FFFF)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is 1 if it is set in over half the shingles' hashes.

    A-Z are lower-cased.  A text with fewer words is one shingle; without any
    word the fingerprint is zero.
    """
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    shingles = zip(*(w[i:] for i in range(words)), strict=False) if len(w) >= words else [w]
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(b" ".join(s), SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(hashes[i : i + 65_536], axis=1).sum(0, dtype=np.int64) for i in range(0, len(hashes), 65_536))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)`` of every row of ``docs``; ``fp`` holds the 64 bits as a signed number."""

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            fp = np.array([fingerprint(t.as_py(), words) for t in rows.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(fp.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(batches_of, "doc_id long, fp long")


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each a and b; ``root`` names every row's group by its first row."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root[:] = root[root]


def near_groups(key: np.ndarray, fp: np.ndarray, side: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by ``key``: the first row of each row's group of near fingerprints.

    Rows are linked if they have the same key and differ in ``radius`` bits at
    most.  Rows with ``side`` 0 and 1 are compared across only; 2 marks
    rows that are compared with all others of their key.
    """
    n = len(fp)
    root = np.arange(n)
    blocks = -(-n // BITS)
    padded = np.zeros(blocks * BITS, np.uint64)
    padded[:n] = fp
    # planes[b][w]: bit b of the fingerprints 64w to 64w+63, one in each bit of the word.
    bits = np.unpackbits(padded.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    planes = np.ascontiguousarray(np.packbits(bits.T.reshape(BITS, -1, BITS), axis=2, bitorder="little")).view("<u8")[:, :, 0]
    begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    end = np.repeat(np.append(begins[1:], n), np.diff(np.append(begins, n)))  # of each row's key
    row = np.arange(n)
    n_blocks = np.where(end - row > 1, (end - 1) // BITS - (row + 1) // BITS + 1, 0)
    upto = np.cumsum(n_blocks)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + _ROUND, "right")))
        one = np.repeat(row[at:to], n_blocks[at:to])
        if len(one):
            block = (one + 1) // BITS + np.arange(len(one)) - np.repeat(upto[at:to] - n_blocks[at:to] - (upto[at - 1] if at else 0), n_blocks[at:to])
            # Only later rows of the same key count: the bits from `low` to `high` of each word.
            low = np.maximum(one + 1 - block * BITS, 0).astype(np.uint64)
            high = np.minimum(end[one] - block * BITS, BITS)
            open_ = (_ALL << low) & (_ALL >> (BITS - high).astype(np.uint64))
            near = _within(planes, block, padded[one], open_, radius)
            hit = np.flatnonzero(near)
            pairs = np.unpackbits(near[hit].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            which, bit = np.nonzero(pairs)
            a, b = one[hit][which], block[hit][which] * BITS + bit
            across = (side[a] != side[b]) | (side[a] == 2)
            _merge(root, a[across], b[across])
        at = to
    return root


def _within(planes: np.ndarray, block: np.ndarray, fp: np.ndarray, open_: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint and block, the set of the block's open rows that lie within the radius."""
    width = radius.bit_length()
    counters = np.zeros((width, len(block)), np.uint64)
    beyond = ~open_
    alive = np.arange(len(block))
    result = np.zeros(len(block), np.uint64)
    for b in range(BITS):
        carry = planes[b][block] ^ (-((fp >> np.uint64(BITS - 1 - b)) & np.uint64(1)))  # rows that differ in this bit
        for c in range(width):
            counters[c], carry = counters[c] ^ carry, counters[c] & carry
        beyond |= carry
        if radius + 1 < 1 << width:  # the radius is not one below a power of two
            over = np.full(len(block), _ALL)
            for c in range(width):
                bit = (radius + 1) >> c & 1
                over &= counters[c] if bit else _ALL
            beyond |= over
        if b % 4 == 3:
            going = beyond != _ALL
            if not going.all():
                alive, block, fp, beyond, counters = alive[going], block[going], fp[going], beyond[going], counters[:, going]
    result[alive] = ~beyond
    return result


def _keys(fp, radius: int, parts: int):
    """The fingerprint's bits in each choice of ``parts - radius`` stretches, with the number of the choice."""
    edges = [BITS * i // parts for i in range(parts + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen) for chosen in combinations(range(parts), parts - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    return F.array(*[F.struct(F.lit(i).alias("choice"), fp.bitwiseAND(F.lit(m).cast("long")).alias("bits")) for i, m in enumerate(signed)])


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Batches sorted by ``group`` as tables that split no group, each given out once ``rows`` rows are held.

    What is held never exceeds ``rows`` rows, a batch and one group.
    """
    held: list[pa.RecordBatch] = []
    n = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if n + batch.num_rows > rows:
            groups = batch.column("group").to_numpy()
            last = int(np.searchsorted(groups, groups[-1]))  # this group may go on in the next batch
            if last or (held and groups[0] != held[-1].column("group")[-1].as_py()):
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
                held, n, batch = [], 0, batch.slice(last)
        held.append(batch)
        n += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def near_links(distinct: DataFrame, radius: int = RADIUS, parts: int = PARTS, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints (``fp``, no repeats) within ``radius`` bits of each other.

    Each near group of a key is given as links to its first member, not as all
    its pairs.  A key with more than ``tile`` fingerprints is split into tiles,
    and every two tiles meet in a task of their own.
    """
    keyed = distinct.select("fp", F.explode(_keys(F.col("fp"), radius, parts)).alias("k")).select("fp", "k.choice", "k.bits")
    met = keyed.groupBy("choice", "bits").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / tile).cast("int")
    placed = keyed.join(met, ["choice", "bits"]).withColumn("tiles", tiles)
    placed = placed.withColumn("own", F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    group = F.xxhash64("choice", "bits", low, high)
    placed = placed.select(group.alias("group"), "fp", side.cast("int").alias("side"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 4 * tile):
            fp = table.column("fp").to_numpy()
            root = near_groups(table.column("group").to_numpy(), fp.view(np.uint64), table.column("side").to_numpy(), radius)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(fp[linked]), pa.array(fp[root[linked]])], ["a", "b"])

    return placed.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, fp, component_id)``: the smallest ``doc_id`` that each document reaches over near fingerprints.

    Every row of ``docs`` has a row.  Null and empty texts have fingerprint
    zero and are linked like any other; repeated rows are copies.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    lowest = marked.groupBy("fp").agg(F.min("doc_id").alias("lowest"))
    roots = component_roots(near_links(marked.select("fp").distinct(), radius))
    named = lowest.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = named.groupBy("root").agg(F.min("lowest").alias("component_id"))
    classes = stored(named.join(smallest, "root").select("fp", "component_id"), "fingerprint-classes")
    return marked.join(classes, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the corpus: its fingerprint in hexadecimal and its group of near duplicates."""
    found = near_duplicates(read_corpus(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` without near duplicates: of each group only the document with the smallest ``doc_id`` stays.

    Rows without a ``doc_id`` stay, as do rows that repeat the ``doc_id`` of a document that stays.
    """
    found = near_duplicates(docs, words, radius)
    gone = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
