"""Approximate nearest neighbours by a forest of hash prefixes.

Every vector has a long string of hash bits in each tree: the sides of random
planes it lies on.  A tree is the sorted array of its strings, and all strings
that share a prefix with a query stand together there.  A search descends to the
longest matches in every tree, then ascends in all trees at once, one bit at a
time, until it has met enough different candidates; these are compared exactly.

The vectors are dealt into shards of a bounded size with a forest each.  A block of
queries visits every shard, and the best of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import read_corpus, stored

NEAREST = 20
QUERY_EVERY = 20
TREES = 48
HASH_BITS = 32
SHARD_ROWS = 8192
BLOCK_QUERIES = 4096
# A search ascends until the matches of all trees add up to this share of a shard.  The
# top 20 of unrelated vectors are hardly nearer than the rest; 0.9 of them need this many.
MATCHES = 1.5


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` in double precision, without vectors that have no direction.

    Null, empty and zero vectors, and those that hold a null, infinite or undefined component, are left out.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", v.alias("embedding")).where(finite & F.exists("embedding", lambda x: x != 0))


def hash_strings(vectors: np.ndarray, trees: int, bits: int = HASH_BITS) -> np.ndarray:
    """The hash string of each vector in each tree, as whole numbers: (tree, vector)."""
    planes = np.random.default_rng(7).standard_normal((trees * bits, vectors.shape[1]))
    sides = (vectors @ planes.T > 0).reshape(len(vectors), trees, bits)
    return (sides @ (1 << np.arange(bits - 1, -1, -1, dtype=np.int64))).T


class Forest:
    """The sorted hash strings of one shard's vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES):
        strings = hash_strings(vectors, trees)
        self.size = len(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, 1)

    def _ranges(self, queries: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """In each tree, where the strings stand that share the queries' first ``level`` bits."""
        low = queries >> (HASH_BITS - level) << (HASH_BITS - level)
        high = low + (1 << (HASH_BITS - level))
        return tuple(np.stack([np.searchsorted(s, q) for s, q in zip(self.strings, ends, strict=True)]) for ends in (low, high))

    def candidates(self, queries: np.ndarray, matches: float, least: int):
        """For each query, the rows met when the trees' matches first add up to ``matches`` and ``least`` rows, or all there are, are among them."""
        hashed = hash_strings(queries, len(self.strings))
        begin = np.zeros(hashed.shape, np.int64)
        end = np.full(hashed.shape, self.size)
        reached = np.zeros(len(queries), np.int64)
        waiting = np.arange(len(queries))
        for level in range(HASH_BITS, 0, -1):
            low, high = self._ranges(hashed[:, waiting], level)
            done = (high - low).sum(0) >= matches
            begin[:, waiting[done]], end[:, waiting[done]] = low[:, done], high[:, done]
            reached[waiting[done]] = level
            waiting = waiting[~done]
            if not len(waiting):
                break
        for q in range(len(queries)):
            met = self._met(begin[:, q], end[:, q])
            # The trees may have met the same few rows again and again.
            while len(met) < min(least, self.size):
                reached[q] -= 1
                low, high = self._ranges(hashed[:, q : q + 1], reached[q])
                met = self._met(low[:, 0], high[:, 0])
            yield met

    def _met(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        met = np.zeros(self.size, bool)
        for order, a, b in zip(self.order, begin, end, strict=True):
            met[order[a:b]] = True
        return np.flatnonzero(met)


def _search_shard(rows: pd.DataFrame, queries: pd.DataFrame, nearest: int, matches: float) -> pd.DataFrame:
    found: list[pd.DataFrame] = []
    for width, asked in queries.groupby(queries["embedding"].map(len)) if len(queries) and len(rows) else ():
        same = rows[rows["embedding"].map(len) == width].sort_values("vec_id")  # vectors of other lengths have no product
        if not len(same):
            continue
        vectors, q = np.stack(same["embedding"]), np.stack(asked["embedding"])
        ids, own = same["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        for i, met in enumerate(Forest(vectors).candidates(q, max(matches * len(vectors), 2 * nearest), nearest + 1)):  # one may be the query
            met = met[ids[met] != own[i]]
            score = (vectors[met] * q[i]).sum(1)
            best = np.argsort(-score, kind="stable")[:nearest]
            found.append(pd.DataFrame({"query_id": own[i], "vec_id": ids[met[best]], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, matches: float = MATCHES) -> DataFrame:
    """Each query's ``nearest`` vectors by inner product: ``(query_id, rank, vec_id, score)``.

    Both tables have ``vec_id`` and ``embedding``.  A query is not its own
    neighbour.  Equal scores go to the smaller ``vec_id``; repeated rows of a
    ``vec_id`` count once.
    """
    points = stored(usable(vectors).dropDuplicates(["vec_id"]), "vectors")
    asked = stored(usable(queries).dropDuplicates(["vec_id"]), "vector-queries")
    shards = -(-points.count() // SHARD_ROWS) or 1
    blocks = -(-asked.count() // BLOCK_QUERIES) or 1

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        placed = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    left = dealt(points, "shard", shards, "block", blocks).groupBy("shard", "block")
    right = dealt(asked, "block", blocks, "shard", shards).groupBy("shard", "block")
    found = left.cogroup(right).applyInPandas(lambda a, b: _search_shard(a, b, nearest, matches), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def corpus_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_corpus(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
