"""Scoring texts with a language model made by logistic context mixing.

A text is a sequence of words and an end mark, each spelled byte by byte and
closed with a space; the end mark is the empty word.  Every bit is predicted from
several hashed contexts (the last byte, the last two, the last four, and the
word so far), each of which knows how often the bit was 0 and 1 there.  Their
predictions are combined in the logistic domain with weights picked by how well
known the longest context is, and refined by a map from each mixed prediction to
what came true.  The first byte of a word sees how the word before it closed.

Because these contexts reach no further back than that, spelling a word costs the
same wherever it stands.  Each distinct word is therefore learned and spelled once,
with its count, and texts only look their words up.  Weights and refinement are
learned online: every bit is predicted without its own occurrence before
it corrects them.  Tasks learn side by side and their weights are averaged.

Before a word is spelled, one more bit tells whether it is the one expected there: the
word that most often followed the word before.  That bit is predicted like all others, from hashed
contexts of the word before.  So passages that the training texts repeat cost little, and
the same words in another order cost more.

A text also shows its language as it goes on.  Its probability is the sum over
the languages of the training texts, each word being likelier in a language by as
much as the word's own counts say; this is what weighing the languages anew after
every word comes to.  In each language the probabilities of all words add up to 1, so those of
all texts do.  The text's ``lang`` is not looked at when it is scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import read_corpus, stored
from feedlens.llm.token_ids import slices

SLOT_BITS = (16, 19, 21, 22)  # each context has a table of 2 to this power pairs of counters, whatever the size of the corpus
CONTEXTS = len(SLOT_BITS)
LANGUAGES = 15  # the commonest ones have counts of their own; all others share theirs
GATES = 24  # by the binary logarithm of the longest context's count
LEVELS = 33  # of a mixed prediction in the refinement map, from -8 to 8 in the logistic domain
OPENINGS = 4  # what came before a word: nothing, a letter, the end of a sentence, another character
_BLOCK = 1 << 16
_STARTS = np.cumsum([0, *(1 << b for b in SLOT_BITS)])
_PRIOR = 0.05  # added to each counter
_MIX = np.uint64(0x9E37_79B9_7F4A_7C15)
_CLOSING = np.full(256, 3, np.int8)
for _c in range(256):
    if _c >= 128 or chr(_c).isalnum():
        _CLOSING[_c] = 1
    elif chr(_c) in ".!?":
        _CLOSING[_c] = 2


@dataclass
class Positions:
    """Bytes to predict: their contexts, values and training counts; ``word`` tells whose they are."""

    contexts: np.ndarray
    byte: np.ndarray
    count: np.ndarray
    word: np.ndarray
    bits: int = 8  # to predict of each byte, from the highest


@dataclass
class Model:
    counters: np.ndarray  # (slot, bit); the contexts' tables follow each other
    weights: np.ndarray  # (gate, context)
    refined: np.ndarray  # (gate, level, bit)


@dataclass
class SharedCounters:
    """Counters that were sent to all executors once, packed; :meth:`read` gives them in a task."""

    packed: Broadcast

    @classmethod
    def send(cls, spark: SparkSession, counters: np.ndarray) -> SharedCounters:
        planes = np.ascontiguousarray(counters.astype(np.float32).view(np.uint8).reshape(-1, 4).T)
        return cls(spark.sparkContext.broadcast(zlib.compress(planes.tobytes(), 1)))

    def read(self) -> np.ndarray:
        planes = np.frombuffer(zlib.decompress(self.packed.value), np.uint8).reshape(4, -1)
        return np.ascontiguousarray(planes.T).view(np.float32).reshape(-1, 2)


def _hash(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x + np.uint64(salt)) * _MIX
    return (x ^ (x >> np.uint64(29))) * _MIX


def first_bytes(counts: np.ndarray) -> Positions:
    """The first byte of words after each opening; ``counts`` has a row for each opening and a column for each byte."""
    opening, byte = np.divmod(np.arange(OPENINGS * 256), 256)
    contexts = np.stack([_hash(opening.astype(np.uint64), 1000 + k) for k in range(CONTEXTS)])
    return Positions(contexts, byte, counts.reshape(-1), np.arange(OPENINGS * 256))


def later_bytes(words: pa.Array, counts: np.ndarray) -> Positions:
    """All bytes of the words but their first, with the closing space; the empty word has none."""
    bounds = np.asarray(words.cast(pa.large_binary()).buffers()[1]).view(np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.cast(pa.large_binary()).buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    size = np.diff(bounds)
    word = np.repeat(np.arange(len(size)), size)
    start = np.cumsum(size) - size
    place = np.arange(len(data)) - np.repeat(start, size) + 1
    b = data.astype(np.uint64)
    # A rolling sum of hashed (place, byte) pairs names the word so far.
    so_far = np.cumsum(_hash(b + (place.astype(np.uint64) << np.uint64(8)), 7))
    so_far -= np.repeat(np.concatenate([[np.uint64(0)], so_far])[start[size > 0]], size[size > 0])
    back = [b]
    for k in (1, 2, 3):
        shifted = np.zeros_like(b)
        shifted[k:] = b[:-k] if len(b) > k else b[:0]
        back.append(np.where(place > k, shifted, 0))
    two = back[0] | (back[1] << np.uint64(8))
    four = two | (back[2] << np.uint64(16)) | (back[3] << np.uint64(24))
    follows = np.append(data[1:], 32)
    follows[start[size > 0] + size[size > 0] - 1] = 32
    return Positions(np.stack([_hash(x, k) for k, x in enumerate((b, two, four, so_far))]), follows.astype(np.int64), counts[word], word)


def word_names(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    words = words.cast(pa.large_binary())
    bounds = np.asarray(words.buffers()[1]).view(np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]].astype(np.uint64)
    bounds = bounds - bounds[0]
    place = (np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))).astype(np.uint64)
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_hash(data + (place << np.uint64(8)), 11))])
    return _hash(upto[bounds[1:]] - upto[bounds[:-1]], 12)


def expected_or_not(words: pa.Array, counts: np.ndarray, hits: np.ndarray) -> Positions:
    """One bit after each word: whether the expected word follows; first all that it does, then all that it doesn't."""
    two = np.frombuffer(pa.concat_arrays([pc.binary_slice(pc.binary_join_element_wise(pa.scalar(b"  "), words.cast(pa.binary()), b""), -2)]).buffers()[2], np.uint8)
    last = two.reshape(-1, 2).astype(np.uint64)
    common = np.log2(counts + 1).astype(np.uint64)
    known = (_CLOSING[two[1::2]].astype(np.uint64), common, last[:, 0] | last[:, 1] << np.uint64(8), word_names(words))
    contexts = np.stack([_hash(x, 2000 + k) for k, x in enumerate(known)])
    n = np.arange(len(words))
    return Positions(np.tile(contexts, 2), np.repeat([128, 0], len(n)), np.concatenate([hits, counts - hits]).astype(float), np.tile(n, 2), 1)


def successors(codes: np.ndarray, learned: np.ndarray, v: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``v`` words, the one that most often followed it where ``learned``, and how often (0: never).

    Before a text's first word stands the end mark of another text.
    """
    pairs = np.roll(codes, 1)[learned].astype(np.int64)
    pairs *= v
    pairs += codes[learned]
    pairs, n = np.unique(pairs, return_counts=True)
    before, after = np.divmod(pairs, v)
    first = np.flatnonzero(np.diff(before, prepend=-1))
    next_, count = np.zeros(v, np.int64), np.zeros(v, np.int64)
    if len(first):
        best = np.maximum.reduceat(n << 32 | after, first)
        next_[before[first]], count[before[first]] = best & 0xFFFF_FFFF, best >> 32
    return next_, count


def _bits(at: Positions) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight bits, from the highest: the slots of its contexts, and its value."""
    node = np.ones(len(at.byte), np.uint64)
    for i in range(7, 7 - at.bits, -1):
        mixed = (at.contexts ^ (node * _MIX)) * _MIX
        slots = np.stack([(mixed[k] >> np.uint64(64 - b)).astype(np.int64) + _STARTS[k] for k, b in enumerate(SLOT_BITS)])
        bit = (at.byte >> i) & 1
        yield slots, bit
        node = node * np.uint64(2) + bit.astype(np.uint64)


def count_bits(counters: np.ndarray, at: Positions) -> None:
    for slots, bit in _bits(at):
        for k in range(CONTEXTS):
            np.add.at(counters.reshape(-1), slots[k] * 2 + bit, at.count)


def _inputs(model: Model, slots: np.ndarray, bit: np.ndarray, without: bool) -> tuple[np.ndarray, np.ndarray]:
    """The contexts' predictions in the logistic domain, and the gate; ``without`` leaves the bit's own occurrence out."""
    pairs = model.counters.view(np.complex64).reshape(-1)[slots]  # both counters in one access
    zeros, ones = pairs.real, pairs.imag
    if without:
        zeros, ones = np.maximum(zeros - (bit == 0), 0), np.maximum(ones - bit, 0)
    gate = np.minimum(np.log2(zeros[-1] + ones[-1] + 1).astype(np.int64), GATES - 1)
    return np.log((ones + _PRIOR) / (zeros + _PRIOR)), gate


def _level(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    y = (np.clip(x, -7.999, 7.999) + 8) * ((LEVELS - 1) / 16)
    low = y.astype(np.int64)
    return low, y - low


def learn(model: Model, at: Positions, gradient: np.ndarray, curvature: np.ndarray, step: int = 50_000) -> None:
    """Go over the positions once, correcting weights and refinement after every ``step`` of them."""
    for a in range(0, len(at.byte), step):
        part = Positions(at.contexts[:, a : a + step], at.byte[a : a + step], at.count[a : a + step], at.word[a : a + step], at.bits)
        for slots, bit in _bits(part):
            x, gate = _inputs(model, slots, bit, without=True)
            mixed = sum(x[k] * model.weights[gate, k] for k in range(CONTEXTS))
            p = 1 / (1 + np.exp(-np.clip(mixed, -30, 30)))
            error = (bit - p) * part.count
            spread = p * (1 - p) * part.count
            for k in range(CONTEXTS):
                gradient[:, k] = np.bincount(gate, error * x[k], GATES)
                curvature[:, k] += np.bincount(gate, spread * x[k] * x[k], GATES)
            model.weights += gradient / (CONTEXTS * curvature + 10)
            low, share = _level(mixed)
            np.add.at(model.refined, (gate, low, bit), part.count * (1 - share))
            np.add.at(model.refined, (gate, low + 1, bit), part.count * share)


def log10_probability(model: Model, at: Positions, n: int) -> np.ndarray:
    """Per word, the sum of its bits' log10 probabilities."""
    total = np.zeros(n)
    centre = 1 / (1 + np.exp(8 - 16 * np.arange(LEVELS) / (LEVELS - 1)))
    true = (model.refined[:, :, 1] + 20 * centre) / (model.refined.sum(2) + 20)
    for slots, bit in _bits(at):
        x, gate = _inputs(model, slots, bit, without=False)
        mixed = sum(x[k] * model.weights[gate, k] for k in range(CONTEXTS))
        low, share = _level(mixed)
        refined = true[gate, low] * (1 - share) + true[gate, low + 1] * share
        p = np.clip((refined + 1 / (1 + np.exp(-np.clip(mixed, -30, 30)))) / 2, 1e-7, 1 - 1e-7)
        total += np.bincount(at.word, np.log10(np.where(bit == 1, p, 1 - p)), n)
    return total


# --- the jobs -----------------------------------------------------------------


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Tables built and stored meanwhile leave no shuffle files behind, as nothing reads these again."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def tokens_of(texts: pa.Array) -> pa.Array:
    """Each text's words in lower case (A-Z only), followed by the end mark, an empty word."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    closed = pc.binary_join_element_wise(trimmed, empty, space)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, empty), empty, closed))


_CHUNK = "chunk long, doc_id long, held_out boolean, codes array<int>, code int, word binary, seen array<long>, next long, next_count long"


def chunk_words(docs: DataFrame, languages: int, most_bytes: int = 32 << 20) -> DataFrame:
    """The documents in chunks that share a word list.

    Gives a row for each document (``codes``: its words' places in the list) and a row
    for each word of a chunk.  ``seen``: how often it followed each opening, and
    stood in texts of each language, in documents that are not held out; ``next`` and
    ``next_count``: the name of the word that most often followed it there, and how often.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for rows in slices(batches, "text", most_bytes):
            lists = tokens_of(rows.column("text"))
            coded = lists.flatten().dictionary_encode()
            words = coded.dictionary.cast(pa.large_binary()).cast(pa.binary())
            codes = coded.indices.to_numpy()
            bounds = np.asarray(lists.offsets) - lists.offsets[0].as_py()
            del lists, coded  # the words of all texts take more memory than the texts
            held = rows.column("held_out").to_numpy(zero_copy_only=False)
            opened = openings(codes, bounds, closings(words))
            learned = ~np.repeat(held, np.diff(bounds))
            n, v = rows.num_rows, len(words)
            language = np.repeat(rows.column("language").to_numpy(), np.diff(bounds))
            own = codes[learned]  # 32 bits do: a chunk has far fewer than 2 ** 31 / languages words
            counts = np.concatenate(
                [
                    np.bincount(own * OPENINGS + opened[learned], minlength=OPENINGS * v).reshape(v, -1),
                    np.bincount(own * languages + language[learned], minlength=languages * v).reshape(v, -1),
                ],
                axis=1,
            )
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n, chunk)), rows.column("doc_id").cast(pa.int64()), rows.column("held_out"),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(codes)),
                    pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.list_(pa.int64())),
                    pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()),
                ],
                names,
            )
            follows, next_count = successors(codes, learned, v)
            follows = word_names(words)[follows].view(np.int64)
            for a in range(0, v, 50_000):
                m = min(50_000, v - a)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(m + 1, dtype=np.int32) * counts.shape[1]), pa.array(counts[a : a + m].ravel()))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(m, chunk)), pa.nulls(m, pa.int64()), pa.nulls(m, pa.bool_()), pa.nulls(m, pa.list_(pa.int32())),
                        pa.array(np.arange(a, a + m, dtype=np.int32)), words.slice(a, m), lists,
                        pa.array(follows[a : a + m]), pa.array(next_count[a : a + m]),
                    ],
                    names,
                )
            chunk += 1

    names = ["chunk", "doc_id", "held_out", "codes", "code", "word", "seen", "next", "next_count"]
    return docs.select("doc_id", "text", "held_out", "language").mapInArrow(encode, _CHUNK)


def closings(words: pa.Array) -> np.ndarray:
    """How each word closes, as an opening for the next one."""
    last = pc.binary_slice(words, -1)
    filled = pc.if_else(pc.equal(pc.binary_length(last), 0), pa.scalar(b" ", pa.binary()), last)
    return _CLOSING[np.frombuffer(pa.concat_arrays([filled]).buffers()[2], np.uint8)]


def openings(codes: np.ndarray, bounds: np.ndarray, closing: np.ndarray) -> np.ndarray:
    """What came before each word of the texts that ``bounds`` tells apart."""
    opened = np.zeros(len(codes), np.int8)
    opened[1:] = closing[codes[:-1]]
    opened[bounds[:-1]] = 0
    return opened


def _counts(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.stack([rows.column(f"after_{i}").to_numpy() for i in range(OPENINGS)], 1)


def _first_byte(words: pa.Array) -> np.ndarray:
    first = pc.binary_slice(words, 0, 1)
    filled = pc.if_else(pc.equal(pc.binary_length(first), 0), pa.scalar(b" ", pa.binary()), first)
    return np.frombuffer(pa.concat_arrays([filled]).buffers()[2], np.uint8).astype(np.int64)


def _first_counts(rows) -> np.ndarray:
    first = _first_byte(rows.column("word"))
    return np.stack([np.bincount(first, c, 256) for c in _counts(rows).T])


def _expected(rows) -> Positions:
    return expected_or_not(rows.column("word"), rows.column("count").to_numpy(), rows.column("next_count").to_numpy())


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return slices(batches, "word", 1 << 20)


def count_contexts(words: DataFrame) -> np.ndarray:
    """The counters over all words, summed by block; their size is fixed by ``SLOT_BITS``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((_STARTS[-1], 2), np.float64)
        first = np.zeros((OPENINGS, 256))
        for rows in _parts(batches):
            first += _first_counts(rows)
            count_bits(counters, later_bytes(rows.column("word"), _counts(rows).sum(1).astype(float)))
            count_bits(counters, _expected(rows))
        count_bits(counters, first_bytes(first))
        for i, block in enumerate(counters.reshape(-1, _BLOCK)):
            if block.any():
                packed = zlib.compress(block.astype(np.float32).tobytes(), 1)
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([packed], pa.binary())], ["block", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(zlib.decompress(c), np.float32).astype(float) for c in rows["counts"])
        return pd.DataFrame({"block": rows["block"].iloc[:1], "counts": [zlib.compress(total.astype(np.float32).tobytes(), 1)]})

    schema = "block int, counts binary"
    summed = words.where("count > 0").mapInArrow(count, schema).groupBy("block").applyInPandas(add, schema)
    counters = np.zeros((2 * _STARTS[-1] // _BLOCK, _BLOCK), np.float32)
    for row in summed.toLocalIterator():
        counters[row["block"]] = np.frombuffer(zlib.decompress(row["counts"]), np.float32)
    return counters.reshape(-1, 2)


def train(words: DataFrame) -> tuple[Model, SharedCounters]:
    """The mixing model of a word list with its counts: the counters, then one online pass over all words for the rest."""
    spark = words.sparkSession
    model = Model(count_contexts(words), np.full((GATES, CONTEXTS), 1 / CONTEXTS), np.zeros((GATES, LEVELS, 2)))
    shared = SharedCounters.send(spark, model.counters)

    def one_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(shared.read(), np.full((GATES, CONTEXTS), 1 / CONTEXTS), np.zeros((GATES, LEVELS, 2)))
        gradient, curvature = np.zeros((2, GATES, CONTEXTS))
        first = np.zeros((OPENINGS, 256))
        for rows in _parts(batches):
            first += _first_counts(rows)
            learn(own, later_bytes(rows.column("word"), _counts(rows).sum(1).astype(float)), gradient, curvature)
            learn(own, _expected(rows), gradient, curvature)
        learn(own, first_bytes(first), gradient, curvature)
        # The weight of a task's result is what it has learned from, gate by gate.
        yield pa.RecordBatch.from_arrays(
            [pa.array([(own.weights * curvature).ravel().tolist()]), pa.array([curvature.ravel().tolist()]), pa.array([own.refined.ravel().tolist()])],
            ["weighed", "curvature", "refined"],
        )

    learned = words.where("count > 0").mapInArrow(one_pass, "weighed array<double>, curvature array<double>, refined array<double>")
    learned = stored(learned, "learned-weights")
    sums = [
        [r["total"] for r in learned.select(F.posexplode(c)).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()]
        for c in ("weighed", "curvature", "refined")
    ]
    if sums[0]:
        weighed, curvature = (np.array(s).reshape(GATES, CONTEXTS) for s in sums[:2])
        model.weights = np.where(curvature > 0, weighed / np.maximum(curvature, 1e-9), 1 / CONTEXTS)
        model.refined = np.array(sums[2]).reshape(GATES, LEVELS, 2)
    return model, shared


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every document after learning from those that are not ``held_out``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and a boolean ``held_out``.
    Returns for each row its counts of tokens (words and the end mark) and of tokens
    seen in training, ``train_tokens``, the log10 probability under add-one smoothed
    token counts (``base_score``) and under the mixing model (``score``), and
    ``bits_per_byte``, a byte being one of a token or the space that closes it.  A
    null or empty text is the end mark alone.  Without any training text every
    bit is even.
    """
    spark = docs.sparkSession
    common = docs.where("lang is not null").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    names = F.array(*[F.lit(r["lang"]) for r in common]).cast("array<string>")
    language = F.coalesce(F.array_position(names, F.col("lang")), F.lit(0)).cast("int")  # 0: any other
    n_languages = len(common) + 1
    chunks = stored(chunk_words(docs.withColumn("language", language), n_languages), "chunked-words")
    listed = chunks.where("word is not null")
    sums = [F.sum(F.col("seen")[i]).alias(f"after_{i}") for i in range(OPENINGS)]
    sums += [F.sum(F.col("seen")[OPENINGS + i]).alias(f"in_{i}") for i in range(n_languages)]
    with shuffles_removed(spark):
        # Dealt out by word once; both groupings and all counts then stay where they are.
        pairs = listed.repartition("word").groupBy("word", "next").agg(*sums, F.sum("next_count").alias("n"))
        names = [f"after_{i}" for i in range(OPENINGS)] + [f"in_{i}" for i in range(n_languages)]
        words = pairs.groupBy("word").agg(*[F.sum(c).alias(c) for c in names], F.max(F.struct("n", "next")).alias("best"))
        words = words.select("word", *names, sum(F.col(f"after_{i}") for i in range(OPENINGS)).alias("count"), F.col("best.n").alias("next_count"), F.col("best.next").alias("next"))
        words = stored(words, "corpus-words")
    per_language = [F.coalesce(F.sum(f"in_{i}"), F.lit(0)) for i in range(n_languages)]
    n_tokens, n_distinct, *spoken = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.when(F.col("count") > 0, 1)), *per_language).first()
    share = (np.array(spoken) + 0.1) / (n_tokens + 0.1 * n_languages)
    trained, counters = train(words)
    weights, refined = trained.weights, trained.refined

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(counters.read(), weights, refined)
        for rows in _parts(batches):
            at = later_bytes(rows.column("word"), np.zeros(rows.num_rows))
            cost = log10_probability(model, at, rows.num_rows)
            ahead = _expected(rows)
            ahead = Positions(ahead.contexts[:, : rows.num_rows], ahead.byte[: rows.num_rows], ahead.count, ahead.word[: rows.num_rows], 1)
            hit = np.where(rows.column("next_count").to_numpy() > 0, log10_probability(model, ahead, rows.num_rows), -np.inf)
            first, last = _first_byte(rows.column("word")), closings(rows.column("word"))
            # How much likelier the word is in each language than in all: its counts there, smoothed by the language's share.
            spoken = np.stack([rows.column(f"in_{i}").to_numpy() for i in range(n_languages)], 1)
            favour = np.log10((spoken / share + 0.3) / (spoken.sum(1, keepdims=True) + 0.3)).astype(np.float32)
            numbers = np.column_stack([cost, hit, favour]).astype(np.float32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(rows.num_rows + 1, dtype=np.int32) * numbers.shape[1]), pa.array(numbers.ravel()))
            ends = first * OPENINGS + last + (pc.binary_length(rows.column("word")).to_numpy().astype(np.int64) << 10)
            yield pa.RecordBatch.from_arrays([rows.column("word"), rows.column("count"), pa.array(ends), lists, rows.column("next")], ["word", "count", "ends", "prices", "next"])

    # ``ends`` has the size above the first byte and the closing; ``prices``: the spelling, the expected word's bit, and a factor for each language.
    priced = stored(words.mapInArrow(price, "word binary, count long, ends long, prices array<float>, next long"), "word-prices")
    opening_cost = log10_probability(trained, first_bytes(np.zeros((OPENINGS, 256))), OPENINGS * 256).reshape(OPENINGS, 256)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        more = np.zeros((OPENINGS, n_languages))
        for rows in batches:
            prices = rows.column("prices").flatten().to_numpy().reshape(-1, 2 + n_languages).astype(float)
            more += 10 ** (prices[:, 0] + opening_cost[:, (rows.column("ends").to_numpy() & 1023) // OPENINGS]) @ (10 ** prices[:, 2:] - 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(more.size, dtype=np.int32)), pa.array(more.ravel())], ["at", "more"])

    counters.packed.unpersist()
    # What all words' probabilities add up to after each opening, as each language favours its own.
    total = np.ones(OPENINGS * n_languages)
    for row in priced.select("ends", "prices").mapInArrow(weigh, "at int, more double").groupBy("at").agg(F.sum("more").alias("more")).collect():
        total[row["at"]] += row["more"]
    total = np.log10(total).reshape(OPENINGS, n_languages)
    with shuffles_removed(spark):
        looked_up = stored(listed.select(F.col("chunk").alias("of_chunk"), "code", "word").join(priced, "word"), "chunk-prices")

    def add_up(texts: pa.Table, prices: pa.Table) -> pa.Table:
        order = np.argsort(prices.column("code").to_numpy())
        count, ends, follows = (prices.column(c).to_numpy()[order] for c in ("count", "ends", "next"))
        cost, hit, *favour = prices.column("prices").combine_chunks().flatten().to_numpy().reshape(-1, 2 + n_languages)[order].T.astype(float)
        base = np.log10((count + 1) / (n_tokens + n_distinct + 1))
        size, (first, closing) = ends >> 10, np.divmod(ends & 1023, OPENINGS)
        lists = texts.column("codes").combine_chunks()
        codes = lists.flatten().to_numpy()
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        opened = openings(codes, bounds, closing)
        # Either the expected word, or any word by its spelling.
        before = np.roll(codes, 1)
        names = word_names(prices.column("word").combine_chunks())[order].view(np.int64)
        expected = np.flatnonzero(follows[before] == names[codes])
        as_expected = hit[before[expected]] * np.log(10)
        spelled_each = cost[codes] + opening_cost[opened, first[codes]] + np.log10(1 - 10 ** hit[before])

        def per_text(x: np.ndarray) -> np.ndarray:
            return np.add.reduceat(x, bounds[:-1])

        length = np.diff(bounds)
        def in_language(i: int) -> np.ndarray:
            log10 = spelled_each + favour[i][codes] - total[opened, i]
            log10[expected] = np.logaddexp(as_expected, log10[expected] * np.log(10)) / np.log(10)
            return per_text(log10)

        by_language = np.stack([in_language(i) for i in range(n_languages)], 1) + np.log10(share)
        best = by_language.max(1)
        score = best + np.log10((10 ** (by_language - best[:, None])).sum(1))
        spelled = per_text(size[codes] + 1)
        return pa.table(
            {
                "doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"), "n_tokens": pa.array(length.astype(np.int64)),
                "n_known": pa.array(per_text((count[codes] > 0).astype(np.int64))), "train_tokens": pa.array(np.full(len(length), n_tokens, np.int64)),
                "base_score": pa.array(per_text(base[codes])), "score": pa.array(score), "bits_per_byte": pa.array(-score * np.log2(10) / spelled),
            }
        )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    texts = chunks.where("codes is not null").select("chunk", "doc_id", "held_out", "codes")
    return texts.groupBy("chunk").cogroup(looked_up.groupBy("of_chunk")).applyInArrow(add_up, schema)


def score_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents, a seventh of them held out by a checksum of their number."""
    docs = read_corpus(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs.select("doc_id", "text", "lang", held_out.alias("held_out")))
