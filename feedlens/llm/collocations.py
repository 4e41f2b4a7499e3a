"""Mining phrases whose words stand together more often than their parts alone.

Texts are cut into overlapping chunks wherever three words in a row hash to a
trigger value, so equal passages give equal chunks, wherever they stand.  The
distinct chunks form a dictionary with the number of times each was parsed, and
phrases are counted inside the dictionary only, each occurrence weighing as much as
its chunk.  Neighbouring chunks share three words, so every phrase of up to four
words lies whole in one chunk; a phrase that begins in the shared words
counts in the later chunk alone.

Most phrases are rare.  A first pass over the dictionary adds up the phrases' weights
by hash; a phrase can only be frequent if its hash is, and only those are spelled out,
shuffled and counted exactly in the second pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import read_corpus, stored
from feedlens.llm.token_ids import slices

LONGEST = 4  # words of a phrase
SHARED = LONGEST - 1  # words that a chunk has in common with the next one
CHUNK_WORDS = 16  # of a chunk before its shared words, on average
LEAST = 30  # occurrences of a phrase
NO_LANGUAGE = "und"
MOST_HASHES = 1 << 30  # told apart in the first pass; a bit for each is sent to the tasks, 128 MB at most
_BLOCK_BITS = 20

_A, _B = np.uint64(0x9E37_79B9_7F4A_7C15), np.uint64(0xD1B5_4A32_D192_ED03)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAP = np.zeros(256, np.uint8)  # 1 between words, 2 between pieces that no phrase crosses
_GAP[[0x20, 0x09]] = 1
_GAP[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * _B
    return (x ^ (x >> np.uint64(31))) * _A


def _data(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column and where each value begins, with the end of the last."""
    column = column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; every word is closed by one space or line feed, which doesn't count."""
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
    coded = words.dictionary_encode()
    named = np.fromiter((xxhash.xxh3_64_intdigest(w[:-1]) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return named[coded.indices.to_numpy()]


def plain_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' words in lower case, each closed by a space, or by a line feed at the end of its piece.

    Also gives where each word begins (with the end of the last), and the text it is from.
    """
    data = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    gap = _GAP[data]
    edge = np.diff((gap == 0).view(np.int8), prepend=np.int8(0))
    first, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    breaks = np.cumsum(gap == 2, dtype=np.int32)
    after = np.append(first[1:], len(data)) - 1
    closes = breaks[after] > breaks[end - 1] if len(first) else np.zeros(0, bool)
    keep = gap == 0
    keep[end] = True  # one separator stays after each word
    data[end] = np.where(closes, 10, 32)
    starts = np.concatenate([[0], np.cumsum(end - first + 1)])
    of_text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), first, "right")
    return data[keep], starts, of_text


def cut_chunks(data: np.ndarray, starts: np.ndarray, of_text: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The chunks of all texts, how many of each one's last words the next one repeats, and its text."""
    n = len(of_text)
    if not n:
        return pa.array([], pa.binary()), np.zeros(0, np.int8), of_text
    h = word_hashes(data, starts)
    opens = np.concatenate([[True], of_text[1:] != of_text[:-1]])
    if n >= SHARED:
        window = h[: n - 2]
        for i in range(1, SHARED):
            window = _mix(window) + h[i : n - 2 + i]
        whole = of_text[: n - 2] == of_text[2:]
        opens[: n - 2] |= whole & ((_mix(window) >> np.uint64(32)) % np.uint64(CHUNK_WORDS) == 0)
    a = np.flatnonzero(opens)
    b = np.append(a[1:], n)
    goes_on = np.append(of_text[a[1:]] == of_text[a[:-1]], False)
    end = starts[b + np.where(goes_on, SHARED, 0)]
    size = end - starts[a]
    bounds = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(starts[a] - bounds[:-1], size) + np.arange(bounds[-1])
    chunks = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(a), [None, pa.py_buffer(bounds), pa.py_buffer(data[at])])
    return chunks.cast(pa.binary()), np.where(goes_on, SHARED, 0).astype(np.int8), of_text[a]


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """``(lang, chunk, shared, parsed)``: the distinct chunks of ``text`` in each language, and how often each was parsed."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", 8 << 20):
            texts = [t or b"" for t in rows.column("text").cast(pa.large_binary()).to_pylist()]
            chunks, shared, of_text = cut_chunks(*plain_words(texts))
            found = pa.table({"lang": rows.column("lang").take(pa.array(of_text)), "chunk": chunks, "shared": pa.array(shared)})
            for part in found.group_by(["lang", "chunk", "shared"]).aggregate([([], "count_all")]).to_batches(max_chunksize=50_000):
                yield pa.RecordBatch.from_arrays([part.column(c) for c in ("lang", "chunk", "shared", "count_all")], ["lang", "chunk", "shared", "parsed"])

    schema = "lang string, chunk binary, shared byte, parsed long"
    return docs.mapInArrow(parse, schema).groupBy("lang", "chunk", "shared").agg(F.sum("parsed").alias("parsed"))


def phrase_hashes(rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, the phrases that begin in a chunk's own words.

    Gives their hashes, which differ between languages, their weights, and where they begin and end in the chunks' bytes.
    """
    data, bounds = _data(rows.column("chunk"))
    closed = np.flatnonzero((data == 32) | (data == 10))
    starts = np.concatenate([[0], closed + 1])
    h = word_hashes(data, starts)
    last = np.searchsorted(closed, bounds[1:], "left")  # each chunk's first word after its last
    words = np.diff(last, prepend=0)
    chunk = np.repeat(np.arange(rows.num_rows), words)
    own = np.arange(len(h)) < (last - rows.column("shared").to_numpy())[chunk]
    piece = np.cumsum(data[closed] == 10) - (data[closed] == 10) + chunk
    lang = rows.column("lang").dictionary_encode()
    of_lang = np.fromiter((xxhash.xxh3_64_intdigest(x, 1) for x in lang.dictionary.to_pylist()), np.uint64, len(lang.dictionary))
    seed = of_lang[lang.indices.to_numpy()][chunk]
    parsed = rows.column("parsed").to_numpy()[chunk]
    phrase = seed
    for n in range(LONGEST):
        m = len(h) - n
        if m <= 0:
            return
        phrase = _mix(phrase[:m]) + h[n:]
        inside = np.flatnonzero(own[:m] & (piece[:m] == piece[n:]) & (chunk[:m] == chunk[n:]))
        yield _mix(phrase[inside]), parsed[inside], starts[inside], closed[inside + n]


def _planes(x: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second bytes, and so on, which compresses well."""
    return x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes()


def _from_planes(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def frequent_hashes(dictionary: DataFrame, bits: int, least: int) -> np.ndarray:
    """A bit for each of 2 to the power ``bits`` hash values: whether the phrases that have it weigh ``least`` or more together."""
    block_bits = min(bits, _BLOCK_BITS)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "chunk", 8 << 20):
            found = [(h >> np.uint64(64 - bits), w) for h, w, _, _ in phrase_hashes(rows)]
            cells, weights = np.concatenate([c for c, _ in found]).astype(np.uint32), np.concatenate([w for _, w in found])
            order = np.argsort(cells, kind="stable")
            cells, weights = cells[order], weights[order]
            first = np.flatnonzero(np.diff(cells, prepend=cells[:1] + np.uint32(1)))
            weights = np.minimum(np.add.reduceat(weights, first), least).astype(np.uint32)
            cells = cells[first]
            ends = np.searchsorted(cells, np.arange((1 << (bits - block_bits)) + 1, dtype=np.uint64) << np.uint64(block_bits))
            some = np.flatnonzero(np.diff(ends))
            parts = [slice(ends[i], ends[i + 1]) for i in some]
            packed = [_planes(np.diff(cells[p] & np.uint32((1 << block_bits) - 1), prepend=np.uint32(0))) for p in parts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(some, pa.int32()), pa.array(packed, pa.binary()), pa.array([_planes(weights[p]) for p in parts], pa.binary())],
                ["block", "cells", "weights"],
            )

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(1 << block_bits, np.int64)
        for cells, weights in zip(rows["cells"], rows["weights"], strict=True):
            total[np.cumsum(_from_planes(cells, np.uint32))] += _from_planes(weights, np.uint32)
        return pd.DataFrame({"block": rows["block"].iloc[:1], "frequent": [np.packbits(total >= least).tobytes()]})

    summed = dictionary.mapInArrow(add_up, "block int, cells binary, weights binary").groupBy("block")
    out = np.zeros((1 << (bits - block_bits), (1 << block_bits) // 8), np.uint8)
    for row in summed.applyInPandas(settle, "block int, frequent binary").toLocalIterator():
        out[row["block"]] = np.frombuffer(row["frequent"], np.uint8)
    return out.ravel()


def phrase_counts(dictionary: DataFrame, text_bytes: int, least: int = LEAST) -> DataFrame:
    """``(lang, phrase, words, count)`` of all phrases of one to four words with ``least`` occurrences or more.

    A row with a null phrase has the number of all words of its language.
    """
    bits = int(min(max(text_bytes // 8, 1 << 16), MOST_HASHES) - 1).bit_length()
    frequent = dictionary.sparkSession.sparkContext.broadcast(frequent_hashes(dictionary, bits, least))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for rows in slices(batches, "chunk", 8 << 20):
            data, bounds = _data(rows.column("chunk"))
            whole, chunk_of, langs = data.tobytes(), bounds[1:], rows.column("lang")
            for n, (h, weight, a, b) in enumerate(phrase_hashes(rows), 1):
                if n == 1:
                    own = pa.table({"lang": langs.take(pa.array(np.searchsorted(chunk_of, a, "right"))), "count": weight}).group_by("lang").aggregate([("count", "sum")])
                    yield pa.RecordBatch.from_arrays(
                        [own["lang"].combine_chunks(), pa.nulls(own.num_rows, pa.string()), pa.nulls(own.num_rows, pa.int32()), own["count_sum"].combine_chunks()], names
                    )
                cell = h >> np.uint64(64 - bits)
                kept = np.flatnonzero((known[cell >> np.uint64(3)] >> (np.uint64(7) - (cell & np.uint64(7))).astype(np.uint8)) & 1)
                _, at, group = np.unique(h[kept], return_index=True, return_inverse=True)
                count = np.zeros(len(at), np.int64)
                np.add.at(count, group, weight[kept])
                at = kept[at]
                phrases = [whole[i:j].decode() for i, j in zip(a[at].tolist(), b[at].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(np.searchsorted(chunk_of, a[at], "right"))), pa.array(phrases, pa.string()), pa.array(np.full(len(at), n, np.int32)), pa.array(count)], names
                )

    names = ["lang", "phrase", "words", "count"]
    spelled = dictionary.mapInArrow(spell, "lang string, phrase string, words int, count long")
    return spelled.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")).where((F.col("count") >= least) | F.col("phrase").isNull())


def collocations(docs: DataFrame, least: int = LEAST, first: int = 2000) -> DataFrame:
    """Each language's strongest phrases of two to four words: ``(lang, rank, phrase, a, l, r, n, score)``.

    ``docs`` has ``text`` and ``lang`` (null: ``und``); other columns don't matter.  Texts are read whole, with A-Z in
    lower case; phrases don't cross punctuation or line ends.  ``a`` is how often the phrase occurs (``least`` or more).  Of all
    ways to cut it in two, the one with the lowest ``score = floor(2000000 a / (l + r))`` counts, ``l`` and ``r``
    being the occurrences of its parts; ties go to the shortest first part.  ``n`` is the number of all words of
    the language.  A phrase inside a longer one that occurs at least 80 % as often is left out.  Equal
    scores are ordered by ``a`` (largest first), then by the phrase's bytes.  Null, empty and blank texts have no words.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    dictionary = stored(chunk_dictionary(texts), "chunk-dictionary")
    size = dictionary.agg(F.sum(F.octet_length("chunk"))).first()[0] or 0
    counts = stored(phrase_counts(dictionary, size, least), "phrase-counts")

    exact = "decimal(38,0)"
    long = counts.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))
    split = F.split("phrase", " ")

    def part(start, length):
        return F.array_join(F.slice(split, start, length), " ")

    cuts = long.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.where("phrase is not null").select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    score = F.expr(f"cast(a as {exact}) * 2000000 div (cast(l as {exact}) + r)")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # The most frequent longer candidate around each phrase.
    inside = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("words") - n + 1), lambda i: part(i, n))))
    around = long.where("words > 2").select("lang", F.explode(inside).alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = lowest.join(around, ["lang", "phrase"], "left").where(f"longer is null or cast(longer as {exact}) * 100 < cast(a as {exact}) * 80")

    words = counts.where("phrase is null").select("lang", F.col("count").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    return ranked.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").cast("long").alias("score")
    )


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents."""
    return collocations(read_corpus(spark, tables_dir, "documents").select("text", "lang"))
