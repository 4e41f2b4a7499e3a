"""Sharding by a minimax contiguous partition.

Equal texts stay together.  Texts are ordered by hash and fall into a fixed number
of ordered groups of about equal size; the smallest shard capacity that still
allows the wanted number of shards is found by binary search over the groups'
sizes, each candidate being checked by filling shards greedily in order.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import read_corpus, stored

SHARDS = 40
# Ordered groups: with 40 shards a group is a sixteen-hundredth of a shard.
GROUP_BITS = 16
ROW_BYTES = 16  # counted for each document beside its text
_SEATS = 64  # parts of a shard that are numbered side by side


def _shards_needed(sizes: Column, capacity: Column) -> Column:
    """How many shards greedy filling takes."""
    start = F.struct(F.lit(1).alias("shards"), F.lit(0).cast("long").alias("fill"))

    def place(a: Column, size: Column) -> Column:
        fits = a["fill"] + size <= capacity
        return F.struct(F.when(fits, a["shards"]).otherwise(a["shards"] + 1).alias("shards"), F.when(fits, a["fill"] + size).otherwise(size).alias("fill"))

    return F.aggregate(sizes, start, place, lambda a: a["shards"])


def smallest_capacity(sizes: Column, shards: int) -> Column:
    """Binary search for the least capacity at which the ordered ``sizes`` fill ``shards`` shards at most."""
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, x: a + x)
    largest = F.array_max(sizes)
    low = F.greatest(largest, F.ceil(total / shards))
    start = F.struct(low.cast("long").alias("low"), (low + largest).cast("long").alias("high"))

    def halve(a: Column, _: Column) -> Column:
        middle = F.shiftright(a["low"] + a["high"], 1)
        enough = _shards_needed(sizes, middle) <= shards
        narrowed = F.struct(F.when(enough, a["low"]).otherwise(middle + 1).alias("low"), F.when(enough, middle).otherwise(a["high"]).alias("high"))
        return F.when(a["low"] < a["high"], narrowed).otherwise(a)

    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), start, halve, lambda a: a["low"])


def _cuts(entries: Column, capacity: int, total: int, shards: int, earliest: list[int]) -> Column:
    """The last group of each shard but the last.

    A shard closes when the next group would take it over the capacity, or when it has
    reached its even share, unless the groups that follow would then no
    longer fit (``earliest``: where each shard must have got to).
    """
    start = F.struct(F.array().cast("array<int>").alias("cuts"), F.lit(0).cast("long").alias("fill"), F.lit(0).cast("long").alias("sum"), F.lit(-1).alias("last"))
    bound = F.array(*[F.lit(e) for e in earliest], F.lit(1 << GROUP_BITS))

    def place(a: Column, x: Column) -> Column:
        n = F.size(a["cuts"])
        over = a["fill"] + x["size"] > capacity
        even = (2 * a["sum"] + x["size"]) * shards > F.lit(2 * total).cast("long") * (n + 1)
        close = (n < shards - 1) & (over | (even & (a["last"] >= F.get(bound, n))))
        return F.struct(
            F.when(close, F.concat(a["cuts"], F.array(a["last"]))).otherwise(a["cuts"]).alias("cuts"),
            F.when(close, x["size"]).otherwise(a["fill"] + x["size"]).alias("fill"),
            (a["sum"] + x["size"]).alias("sum"),
            x["place"].alias("last"),
        )

    return F.aggregate(entries, start, place, lambda a: a["cuts"])


def _latest_starts(entries: Column, capacity: int) -> Column:
    """Filling shards from the end: the last group before each shard, in order."""
    start = F.struct(F.array().cast("array<int>").alias("cuts"), F.lit(0).cast("long").alias("fill"))

    def place(a: Column, x: Column) -> Column:
        fits = a["fill"] + x["size"] <= capacity
        return F.struct(
            F.when(fits, a["cuts"]).otherwise(F.concat(F.array(x["place"]), a["cuts"])).alias("cuts"),
            F.when(fits, a["fill"] + x["size"]).otherwise(x["size"]).alias("fill"),
        )

    return F.aggregate(F.reverse(entries), start, place, lambda a: a["cuts"])


def shard_cuts(rows: DataFrame, shards: int) -> list[int]:
    """The last group of every shard but the last; ``rows`` has ``place`` (its group) and ``size``."""
    groups = rows.groupBy("place").agg(F.sum("size").alias("size"))
    entries = stored(groups.agg(F.sort_array(F.collect_list(F.struct("place", "size"))).alias("entries")), "group-sizes")
    if not entries.select(F.size("entries")).first()[0]:
        return []
    sizes = stored(entries.select("entries", F.transform("entries", lambda x: x["size"]).alias("sizes")), "group-sizes")
    total = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)
    capacity, total = sizes.select(smallest_capacity(F.col("sizes"), shards), total).first()
    starts = entries.select(_latest_starts(F.col("entries"), capacity)).first()[0]
    # Fewer shards may do: then the first ones are free to close anywhere.
    earliest = [-1] * (shards - 1 - len(starts)) + starts
    return entries.select(_cuts(F.col("entries"), capacity, total, shards, earliest)).first()[0]


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A shard and a slot for every row of ``docs``, the shards' bytes as equal as whole groups of texts allow.

    A null text counts as empty.  With fewer groups than shards some shards stay
    empty.  Slots count from 0 in each shard without a gap; repeated rows have
    slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    place = F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).cast("int")
    size = (F.octet_length(text) + ROW_BYTES).cast("long")
    rows = stored(docs.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), place.alias("place")), "document-sizes")
    cuts = F.array(*[F.lit(c) for c in shard_cuts(rows, shards)]).cast("array<int>")
    shard = F.size(F.filter(cuts, lambda c: c < F.col("place")))
    seat = F.pmod(F.xxhash64("doc_id", "size"), F.lit(_SEATS)).cast("int")
    seated = rows.select("doc_id", "size", "text_crc32", shard.alias("shard"), seat.alias("seat"))
    taken = seated.groupBy("shard", "seat").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("seat")) - F.col("count")
    first = stored(taken.select("shard", "seat", before.alias("first")), "shard-seats")
    number = F.row_number().over(Window.partitionBy("shard", "seat").orderBy("doc_id", "text_crc32")) - 1
    return (
        seated.withColumn("number", number)
        .join(first, ["shard", "seat"])
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("first") + F.col("number")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
    )


def sharded_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    return shard_documents(read_corpus(spark, tables_dir, "documents"))
