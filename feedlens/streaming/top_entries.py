"""Stories that enter the head of the top listing, announced as responses arrive.

A poll's listing and items can come in any order, repeatedly, or after those of later
polls.  So each item keeps, as streaming state, the earliest poll that had it in
the head and the titles seen up to that poll.  When either changes the item is
announced anew, and the newest announcement of an item is the right one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedlens.config import STORIES_PER_LISTING
from feedlens.functions import json as J
from feedlens.operators import responses as R
from feedlens.plans.store import FeedStore
from feedlens.sources.tables import read_stream

_ENTRY = "item_id bigint, poll_id string, at bigint, rank int, title string"
# The entry (null while the item has not been in the head) and three lists that hold a title each: when, in which poll, and the title.
_STATE = "at bigint, poll_id string, rank int, title_at array<bigint>, title_poll array<string>, title array<string>"


def sightings(responses: DataFrame, head: int = STORIES_PER_LISTING) -> DataFrame:
    """What responses tell about items: a ``rank`` in the head of the top listing, or a ``title``.

    Columns ``item_id, poll_id, at`` (microseconds), ``rank, title``; one of the last two is null.
    """
    rows = R.with_path_kind(responses.where(R.accepted(F.col("status"), F.col("body")))).withColumn("v", J.parse(F.col("body")))
    listed = F.transform(
        F.slice(J.strict_long_array(F.col("v")), 1, head),
        lambda item, i: F.struct(item.alias("item_id"), (i + 1).cast("int").alias("rank"), F.lit(None).cast("string").alias("title")),
    )
    title = F.when(J.is_object(F.col("body"), F.col("v")), J.strict_string(J.field(F.col("v"), "title")))
    named = F.array(F.struct(F.col("item_id"), F.lit(None).cast("int").alias("rank"), title.alias("title")))
    found = F.when(F.col("listing") == "top", listed).when(F.col("kind") == "item", named)
    told = rows.select("poll_id", F.unix_micros("polled_at").alias("at"), F.explode_outer(found).alias("s")).select("s.item_id", "poll_id", "at", "s.rank", "s.title")
    return told.where("item_id is not null and (rank is not null or title is not null)")


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Update one item's entry and titles; give its row if that changed."""
    entry, titles = None, {}
    if state.exists:
        at, poll_id, rank, *lists = state.get
        entry = None if at is None else (at, poll_id, rank)
        titles = {(a, p): t for a, p, t in zip(*lists)}
    before = entry and (entry, titles.get(entry[:2]))
    for batch in batches:
        for poll_id, at, rank, title in zip(batch["poll_id"], batch["at"], batch["rank"], batch["title"]):
            poll = (int(at), poll_id)
            if pd.notna(rank):
                entry = min(entry or (*poll, int(rank)), (*poll, int(rank)))
            else:
                titles[poll] = min(titles.get(poll, title), title)
    if entry:  # it can only move to an earlier poll, so later titles are no longer needed
        titles = {poll: title for poll, title in titles.items() if poll <= entry[:2]}
    polls = sorted(titles)
    state.update((*(entry or (None, None, None)), [a for a, _ in polls], [p for _, p in polls], [titles[p] for p in polls]))
    if entry and (entry, titles.get(entry[:2])) != before:
        yield pd.DataFrame({"item_id": [key[0]], "poll_id": [entry[1]], "at": [entry[0]], "rank": [entry[2]], "title": [titles.get(entry[:2])]})


def top_entry_stream(spark: SparkSession, landing_dir: str, store: FeedStore, table: str = "response_backlog", trigger: dict | None = None) -> StreamingQuery:
    """Announce entries into the top listing's head in the store's ``top_story_entries``, as responses land."""
    entries = sightings(read_stream(spark, landing_dir, table)).groupBy("item_id").applyInPandasWithState(
        _follow, outputStructType=_ENTRY, stateStructType=_STATE, outputMode="update", timeoutConf=GroupStateTimeout.NoTimeout
    )

    def announce(batch: DataFrame, epoch: int) -> None:
        rows = batch.withColumn("entered_at", F.timestamp_micros("at")).withColumn("announced_in", F.lit(epoch).cast("bigint"))
        store.append(rows, "top_story_entries", batch=f"entries-{epoch:010d}")

    writer = entries.writeStream.outputMode("update").foreachBatch(announce).option(
        "checkpointLocation", os.path.join(store.root, "_checkpoints", "top_story_entries")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def top_entries(store: FeedStore) -> DataFrame:
    """Each announced story once, as last corrected: ``item_id, poll_id, entered_at, rank, title``."""
    newest = F.max_by(F.struct("poll_id", "entered_at", "rank", "title"), "announced_in").alias("entry")
    return store.appended("top_story_entries").groupBy("item_id").agg(newest).select("item_id", "entry.*")
