"""Per-story time series over snapshots: previous values, deltas, changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.velocity import hours_between

SNAPSHOT_ORDER = ("polled_at", "poll_id")


def story_window():
    """Each story's snapshots in poll order."""
    return Window.partitionBy("story_id").orderBy(*SNAPSHOT_ORDER)


def with_previous(snapshots: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Add ``prev_<col>`` for each of ``cols``: the value at the story's previous snapshot."""
    w = story_window()
    out = snapshots
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    return out


def _change(later: str, earlier: str) -> Column:
    """The difference of two 32-bit numbers; null if it does not fit 32 bits itself."""
    return (F.col(later).cast("bigint") - F.col(earlier)).try_cast("int")


def score_deltas(snapshots: DataFrame) -> DataFrame:
    """Per snapshot: points and comments gained since the story's previous snapshot."""
    prev = with_previous(snapshots, ("poll_id", "polled_at", "score", "comment_count"))
    return prev.select(
        "story_id",
        "poll_id",
        "polled_at",
        "prev_poll_id",
        _change("score", "prev_score").alias("score_delta"),
        _change("comment_count", "prev_comment_count").alias("comments_delta"),
        hours_between("polled_at", "prev_polled_at").alias("hours"),
    )


def score_drops(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose score is below the story's previous snapshot's."""
    prev = with_previous(snapshots, ("score",))
    return prev.where(F.col("score") < F.col("prev_score")).select(
        "story_id",
        "poll_id",
        "polled_at",
        "prev_score",
        "score",
        _change("prev_score", "score").alias("drop"),
    )


def title_changes(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose title differs from the story's previous title (exact strings)."""
    prev = with_previous(snapshots, ("title",))
    changed = F.col("prev_title").isNotNull() & ~F.col("title").eqNullSafe(F.col("prev_title"))
    return prev.where(changed).select(
        "story_id", "poll_id", "polled_at", F.col("prev_title").alias("old_title"), F.col("title").alias("new_title")
    )
