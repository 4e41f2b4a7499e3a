"""Every named job of the library, by name.

Each job is a function ``(spark, tables_dir, **params) -> DataFrame`` over the
feed's tables in ``tables_dir``; parameters have the defaults described in
the job's docstring.
"""

from __future__ import annotations

from feedlens.plans import analyses, backfill, backlog, capture_log, compaction, history, ingest, models, poll, sketches, topics, upkeep
from feedlens.streaming import feeds

JOBS = {
    "read_responses": ingest.read_responses,
    "response_rejects": ingest.response_rejects,
    "parse_listings": ingest.parse_listings,
    "decode_items": ingest.decode_items,
    "select_stories": ingest.select_stories,
    "expand_comments": ingest.expand_comments,
    "capture_responses_to_bronze": ingest.capture_responses_to_bronze,
    "missing_item_responses": ingest.missing_item_responses,
    "poll_coverage": ingest.poll_coverage,
    "story_listing_dwell": ingest.story_listing_dwell,
    "check_bronze_contract": capture_log.check_bronze_contract,
    "normalise_stories": capture_log.normalise_stories,
    "normalise_comments": capture_log.normalise_comments,
    "snapshots_from_bronze_merge": capture_log.snapshots_from_bronze_merge,
    "comments_from_bronze_merge": capture_log.comments_from_bronze_merge,
    "bronze_dedup": capture_log.bronze_dedup,
    "bronze_replay_report": capture_log.bronze_replay_report,
    "first_arrival_per_key": capture_log.first_arrival_per_key,
    "scan_poll": capture_log.scan_poll,
    "extract_domain": capture_log.extract_domain,
    "comment_edit_log": capture_log.comment_edit_log,
    "deleted_comments": capture_log.deleted_comments,
    "load_stopwords": analyses.load_stopwords,
    "recent_snapshots": analyses.recent_snapshots,
    "latest_snapshot_per_story": analyses.latest_snapshot_per_story,
    "keyword_corpus": analyses.keyword_corpus,
    "keyword_tokens": analyses.keyword_tokens,
    "keyword_counts": analyses.keyword_counts,
    "trending_keywords": analyses.store_trending_keywords,
    "story_endpoints": analyses.story_endpoints,
    "story_velocity": analyses.store_story_velocity,
    "domain_counts": analyses.domain_counts,
    "domain_stats": analyses.store_domain_stats,
    "top_keywords": analyses.top_keywords,
    "top_velocity": analyses.top_velocity,
    "top_domains": analyses.top_domains,
    "story_score_deltas": history.story_score_deltas,
    "score_drops": history.score_drops,
    "title_changes": history.title_changes,
    "listing_overlap": history.listing_overlap,
    "url_losses": history.url_losses,
    "story_lifetime": history.story_lifetime,
    "author_activity": history.author_activity,
    "thread_coverage": history.thread_coverage,
    "orphan_comments": history.orphan_comments,
    "late_comments": history.late_comments,
    "comment_capture_latency": history.comment_capture_latency,
    "keyword_daily_counts": history.keyword_daily_counts,
    "domain_daily_counts": history.domain_daily_counts,
    "keyword_cooccurrence": history.keyword_cooccurrence,
    "stopword_candidates": history.stopword_candidates,
    "hot_thread_keywords": history.hot_thread_keywords,
    "domain_velocity": history.domain_velocity,
    "poll_summary": history.poll_summary,
    "approx_distinct_commenters": sketches.approx_distinct_commenters,
    "approx_domain_authors": sketches.approx_domain_authors,
    "approx_keyword_heavy_hitters": sketches.approx_keyword_heavy_hitters,
    "approx_velocity_quantiles": sketches.approx_velocity_quantiles,
    "gold_backfill_domains": backfill.gold_backfill_domains,
    "gold_backfill_velocity": backfill.gold_backfill_velocity,
    "gold_backfill_keywords": backfill.gold_backfill_keywords,
    "rising_streaks": backfill.rising_streaks,
    "keyword_top5_history": backfill.keyword_top5_history,
    "story_score_forecast": models.story_score_forecast,
    "keyword_burst_model": models.keyword_burst_model,
    "domain_point_share": history.domain_point_share,
    "daily_digest": history.daily_digest,
    "submission_time_outcomes": history.submission_time_outcomes,
    "keyword_spike_sources": analyses.keyword_spike_sources,
    "keyword_first_spike": backfill.keyword_first_spike,
    "story_rank_trajectory": backlog.story_rank_trajectory,
    "comment_reply_depth": backlog.comment_reply_depth,
    "catch_up_backlog": backlog.catch_up_backlog,
    "compact_stores": compaction.compact_stores,
    "audit_stores": upkeep.audit_stores,
    "retract_poll": upkeep.retract_poll,
    "discussion_topics": topics.discussion_topics,
    "run_poll": poll.run_poll_job,
    "gold_rerun_insert_if_absent": poll.gold_rerun_insert_if_absent,
    "stream_capture": feeds.stream_capture,
    "stream_snapshots_from_bronze": feeds.stream_snapshots_from_bronze,
    "stream_comments_from_bronze": feeds.stream_comments_from_bronze,
    "stream_keyword_totals": feeds.stream_keyword_totals,
    "stream_domain_totals": feeds.stream_domain_totals,
    "run_stream": feeds.run_stream,
    "stream_top_story_entries": feeds.stream_top_story_entries,
}
