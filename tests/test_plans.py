"""Physical plans keep the properties the jobs rely on at scale."""

import re

import pytest

from datasets import data_dir
from feedlens.operators import responses, silver
from feedlens.plans import analyses
from feedlens.sources.tables import FeedTables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stopwords_are_broadcast_and_tokens_combined_before_the_shuffle(spark):
    plan = plan_of(analyses.trending_keywords(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "SortMergeJoin" not in plan
    assert plan.count("HashAggregate") >= 2


def test_time_windows_reach_the_parquet_scan(spark):
    plan = plan_of(analyses.domain_stats(spark, data_dir("sf0.01")))
    # Data-source filter syntax only appears in a scan's pushed filters.
    assert "GreaterThanOrEqual(polled_at" in plan and "LessThanOrEqual(polled_at" in plan


def test_latest_per_story_limits_before_its_shuffle(spark):
    plan = plan_of(analyses.latest_snapshot_per_story(spark, data_dir("sf0.01")))
    assert plan.count("WindowGroupLimit") >= 2


def test_filters_on_what_payloads_hold_do_not_parse_them_again(spark):
    tables = FeedTables(spark, data_dir("sf0.001"))
    captured = silver.rejects(silver.classify(tables.bronze_items, "comment"))
    landed = responses.response_rejects(tables.response_backlog)
    for rejected in (captured, landed):
        filters = [line for line in plan_of(rejected).splitlines() if "Filter " in line]
        assert filters and not any("parseJson" in line for line in filters)
