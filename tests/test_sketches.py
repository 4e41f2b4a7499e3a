"""Approximate jobs stay within their stated error against exact answers."""

import pytest

from compare import duck
from datasets import data_dir
from feedlens.plans import sketches

SCALES = ("sf0.01", "odd")


def _within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_commenters(spark, scale):
    folder = data_dir(scale)
    got = {r["story_id"]: r["commenters"] for r in sketches.approx_distinct_commenters(spark, folder).collect()}
    exact = dict(duck(folder).sql("SELECT story_id, count(DISTINCT author) FROM comments GROUP BY story_id").fetchall())
    assert got.keys() == exact.keys()
    for story, n in exact.items():
        assert _within(got[story], n), (story, got[story], n)
        if n == 0:
            assert got[story] == 0


@pytest.mark.parametrize("scale", SCALES)
def test_domain_authors(spark, scale):
    folder = data_dir(scale)
    got = {r["domain"]: r["authors"] for r in sketches.approx_domain_authors(spark, folder).collect()}
    exact = dict(duck(folder).sql(
        "SELECT domain, count(DISTINCT author) FROM story_snapshots WHERE domain IS NOT NULL GROUP BY domain"
    ).fetchall())
    assert got.keys() == exact.keys()
    for domain, n in exact.items():
        assert _within(got[domain], n), (domain, got[domain], n)


@pytest.mark.parametrize("scale", SCALES)
def test_velocity_quantiles(spark, scale):
    folder = data_dir(scale)
    rows = {r["q"]: r["value"] for r in sketches.approx_velocity_quantiles(spark, folder).collect()}
    from feedlens.plans import analyses

    values = sorted(r["points_per_hour"] for r in analyses.story_velocity(spark, folder).collect())
    n = len(values)
    assert set(rows) == ({0.5, 0.9, 0.99} if n else set())
    for q, v in rows.items():
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks, (q, v)
        slack = max(1, 0.01 * n)
        assert any(abs(r - q * n) <= slack for r in ranks), (q, v, ranks, n)
