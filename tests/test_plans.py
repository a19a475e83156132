"""Physical plans: no Python in the hot path, broadcast tagging, top-k and pruning."""

from __future__ import annotations

import datetime as dt
from geopulse.plans import jobs
from geopulse.plans.registry import COMPUTE_JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "InPandas", "PythonUDF", "MapInArrow")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_any_job(spark, sf0001):
    for name, job in COMPUTE_JOBS.items():
        if name in ("nearest_region_for_unknown", "activity_hotspot_clusters", "overlapping_region_groups"):
            continue
        text = plan(job(spark, sf0001))
        assert not any(node in text for node in PYTHON_NODES), name


def test_tagging_broadcasts_the_region_index(spark, sf0001):
    text = plan(jobs.tag_regions_job(spark, sf0001))
    assert "BroadcastHashJoin" in text and "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_latest_for_one_city_is_a_top_k(spark, sf0001):
    assert "TakeOrderedAndProject" in plan(jobs.latest_for_city_job(spark, sf0001))


def test_rank_filters_are_window_group_limits(spark, sf0001):
    for job in (jobs.city_recent_windows_job, jobs.top_movies_per_city_job, jobs.top_cities_per_hour_job):
        assert "WindowGroupLimit" in plan(job(spark, sf0001))


def test_counts_aggregate_before_the_shuffle(spark, sf0001):
    text = plan(jobs.ratings_per_minute_job(spark, sf0001))
    assert "partial_count" in text


def test_scans_read_only_needed_columns(spark, sf0001):
    for job in (jobs.ratings_per_minute_job, jobs.hourly_city_counts_job, jobs.grid_heatmap_job):
        assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in plan(job(spark, sf0001))
