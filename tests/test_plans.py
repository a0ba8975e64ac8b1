"""Plan checks: the jobs stay in the JVM, prune columns and avoid needless joins."""

from __future__ import annotations

import os

import pytest

from cinemetric.operators import revenue as rev
from cinemetric.plans import catalogue as cat
from cinemetric.plans import listing as lst
from cinemetric.plans import revenue as rplans

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_catalogue_scan_reads_only_the_line(spark, small_dir):
    plan = plan_text(cat.genre_year_distribution(spark, small_dir))
    assert "ReadSchema: struct<line:string>" in plan


def test_review_scan_prunes_the_nested_struct(spark, small_dir):
    plan = plan_text(lst.review_summary_by_movie(spark, small_dir))
    assert "avatar_path" not in plan and "rating" in plan


def test_listing_filters_reach_the_scan(spark, small_dir):
    plan = plan_text(lst.sample_movies(spark, small_dir))
    assert "PushedFilters: [IsNotNull(page), GreaterThanOrEqual(page,1), LessThanOrEqual(page,499)]" \
        in plan


def test_parsers_run_once_per_line(spark, small_dir):
    plan = plan_text(cat.genre_year_distribution(spark, small_dir))
    assert plan.count("from_csv(") == 1
    assert plan.count("from_json(") == 1


def test_scoring_is_a_projection_without_join(spark, small_dir):
    model = rplans.house_model(spark, small_dir)
    features = rev.filter_garbled_titles(rplans.movie_feature_table(spark, small_dir))
    plan = plan_text(rev.score_revenue(features, model))
    assert "Join" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    plan = plan_text(cat.top_companies_per_genre(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
