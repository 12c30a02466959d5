"""Plan shape: built-in jobs stay in the JVM, file-order numbering never uses one
partition, filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from tessera.plans import people, ratings, spend, text, weather, weblog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_pruning_reach_scan(spark, sf001):
    plan = _plan(people.people_under_age(spark, sf001))
    assert "LessThan(age,21)" in plan
    plan = _plan(weather.station_daily_range(spark, sf001))
    assert "In(measure_type, [TMAX,TMIN])" in plan
    plan = _plan(ratings.movie_rating_stats(spark, sf001))
    assert "struct<item_id:bigint,rating:int>" in plan
    assert "line_no" not in plan


def test_per_genre_top_k_limits_before_shuffle(spark, sf001):
    plan = _plan(ratings.top_rated_by_genre(spark, sf001))
    limit_at = plan.rfind("WindowGroupLimit")
    exchange_at = plan.rfind("Exchange hashpartitioning(genre")
    assert limit_at > exchange_at > 0


def test_a_log_line_is_parsed_once_for_all_fields(spark, sf001):
    from tessera.plans import weblog
    plan = weblog.parse_access_log(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1
