"""Rating summaries, checks and merges against DuckDB and brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duckdb_frame
from tessera.plans import ratings
from tessera.session import work_path

CASES = [
    ("ratings_histogram", ratings.RATINGS_HISTOGRAM_SQL, True),
    ("movie_rating_stats", ratings.MOVIE_RATING_STATS_SQL, False),
    ("top_rated_movies", ratings.TOP_RATED_MOVIES_SQL, True),
    ("most_rated_movies", ratings.MOST_RATED_MOVIES_SQL, True),
    ("genre_rating_summary", ratings.GENRE_RATING_SUMMARY_SQL, False),
    ("ratings_by_occupation", ratings.RATINGS_BY_OCCUPATION_SQL, False),
    ("ratings_by_demographics", ratings.RATINGS_BY_DEMOGRAPHICS_SQL, False),
    ("rater_activity", ratings.RATER_ACTIVITY_SQL, False),
    ("monthly_rating_volume", ratings.MONTHLY_RATING_VOLUME_SQL, False),
    ("movie_genres_exploded", ratings.MOVIE_GENRES_EXPLODED_SQL, False),
    ("raters_validation", ratings.RATERS_VALIDATION_SQL, False),
    ("ratings_quarantine", ratings.RATINGS_QUARANTINE_SQL, False),
    ("latest_rating_per_pair", ratings.LATEST_RATING_PER_PAIR_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES)
def test_matches_sql(spark, sf001, name, sql, ordered):
    assert_same_rows(getattr(ratings, name)(spark, sf001), sf001, sql, ordered=ordered)


def test_histogram_sums_to_rows(spark, sf001):
    total = ratings.ratings_histogram(spark, sf001).agg(F.sum("n")).first()[0]
    assert total == ratings.table(spark, sf001, "ratings").count()


def test_merge_is_rerun_safe(spark, sf001):
    lines = ratings.table(spark, sf001, "ratings")
    target = work_path(spark, "test-current")
    half = F.col("line_no") % 2 == 0
    ratings.merge_current_ratings(spark, target, "even", lines.where(half))
    ratings.merge_current_ratings(spark, target, "odd", lines.where(~half))
    ratings.merge_current_ratings(spark, target, "even", lines.where(half))
    assert_same_rows(ratings.read_current_ratings(spark, target), sf001, ratings.LATEST_RATING_PER_PAIR_SQL)


def test_sample_reproducible_and_sized(spark, sf001):
    a = ratings.ratings_sample(spark, sf001)
    b = ratings.sample_rows(ratings.table(spark, sf001, "ratings").repartition(13), "line_no", 0.1, 42)
    assert sorted(r[0] for r in a.select("line_no").collect()) == sorted(r[0] for r in b.select("line_no").collect())
    n = ratings.table(spark, sf001, "ratings").count()
    k = a.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    other = ratings.sample_rows(ratings.table(spark, sf001, "ratings"), "line_no", 0.1, 7).count()
    assert other != k or set(a.collect()) != set(ratings.sample_rows(
        ratings.table(spark, sf001, "ratings"), "line_no", 0.1, 7).collect())


def test_approx_median_rank_bound(spark, sf001):
    got = {r["item_id"]: (r["n"], r["median"]) for r in ratings.approx_movie_median_rating(spark, sf001).collect()}
    pdf = ratings.valid_ratings(spark, sf001).select("item_id", "rating").toPandas()
    for item, grp in pdf.groupby("item_id"):
        values = sorted(grp["rating"].tolist())
        n, median = got[item]
        assert n == len(values)
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == median]
        assert any(abs(r - target) <= max(1, 0.01 * n) for r in ranks)


def test_release_year(spark):
    df = spark.createDataFrame([("Heat (1995)",), ("A (B) (2001) ",), ("No year",), ("Odd (19x5)",)], "title STRING")
    got = [r[0] for r in df.select(ratings.release_year(F.trim("title"))).collect()]
    assert got == [1995, 2001, None, None]


def test_top_rated_by_genre(spark, sf001):
    assert_same_rows(ratings.top_rated_by_genre(spark, sf001), sf001, ratings.TOP_RATED_BY_GENRE_SQL)
