"""Reports that combine several steps: keywords, tag pairs, retention, the ratings mart, cold starts and page ranks."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from tessera.plans import movies, navigation, posts, ratings, text, weblog

CASES = [
    (movies.movies_load_clean, movies.MOVIES_LOAD_CLEAN_SQL),
    (posts.hashtags_together, posts.HASHTAGS_TOGETHER_SQL),
    (ratings.rater_retention, ratings.RATER_RETENTION_SQL),
    (ratings.ratings_mart, ratings.RATINGS_MART_SQL),
    (text.chapter_keywords, text.CHAPTER_KEYWORDS_SQL),
    (weblog.access_log_rejects, weblog.ACCESS_LOG_REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_every_log_line_is_parsed_or_rejected(spark, sf001):
    parsed = weblog.parse_access_log(spark, sf001).select("line_no")
    rejected = weblog.access_log_rejects(spark, sf001).select("line_no")
    lines = weblog.log_lines(spark, sf001).select("line_no")
    assert sorted(parsed.unionByName(rejected).collect()) == sorted(lines.collect())


def test_release_day_takes_real_days_only():
    assert movies.release_day("29-Feb-1996") == datetime.date(1996, 2, 29)
    assert [movies.release_day(x) for x in ("29-Feb-1995", "1-Jan-1995", "01-jan-1995", "", None)] == [None] * 5


def test_rebuilt_mart_replaces_the_first(spark, sf0001, tmp_path):
    first = ratings.build_ratings_mart(spark, sf0001, str(tmp_path / "mart"), str(tmp_path / "a")).collect()
    again = ratings.build_ratings_mart(spark, sf0001, str(tmp_path / "mart"), str(tmp_path / "b")).collect()
    assert first and sorted(map(str, first)) == sorted(map(str, again))


def test_chapters_across_buckets(spark):
    values = ["before", "CHAPTER 7", "one", "CHAPTER 7 ", "CHAPTER 1", "two", "three"]
    lines = spark.createDataFrame(list(enumerate(values)), "line_no long, value string")
    rows = text.with_chapter(lines, lines_per_bucket=2).collect()
    assert sorted(map(tuple, rows)) == [(0, "before"), (1, "CHAPTER 7 "), (1, "one"), (2, "three"), (2, "two")]


def test_page_ranks_match_plain_loops(spark, sf0001):
    timed = weblog.with_utc_time(weblog.requests(spark, sf0001)).select(
        "ip_address", F.unix_seconds("ts").alias("at"), "line_no", "endpoint").collect()
    visits = defaultdict(list)
    for ip, at, line_no, endpoint in timed:
        visits[ip].append((at, line_no, endpoint))
    moves = Counter()
    for requests in visits.values():
        requests.sort()
        for (a, _, source), (b, _, target) in zip(requests, requests[1:]):
            if b - a <= 1800 and source != target:
                moves[source, target] += 1
    pages = {x["endpoint"] for x in timed}
    out, into = Counter(), Counter()
    for (source, target), n in moves.items():
        out[source] += n
        into[target] += n
    ranks = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(20):
        ends = sum(rank for page, rank in ranks.items() if not out[page])
        new = dict.fromkeys(pages, 0.15 / len(pages) + 0.85 * ends / len(pages))
        for (source, target), n in moves.items():
            new[target] += 0.85 * ranks[source] * n / out[source]
        ranks = new
    found = {row["endpoint"]: row for row in navigation.site_page_rank(spark, sf0001).collect()}
    assert {page: row["moves_in"] for page, row in found.items()} == {page: into[page] for page in pages}
    assert all(abs(found[page]["page_rank"] - rank) < 1e-12 for page, rank in ranks.items())
    assert abs(sum(ranks.values()) - 1) < 1e-9


def test_attack_impact_and_trends_match_sql(spark, sf001):
    from tessera.plans import posts, weblog
    assert_same_rows(weblog.attack_impact(spark, sf001), sf001, weblog.ATTACK_IMPACT_SQL)
    assert_same_rows(posts.trending_hashtags(spark, sf001), sf001, posts.TRENDING_HASHTAGS_SQL)
