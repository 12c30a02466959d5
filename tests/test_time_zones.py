"""Day, hour and month boundaries are UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.plans import posts, ratings, weblog


def _rows(df, ts_col=None):
    if ts_col:
        df = df.withColumn(ts_col, F.unix_seconds(ts_col))
    return sorted(tuple(r) for r in df.collect())


def test_boundaries_ignore_session_zone(spark, sf001):
    cases = [(lambda: weblog.hourly_requests(spark, sf001), "hour"),
             (lambda: weblog.approx_distinct_clients(spark, sf001), None),
             (lambda: posts.hashtag_daily_trend(spark, sf001), None),
             (lambda: ratings.monthly_rating_volume(spark, sf001), None)]
    before = [_rows(make(), col) for make, col in cases]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = [_rows(make(), col) for make, col in cases]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
