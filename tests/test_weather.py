"""Weather jobs against DuckDB and pandas brute force."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duckdb_frame
from tessera.plans import weather

CASES = [
    ("station_min_temp", weather.STATION_MIN_TEMP_SQL, False),
    ("station_max_temp", weather.STATION_MAX_TEMP_SQL, False),
    ("station_min_temp_report", weather.STATION_MIN_TEMP_REPORT_SQL, True),
    ("station_daily_range", weather.STATION_DAILY_RANGE_SQL, False),
    ("station_monthly_extremes", weather.STATION_MONTHLY_EXTREMES_SQL, False),
    ("observations_validation", weather.OBSERVATIONS_VALIDATION_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES)
def test_matches_sql(spark, sf001, name, sql, ordered):
    assert_same_rows(getattr(weather, name)(spark, sf001), sf001, sql, ordered=ordered)


def test_coldest_from_csv(spark, sf001, tmp_path):
    path = str(tmp_path / "weather")
    (weather.observations(spark, sf001).write.option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))
    assert_same_rows(weather.coldest_stations_from_csv(spark, path), sf001, weather.COLDEST_STATIONS_SQL,
                     ordered=True)


def test_precipitation_in_table_order(spark, sf001):
    path = os.path.join(sf001, "observations.parquet")
    sql = f"""
    WITH r AS (SELECT station_id, obs_date, CAST(data_value AS DOUBLE) AS v, file_row_number AS rn
               FROM read_parquet('{path}', file_row_number=true)
               WHERE measure_type = 'PRCP' AND data_value IS NOT NULL),
    d AS (SELECT station_id, obs_date, arg_max(v, rn) AS v FROM r GROUP BY station_id, obs_date)
    SELECT station_id, CAST(obs_date // 10000 AS INTEGER) AS year, SUM(v) / 10 AS total_mm,
           COUNT(*) FILTER (WHERE v > 0) AS wet_days
    FROM d GROUP BY 1, 2
    """
    assert_same_rows(weather.precipitation_totals(spark, sf001), sf001, sql)


def test_latest_is_last_in_table_order(spark, sf001):
    pdf = duckdb.connect().execute(
        f"SELECT * FROM read_parquet('{os.path.join(sf001, 'observations.parquet')}')").df()
    last = pdf.groupby(["station_id", "obs_date", "measure_type"], sort=False).tail(1)
    got = weather.observations_latest(spark, sf001).toPandas()
    assert len(got) == len(last)
    merged = got.merge(last, on=["station_id", "obs_date", "measure_type"], suffixes=("", "_want"))
    assert len(merged) == len(got)
    same = (merged["data_value"].isna() & merged["data_value_want"].isna()) | (
        merged["data_value"] == merged["data_value_want"])
    assert same.all()
    assert got["versions"].sum() == len(pdf)


def test_conversion_edges(spark):
    df = spark.createDataFrame([("S1", 20210101, "TMIN", -100.0), ("S1", 20210101, "TMIN_EST", -200.0)],
                               weather.WEATHER_CSV_SCHEMA)
    sub = {r[0]: r[1] for r in weather.extreme_f(df, F.col("measure_type").contains("TMIN"), F.min).collect()}
    eq = {r[0]: r[1] for r in weather.coldest(df).collect()}
    assert sub == {"S1": -4.0} and eq == {"S1": 14.0}


def test_validation_writes_tables(spark, sf001, tmp_path):
    out = str(tmp_path / "checked")
    counts = {r["reason"]: r["n"] for r in weather.validate_observations(spark, sf001, out).collect()}
    clean = spark.read.parquet(os.path.join(out, "status=clean")).count()
    assert clean == counts[None]
    assert sum(counts.values()) == weather.observations(spark, sf001).count()


def test_feed_history_keeps_every_correction(spark, sf001, tmp_path):
    assert_same_rows(weather.weather_feed_history(spark, sf001), sf001, weather.WEATHER_FEED_HISTORY_SQL)
    # Made-up feed lines.
    lines = [(1, "S,20210131,TMIN,-5,,,E,\r"), (2, "S,20210131,tmin ,-5"), (3, "S,20210131,TMIN,"), (4, "S,20210131,TMIN,7,a,b,c,d,e"),
             (5, "S,20210230,TMIN,7"), (6, "S,20210131,TMIN,7.5"), (7, "S,20210131,TMIN"), (8, ""), (9, "S,20210131,TMIN,x\r")]
    out = weather.load_feed_history(spark.createDataFrame(lines, "line_no BIGINT, value STRING"), str(tmp_path / "feed"))
    assert sorted(tuple(r)[3:] for r in out.collect()) == [(1, -5, 1, 3), (2, None, 3, 4), (3, 7, 4, None)]
    bad = spark.read.parquet(str(tmp_path / "feed" / "quarantine")).orderBy("line_no").collect()
    assert [tuple(r) for r in bad] == lines[4:]
