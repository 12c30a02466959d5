"""People and staff jobs against DuckDB; user-function routes against built-ins."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from tessera.operators.describe import describe_numeric, exact_quantiles
from tessera.plans import people, staff

PEOPLE_CASES = [
    ("friends_by_age", people.FRIENDS_BY_AGE_SQL, False),
    ("teenagers", people.TEENAGERS_SQL, False),
    ("people_under_age", people.PEOPLE_UNDER_AGE_SQL, False),
    ("people_per_age", people.PEOPLE_PER_AGE_SQL, True),
    ("people_aged_ten_years", people.PEOPLE_AGED_TEN_YEARS_SQL, False),
]

STAFF_CASES = [
    ("salary_raise", staff.SALARY_RAISE_SQL),
    ("employee_profile", staff.EMPLOYEE_PROFILE_SQL),
    ("salary_bands", staff.SALARY_BANDS_SQL),
    ("staff_describe", staff.STAFF_DESCRIBE_SQL),
    ("mean_staff_age", staff.MEAN_STAFF_AGE_SQL),
    ("staff_row_label_apply", staff.STAFF_ROW_LABEL_APPLY_SQL),
    ("staff_frame_roundtrip", staff.STAFF_FRAME_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("name,sql,ordered", PEOPLE_CASES)
def test_people_matches_sql(spark, sf001, name, sql, ordered):
    assert_same_rows(getattr(people, name)(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize("name,sql", STAFF_CASES)
def test_staff_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(staff, name)(spark, sf001), sf001, sql)


def _write_friends_csv(spark, sf001, path, header):
    (people.friends(spark, sf001).write.option("header", str(header).lower())
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def test_rounded_from_header_csv(spark, sf001, tmp_path):
    path = str(tmp_path / "friends_header")
    _write_friends_csv(spark, sf001, path, True)
    assert_same_rows(people.friends_by_age_rounded_from_csv(spark, path), sf001,
                     people.FRIENDS_BY_AGE_ROUNDED_SQL, ordered=True)


def test_load_clean(spark, sf001, tmp_path):
    path = str(tmp_path / "friends")
    _write_friends_csv(spark, sf001, path, False)
    out = people.load_clean_friends(spark, path, str(tmp_path / "clean"))
    assert_same_rows(out, sf001, people.FRIENDS_LOAD_CLEAN_SQL)
    summary = spark.read.parquet(str(tmp_path / "clean" / "_summary")).first()
    assert summary["rows_read"] == people.friends(spark, sf001).count()
    assert summary["rows_kept"] == people.friends(spark, sf001).select("person_id").distinct().count()


def test_permissive_csv(spark, tmp_path):
    # Made-up rows: a short row, a non-numeric age and extra trailing fields.
    path = tmp_path / "bad.csv"
    path.write_text("1,Ann,30,5\n2,Bob\n3,Cy,abc,7\n4,Di,40,8,extra,fields\n")
    from tessera.sources import read_csv_declared
    rows = {r["person_id"]: r for r in read_csv_declared(spark, str(path), people.FRIENDS_CSV_SCHEMA).collect()}
    assert rows[2]["age"] is None and rows[2]["num_friends"] is None
    assert rows[3]["age"] is None and rows[3]["num_friends"] == 7
    assert rows[4]["age"] == 40 and rows[4]["num_friends"] == 8


def test_age_filters_edges(spark):
    df = spark.createDataFrame([(i, f"p{i}", a, 1) for i, a in enumerate([12, 13, 19, 20, 21, None])],
                               people.FRIENDS_CSV_SCHEMA)
    from tessera.sources import sql_over_views
    teens = sql_over_views(spark, "SELECT age FROM people WHERE age BETWEEN 13 AND 19", people=df)
    assert sorted(r[0] for r in teens.collect()) == [13, 19]
    assert sorted(r[0] for r in df.where(F.col("age") < 21).select("age").collect()) == [12, 13, 19, 20]


def test_salary_band_edges(spark):
    from tessera.functions import salary_band
    df = spark.createDataFrame([(59999,), (60000,), (99999,), (100000,), (None,)], "salary BIGINT")
    assert [r[0] for r in df.select(salary_band("salary")).collect()] == ["Low", "Medium", "Medium", "High", None]


def test_describe_small(spark):
    df = spark.createDataFrame([(10,), (20,), (30,), (40,)], "x INT")
    row = describe_numeric(df, ["x"]).first()
    assert (row["n"], row["mean"], row["min"], row["max"]) == (4, 25.0, 10.0, 40.0)
    assert math.isclose(row["std"], 12.909944, rel_tol=1e-6)
    assert (row["p25"], row["p50"], row["p75"]) == (10.0, 20.0, 30.0)


def test_exact_quantiles_many_buckets(spark):
    df = spark.range(1, 1001).select((F.col("id") % 97).alias("x"), (F.col("id") % 7).alias("y"), F.lit(None).cast("int").alias("z"))
    got = exact_quantiles(df, ["x", "y", "z"], {"x": 1000, "y": 1000, "z": 0})
    for name, size in (("x", 97), ("y", 7)):
        values = sorted(i % size for i in range(1, 1001))
        assert got[name] == [float(values[math.ceil(q * len(values)) - 1]) for q in (0.25, 0.5, 0.75)]
    assert describe_numeric(df, ["z"]).first()[1:] == (0, *[None] * 7)


def test_jobs_of_describe_do_not_grow_with_columns(spark):
    df = spark.range(100).select(*(F.col("id").alias(f"c{i}") for i in range(6)))

    def jobs(cols):
        spark.sparkContext.setJobGroup(f"describe {len(cols)}", "")
        describe_numeric(df, cols)
        found = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"describe {len(cols)}"))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return found

    assert 0 < jobs(df.columns) <= jobs(["c0"])


def test_describe_approx_rank_bounds(spark, sf001):
    got = {r["column_name"]: r for r in staff.staff_describe_approx(spark, sf001).collect()}
    src = staff.staff(spark, sf001).toPandas()
    for c in staff.NUMERIC_COLUMNS:
        values = sorted(src[c].dropna().tolist())
        n = len(values)
        assert got[c]["n"] == n
        for q, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[c][key]]
            assert any(abs(r - target) <= max(1, 0.01 * n) for r in ranks)


def test_batch_routes_equal_builtin(spark, sf001):
    batch = staff.staff_batch_transform(spark, sf001).select("emp_id", "age_in_10_years", "salary_after_increment")
    builtin = staff.employee_profile(spark, sf001).select(
        "emp_id", "age_in_10_years", (F.col("salary").cast("double") * 1.1).alias("salary_after_increment"))
    assert sorted(batch.collect()) == sorted(builtin.collect())
    applied = staff.staff_batch_apply(spark, sf001)
    filtered = staff.staff(spark, sf001).where(F.col("age") > 30)
    assert sorted(applied.collect()) == sorted(filtered.collect())


def test_row_labels_survive_repartition(spark, sf001):
    shuffled = staff.staff(spark, sf001).repartition(7, "name")
    from tessera.operators.udf import row_apply
    labelled = row_apply(shuffled, staff.format_row, ["name", "age"], "label", "string").select("emp_id", "label")
    want = staff.employee_profile(spark, sf001).select("emp_id", F.col("name_with_age").alias("label"))
    assert sorted(labelled.collect(), key=lambda r: r[0]) == sorted(want.collect(), key=lambda r: r[0])


def test_local_frame_limit(spark, sf001):
    from tessera.sources.frames import TooManyRows, to_local
    out = staff.staff_to_local_frame(spark, sf001)
    assert out.count() > 0 and out.where(F.col("age") <= 30).count() == 0
    with pytest.raises(TooManyRows):
        to_local(staff.staff(spark, sf001), 10)
