"""User-function routes agree with the built-in expressions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from tessera.operators.udf import register_scalar, series_apply, series_transform
from tessera.plans import staff


def test_series_routes_match_builtin(spark, sf001):
    def _band(salary):
        if salary is None:
            return None
        if salary < 60000:
            return "Low"
        if salary < 100000:
            return "Medium"
        return "High"

    df = staff.staff(spark, sf001)
    routed = series_transform(df, "age", lambda s: s + 10, "age_in_10_years", "int")
    routed = series_apply(routed, "salary", _band, "salary_category", "string")
    want = staff.employee_profile(spark, sf001).select("emp_id", "age_in_10_years", "salary_category")
    got = routed.select("emp_id", "age_in_10_years", "salary_category")
    assert sorted(got.collect()) == sorted(want.collect())


def test_python_scalar_udf_matches_builtin(spark, sf001):
    import regex

    def count_tags(text):
        return len(regex.findall(r"#[\p{L}\p{N}_]+", text)) if text else 0

    register_scalar(spark, "py_count_hashtags", count_tags, "int")
    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    via_udf = posts.selectExpr("post_id", "py_count_hashtags(text) AS c")
    from tessera.functions import hashtag_count
    builtin = posts.select("post_id", hashtag_count("text").alias("c"))
    assert sorted(via_udf.collect()) == sorted(builtin.collect())


def test_film_list_takes_the_callers_functions(spark, sf001):
    from tessera.plans import movies
    own = movies.movies_load_clean(spark, sf001, names=lambda s: s.str.len().astype(str), year=lambda title: len(title or ""))
    plain = {r.item_id: r.title for r in spark.read.parquet(f"{sf001}/movies.parquet").collect()}
    assert {r.item_id: (r.name, r.release_year) for r in own.collect()} == {
        i: (str(len(title)), len(title)) for i, title in plain.items()}
