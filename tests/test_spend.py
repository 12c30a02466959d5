"""Spend jobs against DuckDB, plus hand-built edge cases."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from oracle import assert_same_rows, duckdb_frame
from tessera.plans import spend
from tessera.session import work_path


def test_customer_spend_matches_sql(spark, sf001):
    assert_same_rows(spend.customer_spend(spark, sf001), sf001, spend.CUSTOMER_SPEND_SQL)


def test_customer_spend_desc_order(spark, sf001):
    pdf = assert_same_rows(spend.customer_spend_desc(spark, sf001), sf001, spend.CUSTOMER_SPEND_ROUNDED_SQL)
    totals = [t for t in pdf["total_spent"] if not (t is None or math.isnan(t))]
    assert totals == sorted(totals, reverse=True)


def test_customer_spend_asc_from_csv(spark, sf001, tmp_path):
    src = spend.purchases(spark, sf001)
    path = str(tmp_path / "purchases_csv")
    src.write.option("header", "false").csv(path)
    pdf = assert_same_rows(spend.customer_spend_asc_from_csv(spark, path), sf001, spend.CUSTOMER_SPEND_ROUNDED_SQL)
    totals = [t for t in pdf["total_spent"] if not (t is None or math.isnan(t))]
    assert totals == sorted(totals)


def test_spending_customer_count(spark, sf001):
    assert_same_rows(spend.spending_customer_count(spark, sf001), sf001, spend.SPENDING_CUSTOMER_COUNT_SQL)


def test_product_revenue(spark, sf001):
    assert_same_rows(spend.product_revenue(spark, sf001), sf001, spend.PRODUCT_REVENUE_SQL)


def test_customer_spend_rank(spark, sf001):
    assert_same_rows(spend.customer_spend_rank(spark, sf001), sf001, spend.CUSTOMER_SPEND_RANK_SQL)


def test_customer_spend_rank_many_buckets(spark, sf001):
    """Many ranges of totals; ranks must not change."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 60)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked = spend.customer_spend_rank(spark, sf001).withColumnRenamed("spend_rank", "r")
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = duckdb_frame(sf001, "SELECT cust_id, CAST(RANK() OVER (ORDER BY total_spent DESC) AS BIGINT) r FROM ("
                        + spend.CUSTOMER_SPEND_SQL + ") WHERE total_spent IS NOT NULL")
    got = {r["cust_id"]: r["r"] for r in ranked.select("cust_id", "r").collect()}
    assert got == dict(zip(want["cust_id"], want["r"]))


def test_money_is_exact(spark):
    df = spark.createDataFrame([(1, 1, 0.10), (1, 2, 0.20), (2, 1, None), (3, 1, -5.0), (3, 2, 5.0)],
                               "cust_id BIGINT, product_id BIGINT, amount DOUBLE")
    got = {r["cust_id"]: r["total_spent"] for r in spend.customer_totals(df).collect()}
    assert got == {1: 0.3, 2: None, 3: 0.0}


def test_rounding_is_half_up(spark):
    from tessera.functions import round_to
    row = spark.range(1).select(round_to(F.lit(0.125), 2).alias("a"), round_to(F.lit(2.675), 2).alias("b")).first()
    assert (row["a"], row["b"]) == (0.13, 2.68)


def test_merge_batches_replay_safe(spark, sf001):
    purchases = spend.purchases(spark, sf001)
    bucket = F.pmod(F.xxhash64("cust_id", "product_id", "amount"), F.lit(3))
    target = work_path(spark, "test-spend-merge")
    for number in (0, 1, 0, 2):
        spend.merge_spend_batch(spark, target, f"b{number}", purchases.where(bucket == number))
    assert_same_rows(spend.read_spend_totals(spark, target), sf001, spend.SPEND_MERGE_SQL)


def test_purchases_validation_counts(spark, sf001):
    out = spend.purchases_validation(spark, sf001)
    total = out.agg(F.sum("copies")).first()[0]
    assert total == spend.purchases(spark, sf001).count()
    statuses = {r[0] for r in out.select("status").distinct().collect()}
    assert statuses <= {"usable", "null_amount", "zero_amount", "negative_amount", "repeated"}


def test_approx_quantiles_rank_bounds(spark, sf001):
    got = spend.approx_customer_spend_quantiles(spark, sf001).toPandas()
    src = spend.purchases(spark, sf001).where(F.col("amount").isNotNull()).toPandas()
    groups = src.groupby("cust_id")["amount"].apply(sorted).to_dict()
    for rec in got.itertuples(index=False):
        values = groups[rec.cust_id]
        n = len(values)
        assert rec.n == n
        for q, v in ((0.25, rec.p25), (0.5, rec.p50), (0.75, rec.p75), (0.99, rec.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (rec.cust_id, v)
            slack = max(1, 0.01 * n)
            assert any(abs(r - target) <= slack for r in ranks), (rec.cust_id, q, v)
