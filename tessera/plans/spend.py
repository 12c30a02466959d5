"""Customer spend: totals per customer and product, ranks, checks and merges.

Input: ``purchases(cust_id, product_id, amount)``, one row per order line.
Amounts are money with two decimals; they are summed exactly as
``decimal(18,2)`` and returned as doubles.  Every aggregate here is a
``groupBy`` with partial aggregation before the shuffle, so a customer holding
a large share of the lines is combined map-side and never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import money, money_sum, round_to
from tessera.operators.batches import append_batch, read_batches
from tessera.operators.ordinals import values_before
from tessera.session import stored
from tessera.sources import read_csv_declared, read_table

# Declared schema of the headerless purchases CSV.
PURCHASES_CSV_SCHEMA = "cust_id BIGINT, product_id BIGINT, amount DOUBLE"


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def customer_totals(purchases_df: DataFrame) -> DataFrame:
    """(cust_id, total_spent): exact decimal sum of non-null amounts per customer."""
    return purchases_df.groupBy("cust_id").agg(money_sum("amount").alias("total_spent"))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spent per customer, unordered."""
    return customer_totals(purchases(spark, data_dir))


def _rounded_totals(purchases_df: DataFrame) -> DataFrame:
    return customer_totals(purchases_df).withColumn("total_spent", round_to("total_spent", 2))


def customer_spend_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer totals rounded to cents, biggest spender first."""
    return _rounded_totals(purchases(spark, data_dir)).orderBy(
        F.col("total_spent").desc_nulls_last(), F.col("cust_id").asc())


def customer_spend_asc_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Customer totals rounded to cents, smallest first, from a headerless CSV."""
    frame = read_csv_declared(spark, csv_path, PURCHASES_CSV_SCHEMA)
    return _rounded_totals(frame).orderBy(F.col("total_spent").asc_nulls_first(), F.col("cust_id").asc())


def spending_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct customers with purchases."""
    return purchases(spark, data_dir).agg(F.count_distinct("cust_id").alias("n_customers"))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, order lines and distinct buyers per product, biggest revenue first."""
    return (purchases(spark, data_dir)
            .groupBy("product_id")
            .agg(money_sum("amount").alias("revenue"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("cust_id").alias("n_customers"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc()))


def customer_spend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by total spend (ties share a rank) and place each in a decile.

    The rank is one more than the number of customers with a larger total, taken
    from running counts of the distinct totals.
    """
    totals = stored(customer_totals(purchases(spark, data_dir)).where(F.col("total_spent").isNotNull()), "customer-totals")
    larger = values_before(totals.groupBy("total_spent").agg(F.count(F.lit(1)).alias("n")), "total_spent", descending=True)
    decile = F.expr(f"((spend_rank - 1) * 10) div {max(totals.count(), 1)}") + 1
    return (totals.join(larger.select("total_spent", (F.col("before") + 1).alias("spend_rank")), "total_spent")
            .select("cust_id", "total_spent", "spend_rank").withColumn("decile", decile.cast("int")))


def purchases_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify order lines as usable or as null, zero, negative or repeated.

    Lines have no id, so identical lines are grouped: the first copy keeps the
    status of its amount check and every further copy is ``repeated``.  One
    row per distinct line and status with ``copies``; copies sum to the input
    row count.
    """
    grouped = purchases(spark, data_dir).groupBy("cust_id", "product_id", "amount").agg(
        F.count(F.lit(1)).alias("copies_all"))
    amount = money("amount")
    status = (F.when(F.col("amount").isNull(), "null_amount")
              .when(amount == 0, "zero_amount")
              .when(amount < 0, "negative_amount")
              .otherwise("usable"))
    first = grouped.select("cust_id", "product_id", "amount", status.alias("status"), F.lit(1).cast("bigint").alias("copies"))
    repeats = grouped.where(F.col("copies_all") > 1).select(
        "cust_id", "product_id", "amount", F.lit("repeated").alias("status"),
        (F.col("copies_all") - 1).alias("copies"))
    return first.unionByName(repeats)


SPEND_SCHEMA = "cust_id BIGINT, total DECIMAL(28,2), n_amounts BIGINT, n_lines BIGINT"


def merge_spend_batch(spark: SparkSession, target_path: str, batch_id: str, batch: DataFrame) -> None:
    """Merge one batch of purchases into the per-customer totals table.

    The table holds each batch's exact decimal totals, its count of non-null
    amounts (so a customer whose amounts are all null keeps a null total) and its
    line count.  Merging a batch again changes nothing.
    """
    sums = batch.groupBy("cust_id").agg(
        F.sum(money("amount")).cast("decimal(28,2)").alias("total"),
        F.count("amount").alias("n_amounts"),
        F.count(F.lit(1)).alias("n_lines"))
    append_batch(sums, target_path, batch_id)


def read_spend_totals(spark: SparkSession, target_path: str) -> DataFrame:
    """Current per-customer totals of a merged spend table."""
    batches = read_batches(spark, target_path, SPEND_SCHEMA, ["cust_id"])
    return batches.groupBy("cust_id").agg(
        F.when(F.sum("n_amounts") > 0, F.sum("total").cast("double")).alias("total_spent"), F.sum("n_lines").alias("n_lines"))


def approx_customer_spend_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of order amounts per customer.

    ``percentile_approx`` keeps a bounded quantile summary per customer and
    merges partial summaries after the shuffle, so memory per group does not
    grow with a big customer's line count.  Each result is a stored amount
    whose rank is within ``n / accuracy`` of the exact one.
    """
    probs = F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75, 0.99)])
    q = (purchases(spark, data_dir).where(F.col("amount").isNotNull())
         .groupBy("cust_id")
         .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("amount", probs, accuracy).alias("q")))
    return q.select("cust_id", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])])


# Check SQL (DuckDB dialect) over the input tables, one per query with a fixed answer.
CUSTOMER_SPEND_SQL = """
SELECT cust_id, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_spent
FROM purchases GROUP BY cust_id
"""

CUSTOMER_SPEND_ROUNDED_SQL = """
SELECT cust_id,
       CAST(ROUND(CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(28,10)), 2) AS DOUBLE) AS total_spent
FROM purchases GROUP BY cust_id
"""

SPENDING_CUSTOMER_COUNT_SQL = "SELECT COUNT(DISTINCT cust_id) AS n_customers FROM purchases"

PRODUCT_REVENUE_SQL = """
SELECT product_id, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       COUNT(*) AS n_lines, COUNT(DISTINCT cust_id) AS n_customers
FROM purchases GROUP BY product_id
"""

CUSTOMER_SPEND_RANK_SQL = """
WITH t AS (
  SELECT cust_id, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_spent
  FROM purchases GROUP BY cust_id),
r AS (
  SELECT cust_id, total_spent, RANK() OVER (ORDER BY total_spent DESC) AS spend_rank,
         COUNT(*) OVER () AS m
  FROM t WHERE total_spent IS NOT NULL)
SELECT cust_id, total_spent, spend_rank,
       CAST(1 + FLOOR(10.0 * (spend_rank - 1) / m) AS INTEGER) AS decile
FROM r
"""

SPEND_MERGE_SQL = """
SELECT cust_id, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_spent,
       COUNT(*) AS n_lines
FROM purchases GROUP BY cust_id
"""
