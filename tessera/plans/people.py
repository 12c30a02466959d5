"""People of a social site: friends per age, age filters and a cleaned load.

Input: ``friends(person_id, name, age, num_friends)``.  Some rows were loaded
twice and are exact copies; the reports count every stored row, and only
``load_clean_friends`` collapses copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import round_to
from tessera.session import mark_written, save_mode
from tessera.sources import read_csv_declared, read_csv_inferred, read_table, sql_over_views

# Declared schema of the headerless people CSV.
FRIENDS_CSV_SCHEMA = "person_id BIGINT, name STRING, age INT, num_friends INT"

# Plausible ages for a member and the smallest valid friend count.
MIN_AGE, MAX_AGE = 13, 120


def friends(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "friends")


def mean_friends_by_age(people: DataFrame) -> DataFrame:
    return people.groupBy("age").agg(F.avg("num_friends").cast("double").alias("friends_avg"))


def friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean friends per age, unrounded and unordered; null age is a group."""
    return mean_friends_by_age(friends(spark, data_dir))


def friends_by_age_rounded_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Mean friends per age to two places, ascending by age, from a header CSV with inferred types."""
    people = read_csv_inferred(spark, csv_path)
    return (mean_friends_by_age(people)
            .select(F.col("age").cast("int").alias("age"), round_to("friends_avg", 2).alias("friends_avg"))
            .orderBy(F.col("age").asc_nulls_first()))


def teenagers(spark: SparkSession, data_dir: str) -> DataFrame:
    """People aged 13 to 19 inclusive, selected with SQL over a registered view."""
    return sql_over_views(spark, "SELECT * FROM people WHERE age BETWEEN 13 AND 19",
                          people=friends(spark, data_dir))


def people_under_age(spark: SparkSession, data_dir: str, age: int = 21) -> DataFrame:
    """People strictly younger than ``age``."""
    return friends(spark, data_dir).where(F.col("age") < age)


def people_per_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count per age, null age first, ascending."""
    return (friends(spark, data_dir).groupBy("age").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("age").asc_nulls_first()))


def people_aged_ten_years(spark: SparkSession, data_dir: str, years: int = 10) -> DataFrame:
    """Each name with the age ``years`` on."""
    return friends(spark, data_dir).select("name", (F.col("age") + years).cast("int").alias("age_plus_10"))


def with_validity(people: DataFrame) -> DataFrame:
    valid = (F.col("age").between(MIN_AGE, MAX_AGE) & F.col("num_friends").isNotNull()
             & (F.col("num_friends") >= 0))
    return people.withColumn("valid", F.coalesce(valid, F.lit(False)))


def load_clean_friends(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Load the headerless people file, drop exact duplicate rows, flag implausible values.

    Bad fields become null (permissive parse).  The deduplicated table is
    written to ``out_path/people``; rows read are observed in that same pass, and
    a one-row load summary
    (rows read, kept, dropped as duplicates) is written to ``out_path/_summary``.
    The written table is returned.
    """
    from pyspark.sql import Observation

    read_obs = Observation("rows_read")
    raw = read_csv_declared(spark, csv_path, FRIENDS_CSV_SCHEMA).observe(read_obs, F.count(F.lit(1)).alias("n"))
    clean = with_validity(raw.dropDuplicates())
    clean.write.mode(save_mode(f"{out_path}/people")).parquet(f"{out_path}/people")
    mark_written(f"{out_path}/people")
    written = spark.read.schema(clean.schema).parquet(f"{out_path}/people")
    rows_kept = written.count()
    # Spark observes nothing in a file without lines.
    rows_read = read_obs.get["n"] if rows_kept else 0
    summary = spark.createDataFrame([(rows_read, rows_kept, rows_read - rows_kept)],
                                    "rows_read BIGINT, rows_kept BIGINT, duplicates_dropped BIGINT")
    summary.coalesce(1).write.mode(save_mode(f"{out_path}/_summary")).parquet(f"{out_path}/_summary")
    mark_written(f"{out_path}/_summary")
    return written


# Check SQL (DuckDB dialect).
FRIENDS_BY_AGE_SQL = "SELECT age, AVG(num_friends) AS friends_avg FROM friends GROUP BY age"

FRIENDS_BY_AGE_ROUNDED_SQL = """
SELECT age, CAST(ROUND(CAST(AVG(num_friends) AS DECIMAL(28,10)), 2) AS DOUBLE) AS friends_avg
FROM friends GROUP BY age ORDER BY age NULLS FIRST
"""

TEENAGERS_SQL = "SELECT * FROM friends WHERE age BETWEEN 13 AND 19"

PEOPLE_UNDER_AGE_SQL = "SELECT * FROM friends WHERE age < 21"

PEOPLE_PER_AGE_SQL = "SELECT age, COUNT(*) AS n FROM friends GROUP BY age ORDER BY age NULLS FIRST"

PEOPLE_AGED_TEN_YEARS_SQL = "SELECT name, CAST(age + 10 AS INTEGER) AS age_plus_10 FROM friends"

FRIENDS_LOAD_CLEAN_SQL = """
SELECT DISTINCT person_id, name, age, num_friends,
       COALESCE(age BETWEEN 13 AND 120 AND num_friends IS NOT NULL AND num_friends >= 0, FALSE) AS valid
FROM friends
"""
