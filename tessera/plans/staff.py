"""Staff: raises, profiles, salary bands, summaries and user-function routes.

Input: ``staff(emp_id, name, age, salary)``.  The built-in route computes
every derived column with Spark expressions; the user-function jobs show the
same results through a caller's Python (row-wise, batch, pandas-on-Spark)
and are tested against the built-in route.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import age_label, salary_band
from tessera.operators.describe import describe_numeric
from tessera.operators.udf import batch_apply, batch_transform, row_apply
from tessera.sources import read_table
from tessera.sources.frames import from_indexed_frame, pandas_exchange, to_indexed_frame, to_local

NUMERIC_COLUMNS = ["emp_id", "age", "salary"]
RAISE_FACTOR = 1.1


def staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff")


def salary_raise(spark: SparkSession, data_dir: str, min_age: int = 30) -> DataFrame:
    """Salary after a 10% raise for staff older than ``min_age``."""
    return (staff(spark, data_dir)
            .withColumn("salary_after_increment", F.col("salary").cast("double") * F.lit(RAISE_FACTOR))
            .where(F.col("age") > min_age))


def profile(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "age_in_10_years": (F.col("age") + 10).cast("int"),
        "salary_category": salary_band("salary"),
        "name_with_age": age_label("name", "age"),
    })


def employee_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff with age in ten years, salary band and a display label."""
    return profile(staff(spark, data_dir))


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count and pay range per salary band (null salary is a null band)."""
    return (staff(spark, data_dir).groupBy(salary_band("salary").alias("salary_category"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("salary").alias("min_salary"),
                 F.max("salary").alias("max_salary")))


def staff_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per numeric column."""
    return describe_numeric(staff(spark, data_dir), NUMERIC_COLUMNS, exact=True)


def staff_describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary with approximate quartiles, one pass for all columns."""
    return describe_numeric(staff(spark, data_dir), NUMERIC_COLUMNS, exact=False)


def mean_staff_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average of the non-null ages."""
    return staff(spark, data_dir).agg(F.avg("age").cast("double").alias("mean_age"))


def format_row(row: dict) -> str | None:
    """``<name> (<age> years old)``; None when the age is missing."""
    if row.get("age") is None:
        return None
    return f"{row['name']} ({int(row['age'])} years old)"


def staff_row_label_apply(spark: SparkSession, data_dir: str, fn=format_row) -> DataFrame:
    """Apply a caller's row function to every staff row; each label stays with its emp_id."""
    labelled = row_apply(staff(spark, data_dir), fn, ["name", "age"], "label", "string")
    return labelled.select("emp_id", "label")


def staff_frame_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff through an indexed pandas-on-Spark frame (index emp_id), age + 1, and back."""
    frame = to_indexed_frame(staff(spark, data_dir), "emp_id")
    frame["age"] = frame["age"] + 1
    back = from_indexed_frame(frame, "emp_id")
    return back.select("emp_id", "name", F.col("age").cast("int").alias("age"), "salary")


def staff_to_local_frame(spark: SparkSession, data_dir: str, min_age: int = 30,
                         max_rows: int = 10_000) -> DataFrame:
    """Round trip through a local pandas frame, bounded by construction.

    The cluster reduces staff to one row per age (head count and mean
    salary), which is brought to the driver under ``max_rows``; that local
    frame is loaded back into the cluster, filtered to ages over ``min_age``
    and returned to the driver again under the same limit.  The result is
    handed back as a DataFrame.
    """
    per_age = (staff(spark, data_dir).where(F.col("age").isNotNull())
               .groupBy("age").agg(F.count(F.lit(1)).alias("n"), F.avg("salary").alias("mean_salary")))
    schema = "age INT, n BIGINT, mean_salary DOUBLE"
    local = pandas_exchange(spark, to_local(per_age, max_rows),
                            lambda df: df.where(F.col("age") > min_age).orderBy("age"), max_rows, schema=schema)
    return spark.createDataFrame(local, schema)


def add_future_age_and_raise(batch: pd.DataFrame) -> pd.DataFrame:
    """A batch function that keeps the row count: age in ten years and raised salary."""
    out = batch.copy()
    out["age_in_10_years"] = (batch["age"] + 10).astype("Int32")
    out["salary_after_increment"] = batch["salary"].astype("float64") * RAISE_FACTOR
    return out


def keep_over_thirty(batch: pd.DataFrame) -> pd.DataFrame:
    """A batch function that returns fewer rows: staff older than 30."""
    return batch[batch["age"].notna() & (batch["age"] > 30)]


def staff_batch_transform(spark: SparkSession, data_dir: str, fn=add_future_age_and_raise) -> DataFrame:
    """A caller's same-length batch function over the staff table (Arrow batches)."""
    schema = ("emp_id BIGINT, name STRING, age INT, salary BIGINT, age_in_10_years INT, "
              "salary_after_increment DOUBLE")
    return batch_transform(staff(spark, data_dir), fn, schema)


def staff_batch_apply(spark: SparkSession, data_dir: str, fn=keep_over_thirty) -> DataFrame:
    """A caller's batch function that may change the row count over the staff table."""
    return batch_apply(staff(spark, data_dir), fn, "emp_id BIGINT, name STRING, age INT, salary BIGINT")


# Check SQL (DuckDB dialect).
SALARY_RAISE_SQL = """
SELECT emp_id, name, age, salary, CAST(salary AS DOUBLE) * CAST(1.1 AS DOUBLE) AS salary_after_increment
FROM staff WHERE age > 30
"""

_BAND_SQL = ("CASE WHEN salary IS NULL THEN NULL WHEN salary < 60000 THEN 'Low' "
             "WHEN salary < 100000 THEN 'Medium' ELSE 'High' END")

EMPLOYEE_PROFILE_SQL = f"""
SELECT emp_id, name, age, salary, CAST(age + 10 AS INTEGER) AS age_in_10_years,
       {_BAND_SQL} AS salary_category,
       CASE WHEN age IS NULL THEN NULL ELSE name || ' (' || CAST(age AS VARCHAR) || ' years old)' END AS name_with_age
FROM staff
"""

SALARY_BANDS_SQL = f"""
SELECT {_BAND_SQL} AS salary_category, COUNT(*) AS n, MIN(salary) AS min_salary, MAX(salary) AS max_salary
FROM staff GROUP BY 1
"""

STAFF_DESCRIBE_SQL = """
WITH v AS (
  SELECT 'emp_id' AS column_name, CAST(emp_id AS DOUBLE) AS x FROM staff WHERE emp_id IS NOT NULL
  UNION ALL SELECT 'age', CAST(age AS DOUBLE) FROM staff WHERE age IS NOT NULL
  UNION ALL SELECT 'salary', CAST(salary AS DOUBLE) FROM staff WHERE salary IS NOT NULL),
r AS (SELECT column_name, x, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY x) AS rn,
             COUNT(*) OVER (PARTITION BY column_name) AS cnt FROM v)
SELECT column_name, COUNT(*) AS n, AVG(x) AS mean, STDDEV_SAMP(x) AS std, MIN(x) AS min,
       MIN(x) FILTER (WHERE rn >= 0.25 * cnt) AS p25,
       MIN(x) FILTER (WHERE rn >= 0.5 * cnt) AS p50,
       MIN(x) FILTER (WHERE rn >= 0.75 * cnt) AS p75,
       MAX(x) AS max
FROM r GROUP BY column_name
"""

MEAN_STAFF_AGE_SQL = "SELECT AVG(age) AS mean_age FROM staff"

STAFF_ROW_LABEL_APPLY_SQL = """
SELECT emp_id, CASE WHEN age IS NULL THEN NULL ELSE name || ' (' || CAST(age AS VARCHAR) || ' years old)' END AS label
FROM staff
"""

STAFF_FRAME_ROUNDTRIP_SQL = "SELECT emp_id, name, CAST(age + 1 AS INTEGER) AS age, salary FROM staff"
