"""Loading the input tables.

Each input is one Parquet dataset named ``<table>.parquet`` inside a data
folder.  Reading with the declared schema below skips the footer-driven schema
merge and fails fast when a file drifts from what the jobs expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the input tables, in Spark DDL.
SCHEMAS = {
    "ratings": "line_no BIGINT, user_id BIGINT, item_id BIGINT, rating INT, rated_at BIGINT",
    "raters": "user_id BIGINT, age INT, gender STRING, occupation STRING, zip STRING",
    "movies": ("item_id BIGINT, title STRING, release_date STRING, video_release_date STRING, "
               "url STRING, genre_flags ARRAY<INT>"),
    "genres": "genre STRING, genre_id INT",
    "occupations": "occupation STRING",
    "friends": "person_id BIGINT, name STRING, age INT, num_friends INT",
    "staff": "emp_id BIGINT, name STRING, age INT, salary BIGINT",
    "observations": ("station_id STRING, obs_date INT, measure_type STRING, data_value FLOAT, "
                     "m_flag STRING, q_flag STRING, s_flag STRING, obs_time STRING"),
    "weather_lines": "line_no BIGINT, value STRING",
    "purchases": "cust_id BIGINT, product_id BIGINT, amount DOUBLE",
    "book_lines": "line_no BIGINT, value STRING",
    "posts": "post_id BIGINT, posted_at TIMESTAMP, text STRING",
    "access_log": "line_no BIGINT, value STRING",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one input table, with its declared schema when one is known."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))

