"""Daily station readings: temperature extremes, ranges, precipitation and checks.

Input: ``observations(station_id, obs_date, measure_type, data_value, m_flag,
q_flag, s_flag, obs_time)``; values are tenths of a degree Celsius (TMAX, TMIN,
TAVG) or tenths of a millimetre (PRCP).  Late corrections are appended at the
end of the table, so "latest" means latest in table order, read from the
Parquet scan's own ``_metadata`` (file name, then row index inside the file).
Extremes are taken on the raw value and converted after the aggregate; the
conversion is increasing, so the extreme is the same and it runs once per
group instead of once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import format_fixed, round_to, tenths_c_to_f
from tessera.session import mark_written, save_mode, work_path
from tessera.sources import parse_delimited, read_csv_declared, read_table

# Declared schema of the weather CSV: the first four of its fields.
WEATHER_CSV_SCHEMA = "station_id STRING, obs_date INT, measure_type STRING, data_value FLOAT"

# Measure types a reading may carry.
KNOWN_MEASURES = ("TMAX", "TMIN", "TAVG", "PRCP", "SNOW", "SNWD")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def with_table_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row``: the row's position in table order (Parquet scans only)."""
    return df.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def extreme_f(readings: DataFrame, measure: F.Column, fn) -> DataFrame:
    """Per station with a kept row: the extreme non-null value in Fahrenheit, 2 places."""
    return (readings.where(measure)
            .groupBy("station_id").agg(fn("data_value").alias("_v"))
            .select("station_id", round_to(tenths_c_to_f("_v"), 2).alias("temp_f")))


def station_min_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest minimum per station over readings whose type contains TMIN."""
    return extreme_f(observations(spark, data_dir), F.col("measure_type").contains("TMIN"), F.min)


def station_max_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest maximum per station over readings whose type contains TMAX."""
    return extreme_f(observations(spark, data_dir), F.col("measure_type").contains("TMAX"), F.max)


def coldest(readings: DataFrame) -> DataFrame:
    return (extreme_f(readings, F.col("measure_type") == "TMIN", F.min)
            .orderBy(F.col("temp_f").asc_nulls_first(), F.col("station_id").asc()))


def coldest_stations_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Lowest TMIN per station, coldest first, from the weather CSV (first four fields declared)."""
    return coldest(read_csv_declared(spark, csv_path, WEATHER_CSV_SCHEMA))


def station_min_temp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``<station>\\t<value with two decimals>F`` per station with a TMIN value, coldest first."""
    temps = coldest(observations(spark, data_dir)).where(F.col("temp_f").isNotNull())
    return (temps.select("station_id", "temp_f",
                         F.concat(F.col("station_id"), F.lit("\t"), format_fixed("temp_f", 2, "F")).alias("line"))
            .orderBy(F.col("temp_f").asc(), F.col("station_id").asc())
            .select("station_id", "line"))


def station_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and date with both: TMAX, TMIN and their difference in Celsius."""
    m = F.col("measure_type")
    value = F.col("data_value").cast("double")
    daily = (observations(spark, data_dir)
             .where(m.isin("TMAX", "TMIN") & F.col("data_value").isNotNull())
             .groupBy("station_id", "obs_date")
             .agg(F.max(F.when(m == "TMAX", value)).alias("_tmax"), F.min(F.when(m == "TMIN", value)).alias("_tmin"))
             .where(F.col("_tmax").isNotNull() & F.col("_tmin").isNotNull()))
    return daily.select("station_id", "obs_date", (F.col("_tmax") / 10).alias("tmax_c"),
                        (F.col("_tmin") / 10).alias("tmin_c"),
                        (F.col("_tmax") / 10 - F.col("_tmin") / 10).alias("range_c"))


def station_monthly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and YYYYMM month: lowest TMIN and highest TMAX in Celsius (types cleaned)."""
    m = F.upper(F.trim(F.col("measure_type")))
    value = F.col("data_value").cast("double")
    return (observations(spark, data_dir)
            .where(m.isin("TMIN", "TMAX") & F.col("data_value").isNotNull())
            .groupBy("station_id", F.floor(F.col("obs_date") / 100).cast("int").alias("month"))
            .agg((F.min(F.when(m == "TMIN", value)) / 10).alias("min_tmin_c"),
                 (F.max(F.when(m == "TMAX", value)) / 10).alias("max_tmax_c"),
                 F.count(F.lit(1)).alias("n_readings")))


def precipitation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly precipitation per station from one value per day (the last PRCP row in table order)."""
    rows = with_table_order(observations(spark, data_dir)).where(
        (F.col("measure_type") == "PRCP") & F.col("data_value").isNotNull())
    daily = rows.groupBy("station_id", "obs_date").agg(
        F.max_by(F.col("data_value").cast("double"), F.struct("_file", "_row")).alias("_mm10"))
    return (daily.groupBy("station_id", F.floor(F.col("obs_date") / 10000).cast("int").alias("year"))
            .agg((F.sum("_mm10") / 10).alias("total_mm"), F.count(F.when(F.col("_mm10") > 0, 1)).alias("wet_days")))


def observations_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row per (station_id, obs_date, measure_type as stored): the last in table order.

    A late correction replaces the earlier row even when its value is null.
    ``versions`` counts the rows seen for the key.
    """
    rows = with_table_order(observations(spark, data_dir))
    value_cols = ["data_value", "m_flag", "q_flag", "s_flag", "obs_time"]
    latest = rows.groupBy("station_id", "obs_date", "measure_type").agg(
        F.max_by(F.struct(*value_cols), F.struct("_file", "_row")).alias("_cur"),
        F.count(F.lit(1)).alias("versions"))
    return latest.select("station_id", "obs_date", "measure_type", *[F.col(f"_cur.{c}").alias(c) for c in value_cols],
                         "versions")


def validation_reason() -> F.Column:
    """The first failing check of a reading, or null when it passes."""
    as_text = F.lpad(F.col("obs_date").cast("string"), 8, "0")
    real_date = (F.col("obs_date").between(10000101, 99991231)
                 & F.try_to_timestamp(as_text, F.lit("yyyyMMdd")).isNotNull())
    return (F.when(~F.coalesce(F.col("measure_type").isin(*KNOWN_MEASURES), F.lit(False)), "bad_measure")
            .when(~F.coalesce(real_date, F.lit(False)), "bad_date")
            .when(F.col("data_value").isNull(), "null_value")
            .when(F.col("q_flag").isNotNull(), "quality_flag"))


def validate_observations(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write passing rows to ``out_path/status=clean``, failing ones with a reason to ``out_path/status=quarantine``.

    Each row is classified once and written once: the classified table is
    written partitioned by ``status`` and the two folders are the clean and
    quarantine tables.  Returns the row count per reason, read back from what
    was written.
    """
    classified = observations(spark, data_dir).withColumn("reason", validation_reason())
    classified = classified.withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    classified.write.mode(save_mode(out_path)).partitionBy("status").parquet(out_path)
    mark_written(out_path)
    written = spark.read.schema(classified.schema).parquet(out_path)
    return written.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def observations_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per failing check (null reason for passing rows), with clean and quarantine tables written."""
    return validate_observations(spark, data_dir, work_path(spark, "observations-checked"))


FEED_FIELDS = [("station_id", "string"), ("date_text", "string"), ("measure_type", "string"), ("value_text", "string")]


def parse_feed(lines: DataFrame) -> DataFrame:
    """The reports of raw comma-separated feed lines, and whether each line is ``good``."""
    trimmed = lines.withColumn("text", F.regexp_replace("value", r"\r\z", ""))
    fields = parse_delimited(trimmed, ",", FEED_FIELDS, column="text", keep=["line_no", "value"])
    day = F.when(F.col("date_text").rlike(r"\A[0-9]{8}\z"), F.try_to_timestamp("date_text", F.lit("yyyyMMdd")))
    good = day.isNotNull() & F.col("value_text").rlike(r"\A(-?[0-9]+)?\z")
    return fields.select(
        "line_no", "value", F.coalesce(good, F.lit(False)).alias("good"), "station_id",
        F.col("date_text").try_cast("int").alias("obs_date"), F.upper(F.trim("measure_type")).alias("measure_type"),
        F.col("value_text").try_cast("bigint").alias("data_value"))


def reading_versions(reports: DataFrame) -> DataFrame:
    """One row per version of a reading: reports that repeat the value before them open none."""
    reading = ["station_id", "obs_date", "measure_type"]
    arrival = Window.partitionBy(*reading).orderBy("line_no")
    opens = F.lag("line_no").over(arrival).isNull() | ~F.lag("data_value").over(arrival).eqNullSafe(F.col("data_value"))
    versions = reports.withColumn("opens", opens).where("opens")
    return versions.select(*reading, F.row_number().over(arrival).alias("version"), "data_value",
                           F.col("line_no").alias("from_line"), F.lead("line_no").over(arrival).alias("to_line"))


def load_feed_history(lines: DataFrame, out_path: str) -> DataFrame:
    """Write every version of each reading to ``out_path/history`` and bad lines as they came to ``out_path/quarantine``."""
    spark = lines.sparkSession
    parsed = parse_feed(lines)
    parsed.where(~F.col("good")).select("line_no", "value").write.parquet(f"{out_path}/quarantine")
    reading_versions(parsed.where("good")).write.parquet(f"{out_path}/history")
    return spark.read.parquet(f"{out_path}/history")


def weather_feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw weather feed with all corrections: a reading stood at ``data_value`` from one line to another."""
    return load_feed_history(read_table(spark, data_dir, "weather_lines"), work_path(spark, "weather-feed"))


# Check SQL (DuckDB dialect).  Round half-up goes through a decimal.
def _extreme_sql(fn: str, predicate: str) -> str:
    return f"""
SELECT station_id,
       CAST(ROUND(CAST(CAST({fn}(data_value) AS DOUBLE) * 0.1 * 1.8 + 32 AS DECIMAL(28,10)), 2) AS DOUBLE) AS temp_f
FROM observations WHERE {predicate} GROUP BY station_id
"""


STATION_MIN_TEMP_SQL = _extreme_sql("MIN", "contains(measure_type, 'TMIN')")
STATION_MAX_TEMP_SQL = _extreme_sql("MAX", "contains(measure_type, 'TMAX')")
COLDEST_STATIONS_SQL = _extreme_sql("MIN", "measure_type = 'TMIN'") + " ORDER BY temp_f NULLS FIRST, station_id"

STATION_MIN_TEMP_REPORT_SQL = f"""
SELECT station_id, station_id || chr(9) || printf('%.2f', temp_f) || 'F' AS line
FROM ({_extreme_sql("MIN", "measure_type = 'TMIN'")}) WHERE temp_f IS NOT NULL ORDER BY temp_f, station_id
"""

STATION_DAILY_RANGE_SQL = """
WITH d AS (
  SELECT station_id, obs_date,
         MAX(CASE WHEN measure_type = 'TMAX' THEN CAST(data_value AS DOUBLE) END) AS tmax,
         MIN(CASE WHEN measure_type = 'TMIN' THEN CAST(data_value AS DOUBLE) END) AS tmin
  FROM observations WHERE measure_type IN ('TMAX', 'TMIN') AND data_value IS NOT NULL
  GROUP BY station_id, obs_date)
SELECT station_id, obs_date, tmax / 10 AS tmax_c, tmin / 10 AS tmin_c, tmax / 10 - tmin / 10 AS range_c
FROM d WHERE tmax IS NOT NULL AND tmin IS NOT NULL
"""

STATION_MONTHLY_EXTREMES_SQL = """
WITH o AS (SELECT station_id, CAST(obs_date // 100 AS INTEGER) AS month, upper(trim(measure_type)) AS m,
                  CAST(data_value AS DOUBLE) AS v
           FROM observations WHERE data_value IS NOT NULL)
SELECT station_id, month, MIN(CASE WHEN m = 'TMIN' THEN v END) / 10 AS min_tmin_c,
       MAX(CASE WHEN m = 'TMAX' THEN v END) / 10 AS max_tmax_c, COUNT(*) AS n_readings
FROM o WHERE m IN ('TMIN', 'TMAX') GROUP BY station_id, month
"""

OBSERVATIONS_VALIDATION_SQL = """
SELECT CASE WHEN measure_type IS NULL OR measure_type NOT IN ('TMAX','TMIN','TAVG','PRCP','SNOW','SNWD') THEN 'bad_measure'
            WHEN obs_date NOT BETWEEN 10000101 AND 99991231
                 OR try_strptime(lpad(CAST(obs_date AS VARCHAR), 8, '0'), '%Y%m%d') IS NULL THEN 'bad_date'
            WHEN data_value IS NULL THEN 'null_value'
            WHEN q_flag IS NOT NULL THEN 'quality_flag' END AS reason,
       COUNT(*) AS n
FROM observations GROUP BY 1
"""

STATION_EXTREMES_SQL = """
SELECT station_id,
       CAST(ROUND(CAST(CAST(MIN(CASE WHEN contains(measure_type, 'TMIN') THEN data_value END) AS DOUBLE)
                       * 0.1 * 1.8 + 32 AS DECIMAL(28,10)), 2) AS DOUBLE) AS min_tmin_f,
       CAST(ROUND(CAST(CAST(MAX(CASE WHEN contains(measure_type, 'TMAX') THEN data_value END) AS DOUBLE)
                       * 0.1 * 1.8 + 32 AS DECIMAL(28,10)), 2) AS DOUBLE) AS max_tmax_f
FROM observations WHERE contains(measure_type, 'TMIN') OR contains(measure_type, 'TMAX')
GROUP BY station_id
"""

MONTHLY_ROWS_SQL = "SELECT CAST(obs_date // 100 AS INTEGER) AS month, COUNT(*) AS n FROM observations GROUP BY 1"

WEATHER_FEED_HISTORY_SQL = r"""
WITH f AS (SELECT line_no, string_split(regexp_replace(value, '\r$', ''), ',') AS x FROM weather_lines),
r AS (SELECT line_no, x[1] AS station_id, CAST(x[2] AS INTEGER) AS obs_date, upper(trim(x[3])) AS measure_type,
             CAST(nullif(x[4], '') AS BIGINT) AS data_value
      FROM f WHERE len(x) >= 4 AND regexp_full_match(x[2], '[0-9]{8}') AND try_strptime(x[2], '%Y%m%d') IS NOT NULL
        AND regexp_full_match(x[4], '(-?[0-9]+)?')),
o AS (SELECT *, lag(line_no) OVER w IS NULL OR lag(data_value) OVER w IS DISTINCT FROM data_value AS opens FROM r
      WINDOW w AS (PARTITION BY station_id, obs_date, measure_type ORDER BY line_no))
SELECT station_id, obs_date, measure_type, CAST(row_number() OVER w AS INTEGER) AS version, data_value,
       line_no AS from_line, lead(line_no) OVER w AS to_line
FROM o WHERE opens WINDOW w AS (PARTITION BY station_id, obs_date, measure_type ORDER BY line_no)
"""
