"""Movie ratings: histograms, per-movie and per-group summaries, checks and merges.

Inputs: ``ratings(line_no, user_id, item_id, rating, rated_at)`` (one line of
the ratings file each; file order is ``line_no``), ``raters``, ``movies``,
``genres`` and ``occupations``.  A valid rating is 1..5.

Joins with the rater and movie lists are done after aggregating ratings to one
row per user or per movie, so the large side is combined map-side before any
shuffle and the join sizes follow the number of users and movies, not of
rating lines.  ``genres`` and ``occupations`` are fixed lists of about twenty
rows and are broadcast.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import utc_month_start_of_seconds
from tessera.operators.batches import append_batch, read_batches, read_written
from tessera.operators.relational import top_k
from tessera.plans.movies import FILM_DETAILS_SQL, film_details
from tessera.session import mark_written, save_mode, work_path
from tessera.sources import read_table


def is_valid() -> F.Column:
    """A usable rating: 1 to 5."""
    return F.col("rating").between(1, 5)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "ratings").where(is_valid())


def ratings_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored rating value (null a group, first), ascending."""
    return (table(spark, data_dir, "ratings").groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("rating").asc_nulls_first()))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample deviation of valid ratings per known movie, with its title."""
    per_movie = valid_ratings(spark, data_dir).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("std_rating"))
    movies = table(spark, data_dir, "movies").select("item_id", "title")
    return per_movie.join(movies, "item_id").select("item_id", "title", "n", "mean_rating", "std_rating")


def top_rated_movies(spark: SparkSession, data_dir: str, min_ratings: int = 50, k: int = 20) -> DataFrame:
    """The ``k`` best mean ratings among movies with at least ``min_ratings`` valid ratings."""
    stats = movie_rating_stats(spark, data_dir).where(F.col("n") >= min_ratings)
    return (stats.orderBy(F.col("mean_rating").desc(), F.col("n").desc(), F.col("item_id").asc()).limit(k)
            .select("item_id", "title", "n", "mean_rating"))


def top_rated_by_genre(spark: SparkSession, data_dir: str, min_ratings: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` best-rated movies of each genre among those with at least ``min_ratings`` valid ratings.

    Ties: more ratings, then smaller id.  Filtering on the row number lets
    Spark keep only the top ``k`` per genre in each task before the shuffle,
    so a genre holding most movies never sends them all to one task.
    """
    from pyspark.sql import Window

    stats = movie_rating_stats(spark, data_dir).where(F.col("n") >= min_ratings)
    pairs = movie_genre_pairs(table(spark, data_dir, "movies"), table(spark, data_dir, "genres"))
    order = Window.partitionBy("genre").orderBy(F.col("mean_rating").desc(), F.col("n").desc(),
                                                F.col("item_id").asc())
    return (stats.join(pairs.select("item_id", "genre"), "item_id")
            .withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select("genre", "rank", "item_id", "title", "n", "mean_rating"))


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` movies with the most rating lines, whatever the rating."""
    counts = table(spark, data_dir, "ratings").groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, "n", "item_id", k)


def movie_genre_pairs(movies: DataFrame, genres: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(item_id, *keep, genre_id, genre) for every set flag; the blank genre row never matches."""
    flags = (movies.select("item_id", *keep, F.posexplode("genre_flags").alias("genre_id", "flag"))
             .where(F.col("flag") == 1))
    named = genres.where(F.col("genre_id").isNotNull())
    return flags.join(F.broadcast(named), "genre_id").select("item_id", *keep, "genre_id", "genre")


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings count and mean per genre; a rating counts in every genre of its movie."""
    per_movie = valid_ratings(spark, data_dir).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    pairs = movie_genre_pairs(table(spark, data_dir, "movies"), table(spark, data_dir, "genres"))
    return (per_movie.join(pairs, "item_id").groupBy("genre")
            .agg(F.sum("_n").alias("n"), (F.sum("_s") / F.sum("_n")).alias("mean_rating")))


def _per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_ratings(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))


def clean_occupation(raters: DataFrame, occupations: DataFrame, unknown: str | None) -> DataFrame:
    """Add ``occupation_clean``: trimmed, lower-cased, and ``unknown`` when not a listed occupation."""
    listed = occupations.select(F.col("occupation").alias("_listed"))
    cleaned = raters.withColumn("_occ", F.lower(F.trim("occupation")))
    joined = cleaned.join(F.broadcast(listed), cleaned["_occ"] == listed["_listed"], "left")
    value = F.col("_listed") if unknown is None else F.coalesce(F.col("_listed"), F.lit(unknown))
    return joined.withColumn("occupation_clean", value).drop("_occ", "_listed")


def ratings_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, raters and mean rating per cleaned occupation ('unknown' when unlisted)."""
    raters = clean_occupation(table(spark, data_dir, "raters"), table(spark, data_dir, "occupations"), "unknown")
    return (_per_user(spark, data_dir).join(raters.select("user_id", "occupation_clean"), "user_id")
            .groupBy(F.col("occupation_clean").alias("occupation"))
            .agg(F.sum("_n").alias("n_ratings"), F.count(F.lit(1)).alias("n_raters"),
                 (F.sum("_s") / F.sum("_n")).alias("mean_rating")))


def clean_gender(c: F.Column) -> F.Column:
    g = F.upper(F.trim(c))
    return F.when(g.isin("M", "F"), g)


def ratings_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per cleaned gender ('U' when unknown) and ten-year age band."""
    raters = table(spark, data_dir, "raters").select(
        "user_id", F.coalesce(clean_gender(F.col("gender")), F.lit("U")).alias("gender"),
        (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"))
    return (_per_user(spark, data_dir).join(raters, "user_id")
            .groupBy("gender", "age_band")
            .agg(F.sum("_n").alias("n"), (F.sum("_s") / F.sum("_n")).alias("mean_rating")))


def rater_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: lines, distinct movies, mean valid rating, first and last rating time."""
    return (table(spark, data_dir, "ratings").groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("item_id").alias("n_movies"),
                 F.avg(F.when(is_valid(), F.col("rating"))).alias("mean_rating"),
                 F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at")))


def monthly_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and mean valid rating per UTC calendar month."""
    month = utc_month_start_of_seconds("rated_at")
    return (table(spark, data_dir, "ratings").groupBy(month.alias("month"))
            .agg(F.count(F.lit(1)).alias("n_lines"), F.avg(F.when(is_valid(), F.col("rating"))).alias("mean_rating")))


def release_year(title: F.Column) -> F.Column:
    """The four-digit year inside the last parentheses of a title, else null."""
    inside = F.regexp_extract(title, r"\(([^()]*)\)[^()]*$", 1)
    return F.when(inside.rlike(r"^[0-9]{4}$"), inside.cast("int"))


def movie_genres_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per movie and genre: trimmed title, release year and genre name."""
    movies = table(spark, data_dir, "movies").select("item_id", F.trim("title").alias("title"), "genre_flags")
    pairs = movie_genre_pairs(movies, table(spark, data_dir, "genres"), keep=("title",))
    return pairs.select("item_id", "title", release_year(F.col("title")).alias("release_year"), "genre_id", "genre")


def checked_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    raters = clean_occupation(table(spark, data_dir, "raters"), table(spark, data_dir, "occupations"), None)
    zip_ok = F.coalesce(F.col("zip").rlike(r"^[0-9]{5}$"), F.lit(False))
    out = raters.select(
        "user_id", clean_gender(F.col("gender")).alias("gender"),
        F.col("occupation_clean").alias("occupation"), "zip", zip_ok.alias("zip_ok"), "age")
    valid = (F.col("gender").isNotNull() & F.col("occupation").isNotNull() & F.col("age").isNotNull()
             & F.col("zip_ok"))
    return out.withColumn("valid", valid)


def validate_raters(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write valid raters to ``out_path/status=clean`` and the rest to ``out_path/status=quarantine``."""
    checked = checked_raters(spark, data_dir).withColumn(
        "status", F.when(F.col("valid"), "clean").otherwise("quarantine"))
    checked.write.mode(save_mode(out_path)).partitionBy("status").parquet(out_path)
    mark_written(out_path)
    return (spark.read.schema(checked.schema).parquet(out_path)
            .select("user_id", "gender", "occupation", "zip", "zip_ok", "valid"))


def raters_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rater demographics with validity flags; clean and quarantine tables written."""
    return validate_raters(spark, data_dir, work_path(spark, "raters-checked"))


def quarantine_reason(known_user: F.Column, known_item: F.Column) -> F.Column:
    return (F.when(F.col("rating").isNull(), "null_rating")
            .when(~is_valid(), "rating_out_of_range")
            .when(known_user.isNull(), "unknown_user")
            .when(known_item.isNull(), "unknown_item"))


def quarantine_ratings(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Check the rating lines (see ``write_checked_ratings``) and return the status and reason of each."""
    return write_checked_ratings(spark, data_dir, out_path).select("line_no", "status", "reason")


def write_checked_ratings(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write good rating lines to ``out_path/status=valid`` and bad ones, with a reason, to ``status=quarantined``."""
    ratings = table(spark, data_dir, "ratings")
    users = table(spark, data_dir, "raters").select("user_id", F.lit(True).alias("_u"))
    items = table(spark, data_dir, "movies").select("item_id", F.lit(True).alias("_i"))
    checked = (ratings.join(users, "user_id", "left").join(items, "item_id", "left")
               .withColumn("reason", quarantine_reason(F.col("_u"), F.col("_i")))
               .withColumn("status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined"))
               .select("line_no", "user_id", "item_id", "rating", "rated_at", "reason", "status"))
    checked.write.mode(save_mode(out_path)).partitionBy("status").parquet(out_path)
    mark_written(out_path)
    return spark.read.schema(checked.schema).parquet(out_path)


def ratings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and first failing check per rating line; clean and quarantine tables written."""
    return quarantine_ratings(spark, data_dir, work_path(spark, "ratings-checked"))


PAIR_SCHEMA = "user_id BIGINT, item_id BIGINT, rating INT, rated_at BIGINT, line_no BIGINT, n_lines BIGINT"


def latest_per_pair(lines: DataFrame, count: F.Column | None = None) -> DataFrame:
    """One row per (user, item): the line with the greatest (rated_at, line_no), and the line count (or ``count``)."""
    return (lines.groupBy("user_id", "item_id")
            .agg(F.max_by(F.struct("rating", "rated_at", "line_no"), F.struct("rated_at", "line_no")).alias("_l"),
                 (F.count(F.lit(1)) if count is None else count).alias("n_lines"))
            .select("user_id", "item_id", "_l.rating", "_l.rated_at", "_l.line_no", "n_lines"))


def merge_current_ratings(spark: SparkSession, target_path: str, batch_id: str, lines: DataFrame) -> None:
    """Upsert a batch of rating lines into the current-ratings table; merging it again changes nothing."""
    append_batch(latest_per_pair(lines), target_path, batch_id)


def read_current_ratings(spark: SparkSession, target_path: str) -> DataFrame:
    """One row per (user, item): the latest line of all batches and the number of lines."""
    batches = read_batches(spark, target_path, PAIR_SCHEMA, ["user_id", "item_id"])
    return latest_per_pair(batches, F.sum("n_lines"))


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per (user, movie), merged into a table keyed by the pair.

    The whole ratings table is merged as one batch named by its path, so a rerun
    or a restart after a stop leaves the current ratings unchanged.
    """
    target = work_path(spark, "current-ratings")
    merge_current_ratings(spark, target, f"ratings:{data_dir.rstrip('/')}", table(spark, data_dir, "ratings"))
    return read_current_ratings(spark, target)


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users per starting month and later month, and the users who started in that month."""
    months = table(spark, data_dir, "ratings").select(
        "user_id", utc_month_start_of_seconds("rated_at").alias("month")).distinct()
    started = months.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    active = started.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_users"))
    # All users of a cohort are active in its first month.
    return active.withColumn("cohort_users", F.max(F.when(F.col("month") == F.col("cohort"), F.col("active_users")))
                             .over(Window.partitionBy("cohort")))


MART_SCHEMA = ("user_id BIGINT, item_id BIGINT, rating INT, rated_at BIGINT, month DATE, age INT, gender STRING, "
               "occupation STRING, name STRING, release_year INT")
MART_COLUMNS = [field.split()[0] for field in MART_SCHEMA.split(", ")]


def build_ratings_mart(spark: SparkSession, data_dir: str, target_path: str, checked_path: str) -> DataFrame:
    """Write current valid ratings with rater and film details to ``target_path``, one folder per month.

    Checked lines go to ``checked_path``, the bad ones with their reason.  Every
    run adds a build of its own, and ``read_ratings_mart`` takes the last one.
    """
    checked = write_checked_ratings(spark, data_dir, checked_path)
    latest = latest_per_pair(checked.where("status = 'valid'"))
    raters = checked_raters(spark, data_dir).select("user_id", "age", "gender", "occupation")
    films = film_details(table(spark, data_dir, "movies")).select("item_id", "name", "release_year")
    mart = (latest.join(raters, "user_id").join(films, "item_id")
            .withColumn("month", utc_month_start_of_seconds("rated_at")).select(MART_COLUMNS))
    # Rows of a month are brought together; large months stay spread over several tasks.
    (mart.hint("rebalance", "month").withColumn("build", F.lit(time.time_ns()))
     .write.mode("append").partitionBy("build", "month").parquet(target_path))
    return read_ratings_mart(spark, target_path)


def read_ratings_mart(spark: SparkSession, target_path: str) -> DataFrame:
    """The last build of the analysis table."""
    builds = read_written(spark, target_path, f"{MART_SCHEMA}, build BIGINT")
    last = builds.agg(F.max("build")).first()[0]
    return builds.where(F.col("build") == F.lit(last)).select(MART_COLUMNS)


def ratings_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis table of current valid ratings."""
    return build_ratings_mart(spark, data_dir, work_path(spark, "ratings-mart"), work_path(spark, "ratings-checked"))


def sample_rows(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of its unique ``key``.

    The decision depends only on the key and the seed, so the sample is the
    same whatever the partitioning or the number of tasks.
    """
    scale = 1 << 40
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(scale))
    return df.where(draw < F.lit(int(fraction * scale)))


def ratings_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the rating lines."""
    return sample_rows(table(spark, data_dir, "ratings"), "line_no", fraction, seed)


def approx_movie_median_rating(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median of valid ratings per movie from mergeable quantile summaries; exact count."""
    return (valid_ratings(spark, data_dir).groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("rating", F.lit(0.5), accuracy).cast("int").alias("median")))


# Check SQL (DuckDB dialect).
RATINGS_HISTOGRAM_SQL = "SELECT rating, COUNT(*) AS n FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST"

MOVIE_RATING_STATS_SQL = """
SELECT r.item_id, m.title, COUNT(*) AS n, AVG(r.rating) AS mean_rating, STDDEV_SAMP(r.rating) AS std_rating
FROM ratings r JOIN movies m ON r.item_id = m.item_id
WHERE r.rating BETWEEN 1 AND 5 GROUP BY r.item_id, m.title
"""

TOP_RATED_MOVIES_SQL = f"""
SELECT item_id, title, n, mean_rating FROM ({MOVIE_RATING_STATS_SQL}) WHERE n >= 50
ORDER BY mean_rating DESC, n DESC, item_id LIMIT 20
"""

MOST_RATED_MOVIES_SQL = "SELECT item_id, COUNT(*) AS n FROM ratings GROUP BY item_id ORDER BY n DESC, item_id LIMIT 10"

_GENRE_PAIRS_SQL = """
SELECT m.item_id, g.genre_id, g.genre
FROM movies m, LATERAL (SELECT unnest(range(len(m.genre_flags))) AS gid) p
JOIN genres g ON g.genre_id = p.gid
WHERE m.genre_flags[p.gid + 1] = 1
"""

GENRE_RATING_SUMMARY_SQL = f"""
SELECT p.genre, COUNT(*) AS n, AVG(r.rating) AS mean_rating
FROM ratings r JOIN ({_GENRE_PAIRS_SQL}) p ON r.item_id = p.item_id
WHERE r.rating BETWEEN 1 AND 5 GROUP BY p.genre
"""

RATINGS_BY_OCCUPATION_SQL = """
SELECT COALESCE(o.occupation, 'unknown') AS occupation, COUNT(*) AS n_ratings,
       COUNT(DISTINCT r.user_id) AS n_raters, AVG(r.rating) AS mean_rating
FROM ratings r JOIN raters u ON r.user_id = u.user_id
LEFT JOIN occupations o ON lower(trim(u.occupation)) = o.occupation
WHERE r.rating BETWEEN 1 AND 5 GROUP BY 1
"""

RATINGS_BY_DEMOGRAPHICS_SQL = """
SELECT CASE WHEN upper(trim(u.gender)) IN ('M', 'F') THEN upper(trim(u.gender)) ELSE 'U' END AS gender,
       CAST(floor(u.age / 10) * 10 AS INTEGER) AS age_band, COUNT(*) AS n, AVG(r.rating) AS mean_rating
FROM ratings r JOIN raters u ON r.user_id = u.user_id
WHERE r.rating BETWEEN 1 AND 5 GROUP BY 1, 2
"""

RATER_ACTIVITY_SQL = """
SELECT user_id, COUNT(*) AS n_lines, COUNT(DISTINCT item_id) AS n_movies,
       AVG(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS mean_rating,
       MIN(rated_at) AS first_at, MAX(rated_at) AS last_at
FROM ratings GROUP BY user_id
"""

MONTHLY_RATING_VOLUME_SQL = """
SELECT CAST(date_trunc('month', to_timestamp(rated_at)) AS DATE) AS month, COUNT(*) AS n_lines,
       AVG(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS mean_rating
FROM ratings GROUP BY 1
"""

MOVIE_GENRES_EXPLODED_SQL = f"""
SELECT p.item_id, trim(m.title) AS title,
       CASE WHEN regexp_matches(regexp_extract(trim(m.title), '\\(([^()]*)\\)[^()]*$', 1), '^[0-9]{{4}}$')
            THEN CAST(regexp_extract(trim(m.title), '\\(([^()]*)\\)[^()]*$', 1) AS INTEGER) END AS release_year,
       p.genre_id, p.genre
FROM ({_GENRE_PAIRS_SQL}) p JOIN movies m ON m.item_id = p.item_id
"""

RATERS_VALIDATION_SQL = """
WITH c AS (
  SELECT u.user_id,
         CASE WHEN upper(trim(u.gender)) IN ('M', 'F') THEN upper(trim(u.gender)) END AS gender,
         o.occupation AS occupation, u.zip,
         COALESCE(regexp_matches(u.zip, '^[0-9]{5}$'), FALSE) AS zip_ok, u.age
  FROM raters u LEFT JOIN occupations o ON lower(trim(u.occupation)) = o.occupation)
SELECT user_id, gender, occupation, zip, zip_ok,
       gender IS NOT NULL AND occupation IS NOT NULL AND age IS NOT NULL AND zip_ok AS valid
FROM c
"""

RATINGS_QUARANTINE_SQL = """
WITH c AS (
  SELECT r.line_no,
         CASE WHEN r.rating IS NULL THEN 'null_rating'
              WHEN r.rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
              WHEN u.user_id IS NULL THEN 'unknown_user'
              WHEN m.item_id IS NULL THEN 'unknown_item' END AS reason
  FROM ratings r LEFT JOIN raters u ON r.user_id = u.user_id LEFT JOIN movies m ON r.item_id = m.item_id)
SELECT line_no, CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason FROM c
"""

LATEST_RATING_PER_PAIR_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, line_no DESC) AS rk,
                  COUNT(*) OVER (PARTITION BY user_id, item_id) AS n_lines
           FROM ratings)
SELECT user_id, item_id, rating, rated_at, line_no, n_lines FROM r WHERE rk = 1
"""

TOP_RATED_BY_GENRE_SQL = f"""
WITH s AS ({MOVIE_RATING_STATS_SQL}),
j AS (SELECT p.genre, s.item_id, s.title, s.n, s.mean_rating FROM s JOIN ({_GENRE_PAIRS_SQL}) p
      ON s.item_id = p.item_id WHERE s.n >= 50),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY genre ORDER BY mean_rating DESC, n DESC, item_id) AS rank FROM j)
SELECT genre, CAST(rank AS INTEGER) AS rank, item_id, title, n, mean_rating FROM r WHERE rank <= 5
"""

RATER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', make_timestamp(rated_at * 1000000)) AS DATE) AS month FROM ratings),
c AS (SELECT *, MIN(month) OVER (PARTITION BY user_id) AS cohort FROM m)
SELECT cohort, month, COUNT(*) AS active_users,
       (SELECT COUNT(DISTINCT user_id) FROM c d WHERE d.cohort = c.cohort) AS cohort_users
FROM c GROUP BY cohort, month
"""

RATINGS_MART_SQL = f"""
WITH v AS (SELECT r.*, ROW_NUMBER() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, line_no DESC) AS rk
           FROM ratings r WHERE rating BETWEEN 1 AND 5 AND user_id IN (SELECT user_id FROM raters)
             AND item_id IN (SELECT item_id FROM movies))
SELECT v.user_id, v.item_id, v.rating, v.rated_at,
       CAST(date_trunc('month', make_timestamp(v.rated_at * 1000000)) AS DATE) AS month, r.age,
       CASE WHEN upper(trim(r.gender)) IN ('M', 'F') THEN upper(trim(r.gender)) END AS gender,
       o.occupation, f.name, f.release_year
FROM v JOIN raters r USING (user_id) JOIN ({FILM_DETAILS_SQL}) f USING (item_id)
LEFT JOIN occupations o ON o.occupation = lower(trim(r.occupation))
WHERE v.rk = 1
"""
