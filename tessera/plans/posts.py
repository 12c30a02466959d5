"""Hashtags of short social posts.

Input: ``posts(post_id, posted_at, text)``.  A hashtag is ``#`` followed by
Unicode letters, digits or underscores, matched left to right without overlap
and without a word boundary, so ``a#b`` gives ``#b`` and ``##x`` gives
``#x``.  Extraction is the built-in ``regexp_extract_all`` exploded (a
``Generate`` node, no Python worker); the same logic is also registered as SQL
functions ``extract_hashtags`` (table) and ``count_hashtags`` (scalar).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import HASHTAG, hashtag_count, hashtags, utc_date
from tessera.operators.sketches import misra_gries
from tessera.operators.udf import register_scalar, register_table_function
from tessera.session import checkpointed
from tessera.sources import read_table, sql_over_views


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def register_hashtag_functions(spark: SparkSession) -> None:
    """Register ``extract_hashtags(text)`` (table) and ``count_hashtags(text)`` (scalar) as SQL functions."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION extract_hashtags(t STRING) "
        "RETURNS TABLE (hashtag STRING) "
        f"RETURN SELECT explode(regexp_extract_all(t, r'{HASHTAG}', 0)) AS hashtag")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION count_hashtags(t STRING) RETURNS INT "
        f"RETURN CAST(coalesce(regexp_count(t, r'{HASHTAG}'), 0) AS INT)")


def occurrences(posts_df: DataFrame) -> DataFrame:
    """One row per hashtag occurrence: the post's columns plus ``hashtag``."""
    return posts_df.select("*", F.explode(hashtags("text")).alias("hashtag"))


def post_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, text, hashtag) per occurrence, through the table function joined laterally."""
    register_hashtag_functions(spark)
    return sql_over_views(
        spark,
        "SELECT p.post_id, p.text, h.hashtag FROM posts_view p, LATERAL extract_hashtags(p.text) h",
        posts_view=posts(spark, data_dir))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags per post, 0 for null, empty or tagless text."""
    return posts(spark, data_dir).select("post_id", "text", hashtag_count("text").alias("num_hashtags"))


def hashtag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses and distinct posts per case-sensitive hashtag, most used first."""
    return (occurrences(posts(spark, data_dir)).groupBy("hashtag")
            .agg(F.count(F.lit(1)).alias("uses"), F.count_distinct("post_id").alias("n_posts"))
            .orderBy(F.col("uses").desc(), F.col("hashtag").asc()))


def daily_tag_uses(posts_df: DataFrame) -> DataFrame:
    return (occurrences(posts_df)
            .groupBy(utc_date("posted_at").alias("day"), F.lower("hashtag").alias("tag"))
            .agg(F.count(F.lit(1)).alias("uses")))


def hashtag_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses per UTC day and lower-cased tag."""
    return daily_tag_uses(posts(spark, data_dir))


def trending_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` tags of each day whose uses rose most over a daily share of the seven days before."""
    uses = hashtag_daily_trend(spark, data_dir).withColumn("date", F.unix_date("day"))
    week = Window.partitionBy("tag").orderBy("date").rangeBetween(-7, -1)
    rising = (uses.withColumn("week_before", F.coalesce(F.sum("uses").over(week), F.lit(0)))
              .withColumn("rise", 7 * F.col("uses") - F.col("week_before")).where("rise > 0"))
    best = Window.partitionBy("day").orderBy(F.desc("rise"), "tag")
    return (rising.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("day", "rank", "tag", "uses", "week_before", "rise"))


def distinct_tags(text: str | None) -> list[str]:
    """The different lower-cased hashtags of a text, in order."""
    return sorted({tag.lower() for tag in re.findall(r"#\w+", text or "")})


class Pairs:
    """Table function: every pair of an ordered list."""

    def eval(self, items: list[str]) -> Iterator[tuple[str, str]]:
        yield from combinations(items, 2)


def hashtags_together(spark: SparkSession, data_dir: str, tags: Callable[[str | None], list[str]] = distinct_tags,
                      pairs: type = Pairs) -> DataFrame:
    """Posts per pair of hashtags used together, by a caller's scalar and table functions in SQL."""
    register_scalar(spark, "distinct_tags", tags, "array<string>")
    register_table_function(spark, "tag_pairs", pairs, "tag_a string, tag_b string")
    return sql_over_views(
        spark,
        """SELECT tag_a, tag_b, count(*) AS n_posts
           FROM (SELECT distinct_tags(text) AS tags FROM posts_view WHERE text LIKE '%#%#%') p, LATERAL tag_pairs(p.tags)
           GROUP BY tag_a, tag_b""",
        posts_view=posts(spark, data_dir))


def approx_top_hashtags(spark: SparkSession, data_dir: str, k: int = 10, share: float = 0.01,
                        error: float = 0.005) -> DataFrame:
    """The heaviest hashtags with bounded memory per task.

    A Misra-Gries pass (``capacity`` counters, under-count at most
    ``error * total``) gives candidates: the top ``k`` estimates plus every
    hashtag whose estimate reaches ``(share - error) * total``; there are at
    most ``k + 1 / (share - error)`` of them.  A second pass counts the
    candidates exactly (a broadcast semi-join against that bounded list), so
    every hashtag above ``share`` is found and its count is exact.  The first
    pass also counts all occurrences (observed metrics), and its small summary
    is checkpointed, so the posts are read twice in all.
    """
    from pyspark.sql import Observation

    if share <= error:
        raise ValueError("share must exceed error to bound the candidate list")
    occ = occurrences(posts(spark, data_dir)).select("hashtag")
    seen = Observation("occurrences")
    capacity = int(1 / error)
    summary = checkpointed(misra_gries(occ.observe(seen, F.count(F.lit(1)).alias("n")), "hashtag", capacity))
    total = 0 if summary.isEmpty() else seen.get["n"]
    floor = (share - error) * total
    best = summary.orderBy(F.col("est").desc(), F.col("item").asc()).limit(k)
    heavy = summary.where(F.col("est") >= F.lit(floor))
    candidates = best.unionByName(heavy).select(F.col("item").alias("hashtag")).distinct()
    exact = (occ.join(F.broadcast(candidates), "hashtag", "left_semi")
             .groupBy("hashtag").agg(F.count(F.lit(1)).alias("est_uses")))
    return exact.orderBy(F.col("est_uses").desc(), F.col("hashtag").asc()).limit(k)


# Check SQL (DuckDB dialect).
_OCCURRENCES_SQL = r"""
SELECT post_id, posted_at, text, unnest(regexp_extract_all(text, '#[\p{L}\p{N}_]+')) AS hashtag
FROM posts WHERE text IS NOT NULL
"""

POST_HASHTAGS_SQL = f"SELECT post_id, text, hashtag FROM ({_OCCURRENCES_SQL})"

HASHTAG_COUNTS_SQL = r"""
SELECT post_id, text,
       CAST(COALESCE(len(regexp_extract_all(text, '#[\p{L}\p{N}_]+')), 0) AS INTEGER) AS num_hashtags
FROM posts
"""

HASHTAG_TOTALS_SQL = f"""
SELECT hashtag, COUNT(*) AS uses, COUNT(DISTINCT post_id) AS n_posts FROM ({_OCCURRENCES_SQL})
GROUP BY hashtag ORDER BY uses DESC, hashtag
"""

HASHTAGS_TOGETHER_SQL = f"""
WITH t AS (SELECT DISTINCT post_id, lower(replace(hashtag, 'İ', 'i' || chr(775))) AS tag FROM ({_OCCURRENCES_SQL}))
SELECT a.tag AS tag_a, b.tag AS tag_b, COUNT(*) AS n_posts
FROM t a JOIN t b ON a.post_id = b.post_id AND a.tag < b.tag GROUP BY 1, 2
"""

TRENDING_HASHTAGS_SQL = f"""
WITH u AS (SELECT CAST(posted_at AS DATE) AS day, lower(replace(hashtag, 'İ', 'i' || chr(775))) AS tag, COUNT(*) AS uses
           FROM ({_OCCURRENCES_SQL}) GROUP BY 1, 2),
w AS (SELECT *, CAST(COALESCE(SUM(uses) OVER (PARTITION BY tag ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING
                                              AND INTERVAL 1 DAY PRECEDING), 0) AS BIGINT) AS week_before FROM u),
r AS (SELECT *, 7 * uses - week_before AS rise, ROW_NUMBER() OVER (PARTITION BY day ORDER BY 7 * uses - week_before DESC, tag) AS rank
      FROM w WHERE 7 * uses > week_before)
SELECT day, CAST(rank AS INTEGER) AS rank, tag, uses, week_before, rise FROM r WHERE rank <= 10
"""
