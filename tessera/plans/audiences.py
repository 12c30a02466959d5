"""Audiences: raters grouped by their taste in genres.

A rater's profile is the share of each genre among the movies they rated.
k-means runs over the different profiles, weighted by their number of raters.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import ratings as rating_jobs
from tessera.plans.recommend import current_valid_ratings
from tessera.session import stored, work_path

GENRES = 19

# A fit may leave a segment without members; then the next start is tried.
STARTS = [("k-means||", 1), *(("random", seed) for seed in range(2, 8))]


def genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, profile) from current valid ratings of listed movies."""
    movies = rating_jobs.table(spark, data_dir, "movies").select("item_id", "genre_flags")
    shares = [F.avg(F.when(F.get("genre_flags", F.lit(i)) == 1, 1.0).otherwise(0.0)) for i in range(GENRES)]
    return current_valid_ratings(spark, data_dir).join(movies, "item_id").groupBy("user_id").agg(F.array(*shares).alias("profile"))


def fit_segments(weighted: DataFrame, k: int) -> KMeansModel:
    """Centres for (features, users) with more than ``k`` different features: the first fit that fills all segments."""
    best, filled = None, 0
    for start, seed in STARTS:
        model = KMeans(k=k, initMode=start, seed=seed, maxIter=100, tol=1e-4, weightCol="users").fit(weighted)
        members = sum(size > 0 for size in model.summary.clusterSizes)
        if members > filled:
            best, filled = model, members
        if filled == k:
            break
    return best


def segments_of(profiles: DataFrame, k: int) -> DataFrame:
    """Add ``segment``, 1 to ``k``; up to ``k`` different profiles are a segment each."""
    weighted = stored(profiles.groupBy("profile").agg(F.count(F.lit(1)).cast("double").alias("users")), "genre-profiles")
    few = weighted.select("profile").limit(k + 1).collect()
    if len(few) <= k:
        numbered = [(row.profile, number) for number, row in enumerate(few, 1)]
        return profiles.join(profiles.sparkSession.createDataFrame(numbered, "profile ARRAY<DOUBLE>, segment INT"), "profile")
    features = array_to_vector("profile").alias("features")
    model = fit_segments(weighted.select(features, "users"), k)
    return model.transform(profiles.select("*", features)).withColumn("segment", F.col("prediction") + 1).drop("features", "prediction")


def rater_segments(spark: SparkSession, data_dir: str, k: int = 8, centres_path: str | None = None) -> DataFrame:
    """The audience of every rater; writes (segment, users, centre), the mean profiles, to ``centres_path``."""
    assigned = stored(segments_of(stored(genre_profiles(spark, data_dir), "rater-profiles"), k), "rater-segments")
    means = [F.avg(F.get("profile", F.lit(i))) for i in range(GENRES)]
    (assigned.groupBy("segment").agg(F.count(F.lit(1)).alias("users"), F.array(*means).alias("centre"))
     .write.parquet(centres_path or work_path(spark, "segment-centres")))
    return assigned.select("user_id", "segment")
