"""How visitors move through the site: page ranks over the moves between pages.

Input: ``access_log``.  A move leads from a request to the next one of the same
visit when the pages differ.  Visits end after 30 idle minutes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.weblog import requests, with_utc_time
from tessera.session import checkpointed

# Moves from one page that one task handles.
MOVES_PER_SLICE = 1_000_000
ROUNDS_PER_CHECKPOINT = 5


def page_moves(timed: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = 3600) -> DataFrame:
    """``(source, endpoint, moves)`` between different pages.

    Requests follow each other inside (client, time chunk) slices, so a very busy
    client is spread over many tasks; the last request of a slice and the first
    of the client's next one are then paired from one row per slice.
    """
    seconds = F.unix_seconds("ts")
    visits = timed.select("ip_address", F.floor(seconds / chunk_seconds).alias("chunk"),
                          F.struct(seconds.alias("at"), "line_no", "endpoint").alias("request"))
    inside = visits.select(F.lag("request").over(Window.partitionBy("ip_address", "chunk").orderBy("request"))
                           .alias("before"), "request")
    ends = visits.groupBy("ip_address", "chunk").agg(F.min("request").alias("request"), F.max("request").alias("last"))
    between = ends.select(F.lag("last").over(Window.partitionBy("ip_address").orderBy("chunk")).alias("before"), "request")
    return (inside.unionByName(between)
            .where((F.col("request.at") - F.col("before.at") <= gap_seconds)
                   & (F.col("request.endpoint") != F.col("before.endpoint")))
            .groupBy(F.col("before.endpoint").alias("source"), F.col("request.endpoint").alias("endpoint"))
            .agg(F.count(F.lit(1)).alias("moves")))


def rank_pages(pages: DataFrame, moves: DataFrame, rounds: int = 20, follow: float = 0.85) -> DataFrame:
    """``(endpoint, moves_in, page_rank)``; pages without moves from them share their rank among all.

    ``pages`` has each ``endpoint`` once.  Every page starts with the same amount,
    and each round passes what arrived in the last one along the moves.  The rank
    is a weighted sum of what arrived in each round; the weights follow from how
    much reached pages without moves from them.

    The moves stay where they are, by source, and only amounts are exchanged.
    A page with very many moves is cut into slices that lie in different tasks.
    """
    arriving = moves.groupBy("endpoint").agg(F.sum("moves").alias("moves_in"))
    leaving = moves.groupBy(F.col("source").alias("endpoint")).agg(
        F.sum("moves").alias("out"), F.ceil(F.count(F.lit(1)) / MOVES_PER_SLICE).cast("int").alias("slices"))
    pages = checkpointed(pages.join(arriving, "endpoint", "left").join(leaving, "endpoint", "left").select(
        "endpoint", F.coalesce("moves_in", F.lit(0)).alias("moves_in"), "out", F.coalesce("slices", F.lit(0)).alias("slices")))
    n = pages.count()
    if not n:
        return pages.select("endpoint", "moves_in", F.lit(0.0).alias("page_rank"))
    sources = pages.select(F.col("endpoint").alias("source"), "out", F.col("slices").alias("source_slices"))
    steps = (moves.join(sources, "source").join(pages.select("endpoint", "slices"), "endpoint")
             .select("source", F.expr("pmod(xxhash64(endpoint), source_slices)").cast("int").alias("slice"), "endpoint",
                     "slices", (F.col("moves") / F.col("out")).alias("share"))
             .repartition(int(moves.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "slice").persist())

    amounts = pages.select(F.lit(0).alias("round"), "endpoint", "slices", F.lit(1 / n).alias("amount"))
    parts = [amounts]
    for first in range(1, rounds + 1, ROUNDS_PER_CHECKPOINT):
        last = min(first + ROUNDS_PER_CHECKPOINT - 1, rounds)
        passed = []
        for number in range(first, last + 1):
            leaving = amounts.where("slices > 0").select(
                F.col("endpoint").alias("source"), F.explode(F.expr("sequence(0, slices - 1)")).alias("slice"), "amount")
            amounts = (steps.join(leaving, ["source", "slice"]).groupBy("endpoint")
                       .agg(F.max("slices").alias("slices"), (follow * F.sum(F.col("amount") * F.col("share"))).alias("amount"))
                       .select(F.lit(number).alias("round"), "endpoint", "slices", "amount"))
            passed.append(amounts)
        parts.append(checkpointed(reduce(DataFrame.unionByName, passed)))
        amounts = parts[-1].where(F.col("round") == last)
    steps.unpersist()

    arrived = reduce(DataFrame.unionByName, parts)
    at_ends = {row["round"]: row["amount"] for row in
               arrived.where("slices = 0").groupBy("round").agg(F.sum("amount").alias("amount")).collect()}
    weights = [1.0]
    for _ in range(rounds):
        ended = sum(weight * at_ends.get(number, 0.0) for number, weight in enumerate(weights))
        weights.insert(0, 1 - follow + follow * ended)
    weight = F.array(*map(F.lit, weights))[F.col("round")]
    ranks = arrived.groupBy("endpoint").agg(F.sum(F.col("amount") * weight).alias("page_rank"))
    return pages.join(ranks, "endpoint").select("endpoint", "moves_in", "page_rank")


def site_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every requested page by how visitors move between pages."""
    timed = checkpointed(with_utc_time(requests(spark, data_dir)).select("ip_address", "ts", "line_no", "endpoint"))
    return rank_pages(timed.select("endpoint").distinct(), checkpointed(page_moves(timed)))
