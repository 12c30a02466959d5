"""Prepare a documents table for training: clean it, then turn it into tokens.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that are
left, with the same columns; the last adds the token ids.  Results are written
as Parquet between stages, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_pairs, contamination, near_duplicates, personal_data, toxicity
from tessera.llm.bitmaps import split_by_keys
from tessera.session import stored, work_path
from tessera.sources import read_table

def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column has it."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of the threshold or more."""
    model = toxicity.learn(docs, read_table(spark, data_dir, "labels"))
    name = free_name(docs, "toxicity score")
    return toxicity.score(docs, model, name).filter(F.col(name) < toxicity.THRESHOLD).drop(name)


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """Name each row by its id and text, as ids can be missing or shared by different texts; also returns the new column."""
    key = free_name(docs, "row key")
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def settle(keyed: DataFrame, key: str, decisions: DataFrame) -> DataFrame:
    """Drop the rows that ``decisions`` (``key``, kept or not) reject, and keep one row of each key that they accept.

    Rows without a decision stay as they are; they aren't moved.
    """
    columns = [F.col(f"`{c}`") for c in keyed.columns if c != key]
    verdict = free_name(keyed, "kept")
    decisions = stored(decisions.toDF(key, verdict), "decisions")
    unclear, clear = split_by_keys(keyed, key, decisions.select(key))
    judged = unclear.join(decisions, key, "left")
    return reduce(DataFrame.union, (rows.select(columns) for rows in (
        clear, judged.filter(F.col(verdict).isNull()), judged.filter(F.col(verdict)).dropDuplicates([key]))))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id.

    Rows without an id rank last.  Blank texts have no near duplicates, but rows
    that repeat both id and text count as one.
    """
    keyed, key = with_row_keys(docs)
    grouped = near_duplicates.group_documents(keyed.select(F.col(key).alias("doc_id"), "text"))
    ids = keyed.groupBy(F.col(key).alias("key")).agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    members = ids.join(grouped.select(F.col("doc_id").alias("key"), "component_id").distinct(), "key")
    rank = F.struct(F.col("id").isNull(), "id", "key")
    groups = members.groupBy("component_id").agg(F.min_by("key", rank).alias("first"), F.sum("copies").alias("size"))
    crowded = members.join(groups.filter("size > 1"), "component_id")
    return settle(keyed, key, crowded.select("key", F.col("key") == F.col("first")))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that hold a passage of a benchmark item, with or without an id."""
    keyed, key = with_row_keys(docs)
    found = contamination.find_contamination(keyed.select(F.col(key).alias("doc_id"), "text"),
                                             read_table(spark, data_dir, "benchmark"))
    return settle(keyed, key, found.filter("n_hit > 0").select("doc_id", F.lit(False)).distinct())


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return personal_data.mask_personal_data(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each text, and whether decoding them gives the text back."""
    ranks = byte_pairs.read_ranks(os.path.join(byte_pairs.tokenizer_dir(), byte_pairs.RANK_FILE))
    own = free_name(docs, "decoded")
    decoded = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs.withColumnRenamed("decoded", own), ranks), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.withColumn("round_trip", same).drop("decoded").withColumnRenamed(own, "decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmarks),
    ("personal data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the tokenised documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
