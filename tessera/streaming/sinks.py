"""Where running aggregates are kept: every epoch appends the keys it changed.

Spark repeats an epoch with the same rows if it stopped before its checkpoint
was complete.  The repeated rows change nothing, since readers take the latest
epoch of each key (a null key is a group of its own).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.batches import exists, read_written

EPOCH = "_epoch"


def refuse_taken_target(spark: SparkSession, checkpoint: str, target: str) -> None:
    """Raise if ``target`` has data but ``checkpoint`` is new: epochs would start again and be taken for repeated ones."""
    if exists(spark, target) and not exists(spark, f"{checkpoint}/metadata"):
        raise ValueError(f"{target} is written by a query with another checkpoint than {checkpoint}")


def append_epoch(batch: DataFrame, epoch: int, path: str) -> None:
    batch.withColumn(EPOCH, F.lit(epoch).cast("bigint")).write.mode("append").parquet(path)


def latest_rows(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The current row of each key."""
    rows = read_written(spark, path, f"{schema}, {EPOCH} BIGINT")
    values = [c for c in rows.columns if c not in (*keys, EPOCH)]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), EPOCH).alias("latest"))
    return latest.select(*keys, *(F.col("latest")[c].alias(c) for c in values))
