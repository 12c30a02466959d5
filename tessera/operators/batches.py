"""Tables that grow by named batches and can be loaded again after a stop.

Every batch is appended together with its name.  A batch that is loaded again,
wholly or in part, only repeats rows; readers keep one row per batch and key.
Nothing is overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, in any store the session can read."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``; empty if nothing was written yet."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def append_batch(rows: DataFrame, path: str, batch: str) -> None:
    """Append one batch; ``rows`` has each key once."""
    rows.withColumn(BATCH, F.lit(batch)).write.mode("append").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """One row per batch and key."""
    return read_written(spark, path, f"{schema}, {BATCH} STRING").dropDuplicates([BATCH, *keys]).drop(BATCH)
