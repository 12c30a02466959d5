"""Exchange with pandas and pandas-on-Spark frames.

Moving data to the driver is bounded on purpose: ``to_local`` refuses a
result larger than ``max_rows`` instead of silently truncating it, so callers
aggregate or filter on the cluster first.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

os.environ.setdefault("PYARROW_IGNORE_TIMEZONE", "1")


class TooManyRows(ValueError):
    """Raised when a result meant for the driver exceeds its row limit."""


def to_local(df: DataFrame, max_rows: int) -> pd.DataFrame:
    """Bring ``df`` to the driver as pandas (Arrow transfer) if it has at most ``max_rows`` rows."""
    local = df.limit(max_rows + 1).toPandas()
    if len(local) > max_rows:
        raise TooManyRows(f"result has more than {max_rows} rows; aggregate or filter it first")
    return local


def pandas_exchange(spark: SparkSession, pdf: pd.DataFrame, fn: Callable[[DataFrame], DataFrame],
                    max_rows: int, schema: str | None = None) -> pd.DataFrame:
    """Load a local frame into the cluster, transform it there and bring the result back."""
    frame = spark.createDataFrame(pdf, schema) if schema else spark.createDataFrame(pdf)
    return to_local(fn(frame), max_rows)


def to_indexed_frame(df: DataFrame, index_col: str):
    """A pandas-on-Spark frame indexed by ``index_col`` (no default sequence index)."""
    return df.pandas_api(index_col=index_col)


def from_indexed_frame(psdf, index_col: str) -> DataFrame:
    """Back to a Spark DataFrame, the index returned as column ``index_col``."""
    return psdf.to_spark(index_col=index_col)
