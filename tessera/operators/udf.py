"""Routes for a caller's own Python: scalar, row-wise, batch and table functions.

Built-in expressions are the fast path and the jobs use them; these routes
exist for functions a caller supplies.  All of them move data to Python in
Arrow batches (``pandas_udf``, ``mapInPandas``, Arrow-backed UDFs and UDTFs),
never one pickled row at a time, and each batch is processed inside the task
that owns it, so results stay with their rows whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def series_transform(df: DataFrame, col: str, fn: Callable[[pd.Series], pd.Series], out: str,
                     return_type: str) -> DataFrame:
    """Add ``out = fn(series)`` where ``fn`` returns a series of the same length."""

    @pandas_udf(return_type)
    def run(s: pd.Series) -> pd.Series:
        result = fn(s)
        if len(result) != len(s):
            raise ValueError("a transform must return as many values as it gets")
        return result

    return df.withColumn(out, run(F.col(col)))


def series_apply(df: DataFrame, col: str, fn: Callable, out: str, return_type: str) -> DataFrame:
    """Add ``out = fn(value)`` for each value of ``col`` (nulls passed as None)."""

    @pandas_udf(return_type)
    def run(s: pd.Series) -> pd.Series:
        return s.astype(object).where(s.notna(), None).map(fn)

    return df.withColumn(out, run(F.col(col)))


def row_apply(df: DataFrame, fn: Callable[[dict], object], cols: list[str], out: str,
              return_type: str) -> DataFrame:
    """Add ``out = fn(row)`` where ``row`` maps each of ``cols`` to its value (None for null).

    The function sees whole rows, but rows travel to Python as Arrow record
    batches of a struct column, so the result is computed where the row lives
    and needs no join to be put back next to its key.
    """

    @pandas_udf(return_type)
    def run(rows: pd.DataFrame) -> pd.Series:
        records = rows.astype(object).where(rows.notna(), None).to_dict("records")
        return pd.Series([fn(r) for r in records], index=rows.index)

    return df.withColumn(out, run(F.struct(*[F.col(c) for c in cols])))


def batch_transform(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; it must return as many rows as it gets."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            result = fn(batch)
            if len(result) != len(batch):
                raise ValueError("a batch transform must return as many rows as it gets")
            yield result

    return df.mapInPandas(run, schema)


def batch_apply(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; it may return any number of rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def register_scalar(spark: SparkSession, name: str, fn: Callable, return_type: str) -> Callable[..., Column]:
    """Register a row-level Python function for SQL and ``selectExpr`` (Arrow-batched)."""
    wrapped = F.udf(fn, return_type, useArrow=True)
    spark.udf.register(name, wrapped)
    return wrapped


def register_table_function(spark: SparkSession, name: str, cls: type, return_type: str):
    """Register a Python table function (one input row to many output rows) for SQL."""
    table_fn = F.udtf(cls, returnType=return_type, useArrow=True)
    spark.udtf.register(name, table_fn)
    return table_fn
