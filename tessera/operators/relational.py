"""Small relational steps shared by the jobs.

Each is a thin, named composition of DataFrame calls so that jobs read like
their description; Catalyst sees ordinary ``Aggregate``/``Sort``/``Limit``
nodes (a sort followed by a limit plans as ``TakeOrderedAndProject``, a
per-task top-k with one small merge).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, key: str | Sequence[str], k: int = 10,
          ascending_key_nulls_first: bool = True) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``key`` ascending."""
    keys = [key] if isinstance(key, str) else list(key)
    key_order = [F.col(c).asc_nulls_first() if ascending_key_nulls_first else F.col(c).asc_nulls_last()
                 for c in keys]
    return df.orderBy(F.col(measure).desc_nulls_last(), *key_order).limit(k)
