"""Heavy hitters with bounded memory: mergeable Misra-Gries summaries.

Each task folds its Arrow batches into a summary of at most ``capacity``
counters (exact counts of a batch are merged in, then every counter is
lowered by the ``capacity + 1``-th largest value and non-positive ones are
dropped).  A summary under-counts an item by at most ``rows / (capacity + 1)``.
Summaries of all tasks are summed with a ``groupBy`` (the under-count of the
sum is at most ``total / (capacity + 1)``).  Memory per task is bounded by
``capacity`` plus one batch, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    lowered = counts - cut
    return lowered[lowered > 0]


def misra_gries(df: DataFrame, col: str, capacity: int = 1000) -> DataFrame:
    """(item, est) with ``f - total/(capacity+1) <= est <= f`` for every item of ``col``.

    Items missing from the result have ``f <= total / (capacity + 1)``.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[col].dropna().value_counts()
            summary = _reduce(summary.add(counts, fill_value=0).astype("int64"), capacity)
        yield pd.DataFrame({"item": summary.index.astype(str), "est": summary.values.astype("int64")})

    partial = df.select(col).mapInPandas(summarize, "item STRING, est BIGINT")
    return partial.groupBy("item").agg(F.sum("est").alias("est"))
