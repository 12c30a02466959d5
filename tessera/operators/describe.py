"""Summary statistics: count, mean, sample deviation, extremes and quartiles.

Exact quartiles are the smallest stored value ``v`` with at least ``q * n``
values ``<= v`` (no interpolation).  They come from one histogram of the values
of all columns, combined before the shuffle, whose running counts are taken over
ranges of values.  Approximate quartiles use ``percentile_approx`` summaries.
Either way the number of jobs doesn't depend on the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordinals import values_before

QUARTILES = (0.25, 0.5, 0.75)
SCHEMA = ("column_name STRING, n BIGINT, mean DOUBLE, std DOUBLE, min DOUBLE, p25 DOUBLE, "
          "p50 DOUBLE, p75 DOUBLE, max DOUBLE")


def exact_quantiles(df: DataFrame, cols: Sequence[str], totals: dict[str, int],
                    probs: Sequence[float] = QUARTILES) -> dict[str, list[float]]:
    """Exact, non-interpolated quantiles of each of the numeric ``cols``; ``totals`` has their numbers of values."""
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in cols)))
    counts = (df.select(values.alias("cell")).select("cell.name", "cell.value").where("value is not null")
              .groupBy("name", "value").agg(F.count(F.lit(1)).alias("n")))
    running = values_before(counts, "value", ["name"])
    total = F.create_map(*(F.lit(x) for c in cols for x in (c, totals[c])))[F.col("name")]
    reached = F.col("before") + F.col("n")
    found = running.groupBy("name").agg(*(F.min(F.when(reached >= p * total, F.col("value"))) for p in probs)).collect()
    return {row[0]: list(row[1:]) for row in found}


def describe_numeric(df: DataFrame, cols: Sequence[str], exact: bool = True,
                     accuracy: int = 10000) -> DataFrame:
    """One row per column: column_name, n, mean, std, min, p25, p50, p75, max (doubles)."""
    measures = []
    for c in cols:
        x = F.col(c).cast("double")
        quartiles = F.lit(None) if exact else F.percentile_approx(x, F.array(*map(F.lit, QUARTILES)), accuracy)
        measures.append(F.struct(F.count(x), F.avg(x), F.stddev_samp(x), F.min(x), F.max(x), quartiles).alias(c))
    stats = df.agg(*measures).first().asDict()
    found = exact_quantiles(df, cols, {c: stats[c][0] for c in cols}) if exact else {c: stats[c][5] for c in cols}
    rows = []
    for c in cols:
        n, mean, deviation, low, high, _ = stats[c]
        quartiles = [None if q is None else float(q) for q in found.get(c) or [None] * len(QUARTILES)]
        rows.append((c, n, mean, deviation, low, *quartiles, high))
    return df.sparkSession.createDataFrame(rows, SCHEMA)
