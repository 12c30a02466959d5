"""Embeddings inside tasks: Arrow batches as NumPy matrices, and exact totals over all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HALF = 62


def common_length(vectors: DataFrame, column: str = "embedding") -> int:
    """The length that most vectors have, the larger one on a tie; 0 without vectors."""
    sizes = vectors.groupBy(F.size(column).alias("length")).count().filter("length > 0")
    row = sizes.orderBy(F.desc("count"), F.desc("length")).first()
    return row.length if row else 0


def matrices(batches: Iterable[pa.RecordBatch], length: int,
             column: str = "embedding") -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of each batch whose vector has this length and only finite entries, and these vectors as doubles."""
    for batch in batches:
        batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(column)), length), False))
        flat = batch.column(column).flatten().cast(pa.float64())
        values = flat.to_numpy(zero_copy_only=False).reshape(-1, length)
        finite = np.isfinite(values).all(axis=1)
        yield batch.filter(pa.array(finite)), values[finite]


def add_up(rows: DataFrame, totals_of: Callable[[pa.RecordBatch], np.ndarray]) -> list[int]:
    """Add up, over all batches, the whole numbers that ``totals_of`` returns for each.

    Totals are exact at any size: tasks add Python integers and send them in two
    halves.  The driver gets one number per place, whatever the number of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(totals_of(batch).astype(object) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({
                "place": np.arange(len(total), dtype=np.int32), "high": pa.array(list(total >> _HALF), pa.int64()),
                "low": pa.array(list(total & ((1 << _HALF) - 1)), pa.int64())})

    sums = (rows.mapInArrow(run, "place int, high long, low long").groupBy("place")
            .agg(*(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low"))).orderBy("place").collect())
    return [(int(row.high) << _HALF) + int(row.low) for row in sums]
