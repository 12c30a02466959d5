"""A broadcast filter of fixed size, so that joins with a few keys don't move all rows.

Keys are marked in a bitmap, which takes 8 MB however many there are.  Rows whose
place isn't marked surely have none of the keys.  The others may have one, and more
of them do without having one the more keys there are; an exact join sorts them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def split_by_keys(rows: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that may have, in the whole numbers of ``column``, one of the ``keys`` (a table with one column), and the rest."""
    marked = keys.select(F.pmod(F.col(keys.columns[0]), F.lit(BITS)).alias("place"))
    bitmap = marked.groupBy(F.bitmap_bucket_number("place").alias("_bitmap_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bitmap_bits"))
    place = F.pmod(F.col(f"`{column}`"), F.lit(BITS))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bitmap_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    joined = rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(place) == F.col("_bitmap_bucket"), "left")
    may = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return tuple(joined.filter(side).drop("_bitmap_bucket", "_bitmap_bits") for side in (may, ~may))


def possibly_in(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows that may have one of the ``keys``."""
    return split_by_keys(rows, column, keys)[0]
