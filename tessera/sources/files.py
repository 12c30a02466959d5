"""Text and CSV sources, and SQL over named views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: ``value string``."""
    return spark.read.text(path)


def parse_delimited(lines: DataFrame, sep: str, fields: Sequence[tuple[str, str]],
                    column: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """The columns ``keep`` and the fields of each line, split on the literal ``sep`` and cast by position.

    ``fields`` lists (name, type) for the leading positions; extra fields are
    ignored, a missing field or one that does not parse becomes null.  No
    quoting rules apply, unlike the CSV reader.
    """
    import re

    parts = F.split(F.col(column), re.escape(sep))
    return lines.select(*keep, *[F.get(parts, i).try_cast(t).alias(name) for i, (name, t) in enumerate(fields)])


def parse_whitespace(lines: DataFrame, fields: Sequence[tuple[str, str]], column: str = "value",
                     keep: Sequence[str] = ()) -> DataFrame:
    """The columns ``keep`` and fields separated by runs of whitespace (tabs or spaces), cast by position."""
    parts = F.split(F.trim(F.regexp_replace(F.col(column), r"[\t\n\r\f\x0B ]+", " ")), " ")
    return lines.select(*keep, *[F.get(parts, i).try_cast(t).alias(name) for i, (name, t) in enumerate(fields)])


def read_csv_declared(spark: SparkSession, path: str, schema: str, sep: str = ",",
                      header: bool = False) -> DataFrame:
    """Read CSV with a declared schema.

    Mode stays PERMISSIVE: a field that does not parse becomes null and a row
    keeps its leading fields when it is short.  Extra trailing fields are
    ignored as long as the declared schema is the prefix the caller wants.
    """
    return (spark.read.schema(schema)
            .option("sep", sep)
            .option("header", str(header).lower())
            .option("mode", "PERMISSIVE")
            .option("enforceSchema", "true")
            .csv(path))


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read CSV with a header line and column types inferred from the values.

    Inference costs an extra pass over the files; jobs that run on a schedule
    should prefer ``read_csv_declared``.
    """
    return (spark.read.option("header", "true").option("inferSchema", "true")
            .option("sep", sep).csv(path))


def sql_over_views(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword DataFrame as a temporary view and run ``text``."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(text)
