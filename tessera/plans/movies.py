"""The film list: clean names, years and release dates, and one main id per film.

Input: ``movies(item_id, title, release_date)``.  The cleaning rules are plain
Python functions, and a caller can pass others; they run on Arrow batches.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.udf import series_apply, series_transform
from tessera.session import stored
from tessera.sources import read_table

MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def film_names(titles: pd.Series) -> pd.Series:
    """Titles without a year in parentheses at the end and without surrounding spaces."""
    return titles.str.strip(" ").str.replace(r"\([0-9]{4}\)\Z", "", regex=True).str.strip(" ")


def film_year(title: str | None) -> int | None:
    """The year in parentheses at the end of a title."""
    found = re.search(r"\(([0-9]{4})\)\Z", (title or "").strip(" "))
    return int(found[1]) if found else None


def release_day(text: str | None) -> datetime.date | None:
    """A date written like 01-Jan-1995; None for other forms and for days that don't exist."""
    found = re.fullmatch(r"([0-9]{2})-([A-Z][a-z]{2})-([0-9]{4})", text or "")
    if not found or found[2] not in MONTHS:
        return None
    try:
        return datetime.date(int(found[3]), MONTHS.index(found[2]) + 1, int(found[1]))
    except ValueError:
        return None


def film_details(movies: DataFrame, names: Callable[[pd.Series], pd.Series] = film_names,
                 year: Callable[[str | None], int | None] = film_year,
                 day: Callable[[str | None], datetime.date | None] = release_day) -> DataFrame:
    """``(item_id, name, release_year, released)`` of every film.

    ``names`` gets whole columns of titles, ``year`` a title and ``day`` a release date as written.
    """
    named = series_transform(movies.select("item_id", "title", "release_date"), "title", names, "name", "string")
    dated = series_apply(named, "title", year, "release_year", "int")
    return series_apply(dated, "release_date", day, "released", "date").select(
        "item_id", "name", "release_year", "released")


def with_main_id(films: DataFrame) -> DataFrame:
    """Add ``main_id``, the smallest id among the films with the same name and year."""
    main = films.groupBy(F.col("name").alias("_name"), F.col("release_year").alias("_year")).agg(
        F.min("item_id").alias("main_id"))
    same = F.col("name").eqNullSafe(F.col("_name")) & F.col("release_year").eqNullSafe(F.col("_year"))
    return films.join(main, same).drop("_name", "_year")


def movies_load_clean(spark: SparkSession, data_dir: str, **rules: Callable) -> DataFrame:
    """Write the cleaned film table and return it; films listed twice share a ``main_id``.

    ``rules`` are the caller's own column functions, named as in ``film_details``.
    """
    details = stored(film_details(read_table(spark, data_dir, "movies"), **rules), "film-details")
    return stored(with_main_id(details), "movies-clean")


# Check SQL (DuckDB dialect).
FILM_DETAILS_SQL = r"""
SELECT item_id, trim(regexp_replace(trim(title), '\([0-9]{4}\)$', '')) AS name,
       TRY_CAST(nullif(regexp_extract(trim(title), '\(([0-9]{4})\)$', 1), '') AS INTEGER) AS release_year,
       CASE WHEN regexp_full_match(release_date, '[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
            THEN CAST(try_strptime(release_date, '%d-%b-%Y') AS DATE) END AS released
FROM movies
"""

MOVIES_LOAD_CLEAN_SQL = f"""
SELECT *, MIN(item_id) OVER (PARTITION BY name, release_year) AS main_id FROM ({FILM_DETAILS_SQL})
"""
