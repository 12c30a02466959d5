"""Word counts over a book read line by line, under three tokenizers.

Input: ``book_lines(line_no, value)``.  Lines are tokenized with built-in
``split`` on explicit Unicode classes and exploded; counting is a ``groupBy``
with map-side partial counts, so common words ("the") are combined before the
shuffle.  The ASCII display label is computed after counting, once per
distinct word instead of once per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import strip_non_ascii, tokens_ascii, tokens_unicode, tokens_whitespace
from tessera.operators.relational import top_k
from tessera.session import checkpointed
from tessera.sources import read_table


def book(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines")


def count_tokens(lines: DataFrame, tokens: F.Column) -> DataFrame:
    """(word, n) for every token produced by ``tokens`` over ``value``."""
    return (lines.select(F.explode(tokens).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def labelled(counts: DataFrame) -> DataFrame:
    """Add the ASCII label and drop words whose label is empty."""
    return (counts.withColumn("label", strip_non_ascii("word"))
            .where(F.col("label") != "")
            .select("word", "label", "n"))


def word_counts_raw(lines: DataFrame) -> DataFrame:
    return labelled(count_tokens(lines, tokens_whitespace("value")))


def word_counts_normalized(lines: DataFrame) -> DataFrame:
    return labelled(count_tokens(lines, tokens_unicode("value")))


def word_counts_ascii(lines: DataFrame) -> DataFrame:
    return count_tokens(lines, tokens_ascii("value"))


def word_count_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens, case and punctuation kept, with an ASCII label."""
    return word_counts_raw(book(spark, data_dir))


def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased Unicode words with an ASCII label."""
    return word_counts_normalized(book(spark, data_dir))


def word_count_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized word counts, rarest first, ties by word."""
    return word_count_normalized(spark, data_dir).orderBy(F.col("n").asc(), F.col("word").asc())


def word_count_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASCII-word counts, lower-cased after splitting, rarest first."""
    return word_counts_ascii(book(spark, data_dir)).orderBy(F.col("n").asc(), F.col("word").asc())


def distinct_ascii_words_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct words under the ASCII tokenizer."""
    words = book(spark, data_dir).select(F.explode(tokens_ascii("value")).alias("word"))
    return words.agg(F.count_distinct("word").alias("n_words"))


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent normalized words, ties by word."""
    return top_k(word_count_normalized(spark, data_dir), "n", "word", k).select("word", "n")


def with_chapter(lines: DataFrame, lines_per_bucket: int = 100_000) -> DataFrame:
    """``(chapter, value)`` of every line but the headings; lines before the first heading are chapter 0.

    Headings are counted per bucket of lines, so no task numbers more than one bucket;
    only the totals, one row per bucket, are added up in one place.
    """
    opens = F.col("value").rlike(r"\ACHAPTER [0-9]+\z").cast("bigint")
    marked = lines.select("line_no", "value", opens.alias("opens"), F.expr(f"line_no div {lines_per_bucket}").alias("bucket"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = marked.groupBy("bucket").agg(F.sum("opens").alias("n")).select(
        "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("bucket").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    return (marked.join(before, "bucket").withColumn("chapter", F.col("before") + F.sum("opens").over(so_far))
            .where("opens = 0").select("chapter", "value"))


def chapter_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each chapter apart: frequent in it, found in few others."""
    words = with_chapter(book(spark, data_dir)).select("chapter", F.explode(tokens_unicode("value")).alias("word"))
    counts = checkpointed(words.groupBy("chapter", "word").agg(F.count(F.lit(1)).alias("n"))
                          .where(strip_non_ascii("word") != ""))
    chapters = counts.select("chapter").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    score = F.round(F.col("n") * F.ln(F.lit(chapters) / F.col("d")), 6)
    best = Window.partitionBy("chapter").orderBy(F.col("score").desc(), "word")
    return (counts.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("chapter", "rank", "word", "n", "score"))


# Check SQL (DuckDB dialect).  Tokens of the ASCII tokenizer are pure ASCII,
# so DuckDB's lower() agrees with Spark's on them.
WORD_COUNT_RAW_SQL = r"""
WITH t AS (SELECT unnest(regexp_split_to_array(value, '[\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM book_lines),
c AS (SELECT word, COUNT(*) AS n FROM t WHERE word <> '' GROUP BY word)
SELECT word, regexp_replace(word, '[^\x00-\x7F]', '', 'g') AS label, n FROM c
WHERE regexp_replace(word, '[^\x00-\x7F]', '', 'g') <> ''
"""

WORD_COUNT_ASCII_SQL = r"""
WITH t AS (SELECT lower(unnest(regexp_split_to_array(value, '[^A-Za-z0-9_]+'))) AS word FROM book_lines)
SELECT word, COUNT(*) AS n FROM t WHERE word <> '' GROUP BY word ORDER BY n, word
"""

DISTINCT_ASCII_WORDS_TOTAL_SQL = r"""
WITH t AS (SELECT lower(unnest(regexp_split_to_array(value, '[^A-Za-z0-9_]+'))) AS word FROM book_lines)
SELECT COUNT(DISTINCT word) AS n_words FROM t WHERE word <> ''
"""

# DuckDB lower-cases the dotted capital I to a plain 'i'; full Unicode lower
# case gives 'i' plus a combining dot (U+0307), which then splits the word.
WORD_COUNT_NORMALIZED_SQL = r"""
WITH t AS (SELECT unnest(regexp_split_to_array(lower(replace(value, 'İ', 'i' || chr(775))),
                                              '[^\p{L}\p{N}_]+')) AS word FROM book_lines),
c AS (SELECT word, COUNT(*) AS n FROM t WHERE word <> '' GROUP BY word)
SELECT word, regexp_replace(word, '[^\x00-\x7F]', '', 'g') AS label, n FROM c
WHERE regexp_replace(word, '[^\x00-\x7F]', '', 'g') <> ''
"""

WORD_COUNT_SORTED_SQL = WORD_COUNT_NORMALIZED_SQL + " ORDER BY n, word"

TOP_WORDS_SQL = f"SELECT word, n FROM ({WORD_COUNT_NORMALIZED_SQL}) ORDER BY n DESC, word LIMIT 10"

CHAPTER_KEYWORDS_SQL = r"""
WITH l AS (SELECT value, regexp_full_match(value, 'CHAPTER [0-9]+') AS opens,
                  SUM(CASE WHEN regexp_full_match(value, 'CHAPTER [0-9]+') THEN 1 ELSE 0 END) OVER (ORDER BY line_no) AS chapter
           FROM book_lines),
t AS (SELECT chapter, unnest(regexp_split_to_array(lower(replace(value, 'İ', 'i' || chr(775))),
                                                  '[^\p{L}\p{N}_]+')) AS word FROM l WHERE NOT opens),
c AS (SELECT chapter, word, COUNT(*) AS n FROM t WHERE regexp_matches(word, '[\x00-\x7F]') GROUP BY ALL),
s AS (SELECT *, round(n * ln((SELECT COUNT(DISTINCT chapter) FROM c) / COUNT(*) OVER (PARTITION BY word)), 6) AS score FROM c),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY chapter ORDER BY score DESC, word) AS rank FROM s)
SELECT CAST(chapter AS BIGINT) AS chapter, CAST(rank AS INTEGER) AS rank, word, n, score FROM r WHERE rank <= 10
"""
