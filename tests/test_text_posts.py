"""Word counts and hashtags: SQL where DuckDB agrees, Python brute force elsewhere."""

from __future__ import annotations

import collections
import re as stdlib_re

import pytest
import regex
from pyspark.sql import functions as F

from oracle import assert_same_rows
from tessera.operators.sketches import misra_gries
from tessera.plans import posts, text

# Python's own tokenizers: str.split() and \W+ on lower-cased text.
PY_WORD_SPLIT = regex.compile(r"[^\p{L}\p{N}_]+")


def _label(word: str) -> str:
    return "".join(ch for ch in word if ord(ch) < 128)


def _book(spark, sf):
    return [r["value"] for r in text.book(spark, sf).select("value").collect()]


def test_word_count_raw_sql(spark, sf001):
    assert_same_rows(text.word_count_raw(spark, sf001), sf001, text.WORD_COUNT_RAW_SQL)


def test_word_count_raw_python(spark, sf001):
    counts = collections.Counter(t for line in _book(spark, sf001) for t in line.split())
    want = {(w, _label(w), n) for w, n in counts.items() if _label(w)}
    got = {tuple(r) for r in text.word_count_raw(spark, sf001).collect()}
    assert got == want


def test_word_count_normalized_python(spark, sf001):
    counts = collections.Counter(t for line in _book(spark, sf001) for t in PY_WORD_SPLIT.split(line.lower()) if t)
    want = {(w, _label(w), n) for w, n in counts.items() if _label(w)}
    got = {tuple(r) for r in text.word_count_normalized(spark, sf001).collect()}
    assert got == want


def test_word_count_sorted_order(spark, sf001):
    rows = text.word_count_sorted(spark, sf001).collect()
    keys = [(r["n"], r["word"]) for r in rows]
    assert keys == sorted(keys)


def test_word_count_ascii_sql(spark, sf001):
    assert_same_rows(text.word_count_ascii(spark, sf001), sf001, text.WORD_COUNT_ASCII_SQL, ordered=True)
    assert_same_rows(text.distinct_ascii_words_total(spark, sf001), sf001, text.DISTINCT_ASCII_WORDS_TOTAL_SQL)


def test_top_words(spark, sf001):
    counts = collections.Counter(t for line in _book(spark, sf001) for t in PY_WORD_SPLIT.split(line.lower())
                                 if t and _label(t))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["word"], r["n"]) for r in text.top_words(spark, sf001).collect()]
    assert got == want


def test_tokenizer_edges(spark):
    df = spark.createDataFrame([("Café don't",), ("a b\t",), ("café caf 日本",)], "value STRING")
    from tessera.functions import tokens_ascii, tokens_unicode, tokens_whitespace
    rows = df.select(tokens_whitespace("value").alias("w"), tokens_unicode("value").alias("u"),
                     tokens_ascii("value").alias("a")).collect()
    assert rows[0]["w"] == ["Café", "don't"]
    assert rows[0]["u"] == ["café", "don", "t"]
    assert rows[0]["a"] == ["caf", "don", "t"]
    assert rows[1]["w"] == ["a", "b"]
    got = {tuple(r) for r in text.word_counts_normalized(df.limit(3)).where(F.col("label") == "caf").collect()}
    assert got == {("café", "caf", 2), ("caf", "caf", 1)}


@pytest.mark.parametrize("name,sql", [
    ("post_hashtags", posts.POST_HASHTAGS_SQL),
    ("hashtag_counts", posts.HASHTAG_COUNTS_SQL),
])
def test_posts_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(posts, name)(spark, sf001), sf001, sql)


def _py_occurrences(spark, sf):
    out = []
    for r in posts.posts(spark, sf).collect():
        for tag in regex.findall(r"#[\p{L}\p{N}_]+", r["text"] or ""):
            out.append((r["post_id"], r["posted_at"], tag))
    return out


def test_hashtag_totals_python(spark, sf001):
    occ = _py_occurrences(spark, sf001)
    uses = collections.Counter(t for _, _, t in occ)
    posts_per = collections.defaultdict(set)
    for pid, _, t in occ:
        posts_per[t].add(pid)
    want = sorted(((t, n, len(posts_per[t])) for t, n in uses.items()), key=lambda x: (-x[1], x[0]))
    got = [tuple(r) for r in posts.hashtag_totals(spark, sf001).collect()]
    assert got == want


def test_hashtag_daily_trend_python(spark, sf001):
    occ = _py_occurrences(spark, sf001)
    want = collections.Counter((ts.date(), t.lower()) for _, ts, t in occ)
    got = {(r["day"], r["tag"]): r["uses"] for r in posts.hashtag_daily_trend(spark, sf001).collect()}
    assert got == dict(want)


def test_hashtag_edges(spark):
    df = spark.createDataFrame([(1, "a#b ##é #1 # x"), (2, None), (3, ""), (4, "none here")],
                               "post_id BIGINT, text STRING")
    occ = posts.occurrences(df.withColumn("posted_at", F.current_timestamp()))
    assert [r["hashtag"] for r in occ.orderBy("post_id").collect()] == ["#b", "#é", "#1"]
    from tessera.functions import hashtag_count
    assert [r[0] for r in df.orderBy("post_id").select(hashtag_count("text")).collect()] == [3, 0, 0, 0]


def test_sql_functions_match_builtin(spark, sf001):
    posts.register_hashtag_functions(spark)
    df = posts.posts(spark, sf001)
    df.createOrReplaceTempView("posts_check")
    via_sql = spark.sql("SELECT post_id, count_hashtags(text) AS c FROM posts_check")
    builtin = posts.hashtag_counts(spark, sf001).select("post_id", F.col("num_hashtags").alias("c"))
    assert sorted(via_sql.collect()) == sorted(builtin.collect())


def test_python_udtf_route_matches(spark):
    from tessera.operators.udf import register_table_function

    class HashtagRows:
        def eval(self, text: str):
            if text:
                for tag in regex.findall(r"#[\p{L}\p{N}_]+", text):
                    yield (tag,)

    register_table_function(spark, "py_extract_hashtags", HashtagRows, "hashtag: string")
    got = [r[0] for r in spark.sql("SELECT * FROM py_extract_hashtags('x #A a#b ##c')").collect()]
    assert got == ["#A", "#b", "#c"]


def test_misra_gries_bounds(spark):
    values = [f"t{i % 7}" for i in range(5000)] + [f"r{i}" for i in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "tag STRING").repartition(5)
    est = {r["item"]: r["est"] for r in misra_gries(df, "tag", 50).collect()}
    exact = collections.Counter(values)
    slack = len(values) / 51
    for item, f in exact.items():
        assert f - slack <= est.get(item, 0) <= f


def test_approx_top_hashtags(spark, sf001):
    occ = _py_occurrences(spark, sf001)
    exact = collections.Counter(t for _, _, t in occ)
    total = sum(exact.values())
    top = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = {r["hashtag"]: r["est_uses"] for r in posts.approx_top_hashtags(spark, sf001).collect()}
    assert len(got) <= 10
    for tag, f in top:
        if f > 0.01 * total:
            assert tag in got
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.005 * total


def test_word_count_normalized_sql(spark, sf001):
    assert_same_rows(text.word_count_normalized(spark, sf001), sf001, text.WORD_COUNT_NORMALIZED_SQL)
    assert_same_rows(text.top_words(spark, sf001), sf001, text.TOP_WORDS_SQL, ordered=True)
