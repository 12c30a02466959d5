"""Access-log jobs against DuckDB, plus hand-built lines for the parse rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from tessera.plans import weblog

CASES = [
    ("parse_access_log", weblog.PARSE_ACCESS_LOG_SQL, False),
    ("top_ips", weblog.TOP_IPS_SQL, True),
    ("top_endpoints", weblog.TOP_ENDPOINTS_SQL, True),
    ("status_distribution", weblog.STATUS_DISTRIBUTION_SQL, True),
    ("parsed_log_preview", weblog.PARSED_LOG_PREVIEW_SQL, True),
    ("hourly_requests", weblog.HOURLY_REQUESTS_SQL, False),
    ("endpoint_error_rates", weblog.ENDPOINT_ERROR_RATES_SQL, False),
    ("suspicious_clients", weblog.SUSPICIOUS_CLIENTS_SQL, True),
    ("client_sessions", weblog.CLIENT_SESSIONS_SQL, False),
    ("bytes_per_client", weblog.BYTES_PER_CLIENT_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES)
def test_matches_sql(spark, sf001, name, sql, ordered):
    assert_same_rows(getattr(weblog, name)(spark, sf001), sf001, sql, ordered=ordered)


def test_report_from_text(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/access_log.parquet").select("value")
    text = str(tmp_path / "log")
    lines.write.text(text)
    out = weblog.access_log_report_from_text(spark, text, str(tmp_path / "requests"))
    assert_same_rows(out, sf001, weblog.ACCESS_LOG_REPORT_SQL)
    summary = spark.read.parquet(str(tmp_path / "requests" / "_summary")).first()
    assert summary["lines_read"] == lines.count()
    assert summary["lines_dropped"] == lines.count() - summary["lines_parsed"]


def test_sessions_split_across_chunks(spark, sf001):
    """Small time chunks must give the same sessions as one chunk per day."""
    timed = weblog.with_utc_time(weblog.requests(spark, sf001))
    a = weblog.sessionize(timed, "ip_address", "ts", "line_no", 1800, chunk_seconds=600)
    b = weblog.sessionize(timed, "ip_address", "ts", "line_no", 1800, chunk_seconds=10 ** 9)
    cols = ["ip_address", "session_no", "start_ts", "end_ts", "requests"]
    assert sorted(a.select(cols).collect()) == sorted(b.select(cols).collect())


def test_approx_distinct_clients_within_error(spark, sf001):
    approx = {r["day"]: (r["clients"], r["requests"]) for r in weblog.approx_distinct_clients(spark, sf001).collect()}
    timed = weblog.with_utc_time(weblog.requests(spark, sf001))
    exact = timed.groupBy(F.to_date("ts").alias("day")).agg(F.count_distinct("ip_address").alias("c"),
                                                              F.count(F.lit(1)).alias("r")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        clients, reqs = approx[r["day"]]
        assert reqs == r["r"]
        assert abs(clients - r["c"]) <= 0.05 * r["c"]


def test_parse_rules(spark):
    # Made-up log lines for the test.
    lines = [
        (1, '1.2.3.4 - - [01/Jan/2021:00:00:00 +0000] "GET /a?x=1 HTTP/1.1" 200 10 "ref" "agent"'),
        (2, '1.2.3.4 - - [01/Jan/2021:00:00:00 +0000] "GET /a HTTP/1.1" 304 - "ref" "agent"'),
        (3, '1.2.3.4 - bob [01/Jan/2021:00:00:00 +0000] "GET /a HTTP/1.1" 200 10 "ref" "agent"'),
        (4, '1.2.3.4 - - [01/Jan/2021:00:00:00 +0000] "GET /a HT'),
        (5, '1.2.3.4 - - [01/Jan/2021:00:00:00 +0000] "-" 400 0 "-" "-"'),
        (6, '1.2.3.4 - - [01/Jan/2021:00:00:00 +0000] "GET /b HTTP/1.1" abc 5 "-" "-"'),
        (7, '1.2.3.4 - - [01/Jan/2021:00:00:00 +0000] "GET /c HTTP/1.1" 200 3000000000 "-" "-"'),
        (8, ''),
    ]
    df = spark.createDataFrame(lines, "line_no BIGINT, value STRING")
    got = {r["line_no"]: r for r in weblog.parse_requests(df).collect()}
    assert sorted(got) == [1, 5, 6, 7]
    assert got[1]["referrer"] == "ref" and got[1]["endpoint"] == "/a?x=1" and got[1]["method"] == "GET"
    assert got[5]["endpoint"] == "" and got[5]["method"] == "-"
    assert got[6]["status"] is None
    assert got[7]["bytes"] == 3000000000


def _naive_parse(df):
    value = F.col("value")

    def group(i):
        return F.regexp_extract(value, weblog.LOG_PATTERN, i)

    return (df.where(value.rlike(weblog.LOG_PATTERN))
            .select("line_no", group(1).alias("ip_address"), group(2).alias("timestamp"), group(3).alias("request"),
                    group(4).try_cast("int").alias("status"), group(5).try_cast("bigint").alias("bytes"),
                    group(6).alias("referrer"))
            .withColumn("method", F.regexp_extract("request", r"(\S+)", 1))
            .withColumn("endpoint", F.regexp_extract("request", r" (\S+) ", 1)))


def test_single_pass_parse_equals_naive(spark):
    import random
    rng = random.Random(11)
    # Made-up fragments of log lines, recombined at random for the test.
    pieces = ["1.2.3.4", " - - ", " - bob ", "[01/Jan/2021:00:00:00 +0000]", "[", "]", ' "', '" ', '"',
              "GET /a?q=1 HTTP/1.1", "200", "ab ", "12", " ", "-", '"ref"', '"agent"', "\u0000", "\r",
              " ", "x", "##", '\\"', "300000000000"]
    good = '9.9.9.9 - - [02/Feb/2021:01:02:03 +0100] "POST /wp-login.php HTTP/1.1" 403 17 "r" "a"'
    lines = []
    for i in range(3000):
        if i % 3 == 0:
            cut = rng.randrange(len(good) + 1)
            text = good[:cut] + "".join(rng.choice(pieces) for _ in range(rng.randrange(3))) + good[cut:]
        else:
            text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 25)))
        lines.append((i, text))
    df = spark.createDataFrame(lines, "line_no BIGINT, value STRING")
    fast = sorted(tuple(r) for r in weblog.parse_requests(df).collect())
    naive = sorted(tuple(r) for r in _naive_parse(df).collect())
    assert fast == naive
    assert len(fast) > 100


def test_session_summary(spark, sf001):
    assert_same_rows(weblog.session_summary(spark, sf001), sf001, weblog.SESSION_SUMMARY_SQL)


def test_referrer_domains(spark, sf001):
    assert_same_rows(weblog.referrer_domains(spark, sf001), sf001, weblog.REFERRER_DOMAINS_SQL)


def test_only_lines_that_may_be_hits_are_parsed(spark):
    """The cheap test comes first and loses no failed login."""
    # Made-up log lines for the test.
    line = '1.2.3.4 - - [01/Jan/2021:00:00:00 +0000] "{}" {} 10 "{}" "x"'
    values = [line.format(*fields) for fields in (
        ("POST /wp-login.php HTTP/1.1", 403, "-"), ("POST /xmlrpc.php?a=1 HTTP/1.1", 500, "-"),
        ("POST /wp-login.php HTTP/1.1", 200, "-"), ("GET /wp-login.php HTTP/1.1", 403, "POST"),
        ("POST /a HTTP/1.1", 403, "/xmlrpc.php"), ("POST /a?/wp-login.php HTTP/1.1", 403, "-"), ("POST /wp-login.php HTTP/1.1", 404, "\u0000"))]
    lines = spark.createDataFrame(list(enumerate([*values, values[0].replace("Jan", "Foo"), "POST /wp-login.php", "", None])),
                                  "line_no BIGINT, value STRING")
    failed = weblog.failed_logins(lines)
    parsed = weblog.with_utc_time(weblog.parse_requests(lines).where(weblog.is_hit() & (F.col("status") >= 400)))
    assert sorted(r["line_no"] for r in failed.collect()) == sorted(r["line_no"] for r in parsed.collect()) == [0, 1, 6]
    plan = failed._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.find(", POST)") < plan.find("RLIKE")
