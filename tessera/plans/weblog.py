"""Web access-log analysis: parse Combined Log Format lines and report on them.

``parse_requests`` turns raw lines into typed requests with built-in regex
expressions (no Python worker).  A line is kept only when it contains a match
of ``LOG_PATTERN``; lines with a logged-in user, a ``-`` size, truncated or
empty lines do not match and are dropped.  Every report below is a
``groupBy`` with partial aggregation, so the busiest client (a brute-force
source can send a tenth of all lines) is combined map-side before the shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import utc_date, utc_hour_start
from tessera.operators.relational import top_k
from tessera.session import checkpointed, mark_written, save_mode, stored, work_path
from tessera.sources import read_table, read_text_lines

# Client, literal ' - - ', bracketed time, quoted request, three-character
# status, numeric size and the next quoted field (the referrer).  The
# bracketed and quoted groups are lazy, so a request may itself hold quotes.
LOG_PATTERN = r'(\S+) - - \[(.*?)\] "(.*?)" (\S{3}) (\d+) "(.*?)"'

# Bracket time as written in the log, e.g. 01/Jan/2021:00:11:26 +0000.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Endpoints probed by password-guessing and remote-call attacks.
ATTACK_ENDPOINTS = ("/xmlrpc.php", "/wp-login.php")

# Every line the pattern matches contains these: the literal before the
# bracket and a quoted field followed by a three-character status and a size.
# They are cheap to test and reject most lines that cannot match before the
# full pattern (whose lazy groups backtrack on such lines) is tried.
_MUST_CONTAIN = " - - ["
_STATUS_SIZE_SHAPE = r'" \S{3} \d+ "'

# The leftmost match with all six groups, joined by a NUL character, in one
# regex pass: a lazy prefix finds the same leftmost start as a search would.
_GROUP_SEP = "\u0000"
_ALL_GROUPS = "^(?s:.*?)" + LOG_PATTERN + "(?s:.*)$"
_JOINED = _GROUP_SEP.join(f"${i}" for i in range(1, 7))

REQUEST_COLUMNS = ["line_no", "ip_address", "timestamp", "request", "status", "bytes",
                   "referrer", "method", "endpoint"]


def is_request() -> F.Column:
    """Whether a line contains a match of the log pattern."""
    value = F.col("value")
    return value.contains(_MUST_CONTAIN) & value.rlike(_STATUS_SIZE_SHAPE) & value.rlike(LOG_PATTERN)


def matching_lines(lines: DataFrame) -> DataFrame:
    """Lines that contain a match of the log pattern."""
    return lines.where(is_request())


def extract_fields(matched: DataFrame) -> DataFrame:
    """Typed request fields of lines already known to match (``line_no`` kept when present).

    All six groups come from one ``regexp_replace`` pass split on NUL; a line
    that itself contains NUL (so the split is ambiguous) falls back to one
    extraction per group.
    """
    value = F.col("value")
    joined = F.split(F.regexp_replace(value, _ALL_GROUPS, _JOINED), _GROUP_SEP)
    one_by_one = F.array(*(F.regexp_extract(value, LOG_PATTERN, i) for i in range(1, 7)))
    parts = F.when(~value.contains(_GROUP_SEP), joined).otherwise(one_by_one)

    def group(i: int) -> F.Column:
        return F.get("parts", F.lit(i - 1))

    request = group(3)
    keep = ["line_no"] if "line_no" in matched.columns else []
    # The fields are picked in a select of their own, so that a line is parsed once for all of them.
    return (matched.select(*keep, parts.alias("parts"))
            .select(*keep,
                    group(1).alias("ip_address"),
                    group(2).alias("timestamp"),
                    request.alias("request"),
                    group(4).try_cast("int").alias("status"),
                    group(5).try_cast("bigint").alias("bytes"),
                    group(6).alias("referrer"))
            .withColumn("method", F.regexp_extract("request", r"(\S+)", 1))
            .withColumn("endpoint", F.regexp_extract("request", r" (\S+) ", 1)))


def parse_requests(lines: DataFrame) -> DataFrame:
    """Typed requests from raw log lines (``value``; ``line_no`` kept when present).

    Catalyst prunes the extractions a report does not use, so a per-client
    count runs the match and one extraction per line.
    """
    return extract_fields(matching_lines(lines))


def with_utc_time(requests: DataFrame, out: str = "ts") -> DataFrame:
    """Add ``out``: the bracket time as a UTC timestamp; rows that do not parse are dropped."""
    parsed = F.try_to_timestamp(F.col("timestamp"), F.lit(LOG_TIME_FORMAT))
    return requests.withColumn(out, parsed).where(F.col(out).isNotNull())


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_requests(log_lines(spark, data_dir))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per log line that matches the pattern."""
    return requests(spark, data_dir)


# The log pattern with any user name and with a missing size.
LOOSE_PATTERN = r'(\S+) - (\S+) \[(.*?)\] "(.*?)" (\S{3}) (\d+|-) "(.*?)"'


def rejected_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, value, reason)`` of the lines the parser drops.

    Reasons: ``named_user``, ``no_size``, ``empty`` and ``malformed``.
    """
    user = F.col("user")
    reason = (F.when(F.col("value") == "", "empty").when(user == "", "malformed")
              .when(user != "-", "named_user").otherwise("no_size"))
    return (lines.where(~is_request()).select("line_no", "value", F.regexp_extract("value", LOOSE_PATTERN, 2).alias("user"))
            .select("line_no", "value", reason.alias("reason")))


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dropped log lines with their reason to a quarantine table and return it."""
    path = work_path(spark, "access-log-rejects")
    rejected_lines(log_lines(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def top_ips_of(reqs: DataFrame, k: int = 10) -> DataFrame:
    counts = reqs.groupBy("ip_address").agg(F.count(F.lit(1)).alias("request_count"))
    return top_k(counts, "request_count", "ip_address", k)


def top_endpoints_of(reqs: DataFrame, k: int = 10) -> DataFrame:
    counts = reqs.groupBy("endpoint").agg(F.count(F.lit(1)).alias("endpoint_count"))
    return top_k(counts, "endpoint_count", "endpoint", k)


def status_distribution_of(reqs: DataFrame, k: int = 10) -> DataFrame:
    counts = reqs.groupBy("status").agg(F.count(F.lit(1)).alias("status_count"))
    return top_k(counts, "status_count", "status", k)


def top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten busiest clients, ties by address."""
    return top_ips_of(requests(spark, data_dir))


def top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most requested endpoints; the empty endpoint is a group."""
    return top_endpoints_of(requests(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most common statuses; a non-numeric status is the null group."""
    return status_distribution_of(requests(spark, data_dir))


def parsed_log_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` parsed requests in log order.

    Only the match test runs on every line; the fields are extracted from the
    ``n`` lines that survive the per-task top-n.
    """
    first = matching_lines(log_lines(spark, data_dir)).orderBy("line_no").limit(n)
    return extract_fields(first).orderBy("line_no")


def _ranked(report: str, top: DataFrame, item: F.Column, count: str) -> DataFrame:
    # ``top`` holds at most k rows after its limit, so this window is tiny.
    order = Window.orderBy(F.col(count).desc(), F.col("_item_order").asc_nulls_first())
    return (top.withColumn("_item_order", item)
            .select(F.lit(report).alias("report"),
                    F.row_number().over(order).cast("int").alias("rank"),
                    item.cast("string").alias("item"),
                    F.col(count).alias("n")))


def reports_of(reqs: DataFrame, k: int = 10) -> DataFrame:
    """The three top-k reports as (report, rank, item, n)."""
    ips = _ranked("ips", top_ips_of(reqs, k), F.col("ip_address"), "request_count")
    endpoints = _ranked("endpoints", top_endpoints_of(reqs, k), F.col("endpoint"), "endpoint_count")
    statuses = _ranked("statuses", status_distribution_of(reqs, k), F.col("status"), "status_count")
    return ips.unionByName(endpoints).unionByName(statuses)


def access_log_report_from_text(spark: SparkSession, log_path: str, requests_path: str, k: int = 10) -> DataFrame:
    """The whole log job over raw text files.

    Reads the lines once, parses them and writes the parsed requests table to
    ``requests_path/requests``; lines read and lines kept are counted by
    observed metrics of that same pass and written as a one-row summary
    (``requests_path/_summary``).  The three reports are computed from the
    written table, so the parse is not repeated.
    """
    from pyspark.sql import Observation

    read_obs, kept_obs = Observation("lines_read"), Observation("lines_kept")
    lines = read_text_lines(spark, log_path).observe(read_obs, F.count(F.lit(1)).alias("n"))
    parsed_lines = parse_requests(lines).observe(kept_obs, F.count(F.lit(1)).alias("n"))
    parsed_lines.write.mode(save_mode(f"{requests_path}/requests")).parquet(f"{requests_path}/requests")
    mark_written(f"{requests_path}/requests")
    lines_read, lines_kept = read_obs.get["n"], kept_obs.get["n"]
    summary = spark.createDataFrame([(lines_read, lines_kept, lines_read - lines_kept)],
                                    "lines_read BIGINT, lines_parsed BIGINT, lines_dropped BIGINT")
    summary.coalesce(1).write.mode(save_mode(f"{requests_path}/_summary")).parquet(f"{requests_path}/_summary")
    mark_written(f"{requests_path}/_summary")
    return reports_of(spark.read.parquet(f"{requests_path}/requests"), k)


def hourly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, errors (status >= 400) and bytes per UTC hour."""
    timed = with_utc_time(requests(spark, data_dir))
    return (timed.groupBy(utc_hour_start("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("status") >= 400, 1)).alias("errors"),
                 F.sum("bytes").cast("bigint").alias("bytes")))


def endpoint_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint and method: requests, 4xx, 5xx and the share of errors."""
    status = F.col("status")
    agg = (requests(spark, data_dir).groupBy("endpoint", "method")
           .agg(F.count(F.lit(1)).alias("requests"),
                F.count(F.when(status.between(400, 499), 1)).alias("client_errors"),
                F.count(F.when(status.between(500, 599), 1)).alias("server_errors")))
    return agg.withColumn("error_rate",
                          ((F.col("client_errors") + F.col("server_errors")) / F.col("requests")).cast("double"))


def is_hit() -> F.Column:
    """A POST to a login or remote-call endpoint."""
    return (F.col("method") == "POST") & F.split_part("endpoint", F.lit("?"), F.lit(1)).isin(*ATTACK_ENDPOINTS)


def suspicious_clients(spark: SparkSession, data_dir: str, min_hits: int = 100) -> DataFrame:
    """Clients with at least ``min_hits`` POSTs to login or remote-call endpoints."""
    hits = requests(spark, data_dir).where(is_hit())
    return (hits.groupBy("ip_address")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count(F.when(F.col("status") >= 400, 1)).alias("failed"),
                 F.min_by("timestamp", "line_no").alias("first_seen"),
                 F.max_by("timestamp", "line_no").alias("last_seen"))
            .where(F.col("hits") >= min_hits)
            .orderBy(F.col("hits").desc(), F.col("ip_address").asc()))


def may_be_hit() -> F.Column:
    """Whether a raw line has the words that every hit has; cheap to test before the line is parsed."""
    value = F.col("value")
    return value.contains("POST") & reduce(or_, (value.contains(endpoint) for endpoint in ATTACK_ENDPOINTS))


def failed_logins(lines: DataFrame) -> DataFrame:
    """(ip_address, day, line_no) of hits that the server refused or failed; hits without a readable time are left out.

    Conditions on parsed fields parse a line once each, so only lines that may be hits are parsed at all.
    """
    failed = with_utc_time(parse_requests(lines.where(may_be_hit())).where(is_hit() & (F.col("status") >= 400)))
    return failed.select("ip_address", utc_date("ts").alias("day"), "line_no")


def attack_impact(spark: SparkSession, data_dir: str, min_hits: int = 100) -> DataFrame:
    """What other visitors asked for, and how often the server failed them, in the minutes of each attack and outside.

    The log is parsed once and reduced to a row per client and minute.
    """
    minute = F.date_trunc("minute", F.try_to_timestamp("timestamp", F.lit(LOG_TIME_FORMAT)))
    activity = stored(requests(spark, data_dir).groupBy("ip_address", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").between(500, 599)).alias("errors"),
        F.count_if(is_hit()).alias("hits")), "client-minutes")
    attackers = activity.groupBy("ip_address").agg(F.sum("hits").alias("hits")).where(F.col("hits") >= min_hits).select("ip_address")
    timed = activity.where("minute is not null")
    visits = stored(timed.join(attackers, "ip_address", "left_anti").groupBy("minute").agg(
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors")), "visits-by-minute")
    total = visits.agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors")).first()
    during = timed.where("hits > 0").select("ip_address", "minute").join(visits, "minute", "left").groupBy("ip_address").agg(
        F.count(F.lit(1)).alias("minutes"), F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    minutes, asked, failed = (F.coalesce(c, F.lit(0)) for c in ("minutes", "requests", "errors"))
    return attackers.join(during, "ip_address", "left").select(
        "ip_address", minutes.alias("attack_minutes"), asked.alias("during_requests"), failed.alias("during_errors"),
        (F.lit(total.requests or 0) - asked).alias("outside_requests"), (F.lit(total.errors or 0) - failed).alias("outside_errors"))


def sessionize(events: DataFrame, key: str, ts: str, tiebreak: str, gap_seconds: int = 1800,
               chunk_seconds: int = 3600) -> DataFrame:
    """Split each key's events into sessions separated by more than ``gap_seconds`` idle.

    Returns one row per (key, session_no) with start_ts, end_ts and requests.
    Sessions are first found inside (key, time chunk) slices, so a key with a
    huge share of the events is processed by many tasks; per-chunk summaries
    (a few rows per key and chunk) are then stitched across chunk borders: a
    chunk's first session continues the previous chunk's last one when the gap
    between them is at most ``gap_seconds``.
    """
    secs = F.unix_seconds(F.col(ts))
    staged = events.select(key, ts, tiebreak, secs.alias("_s"),
                           F.floor(secs / F.lit(chunk_seconds)).alias("_chunk"))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy("_s", tiebreak)
    flagged = staged.withColumn(
        "_new", F.when(F.lag("_s").over(in_chunk).isNull()
                       | ((F.col("_s") - F.lag("_s").over(in_chunk)) > gap_seconds), 1).otherwise(0))
    local = flagged.withColumn("_local_no", F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    # The per-chunk session summary feeds both the stitching offsets and the
    # final numbering; it is checkpointed (it is far smaller than the events)
    # so the events are parsed and windowed once.
    local_sessions = checkpointed(local.groupBy(key, "_chunk", "_local_no")
                                  .agg(F.min(ts).alias("start_ts"), F.max(ts).alias("end_ts"),
                                       F.min("_s").alias("_first_s"), F.max("_s").alias("_last_s"),
                                       F.count(F.lit(1)).alias("requests")))
    chunks = (local_sessions.groupBy(key, "_chunk")
              .agg(F.max("_local_no").alias("_n_local"), F.min("_first_s").alias("_first_s"),
                   F.max("_last_s").alias("_last_s")))
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    merge = F.when((F.col("_first_s") - F.lag("_last_s").over(by_chunk)) <= gap_seconds, 1).otherwise(0)
    offsets = (chunks.withColumn("_merge", merge)
               .withColumn("_offset",
                           F.coalesce(F.sum("_n_local").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)),
                                      F.lit(0))
                           - F.sum("_merge").over(by_chunk.rowsBetween(Window.unboundedPreceding, 0)))
               .select(key, "_chunk", "_offset"))
    numbered = local_sessions.join(offsets, [key, "_chunk"]).withColumn(
        "session_no", (F.col("_local_no") + F.col("_offset")).cast("int"))
    return (numbered.groupBy(key, "session_no")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                 F.sum("requests").cast("bigint").alias("requests")))


def client_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Visits per client: a new visit after more than 30 idle minutes."""
    timed = with_utc_time(requests(spark, data_dir))
    return sessionize(timed, "ip_address", "ts", "line_no", gap_seconds).select(
        "ip_address", "session_no", "start_ts", "end_ts", "requests")


def session_summary(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Per client: visits, mean visit length in seconds and mean requests per visit."""
    sessions = client_sessions(spark, data_dir, gap_seconds)
    length = F.unix_seconds("end_ts") - F.unix_seconds("start_ts")
    return (sessions.groupBy("ip_address")
            .agg(F.count(F.lit(1)).alias("sessions"), F.avg(length).alias("mean_session_seconds"),
                 F.avg("requests").alias("mean_requests_per_session")))


# Host part of an absolute URL: scheme, '://', then the host up to a port,
# path, query or fragment.
REFERRER_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)"


def referrer_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct clients per lower-cased referrer host (null when the referrer is not a URL)."""
    host = F.lower(F.regexp_extract("referrer", REFERRER_HOST, 1))
    return (requests(spark, data_dir).withColumn("host", F.when(host != "", host))
            .groupBy("host").agg(F.count(F.lit(1)).alias("requests"),
                                 F.count_distinct("ip_address").alias("clients")))


def bytes_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, total and largest response size per client (exact 64-bit sums)."""
    return (requests(spark, data_dir).groupBy("ip_address")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum("bytes").cast("bigint").alias("total_bytes"),
                 F.max("bytes").alias("max_bytes")))


def approx_distinct_clients(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clients per UTC day (HyperLogLog++), exact request count."""
    timed = with_utc_time(requests(spark, data_dir))
    return (timed.groupBy(utc_date("ts").alias("day"))
            .agg(F.approx_count_distinct("ip_address", rsd).cast("bigint").alias("clients"),
                 F.count(F.lit(1)).alias("requests")))


# Check SQL (DuckDB dialect).  PARSED_SQL is the parse as a reusable CTE body.
PARSED_SQL = r"""
SELECT line_no,
       regexp_extract(value, '(\S+) - - \[(.*?)\] "(.*?)" (\S{3}) (\d+) "(.*?)"', 1) AS ip_address,
       regexp_extract(value, '(\S+) - - \[(.*?)\] "(.*?)" (\S{3}) (\d+) "(.*?)"', 2) AS timestamp,
       regexp_extract(value, '(\S+) - - \[(.*?)\] "(.*?)" (\S{3}) (\d+) "(.*?)"', 3) AS request,
       TRY_CAST(regexp_extract(value, '(\S+) - - \[(.*?)\] "(.*?)" (\S{3}) (\d+) "(.*?)"', 4) AS INTEGER) AS status,
       TRY_CAST(regexp_extract(value, '(\S+) - - \[(.*?)\] "(.*?)" (\S{3}) (\d+) "(.*?)"', 5) AS BIGINT) AS bytes,
       regexp_extract(value, '(\S+) - - \[(.*?)\] "(.*?)" (\S{3}) (\d+) "(.*?)"', 6) AS referrer,
       regexp_extract(regexp_extract(value, '(\S+) - - \[(.*?)\] "(.*?)" (\S{3}) (\d+) "(.*?)"', 3), '(\S+)', 1) AS method,
       regexp_extract(regexp_extract(value, '(\S+) - - \[(.*?)\] "(.*?)" (\S{3}) (\d+) "(.*?)"', 3), ' (\S+) ', 1) AS endpoint
FROM access_log
WHERE regexp_matches(value, '(\S+) - - \[(.*?)\] "(.*?)" (\S{3}) (\d+) "(.*?)"')
"""

PARSE_ACCESS_LOG_SQL = PARSED_SQL

TOP_IPS_SQL = f"""
WITH p AS ({PARSED_SQL})
SELECT ip_address, COUNT(*) AS request_count FROM p GROUP BY ip_address
ORDER BY request_count DESC, ip_address LIMIT 10
"""

TOP_ENDPOINTS_SQL = f"""
WITH p AS ({PARSED_SQL})
SELECT endpoint, COUNT(*) AS endpoint_count FROM p GROUP BY endpoint
ORDER BY endpoint_count DESC, endpoint LIMIT 10
"""

STATUS_DISTRIBUTION_SQL = f"""
WITH p AS ({PARSED_SQL})
SELECT status, COUNT(*) AS status_count FROM p GROUP BY status
ORDER BY status_count DESC, status NULLS FIRST LIMIT 10
"""

ACCESS_LOG_REPORT_SQL = f"""
WITH p AS ({PARSED_SQL}),
ips AS (SELECT ip_address AS item, COUNT(*) AS n FROM p GROUP BY ip_address),
eps AS (SELECT endpoint AS item, COUNT(*) AS n FROM p GROUP BY endpoint),
sts AS (SELECT status, COUNT(*) AS n FROM p GROUP BY status),
r AS (
  SELECT 'ips' AS report, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, item) AS INTEGER) AS rank, item, n FROM ips
  UNION ALL
  SELECT 'endpoints', CAST(ROW_NUMBER() OVER (ORDER BY n DESC, item) AS INTEGER), item, n FROM eps
  UNION ALL
  SELECT 'statuses', CAST(ROW_NUMBER() OVER (ORDER BY n DESC, status NULLS FIRST) AS INTEGER),
         CAST(status AS VARCHAR), n FROM sts)
SELECT report, rank, item, n FROM r WHERE rank <= 10
"""

PARSED_LOG_PREVIEW_SQL = f"""
WITH p AS ({PARSED_SQL}) SELECT * FROM p ORDER BY line_no LIMIT 10
"""

_TIMED_SQL = f"""
SELECT *, try_strptime(timestamp, '%d/%b/%Y:%H:%M:%S %z') AS ts FROM ({PARSED_SQL})
"""

HOURLY_REQUESTS_SQL = f"""
WITH t AS ({_TIMED_SQL})
SELECT CAST(date_trunc('hour', ts) AS TIMESTAMP) AS hour, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE status >= 400) AS errors, CAST(SUM(bytes) AS BIGINT) AS bytes
FROM t WHERE ts IS NOT NULL GROUP BY 1
"""

ENDPOINT_ERROR_RATES_SQL = f"""
WITH p AS ({PARSED_SQL})
SELECT endpoint, method, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       COUNT(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       (COUNT(*) FILTER (WHERE status BETWEEN 400 AND 499)
        + COUNT(*) FILTER (WHERE status BETWEEN 500 AND 599)) / COUNT(*) AS error_rate
FROM p GROUP BY endpoint, method
"""

SUSPICIOUS_CLIENTS_SQL = f"""
WITH p AS ({PARSED_SQL})
SELECT ip_address, COUNT(*) AS hits, COUNT(*) FILTER (WHERE status >= 400) AS failed,
       arg_min(timestamp, line_no) AS first_seen, arg_max(timestamp, line_no) AS last_seen
FROM p
WHERE method = 'POST' AND split_part(endpoint, '?', 1) IN ('/xmlrpc.php', '/wp-login.php')
GROUP BY ip_address HAVING COUNT(*) >= 100
ORDER BY hits DESC, ip_address
"""

LOGIN_ALERTS_SQL = f"""
WITH f AS (SELECT ip_address, CAST(ts AS DATE) AS day, line_no FROM ({_TIMED_SQL})
           WHERE method = 'POST' AND split_part(endpoint, '?', 1) IN ('/xmlrpc.php', '/wp-login.php')
             AND status >= 400 AND ts IS NOT NULL)
SELECT ip_address, day, line_no FROM f
QUALIFY ROW_NUMBER() OVER (PARTITION BY ip_address, day ORDER BY line_no) = 5
"""

ATTACK_IMPACT_SQL = f"""
WITH t AS (SELECT ip_address, date_trunc('minute', ts) AS minute, status, coalesce(method = 'POST'
             AND split_part(endpoint, '?', 1) IN ('/xmlrpc.php', '/wp-login.php'), FALSE) AS hit FROM ({_TIMED_SQL})),
a AS (SELECT ip_address FROM t WHERE hit GROUP BY 1 HAVING COUNT(*) >= 100),
v AS (SELECT minute, COUNT(*) AS n, COUNT(*) FILTER (WHERE status BETWEEN 500 AND 599) AS e
      FROM t ANTI JOIN a USING (ip_address) WHERE minute IS NOT NULL GROUP BY 1),
m AS (SELECT DISTINCT ip_address, minute FROM t SEMI JOIN a USING (ip_address) WHERE hit AND minute IS NOT NULL)
SELECT ip_address, COUNT(*) AS attack_minutes, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS during_requests,
       CAST(COALESCE(SUM(e), 0) AS BIGINT) AS during_errors,
       CAST((SELECT SUM(n) FROM v) - COALESCE(SUM(n), 0) AS BIGINT) AS outside_requests,
       CAST((SELECT SUM(e) FROM v) - COALESCE(SUM(e), 0) AS BIGINT) AS outside_errors
FROM m LEFT JOIN v USING (minute) GROUP BY 1
"""

CLIENT_SESSIONS_SQL = f"""
WITH t AS (SELECT ip_address, line_no, CAST(ts AS TIMESTAMP) AS ts, epoch(ts) AS s
           FROM ({_TIMED_SQL}) WHERE ts IS NOT NULL),
g AS (SELECT *, CASE WHEN s - LAG(s) OVER w > 1800 OR LAG(s) OVER w IS NULL THEN 1 ELSE 0 END AS new_s
      FROM t WINDOW w AS (PARTITION BY ip_address ORDER BY s, line_no)),
n AS (SELECT *, SUM(new_s) OVER (PARTITION BY ip_address ORDER BY s, line_no
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT ip_address, CAST(session_no AS INTEGER) AS session_no, MIN(ts) AS start_ts, MAX(ts) AS end_ts,
       COUNT(*) AS requests
FROM n GROUP BY ip_address, session_no
"""

BYTES_PER_CLIENT_SQL = f"""
WITH p AS ({PARSED_SQL})
SELECT ip_address, COUNT(*) AS requests, CAST(SUM(bytes) AS BIGINT) AS total_bytes, MAX(bytes) AS max_bytes
FROM p GROUP BY ip_address
"""

REQUEST_COUNTS_SQL = f"""
WITH p AS ({PARSED_SQL}) SELECT ip_address, COUNT(*) AS request_count FROM p GROUP BY ip_address
"""

STATUS_WINDOWS_SQL = f"""
WITH t AS ({_TIMED_SQL})
SELECT CAST(date_trunc('hour', ts) AS TIMESTAMP) AS window_start, status, COUNT(*) AS n
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
"""

SESSION_SUMMARY_SQL = f"""
WITH s AS ({CLIENT_SESSIONS_SQL})
SELECT ip_address, COUNT(*) AS sessions, AVG(epoch(end_ts) - epoch(start_ts)) AS mean_session_seconds,
       AVG(requests) AS mean_requests_per_session
FROM s GROUP BY ip_address
"""

REFERRER_DOMAINS_SQL = f"""
WITH p AS ({PARSED_SQL}),
h AS (SELECT ip_address, NULLIF(lower(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)', 1)), '')
             AS host FROM p)
SELECT host, COUNT(*) AS requests, COUNT(DISTINCT ip_address) AS clients FROM h GROUP BY host
"""

ACCESS_LOG_REJECTS_SQL = r"""
WITH d AS (SELECT line_no, value,
                  regexp_extract(value, '(\S+) - (\S+) \[(.*?)\] "(.*?)" (\S{3}) (\d+|-) "(.*?)"', 2) AS named
           FROM access_log WHERE NOT regexp_matches(value, '(\S+) - - \[(.*?)\] "(.*?)" (\S{3}) (\d+) "(.*?)"'))
SELECT line_no, value, CASE WHEN value = '' THEN 'empty' WHEN named = '' THEN 'malformed'
                            WHEN named <> '-' THEN 'named_user' ELSE 'no_size' END AS reason FROM d
"""
