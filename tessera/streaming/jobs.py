"""Running reports over tables that arrive as files.

Every job reads a folder (or glob) with the Structured Streaming file source, at
most ``FILES_PER_BATCH`` files per micro-batch, keeps its running state in the
checkpoint folder it is given, and runs until the files present have been
processed (``availableNow``).  Starting it again with the same checkpoint picks
up only files that arrived since, so a stop at any point neither loses nor
double counts rows.  No job drops late rows: windows and days stay open
(there is no watermark) because every row must count in its own window.

Aggregations emit changed keys (update mode), which ``tessera.streaming.sinks``
appends.  Append-only jobs use the file sink, whose own log makes the written
table exactly-once.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tessera.functions import hashtags, money, round_to, tenths_c_to_f, tokens_unicode, utc_date
from tessera.operators.batches import read_written
from tessera.operators.relational import top_k
from tessera.plans import text, weblog
from tessera.plans.weblog import REQUEST_COLUMNS
from tessera.sources.tables import SCHEMAS
from tessera.streaming.sinks import append_epoch, latest_rows, refuse_taken_target


# Upper bound on the files one micro-batch takes, so a backlog is worked off in
# bounded steps instead of one huge batch.
FILES_PER_BATCH = 100


def read_stream(spark: SparkSession, source: str, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The files under ``source`` (a folder or glob) as a stream of ``table`` rows."""
    return (spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process every file available now in micro-batches, then stop; failures are raised."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _running(stream: DataFrame, checkpoint: str, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Bring the aggregate kept at ``path`` up to date and return its current rows."""
    refuse_taken_target(stream.sparkSession, checkpoint, path)
    run_available(stream.writeStream.outputMode("update").foreachBatch(lambda batch, epoch: append_epoch(batch, epoch, path)),
                  checkpoint)
    return latest_rows(stream.sparkSession, path, schema, keys)


def customer_spend_stream(spark: SparkSession, source: str, checkpoint: str, sink_path: str) -> DataFrame:
    """Running exact spend per customer; returns (cust_id, total_spent) after the available files."""
    running = read_stream(spark, source, "purchases").groupBy("cust_id").agg(
        F.sum(money("amount")).alias("total"), F.count("amount").alias("n_amounts"))
    state = _running(running, checkpoint, sink_path, ["cust_id"], "cust_id BIGINT, total DECIMAL(28,2), n_amounts BIGINT")
    return state.select("cust_id", F.when(F.col("n_amounts") > 0, F.col("total").cast("double")).alias("total_spent"))


def ratings_histogram_stream(spark: SparkSession, source: str, checkpoint: str, sink_path: str) -> DataFrame:
    """Running count per stored rating value (null a group of its own)."""
    running = read_stream(spark, source, "ratings").groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    state = _running(running, checkpoint, sink_path, ["rating"], "rating INT, n BIGINT")
    return state.orderBy(F.col("rating").asc_nulls_first())


def word_count_stream(spark: SparkSession, source: str, checkpoint: str, sink_path: str) -> DataFrame:
    """Running normalized word counts; (word, label, n) with empty labels dropped."""
    words = read_stream(spark, source, "book_lines").select(F.explode(tokens_unicode("value")).alias("word"))
    running = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return text.labelled(_running(running, checkpoint, sink_path, ["word"], "word STRING, n BIGINT"))


def hashtag_daily_stream(spark: SparkSession, source: str, checkpoint: str, sink_path: str) -> DataFrame:
    """Running uses per UTC day and lower-cased hashtag; late posts update their own day."""
    occ = read_stream(spark, source, "posts").select(
        utc_date("posted_at").alias("day"), F.explode(hashtags("text")).alias("hashtag"))
    running = occ.groupBy("day", F.lower("hashtag").alias("tag")).agg(F.count(F.lit(1)).alias("uses"))
    return _running(running, checkpoint, sink_path, ["day", "tag"], "day DATE, tag STRING, uses BIGINT")


def station_extremes_stream(spark: SparkSession, source: str, checkpoint: str, sink_path: str) -> DataFrame:
    """Running lowest TMIN and highest TMAX per station, in Fahrenheit to two places."""
    m = F.col("measure_type")
    readings = read_stream(spark, source, "observations").where(m.contains("TMIN") | m.contains("TMAX"))
    running = readings.groupBy("station_id").agg(
        F.min(F.when(m.contains("TMIN"), F.col("data_value"))).alias("tmin"),
        F.max(F.when(m.contains("TMAX"), F.col("data_value"))).alias("tmax"))
    state = _running(running, checkpoint, sink_path, ["station_id"], "station_id STRING, tmin FLOAT, tmax FLOAT")
    return state.select("station_id", round_to(tenths_c_to_f("tmin"), 2).alias("min_tmin_f"),
                        round_to(tenths_c_to_f("tmax"), 2).alias("max_tmax_f"))


REQUEST_COUNTS_SCHEMA = "ip_address STRING, request_count BIGINT"


def request_counts_stream(spark: SparkSession, source: str, checkpoint: str, sink_path: str) -> DataFrame:
    """Running request count per client over parsed log lines (all clients)."""
    reqs = weblog.parse_requests(read_stream(spark, source, "access_log"))
    running = reqs.groupBy("ip_address").agg(F.count(F.lit(1)).alias("request_count"))
    return _running(running, checkpoint, sink_path, ["ip_address"], REQUEST_COUNTS_SCHEMA)


def top_clients_now(spark: SparkSession, sink_path: str, k: int = 10) -> DataFrame:
    """The current top ``k`` clients from a running request-count sink."""
    return top_k(latest_rows(spark, sink_path, REQUEST_COUNTS_SCHEMA, ["ip_address"]), "request_count", "ip_address", k)


def status_windows_stream(spark: SparkSession, source: str, checkpoint: str, sink_path: str) -> DataFrame:
    """Responses per status in tumbling one-hour UTC windows; late lines update their window."""
    timed = weblog.with_utc_time(weblog.parse_requests(read_stream(spark, source, "access_log")))
    running = (timed.groupBy(F.window("ts", "1 hour").alias("w"), "status").agg(F.count(F.lit(1)).alias("n"))
               .select(F.col("w.start").alias("window_start"), "status", "n"))
    return _running(running, checkpoint, sink_path, ["window_start", "status"], "window_start TIMESTAMP, status INT, n BIGINT")


REQUESTS_SCHEMA = ("line_no BIGINT, ip_address STRING, timestamp STRING, request STRING, status INT, "
                   "bytes BIGINT, referrer STRING, method STRING, endpoint STRING")


def read_log_stream(spark: SparkSession, source: str) -> DataFrame:
    """Text files of log lines as a stream of ``(line_no, value)``; each line starts with its number and a tab."""
    lines = (spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH).option("lineSep", "\n").text(source))
    return lines.select(F.substring_index("value", "\t", 1).try_cast("bigint").alias("line_no"),
                        F.expr("substr(value, instr(value, '\t') + 1)").alias("value"))


def ingest_log(spark: SparkSession, source: str, checkpoint: str, target: str) -> StreamingQuery:
    """Parse arriving log lines and append them to the requests table at ``target``.

    The returned query knows how many lines each batch had (see ``ingest_counts``).
    """
    refuse_taken_target(spark, checkpoint, target)
    counted = F.count(F.lit(1)).alias("n")
    parsed = weblog.parse_requests(read_log_stream(spark, source).observe("lines", counted)).observe("parsed", counted)
    return run_available(parsed.writeStream.format("parquet").outputMode("append").option("path", target), checkpoint)


def ingest_counts(query: StreamingQuery) -> list[dict]:
    """Lines, parsed lines and unmatched lines of the latest batches of ``ingest_log`` (Spark keeps 100 by default)."""
    seen = [(p.batchId, p.observedMetrics) for p in query.recentProgress if "lines" in p.observedMetrics]
    return [{"batch": batch, "lines": rows["lines"].n, "parsed": rows["parsed"].n,
             "unmatched": rows["lines"].n - rows["parsed"].n} for batch, rows in seen]


def log_ingest_stream(spark: SparkSession, source: str, checkpoint: str, target: str) -> DataFrame:
    """Bring the requests table at ``target`` up to date and return it."""
    ingest_log(spark, source, checkpoint, target)
    return read_written(spark, target, REQUESTS_SCHEMA).select(*REQUEST_COLUMNS)


ALERTS_SCHEMA = "ip_address STRING, day DATE, line_no BIGINT"


def _earliest(limit: int):
    """Keep what can still matter of each piece, so that a busy attacker sends few rows to its group."""
    def keep(pieces):
        for rows in pieces:
            yield rows.sort_values("line_no").groupby(["ip_address", "day"]).head(limit)

    return keep


def _alert_at(limit: int):
    def alert(key, pieces, state):
        failed = state.get[0] if state.exists else 0
        if failed < limit:
            lines = heapq.nsmallest(limit - failed, (line for rows in pieces for line in rows["line_no"]))
            failed += len(lines)
            state.update((failed,))
            if failed == limit:
                yield pd.DataFrame({"ip_address": [key[0]], "day": [key[1]], "line_no": [lines[-1]]})

    return alert


def login_alerts_stream(spark: SparkSession, source: str, checkpoint: str, target: str, limit: int = 5) -> DataFrame:
    """One alert per client and UTC day, at the ``limit``-th failed login, in the batch that brings its line.

    Log files have to arrive in the order of their lines; within a batch any order
    will do.  The state is a number per client and day with a failed login.
    """
    refuse_taken_target(spark, checkpoint, target)
    failed = weblog.failed_logins(read_log_stream(spark, source)).mapInPandas(_earliest(limit), ALERTS_SCHEMA)
    alerts = failed.groupBy("ip_address", "day").applyInPandasWithState(
        _alert_at(limit), ALERTS_SCHEMA, "failed INT", "append", GroupStateTimeout.NoTimeout)
    run_available(alerts.writeStream.format("parquet").outputMode("append").option("path", target), checkpoint)
    return read_written(spark, target, ALERTS_SCHEMA)


# Up to so many tasks write the rows of one month.
WRITERS_PER_MONTH = 8


def incremental_observations_load(spark: SparkSession, source: str, checkpoint: str, target: str) -> DataFrame:
    """Append arriving weather files to ``target`` partitioned by month (obs_date div 100).

    The file source logs which files each batch took and the file sink logs
    which output files each batch committed, both under ``checkpoint`` and
    ``target``; a restart resumes after the last committed batch.  Returns
    rows per month of the target.
    """
    refuse_taken_target(spark, checkpoint, target)
    month = F.floor(F.col("obs_date") / 100).cast("int")
    stream = (read_stream(spark, source, "observations").withColumn("month", month)
              .repartition("month", F.pmod(F.xxhash64("station_id"), F.lit(WRITERS_PER_MONTH))))
    run_available(stream.writeStream.format("parquet").outputMode("append").option("path", target).partitionBy("month"), checkpoint)
    return read_written(spark, target, f"{SCHEMAS['observations']}, month INT").groupBy("month").agg(F.count(F.lit(1)).alias("n"))
