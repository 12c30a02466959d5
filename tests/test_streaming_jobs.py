"""Streaming jobs over small files that arrive in two waves, with a restart between them."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from tessera import streaming
from tessera.plans import spend, weblog
from tessera.sources import read_table


def test_spend_stream_restart(spark, tmp_path):
    rows = [(1, 1, 0.10), (1, 2, 0.20), (2, 1, None), (3, 1, -5.0), (1, 1, 0.10)]
    more = [(3, 2, 5.0), (4, 1, 1.25), (2, 2, None)]
    schema = "cust_id BIGINT, product_id BIGINT, amount DOUBLE"
    src = tmp_path / "arrivals"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(src / "w1"))
    cp, sink = str(tmp_path / "cp"), str(tmp_path / "sink")
    first = {r[0]: r[1] for r in streaming.customer_spend_stream(spark, f"{src}/*", cp, sink).collect()}
    assert first == {1: 0.4, 2: None, 3: -5.0}
    spark.createDataFrame(more, schema).coalesce(1).write.parquet(str(src / "w2"))
    final = streaming.customer_spend_stream(spark, f"{src}/*", cp, sink)
    batch = spend.customer_totals(spark.createDataFrame(rows + more, schema))
    assert sorted(final.collect()) == sorted(batch.collect())
    again = streaming.customer_spend_stream(spark, f"{src}/*", cp, sink)
    assert sorted(again.collect()) == sorted(batch.collect())


def test_log_ingest_stream_counts_unmatched(spark, tmp_path):
    # Made-up log lines for the test.
    good = '1.2.3.4 - - [01/Jan/2021:00:00:00 +0000] "GET /a HTTP/1.1" 200 10 "-" "x"'
    lines = [(1, good), (2, "truncated"), (3, good.replace("/a", "/b")), (4, "")]
    src = tmp_path / "log"
    src.mkdir()
    (src / "w1").write_text("".join(f"{number}\t{line}\n" for number, line in lines))
    args = (spark, f"{src}/*", str(tmp_path / "cp"), str(tmp_path / "t"))
    counts = streaming.ingest_counts(streaming.ingest_log(*args))
    assert [(c["lines"], c["parsed"], c["unmatched"]) for c in counts if c["lines"]] == [(4, 2, 2)]
    (src / "w2").write_text(f"5\t{good}\n")
    out = streaming.log_ingest_stream(*args)
    assert sorted(r["line_no"] for r in out.collect()) == [1, 3, 5]
    assert out.columns == weblog.REQUEST_COLUMNS
    last = max((p for p in (tmp_path / "cp" / "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    assert sorted(r["line_no"] for r in streaming.log_ingest_stream(*args).collect()) == [1, 3, 5]


STATEFUL = {
    "purchases": streaming.customer_spend_stream, "ratings": streaming.ratings_histogram_stream,
    "book_lines": streaming.word_count_stream, "posts": streaming.hashtag_daily_stream,
    "observations": streaming.station_extremes_stream, "access_log": streaming.request_counts_stream,
    "access_log by hour": streaming.status_windows_stream,
}


@pytest.mark.parametrize("name", STATEFUL)
def test_restart_after_a_stop_between_sink_and_checkpoint(spark, sf0001, tmp_path, name):
    """The sink has the last batch, the checkpoint doesn't: one restart resumes with the same totals."""
    rows = read_table(spark, sf0001, name.split()[0]).limit(300)
    rows.coalesce(1).write.parquet(str(tmp_path / "in" / "w1"))
    args = (spark, f"{tmp_path}/in/*", str(tmp_path / "cp"), str(tmp_path / "sink"))
    before = sorted(map(repr, STATEFUL[name](*args).collect()))
    last = max((p for p in (tmp_path / "cp" / "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    assert sorted(map(repr, STATEFUL[name](*args).collect())) == before


def test_a_sink_refuses_another_query(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "w1").write_text("1\tx\n")
    spark.createDataFrame([(1, 1, 2.0)], "cust_id BIGINT, product_id BIGINT, amount DOUBLE").write.parquet(str(tmp_path / "p" / "w1"))
    for job, source in ((streaming.log_ingest_stream, "in"), (streaming.customer_spend_stream, "p")):
        args = (spark, f"{tmp_path}/{source}/*")
        job(*args, str(tmp_path / f"cp-{source}"), str(tmp_path / f"t-{source}"))
        with pytest.raises(ValueError, match="is written by"):
            job(*args, str(tmp_path / "another"), str(tmp_path / f"t-{source}"))


def test_batches_add_only_changed_keys(spark, tmp_path):
    schema = "line_no BIGINT, value STRING"
    line = '{} - - [01/Jan/2021:00:00:00 +0000] "GET /a HTTP/1.1" 200 10 "-" "x"'  # made up for the test
    first = [(i, line.format(f"10.0.0.{i % 50}")) for i in range(200)]
    args = (spark, f"{tmp_path}/in/*", str(tmp_path / "cp"), str(tmp_path / "sink"))
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(str(tmp_path / "in" / "w1"))
    streaming.request_counts_stream(*args)
    spark.createDataFrame([(999, line.format("10.0.0.7"))], schema).coalesce(1).write.parquet(str(tmp_path / "in" / "w2"))
    streaming.request_counts_stream(*args)
    added = spark.read.parquet(str(tmp_path / "sink")).groupBy("_epoch").count().orderBy(F.desc("_epoch")).first()
    assert added["count"] == 1
    top = streaming.top_clients_now(spark, str(tmp_path / "sink"), 1).first()
    assert tuple(top) == ("10.0.0.7", 5)


def test_login_alerts_do_not_depend_on_batches(spark, tmp_path):
    """Each alert appears with the wave that brings its line, once, also after a stop before the checkpoint."""
    # Made-up log lines for the test: three clients try to log in around midnight, one of them successfully.
    lines = []
    for number in range(1, 121):
        client, status = f"10.0.0.{number % 3}", 200 if number % 3 == 2 else 403
        day = "02" if number > 60 and number % 5 else "01"  # some lines of the first day come late
        lines.append((number, f'{client} - - [{day}/Jan/2021:00:30:00 +0000] "POST /wp-login.php HTTP/1.1" {status} 10 "-" "x"'))
    failed = weblog.failed_logins(spark.createDataFrame(lines, "line_no BIGINT, value STRING")).collect()
    groups = {}
    for row in sorted(failed, key=lambda r: r.line_no):
        groups.setdefault((row.ip_address, row.day), []).append(row.line_no)
    want = {(*key, numbers[4]) for key, numbers in groups.items() if len(numbers) >= 5}
    assert len(want) == 4
    (tmp_path / "in").mkdir()
    args = (spark, f"{tmp_path}/in/*", str(tmp_path / "cp"), str(tmp_path / "alerts"))
    for start in range(0, 120, 17):
        wave = lines[start:start + 17]
        (tmp_path / "in" / f"w{start}").write_text("".join(f"{number}\t{line}\n" for number, line in reversed(wave)))
        got = [tuple(r) for r in streaming.login_alerts_stream(*args).collect()]
        assert sorted(got) == sorted(alert for alert in want if alert[2] <= wave[-1][0])
    last = max((p for p in (tmp_path / "cp" / "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    assert sorted(map(tuple, streaming.login_alerts_stream(*args).collect())) == sorted(want)
