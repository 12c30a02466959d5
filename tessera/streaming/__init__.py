"""Structured Streaming jobs: running aggregates and incremental loads with checkpoints."""

from tessera.streaming.jobs import (
    customer_spend_stream,
    hashtag_daily_stream,
    incremental_observations_load,
    ingest_counts,
    ingest_log,
    log_ingest_stream,
    login_alerts_stream,
    ratings_histogram_stream,
    request_counts_stream,
    station_extremes_stream,
    status_windows_stream,
    top_clients_now,
    word_count_stream,
)

__all__ = [
    "customer_spend_stream", "hashtag_daily_stream", "incremental_observations_load", "ingest_counts", "ingest_log",
    "log_ingest_stream", "login_alerts_stream",
    "ratings_histogram_stream", "request_counts_stream", "station_extremes_stream", "status_windows_stream",
    "top_clients_now", "word_count_stream",
]
