"""Streaming queries over the alert feed and its downloads.

They use Spark's state store without a watermark, because late rows must never be dropped. The
state holds only IDs, links and timestamps, and is kept on disk by RocksDB.
"""

from __future__ import annotations

from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from plantlake.functions.times import HOUR_MS, period_index
from plantlake.lake import Lake
from plantlake.sources.responses import succeeded
from plantlake.sources.rss import listings
from plantlake.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_stream,
    start_append_stream,
)
from plantlake.tables import CAP_FETCHES, FEED_POLLS, TableSpec

DOWNLOAD_QUEUE = TableSpec(
    "download_queue", "guid string, link string", ("guid", "link")
)
TIMELY_FETCHES = TableSpec(
    "timely_fetches",
    "poll_id bigint, fetch_id bigint, link string, listed_time bigint, delay_ms bigint",
    ("poll_id", "fetch_id"),
)


def start_download_queue(lake: Lake, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Queue feed items for download, deduplicated by ``guid`` and ``link`` across polls."""
    items = (
        listings(read_stream(lake, FEED_POLLS, pace)).select("guid", "link").dropna()
    )
    return start_append_stream(lake, items.distinct(), DOWNLOAD_QUEUE, pace)


def start_fetch_matching(
    lake: Lake, within_ms: int = HOUR_MS, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Join each feed listing to the successful downloads of its link in the next ``within_ms``.

    The join key includes a time bucket of that length, so the history of a frequently listed link
    is spread across partitions and never scanned in full.
    """
    items = listings(read_stream(lake, FEED_POLLS, pace)).drop("guid")
    time_bucket = period_index(col("listed_time"), within_ms)
    bucketed_items = items.distinct().withColumn(
        "period", explode(array(time_bucket, time_bucket + 1))
    )

    downloads = read_stream(lake, CAP_FETCHES, pace).filter(succeeded())
    fetches = downloads.selectExpr("fetch_id", "url AS link", "fetched_time").distinct()
    fetches = fetches.withColumn("period", period_index(col("fetched_time"), within_ms))
    matches = (
        bucketed_items.join(fetches, ["link", "period"])
        .withColumn("delay_ms", col("fetched_time") - col("listed_time"))
        .filter(col("delay_ms").between(0, within_ms))
        .select("poll_id", "fetch_id", "link", "listed_time", "delay_ms")
    )
    return start_append_stream(lake, matches, TIMELY_FETCHES, pace)
