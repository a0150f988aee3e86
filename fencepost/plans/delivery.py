"""Sending points to a running time-series store over its HTTP write interface.

Each Spark task sends its partition's lines in gzip-compressed requests of
at most ``batch_size`` lines (1,000), and flushes earlier when
``flush_interval`` seconds (0.1) have passed since the oldest buffered
line.  Time precision is declared as milliseconds.  Delivery is
at-least-once: a retried task sends its batches again, which the store
absorbs because a point rewritten with the same identity and value
overwrites itself.  Points with NaN or infinite values are not sent and are
counted.

``transport`` is a callable ``(url, body, headers) -> status``; the default
posts with the standard library.  It is shipped to the executors, so it
must be picklable.
"""

from __future__ import annotations

from urllib.parse import urlencode

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fencepost.operators.points import is_writable, line_protocol

BATCH_SIZE = 1000
FLUSH_INTERVAL = 0.1


def http_post(url: str, body: bytes, headers: dict) -> int:
    """POST ``body`` to ``url``; raise on a non-2xx answer so the task is retried."""
    import urllib.request

    req = urllib.request.Request(url, data=body, headers=headers, method="POST")
    with urllib.request.urlopen(req, timeout=30) as resp:
        status = resp.status
    if not 200 <= status < 300:
        raise OSError(f"store answered {status}")
    return status


def write_url(endpoint: str, db: str, precision: str = "ms") -> str:
    return f"{endpoint.rstrip('/')}/write?{urlencode({'db': db, 'precision': precision})}"


def deliver_points(
    points: DataFrame,
    endpoint: str,
    db: str,
    *,
    batch_size: int = BATCH_SIZE,
    flush_interval: float = FLUSH_INTERVAL,
    transport=http_post,
) -> dict:
    """Send the writable points of ``points`` to ``endpoint``; return sent and skipped counts."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    spark = points.sparkSession
    sent = spark.sparkContext.accumulator(0)
    requests = spark.sparkContext.accumulator(0)
    skipped = points.where(~is_writable(F.col("value"))).count()
    url = write_url(endpoint, db)
    lines = points.where(is_writable(F.col("value"))).select(line_protocol(points).alias("line"))

    def send_partition(rows) -> None:
        import gzip
        import time

        buf, started = [], None

        def flush() -> None:
            if buf:
                body = gzip.compress(("\n".join(buf) + "\n").encode("utf-8"))
                transport(url, body, {"Content-Encoding": "gzip", "Content-Type": "text/plain; charset=utf-8"})
                sent.add(len(buf))
                requests.add(1)
                buf.clear()

        for row in rows:
            if not buf:
                started = time.monotonic()
            buf.append(row.line)
            if len(buf) >= batch_size or time.monotonic() - started >= flush_interval:
                flush()
        flush()

    lines.foreachPartition(send_partition)
    return {"sent": sent.value, "requests": requests.value, "skipped_non_finite": skipped}
