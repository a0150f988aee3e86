"""Live delivery, against a transport that records requests in files (no server)."""

import glob
import gzip
import os
import uuid

from pyspark.sql import functions as F

from fencepost.operators.points import to_points
from fencepost.plans.delivery import deliver_points


class FileTransport:
    """Stands in for a store: keeps each request body as a file."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, url, body, headers):
        assert headers["Content-Encoding"] == "gzip" and "precision=ms" in url
        with open(os.path.join(self.folder, f"{uuid.uuid4().hex}.gz"), "wb") as fh:
            fh.write(body)
        return 204


def test_batches_of_at_most_1000(spark, tmp_path):
    rows = [(i % 3, 0.5, float(i), i) for i in range(2500)] + [(1, -1.0, float("nan"), 1)]
    df = spark.createDataFrame(rows, "sensor_id long, anomaly_score double, value double, time_ms long")
    pts = to_points(df.coalesce(1), "sensor_id", F.col("time_ms"))
    report = deliver_points(pts, "http://store.invalid:8086", "measurements", flush_interval=60,
                            transport=FileTransport(str(tmp_path)))
    assert report == {"sent": 2500, "requests": 3, "skipped_non_finite": 1}
    sizes = sorted(len(gzip.decompress(open(f, "rb").read()).decode().splitlines())
                   for f in glob.glob(str(tmp_path / "*.gz")))
    assert sizes == [500, 1000, 1000]
