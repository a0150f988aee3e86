"""Logger columns mapped to sensors over time, and gaps of the collector log filled from exports."""

from pyspark.sql import functions as F
from fencepost.plans.site_jobs import combine_readings
from fencepost.sources.tables import CHANNELS_SCHEMA, CSV_LINES_SCHEMA, READINGS_SCHEMA

# Invented wiring: column 1 of logger a/x changes from sensor 7 to 8 at 10:00 and is unplugged at 12:00.
WIRING = [
    (1, "a/x", 1, 7, "2026-02-01 08:00:00"),
    (2, "a/x", 1, 9, "2026-02-01 10:00:00"),
    (3, "a/x", 1, 8, "2026-02-01 10:00:00"),
    (3, "a/x", 1, 8, "2026-02-01 10:00:00"),
    (4, "a/x", 1, None, "2026-02-01 12:00:00"),
    (5, "a/y", 2, 7, "2026-02-01 09:00:00"),
    (6, None, 2, 7, "2026-02-01 09:00:00"),
]


def table(spark, rows, schema, *times):
    names = [part.split()[0] for part in schema.split(", ")]
    text = ", ".join(f"{n} string" if n in times else part for n, part in zip(names, schema.split(", "), strict=True))
    frame = spark.createDataFrame(rows, text)
    return frame.withColumns({t: F.col(t).cast("timestamp") for t in times})


def hours(frame, *keys):
    start = F.unix_micros(F.lit("2026-02-01 00:00:00").cast("timestamp"))
    hour = lambda c: ((F.least(F.col(c), start + 86_400_000_000) - start) / 3_600_000_000).cast("int")
    return sorted(tuple(r) for r in frame.select(*keys, hour("wired_from"), hour("wired_until")).collect())


def test_log_comes_before_exports_and_later_readings_before_earlier_ones(spark):
    at = lambda hour: f"2026-02-01 {hour:02}:30:00"
    log = [(1, 7, at(8), 1.0, None), (2, 7, at(8), 2.0, None), (3, 7, at(8), None, None), (4, None, at(9), 5.0, None)]
    lines = ["time,one,two", "2026-02-01T08:30:00Z,50,60", "2026-02-01T09:30:00Z,51,61", "2026-02-01T11:30:00Z,52,NaN", "2026-02-01T12:30:00Z,53,x"]
    exports = [(i, f"a/{logger}/1.csv", i, line) for logger in "xy" for i, line in enumerate(lines)]
    exports += [(9, "loose.csv", 1, lines[1])]
    out = combine_readings(
        table(spark, log, READINGS_SCHEMA, "ts", "received_at"), spark.createDataFrame(exports, CSV_LINES_SCHEMA),
        table(spark, WIRING, CHANNELS_SCHEMA, "wired_at"),
    ).where("sensor_id is not null")
    found = sorted((r.sensor_id, r.hour, str(r.value), r.source) for r in out.select("*", F.hour("ts").alias("hour")).collect())
    assert found == [(7, 8, "2.0", "log"), (7, 9, "61.0", "export"), (7, 11, "nan", "export"), (8, 11, "52.0", "export")]
