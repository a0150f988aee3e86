"""Approximate quartiles lie within their rank error, and windows are spelled as text that reads back."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from fencepost.functions.timestamps import utc_day
from fencepost.plans import readings_jobs as R
from fencepost.plans.site_jobs import backfill_from_exports, combine_readings
from fencepost.sources.tables import read_table


def test_approximate_quartiles(spark, sf001):
    readings = read_table(spark, sf001, "readings").dropDuplicates(["seq"]).where("value is not null and not isnan(value)")
    whole, daily = defaultdict(list), defaultdict(list)
    for r in readings.select("sensor_id", utc_day(readings.ts).alias("day"), "value").orderBy("value").collect():
        whole[r.sensor_id].append(r.value)
        daily[r.sensor_id, r.day].append(r.value)

    def near(values, value, p):
        slack = len(values) / 1000 + 1
        return bisect_left(values, value) - slack <= p * len(values) <= bisect_right(values, value) + slack

    found = R.approx_sensor_quartiles(spark, sf001).collect()
    assert {r.sensor_id: r.n for r in found} == {s: len(v) for s, v in whole.items()}
    assert all(near(whole[r.sensor_id], r[f"approx_{q}"], p) for r in found for q, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)))
    found = R.approx_daily_quartiles(spark, sf001).collect()
    assert {(r.sensor_id, r.day): r.n for r in found} == {k: len(v) for k, v in daily.items()}
    assert all(near(daily[r.sensor_id, r.day], r[f"approx_{q}"], p) for r in found for q, p in (("q1", 0.25), ("q3", 0.75)))


def test_window_text_reads_back(spark, sf001):
    values = {(r.sensor_id, r.window_id): r["values"] for r in R.collect_windows(spark, sf001).collect()}
    found = {(r.sensor_id, r.window_id): r.values_csv.split(",") for r in R.window_values_csv(spark, sf001).collect()}
    assert found.keys() == values.keys()
    assert all(list(map(repr, map(float, found[k]))) == list(map(repr, values[k])) for k in values)


def test_backfilled_series_are_scored_in_order_of_time(spark, sf001):
    tables = [read_table(spark, sf001, name) for name in ("readings", "csv_lines", "sensor_channels")]
    series = defaultdict(list)
    for r in combine_readings(*tables).collect():
        series[r.sensor_id].append((r.ts, r.source, str(r.value)))
    want = {(s, *row, i // 100) for s, rows in series.items() for i, row in enumerate(sorted(rows)[: len(rows) // 100 * 100])}
    found = backfill_from_exports(spark, sf001).collect()
    assert len(found) == len(want) and {(r.sensor_id, r.ts, r.source, str(r.value), r.window_id) for r in found} == want
