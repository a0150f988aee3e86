"""The CSV ingest jobs against a plain Python reading of the same lines."""

import csv
import datetime as dt
import math
import re
from collections import defaultdict

import pytest

from fencepost.plans import csv_jobs as C
from fencepost.sources.tables import read_table

JAVA_FLOAT = re.compile(
    r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"
    r"|(0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))"
)


def java_double(cell):
    t = cell.strip("".join(chr(i) for i in range(33)))
    if not JAVA_FLOAT.fullmatch(t):
        return None
    body = t.rstrip("fFdD") if not t.endswith("Infinity") else t
    if "x" in body.lower():
        return float.fromhex(body)
    return float(body.replace("Infinity", "inf"))


def strict_ts(text):
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z", text)
    if not m:
        return None
    y, mo, d, h, mi, s = map(int, m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def compat_ts(text):
    m = re.match(r"(\d+)-(\d+)-(\d+)T(\d+):(\d+):(\d+)Z", text)
    if not m:
        return None
    y, mo, d, h, mi, s = map(int, m.groups())
    months = y * 12 + mo - 1
    first = dt.datetime(months // 12, months % 12 + 1, 1)
    h = 0 if h == 12 else h
    return first + dt.timedelta(days=d - 1, hours=h, minutes=mi, seconds=s)


def fields(line):
    line = line[:-1] if line.endswith("\r") else line
    return next(csv.reader([line])) if line else [""]


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return read_table(spark, sf001, "csv_lines").select("file_name", "line_no", "line").collect()


def test_scan_matches_csv_module(spark, sf001, lines):
    want = sorted((r.file_name, r.line_no, len(f), f[0], tuple(f[1:]))
                  for r in lines if r.line_no > 0 for f in [fields(r.line)])
    got = sorted((r.file_name, r.line_no, r.n_fields, r.ts_text, tuple(r.cells))
                 for r in C.scan_wide_csv(spark, sf001).collect())
    assert got == want


@pytest.mark.parametrize("mode,parse", [("iso", strict_ts), ("compat", compat_ts)])
def test_timestamps(spark, sf001, lines, mode, parse):
    job = C.parse_timestamps_iso if mode == "iso" else C.parse_timestamps_compat
    got = {(r.file_name, r.line_no): r.ts for r in job(spark, sf001).collect()}
    want = {(r.file_name, r.line_no): parse(fields(r.line)[0]) for r in lines if r.line_no > 0}
    assert got == want


def _readings_and_rejects(lines):
    readings, rejects = [], []
    for r in lines:
        if r.line_no == 0:
            continue
        f = fields(r.line)
        if len(f) <= 1:
            rejects.append((r.file_name, r.line_no, None, "short_row"))
            continue
        ts = strict_ts(f[0])
        if ts is None:
            rejects.append((r.file_name, r.line_no, None, "bad_timestamp"))
            continue
        for p, cell in enumerate(f[1:], start=1):
            v = java_double(cell)
            if v is None:
                rejects.append((r.file_name, r.line_no, p, "bad_value"))
            else:
                readings.append((r.file_name, r.line_no, p, ts, "NaN" if math.isnan(v) else v))
    return sorted(readings, key=str), sorted(rejects, key=str)


def test_load_readings_and_rejects(spark, sf001, lines):
    want_r, want_j = _readings_and_rejects(lines)
    got = C.load_readings(spark, sf001).collect()
    got_r = sorted(((x.file_name, x.line_no, x.sensor, x.ts, "NaN" if math.isnan(x.value) else x.value)
                    for x in got), key=str)
    assert got_r == want_r
    assert all(x.anomaly_score == -1.0 for x in got)
    by_file = {}
    for x in sorted(got, key=lambda x: (x.file_name, x.line_no, x.sensor)):
        by_file.setdefault(x.file_name, []).append(x.seq)
    assert all(seqs == list(range(len(seqs))) for seqs in by_file.values())
    got_j = sorted(((x.file_name, x.line_no, x.sensor, x.reason) for x in C.rejected_records(spark, sf001).collect()),
                   key=str)
    assert got_j == want_j


def test_ingest_summary_counts_every_line(spark, sf001, lines):
    s = {r.file_name: r for r in C.ingest_csv_readings(spark, sf001).collect()}
    want_r, want_j = _readings_and_rejects(lines)
    for name, row in s.items():
        assert row.n_lines == sum(1 for r in lines if r.file_name == name and r.line_no > 0)
        assert row.n_readings == sum(1 for r in want_r if r[0] == name)
        assert row.n_bad_value == sum(1 for r in want_j if r[0] == name and r[3] == "bad_value")


def test_ragged_rows_and_headers(spark, sf001, lines):
    header = {r.file_name: len(fields(r.line)) for r in lines if r.line_no == 0}
    want = sorted((r.file_name, r.line_no, header[r.file_name], len(f))
                  for r in lines if r.line_no > 0 for f in [fields(r.line)]
                  if len(f) >= 2 and len(f) != header[r.file_name])
    got = sorted((r.file_name, r.line_no, r.header_fields, r.n_fields) for r in C.ragged_rows(spark, sf001).collect())
    assert got == want
    names = sorted((r.file_name, r.position, r.name) for r in C.header_columns(spark, sf001).collect())
    want_names = sorted((r.file_name, i, n) for r in lines if r.line_no == 0
                        for i, n in enumerate(fields(r.line.lstrip("﻿"))[1:], start=1))
    assert names == want_names


def test_csv_points_are_windows_of_loaded_readings(spark, sf001):
    pts = C.csv_to_points_tukey(spark, sf001).collect()
    assert pts, "expected some written points"
    for p in pts[:200]:
        assert p.line == (f"measurements,anomalyScore={p.score_tag},sensorId={p.sensor} "
                          f"value={p.line.split('value=')[1].split(' ')[0]} {p.time_ms}")
        assert math.isfinite(p.value)
    counts = {}
    for p in pts:
        counts[(p.file_name, p.sensor, p.window_id)] = counts.get((p.file_name, p.sensor, p.window_id), 0) + 1
    # A window holds 100 readings; those with NaN or infinite values are not written.
    assert max(counts.values()) == 100 and min(counts.values()) > 90


def test_single_steps_of_loading(spark, sf001, lines):
    kept = [(r.file_name, r.line_no, r.line.removesuffix("\r"), f) for r in lines if r.line_no > 0 for f in [fields(r.line)] if len(f) > 1]
    assert sorted(map(tuple, C.drop_short_rows(spark, sf001).collect())) == sorted(k[:3] for k in kept)
    dated = [(name, no, ts, f) for name, no, _, f in kept if (ts := strict_ts(f[0]))]
    assert sorted(map(tuple, C.drop_bad_timestamps(spark, sf001).collect())) == sorted(d[:3] for d in dated)
    cells = [(name, no, p, ts, cell) for name, no, ts, f in dated for p, cell in enumerate(f[1:], start=1)]
    assert sorted(map(tuple, C.unpivot_sensors(spark, sf001).collect())) == sorted(cells)
    values = [(*c[:4], str(v)) for c in cells if (v := java_double(c[4])) is not None]
    assert sorted((*r[:4], str(r.value)) for r in C.parse_values(spark, sf001).collect()) == sorted(values)


def test_timestamps_that_differ_between_the_modes(spark, sf001, lines):
    texts = [(r.file_name, r.line_no, fields(r.line)[0]) for r in lines if r.line_no > 0]
    want = {(name, no): (t, strict_ts(t), compat_ts(t)) for name, no, t in texts if strict_ts(t) != compat_ts(t)}
    assert {(r.file_name, r.line_no): tuple(r[2:]) for r in C.timestamp_mode_differences(spark, sf001).collect()} == want


def test_inventory_counts_the_loaded_readings(spark, sf001, lines):
    series = defaultdict(list)
    for name, no, sensor, _, value in _readings_and_rejects(lines)[0]:
        series[name, sensor].append((no, value == "NaN"))
    want = sorted((*key, len(rows), sum(nan for _, nan in rows), len(rows) // 100, len(rows) % 100, min(rows)[0], max(rows)[0])
                  for key, rows in series.items())
    assert sorted(map(tuple, C.csv_series_inventory(spark, sf001).collect())) == want


def test_collisions_are_points_written_over_each_other(spark, sf001):
    points = defaultdict(list)
    for p in C.csv_to_points_compat(spark, sf001).collect():
        assert p.time_ms % 1000 == 0 and p.line.endswith(f" {p.time_ms}")
        points[p.file_name, p.sensor, p.time_ms, p.score_tag].append(p.line_no)
    want = sorted((*key, len(at), max(at)) for key, at in points.items() if len(at) > 1)
    assert sorted(map(tuple, C.compat_time_collisions(spark, sf001).collect())) == want
