"""Lines, times and options that are rare but legal: long, unclosed, out of range or with odd endings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fencepost.functions.csvfields import split_fields, strip_cr
from fencepost.functions.timestamps import parse_compat_utc, parse_iso_utc, utc_day
from fencepost.plans.options import check_options, validate_options


def column(spark, values, expression):
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in frame.select("i", expression(F.col("v")).alias("out")).orderBy("i").collect()]


def test_quoted_fields(spark):
    long, many = "x," * 50_000, ",".join(['"1,5"'] * 10_000)
    lines = ["", ",", 'a,"b,c",', 'a,"b""c"d,e', 'T,1.0,2.0,"3', '"a,b', f'"{long}",z', many, 'a"b,c"']
    expected = [[""], ["", ""], ["a", "b,c", ""], ["a", 'b"cd', "e"], ["T", "1.0", "2.0", "3"], ["a,b"], [long, "z"], ["1,5"] * 10_000, ['a"b', 'c"']]
    assert column(spark, lines, split_fields) == expected
    assert column(spark, ["a\r\r", "a\r", "a\r\n"], strip_cr) == ["a\r", "a", "a\r\n"]


def test_times_never_fail(spark):
    digits = "9" * 18
    odd = [f"{digits}-01-01T00:00:00Z", f"2026-01-{digits}T00:00:00Z", f"2026-01-01T00:00:{digits}Z", f"2026-01-01T00:00:{digits}{digits}Z", "x"]
    assert column(spark, odd, parse_compat_utc) == [None] * 5
    years = column(spark, ["2026-99999-01T00:00:00Z", "2026-13-01T12:00:00Z"], lambda c: F.unix_seconds(parse_compat_utc(c)))
    assert years[0] > 253402300800 and years[1] == int(dt.datetime(2027, 1, 1, tzinfo=dt.UTC).timestamp())
    assert column(spark, ["2026-02-01T00:00:00Z ", "2026-02-01T00:00:00Z\n"], parse_iso_utc) == [None, None]


def test_utc_day_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        seconds = [0, -1, 86399, 86400]
        frame = spark.createDataFrame([(s,) for s in seconds], "s long").select("s", utc_day(F.timestamp_seconds("s")).cast("string").alias("d"))
        assert {r.s: r.d for r in frame.collect()} == {0: "1970-01-01", -1: "1969-12-31", 86399: "1970-01-01", 86400: "1970-01-02"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_window_text(spark):
    windows = ["0000000000000000000100", "100\n", "+7", "-0", "99999999999999999999999", ""]
    runs = spark.createDataFrame([(i, "in", "db", w, None) for i, w in enumerate(windows)], "run_id int, input_path string, dbname string, window_arg string, method_arg string")
    assert [r.window for r in validate_options(runs).orderBy("run_id").collect()] == [100, None, 7, None, None, None]
    assert check_options("in", "db", windows[0]).window == 100
    with pytest.raises(ValueError):
        check_options("in", "db", "100\n")
