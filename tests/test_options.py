import pytest

from fencepost.plans.options import OptionError, check_options, validate_options


@pytest.mark.parametrize("window,method,reason", [
    ("0", None, "bad_window"), ("-3", None, "bad_window"), ("abc", None, "bad_window"),
    ("1e2", None, "bad_window"), (" 100", None, "bad_window"), ("12.5", None, "bad_window"),
    ("2147483648", None, "bad_window"), ("", None, "bad_window"), (None, "Tukey", "bad_method"),
    (None, " tukey", "bad_method"), (None, "iqr", "bad_method"), (None, "", "bad_method"),
])
def test_refusals(window, method, reason):
    with pytest.raises(OptionError) as e:
        check_options("in.csv", "db", window, method)
    assert e.value.reason == reason


def test_defaults_and_signs():
    assert check_options("in.csv", "", None, None).window == 100
    assert check_options("in.csv", "db", "+20", "tukey").window == 20
    assert check_options("in.csv", "db", "2147483647", None).method == "default"
    with pytest.raises(OptionError):
        check_options(None, "db")
    with pytest.raises(OptionError):
        check_options("x", None)


def test_table_form_agrees_with_python(spark):
    cases = [("a", "d", "0", None), ("a", "d", "+20", "tukey"), (None, "d", None, None), ("a", None, "7", None),
             ("a", "d", None, "TUKEY"), ("a", "", "100", "default"), ("a", "d", "99999999999999999999999", None)]
    df = spark.createDataFrame([(i, *c) for i, c in enumerate(cases)],
                               "run_id long, input_path string, dbname string, window_arg string, method_arg string")
    got = {r.run_id: r for r in validate_options(df).collect()}
    for i, c in enumerate(cases):
        try:
            o = check_options(*c)
            assert got[i].accepted and (got[i].window, got[i].method) == (o.window, o.method)
        except OptionError as e:
            assert not got[i].accepted and got[i].reason == e.reason and got[i].window is None


def test_sweep_counts_equal_direct_scoring(spark, sf0001):
    from fencepost.plans.run_jobs import sweep_run_configs
    from fencepost.sources.readings import score_readings
    from fencepost.sources.tables import read_table

    readings = read_table(spark, sf0001, "readings")
    seen = {}
    for r in sweep_run_configs(spark, sf0001).collect():
        key = (r.window, r.method)
        got = (r.n_scored, r.n_low, r.n_normal, r.n_high, r.n_unscorable)
        assert seen.setdefault(key, got) == got
    for (window, method), got in seen.items():
        s = [x.anomaly_score for x in score_readings(readings, window, method).select("anomaly_score").collect()]
        assert got == (len(s), s.count(0.0), s.count(0.5), s.count(1.0), s.count(-1.0))


def test_sweep_gathers_no_window(spark, sf0001, monkeypatch):
    """Submitted sizes may be of any length, so no window may have to fit into one record."""
    from fencepost.operators import scoring
    from fencepost.plans.run_jobs import sweep_run_configs

    monkeypatch.setattr(scoring, "collect_windows", None)
    assert sweep_run_configs(spark, sf0001).count() > 0
