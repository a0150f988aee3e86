"""Each job against its reference SQL over the sf0.01 tables and the odd rows."""

import os

import pytest
from fencepost.plans import readings_jobs as R
from fencepost.plans import readings_sql as S
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_short_stuck_runs_match_reference_sql(spark, sf001, con):
    job = R.stuck_sensor_runs(spark, sf001, min_length=5)
    assert job.count() > 0
    assert_same(job, con, S.stuck_sensor_runs_sql(5))


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")
