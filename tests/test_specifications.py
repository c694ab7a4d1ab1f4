"""Test that every job with a SQL specification returns the same result as that specification."""

import re

import pytest
from pyspark.sql.functions import col

from tellerlake.catalog import get_all_jobs, run_job
from tellerlake.models.dimensions import dim_date, dim_time
from tellerlake.session import background
from tests.specifications import specified_names
from tests.support import (
    FORCE_SKEW_AND_SHUFFLE_CONF,
    assert_matches_specification,
    get_physical_plan,
    session_settings,
)

SPECIFIED_JOBS = [name for name in get_all_jobs() if name in specified_names()]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def comparisons(request, spark):
    """Return a comparison future per selected job. Jobs run concurrently because planning dominates on small inputs.

    The edge-case feeds run with all skew-handling paths forced on, in a time zone with daylight saving time.
    """
    data_dir = request.getfixturevalue(request.param)
    stress_conf = {
        **FORCE_SKEW_AND_SHUFFLE_CONF,
        "spark.sql.session.timeZone": "America/New_York",
    }

    def verify_job(name):
        result_df = run_job(name, spark, data_dir)
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|EvalPython",
            get_physical_plan(result_df),
        )
        assert_matches_specification(result_df, name, data_dir)

    job_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    with session_settings(
        spark, stress_conf if request.param == "awkward_dir" else {}
    ), background(spark, 4) as submit:
        return {name: submit(verify_job, name) for name in sorted(job_names)}


@pytest.mark.parametrize("name", SPECIFIED_JOBS)
def test_job_matches_specification(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("dimension", [dim_date, dim_time])
def test_generated_dimension_matches_specification(spark, awkward_dir, dimension):
    assert_matches_specification(dimension(spark), dimension.__name__, awkward_dir)


def test_comparison_detects_one_cent_difference(spark, sample_dir):
    altered_df = run_job("transaction_activity", spark, sample_dir).withColumn(
        "txn_amount_90d", col("txn_amount_90d") + 0.01
    )
    with pytest.raises(AssertionError):
        assert_matches_specification(altered_df, "transaction_activity", sample_dir)
