"""Written builds, the upsert and the checks agree with their SQL statements."""

import datetime as dt

import pytest
from pyspark.sql import Row

from conftest import assert_same_rows, data_dir, oracle_rows
from folioscope import jobs
from folioscope.operators import sql as q
from folioscope.operators.features import FEATURE_COLUMNS
from folioscope.plans import feature_matrix as fm

CASES = {
    "build_feature_matrix": q.FEATURE_MATRIX_SQL,
    "feature_matrix_upsert": q.FEATURE_MATRIX_SQL,
    "check_feature_matrix": q.CHECK_FEATURE_MATRIX_SQL,
    "streaming_violation_monitor": q.STREAMING_VIOLATION_MONITOR_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_matches_sql(spark, folder, name):
    base = data_dir(folder)
    df = getattr(jobs, name)(spark, base)
    assert_same_rows(df, oracle_rows(base, CASES[name], df.columns), rel=1e-7)


def test_failed_checks_fail_the_job_naming_them(spark):
    def row(user, **values):
        features = {c: values.get(c, 0.5) for c in FEATURE_COLUMNS}
        features["enp"] = values.get("enp", 2.0)
        return Row(user_id=user, month=dt.date(2023, 1, 1), **features, archetype="casual",
                   initial_archetype="casual")

    good = spark.createDataFrame([row("a"), row("b")], fm.MATRIX_SCHEMA)
    fm.enforce_checks(fm.check_feature_matrix(good))
    # Made-up rows: one without a drawdown, one with an HHI above 1.
    bad = spark.createDataFrame([row("a", max_drawdown=None), row("b", hhi=1.5), row("c")], fm.MATRIX_SCHEMA)
    with pytest.raises(fm.FeatureMatrixCheckError) as failure:
        fm.enforce_checks(fm.check_feature_matrix(bad))
    assert "drawdown_range (1 rows)" in str(failure.value)
    assert "hhi_range (1 rows)" in str(failure.value)
