"""Approximate reports within their error bounds, and the list of matrix changes against a plain comparison."""

import bisect
from collections import defaultdict

import pytest

from conftest import _close, data_dir
from folioscope import jobs
from folioscope.operators.features import FEATURE_COLUMNS
from folioscope.plans import feature_matrix as fm
from folioscope.plans import upsert as up
from folioscope.sources import snapshots as snap


def _rank_is_near(values, quantile, found, error=0.002):
    """Whether ``found`` lies at ``quantile`` of the sorted values, give or take one value or the error."""
    n = len(values)
    slack = error * n + 1
    return bisect.bisect_left(values, found) - slack <= quantile * n <= bisect.bisect_right(values, found) + slack


def test_approximate_users_and_quantiles(spark):
    base = data_dir("sf0.01")
    raw = snap.read_raw_snapshots(spark, base).select("user_id", "date").distinct().collect()
    users = defaultdict(set)
    for r in raw:
        if r.date is not None:
            users[r.date.replace(day=1)].add(r.user_id)
    found = {r["month"]: r for r in jobs.approx_distinct_users_by_month(spark, base).collect() if r["month"] is not None}
    assert found.keys() == users.keys()
    column = next(c for c in found[next(iter(found))].asDict() if c != "month")
    assert all(r[column] == pytest.approx(len(users[m]), rel=0.1) for m, r in found.items())

    matrix = {(r.user_id, r.month): r for r in jobs.feature_matrix(spark, base).collect()}
    values = {c: sorted(r[c] for r in matrix.values() if r[c] is not None) for c in FEATURE_COLUMNS}
    for r in jobs.approx_feature_quantiles(spark, base).collect():
        assert _rank_is_near(values[r["feature"]], float(r["quantile"]), r["value"]), r


def test_changes_equal_a_comparison_of_both_matrices(spark):
    base = data_dir("sf0.001")
    raw, labels, market = snap.read_raw_snapshots(spark, base), jobs.prepared_labels(spark, base), jobs.prepared_market(spark, base)
    before, after = ({tuple(r[k] for k in up.MATCH_KEY): r for r in fm.feature_matrix(snap.prepare_snapshots(rows), labels, market).collect()}
                     for rows in (up.loaded_by(raw, jobs.DEFAULT_CUTOFF), raw))
    want = {k: ("removed", None) for k in before.keys() - after.keys()} | {k: ("added", None) for k in after.keys() - before.keys()}
    for k in before.keys() & after.keys():
        differing = sum(not _close(before[k][c], after[k][c]) for c in FEATURE_COLUMNS)
        if differing:
            want[k] = ("changed", differing)
    found = {tuple(r[k] for k in up.MATCH_KEY): (r["change"], r["changed_features"]) for r in jobs.feature_matrix_changes(spark, base).collect()}
    assert found == want and want
