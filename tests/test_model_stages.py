"""Segmentation, churn risk and lifetime value: keys, ranges and brute-force checks."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import Row

from conftest import data_dir, duck
from folioscope import jobs
from folioscope.models import lifetime_value as lv
from folioscope.operators import sql as osql
from folioscope.operators.features import FEATURE_COLUMNS
from folioscope.sources.contracts import ARCHETYPES


def _matrix_row(user, month, archetype, initial="casual", **features):
    values = {c: features.get(c, 1.0) for c in FEATURE_COLUMNS}
    return Row(user_id=user, month=month, **values, archetype=archetype, initial_archetype=initial)


def _single_months(base):
    rows = duck(base).execute(f"SELECT user_id, month, archetype FROM ({osql.FEATURE_MATRIX_SQL})").fetchall()
    groups = {}
    for user, month, archetype in rows:
        groups.setdefault((user, month), []).append(archetype)
    matrix_keys = set(groups)
    single = {k: v[0] for k, v in groups.items() if all(a is not None for a in v) and len(set(v)) == 1}
    return matrix_keys, single


def test_value_coefficients_match_path_enumeration():
    summary = [
        {"from_archetype": "casual", "to_archetype": "casual", "steps": 6, "sum_log_growth": 6 * 0.01, "growth_steps": 6},
        {"from_archetype": "casual", "to_archetype": "churned", "steps": 2, "sum_log_growth": 2 * -0.5,
         "growth_steps": 2},
        {"from_archetype": "active", "to_archetype": "active", "steps": 3, "sum_log_growth": 3 * 0.02, "growth_steps": 3},
        {"from_archetype": "active", "to_archetype": "casual", "steps": 1, "sum_log_growth": 0.01 - 0.06,
         "growth_steps": 1},
    ]
    horizon = 4
    got = lv.value_coefficients(summary, horizons=(horizon,))[horizon]
    # Brute force: enumerate every archetype path with its probability and AUM.
    idx = {a: i for i, a in enumerate(ARCHETYPES)}
    counts = np.zeros((4, 4))
    for r in summary:
        counts[idx[r["from_archetype"]], idx[r["to_archetype"]]] += r["steps"]
    prob = np.eye(4)
    for i in range(4):
        if counts[i].sum():
            prob[i] = counts[i] / counts[i].sum()
    log_sum, log_n = np.zeros(4), np.zeros(4)
    for r in summary:
        log_sum[idx[r["to_archetype"]]] += r["sum_log_growth"]
        log_n[idx[r["to_archetype"]]] += r["growth_steps"]
    growth = [math.exp(log_sum[j] / log_n[j]) if log_n[j] else 1.0 for j in range(4)]
    for start in range(4):
        assert got[start] == pytest.approx(_expected_by_prefixes(start, prob, growth, horizon), rel=1e-9)


def _expected_by_prefixes(start, prob, growth, horizon):
    """Sum over month m of the expected AUM, enumerating every path of length m."""
    value = 0.0
    for m in range(1, horizon + 1):
        for path in itertools.product(range(4), repeat=m):
            p, aum, state = 1.0, 1.0, start
            for nxt in path:
                p *= prob[state, nxt]
                aum *= growth[nxt]
                state = nxt
            value += p * aum * lv.ANNUAL_FEE / 12 / (1 + lv.MONTHLY_DISCOUNT) ** m
    return value


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lifetime_value_per_user(spark, folder):
    base = data_dir(folder)
    _, single = _single_months(base)
    latest = {}
    for (user, month), a in single.items():
        if user not in latest or month > latest[user][0]:
            latest[user] = (month, a)
    out = jobs.lifetime_value(spark, base).collect()
    assert {(r.user_id, r.month, r.archetype) for r in out} == {(u, m, a) for u, (m, a) in latest.items()}
    for r in out:
        if r.aum is not None and r.aum >= 0:
            assert 0.0 <= r.ltv_12m <= r.ltv_24m
