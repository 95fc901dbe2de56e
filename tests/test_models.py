"""Next-month archetype model: examples, output shape and the quality bound."""

import datetime as dt
import math

import pytest
from pyspark.sql import Row

from conftest import data_dir, duck
from folioscope import jobs
from folioscope.models import next_archetype as nxt
from folioscope.operators import sql as osql
from folioscope.operators.features import FEATURE_COLUMNS
from folioscope.sources.contracts import ARCHETYPES

SCORE_FROM = dt.date(2023, 7, 1)


def _next_month(d):
    return dt.date(d.year + d.month // 12, d.month % 12 + 1, 1)


def brute_force_examples(base):
    """Single-archetype user-months and their next-month labels, computed row by row."""
    rows = duck(base).execute(f"SELECT user_id, month, archetype FROM ({osql.FEATURE_MATRIX_SQL})").fetchall()
    groups = {}
    for user, month, archetype in rows:
        groups.setdefault((user, month), []).append(archetype)
    single = {k: v[0] for k, v in groups.items() if all(a is not None for a in v) and len(set(v)) == 1}
    return {k: (a, single.get((k[0], _next_month(k[1])))) for k, a in single.items()}


def _matrix_row(user, month, archetype, initial="casual", **features):
    values = {c: features.get(c, 1.0) for c in FEATURE_COLUMNS}
    return Row(user_id=user, month=month, **values, archetype=archetype, initial_archetype=initial)


def test_examples_on_built_rows(spark):
    # Made-up matrix rows: a month with two archetypes, an unlabelled month and a gap.
    d = dt.date
    rows = [
        _matrix_row("a", d(2023, 1, 1), "casual"),
        _matrix_row("a", d(2023, 2, 1), "active"),
        _matrix_row("a", d(2023, 3, 1), "active", initial="active"),
        _matrix_row("a", d(2023, 3, 1), "churned"),
        _matrix_row("a", d(2023, 4, 1), None),
        _matrix_row("b", d(2023, 1, 1), "high_value"),
        _matrix_row("b", d(2023, 3, 1), "high_value"),
        _matrix_row("c", d(2023, 5, 1), "casual", initial="casual"),
        _matrix_row("c", d(2023, 5, 1), "casual", initial="active"),
        _matrix_row("c", d(2023, 6, 1), "churned"),
    ]
    got = {(r.user_id, r.month): (r.archetype, r.label_archetype)
           for r in nxt.archetype_examples(spark.createDataFrame(rows)).collect()}
    assert got == {
        ("a", d(2023, 1, 1)): ("casual", "active"),
        ("a", d(2023, 2, 1)): ("active", None),
        ("b", d(2023, 1, 1)): ("high_value", None),
        ("b", d(2023, 3, 1)): ("high_value", None),
        ("c", d(2023, 5, 1)): ("casual", "churned"),
        ("c", d(2023, 6, 1)): ("churned", None),
    }


def test_null_features_are_scored(spark):
    d = dt.date
    rows = []
    archetypes = list(ARCHETYPES)
    for u in range(40):
        for m in range(1, 13):
            a = archetypes[(u + m // 4) % 4]
            features = {c: float((u * 7 + m) % 11) for c in FEATURE_COLUMNS}
            if (u + m) % 5 == 0:
                features = {c: None for c in FEATURE_COLUMNS}
            rows.append(_matrix_row(f"u{u:02d}", d(2023, m, 1), a, **features))
    out = nxt.next_archetype_model(spark.createDataFrame(rows), "2023-10-01").collect()
    assert len(out) == 40 * 3
    for r in out:
        assert all(getattr(r, p) is not None for p in nxt.PROBABILITY_COLUMNS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_output_and_quality(spark, folder):
    base = data_dir(folder)
    examples = brute_force_examples(base)
    out = {(r.user_id, r.month): r for r in jobs.next_archetype_model(spark, base).collect()}
    assert set(out) == {k for k in examples if k[1] >= SCORE_FROM}

    for r in out.values():
        probs = [getattr(r, p) for p in nxt.PROBABILITY_COLUMNS]
        assert all(0.0 <= p <= 1.0 for p in probs)
        assert abs(sum(probs) - 1.0) <= 1e-9
        assert r.predicted == ARCHETYPES[probs.index(max(probs))]

    # Baseline: transition probabilities of the current archetype, from training months only.
    counts = {}
    for (user, month), (a, label) in examples.items():
        if month < SCORE_FROM and label is not None:
            counts.setdefault(a, {}).setdefault(label, 0)
            counts[a][label] += 1

    def baseline(a, label):
        row = counts.get(a, {})
        total = sum(row.values())
        return max(row.get(label, 0) / total if total else 0.0, 1e-6)

    model_nll, base_nll, n = 0.0, 0.0, 0
    for key, r in out.items():
        a, label = examples[key]
        if label is None:
            continue
        model_nll -= math.log(max(getattr(r, f"p_{label}"), 1e-300))
        base_nll -= math.log(baseline(a, label))
        n += 1
    assert n > 0
    assert model_nll / n <= 1.05 * base_nll / n


def test_predicted_ties_go_to_the_earlier_archetype(spark):
    df = spark.createDataFrame([(0.25, 0.25, 0.25, 0.25), (0.1, 0.4, 0.4, 0.1), (0.2, 0.1, 0.3, 0.4)],
                               nxt.PROBABILITY_COLUMNS)
    got = [r.predicted for r in df.withColumn("predicted", nxt.predicted_archetype()).collect()]
    assert got == ["casual", "active", "churned"]
