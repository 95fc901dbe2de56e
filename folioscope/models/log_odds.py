"""Binary logistic models as plain numbers: fitted by Spark MLlib, scored by a column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Probabilities are kept this far from 0 and 1 when losses are measured.
LEAST_PROBABILITY = 1e-6


@dataclass(frozen=True)
class LogOdds:
    intercept: float
    weights: dict[str, float]

    def probability(self, **fixed: float) -> Column:
        """The probability of a row, with some inputs set to fixed values."""
        odds = F.lit(self.intercept + sum(self.weights.get(c, 0.0) * v for c, v in fixed.items()))
        for c, weight in self.weights.items():
            if c not in fixed:
                odds = odds + F.lit(weight) * F.col(c)
        return 1 / (1 + F.exp(-odds))


def fit_log_odds(rows: DataFrame, label: str, inputs: Sequence[str], reg: float = 1e-2) -> LogOdds:
    """The model of the 0/1 column ``label``.

    Without inputs, or if all rows agree, it is the share of ones, drawn slightly towards a half.
    """
    n, ones = rows.agg(F.count(label), F.coalesce(F.sum(label), F.lit(0.0))).first()
    if not inputs or not 0 < ones < n:
        share = (ones + 0.5) / (n + 1)
        return LogOdds(math.log(share / (1 - share)), {})
    assembled = VectorAssembler(inputCols=list(inputs), outputCol="inputs").transform(rows).select("inputs", label)
    model = LogisticRegression(featuresCol="inputs", labelCol=label, regParam=reg, maxIter=50, tol=1e-6).fit(assembled)
    return LogOdds(model.intercept, dict(zip(inputs, (float(w) for w in model.coefficients))))


def log_loss(rows: DataFrame, label: str, probability: Column) -> float | None:
    """Mean negative log-likelihood of the 0/1 column ``label``; None without rows."""
    p = F.least(F.greatest(probability, F.lit(LEAST_PROBABILITY)), F.lit(1 - LEAST_PROBABILITY))
    return rows.agg(F.avg(F.when(F.col(label) == 1, -F.log(p)).otherwise(-F.log(1 - p)))).first()[0]


def best_inputs(rows: DataFrame, held_out: Column, label: str, candidates: dict[str, list[str]]) -> str:
    """The name of the candidate inputs that predict the held-out rows best, fitted on the others.

    Candidates come in order of size, and a tie goes to the smaller.
    """
    early, late = rows.filter(~held_out), rows.filter(held_out)
    losses = {name: log_loss(late, label, fit_log_odds(early, label, inputs).probability())
              for name, inputs in candidates.items()}
    return min(losses, key=lambda name: math.inf if losses[name] is None else losses[name])
