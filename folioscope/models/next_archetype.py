"""Next-month archetype: class probabilities from the monthly features.

Each user-month of the labelled matrix that carries exactly one archetype is
an example; its label is the archetype of the same user's next calendar month,
when that month also carries exactly one.  A multinomial logistic regression
(Spark MLlib, fitted in parallel over partitions of the examples) learns the
label from the current archetype and the monthly features, and scores every
user-month from the scoring cutoff on.

The matrix is shuffled by ``user_id`` when it is built, and both the
per-user-month window and the per-user ``lead`` reuse that partitioning, so
preparing the examples adds no exchange.  The prepared examples are written
once to the checkpoint folder: every fit reads them many times.

Features are made robust before fitting: non-finite values count as missing,
each value gets a signed ``log1p`` (AUM and ratios span many orders of
magnitude), values are clipped to their training range, missing values take
the training mean and a 0/1 column marks them, so rows with NULL features
are still scored.  Whether the features
enter at all, and how strongly the fit is regularised, is decided on the last
training months held out in time: monthly features can describe the training
months well and still predict later months worse than the archetype alone.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.models.inputs import (
    FEATURE_INPUTS,
    MISSING_INPUTS,
    feature_ranges,
    imputed,
    signed_log,
    single_archetype_months,
)
from folioscope.operators.features import FEATURE_COLUMNS
from folioscope.sources.contracts import ARCHETYPES

SCORE_FROM = "2023-07-01"
VALIDATION_MONTHS = 3
REG_GRID = (1e-3, 1e-2, 1e-1)
PROBABILITY_COLUMNS = [f"p_{a}" for a in ARCHETYPES]
OUTPUT_COLUMNS = ["user_id", "month", *PROBABILITY_COLUMNS, "predicted"]


def archetype_examples(matrix: DataFrame) -> DataFrame:
    """One row per user-month with exactly one archetype, and its next-month label.

    ``label`` is NULL when the next calendar month has no row or more than one
    archetype.
    """
    by_user = Window.partitionBy("user_id").orderBy("month")
    next_month = F.lead("month").over(by_user)
    next_archetype = F.lead("archetype").over(by_user)
    return single_archetype_months(matrix).withColumn(
        "label_archetype",
        F.when(next_month == F.add_months(F.col("month"), 1), next_archetype),
    )


def model_inputs(examples: DataFrame) -> DataFrame:
    """Transformed features, archetype indicators and the numeric label.

    Classes are numbered in the order of ``ARCHETYPES``; the label column
    declares all four so that the model has every class even when one is
    absent from training.
    """
    label_index = F.lit(None).cast("double")
    for i, a in enumerate(ARCHETYPES):
        label_index = F.when(F.col("label_archetype") == a, F.lit(float(i))).otherwise(label_index)
    return examples.select(
        "user_id",
        "month",
        "archetype",
        *[signed_log(c).alias(f"x_{c}") for c in FEATURE_COLUMNS],
        *[(F.col("archetype") == a).cast("double").alias(f"is_{a}") for a in ARCHETYPES],
        label_index.alias("label", metadata={"ml_attr": {"type": "nominal", "name": "label",
                                                          "num_vals": len(ARCHETYPES)}}),
    )


ARCHETYPE_INPUTS = [f"is_{a}" for a in ARCHETYPES]
# Candidate inputs: the current archetype alone, or with the monthly features.
INPUT_SETS = {"archetype": ARCHETYPE_INPUTS, "archetype_and_features": ARCHETYPE_INPUTS + FEATURE_INPUTS + MISSING_INPUTS}


def fit_archetypes(train: DataFrame, inputs: list[str], reg: float, steps: int = 100) -> PipelineModel:
    """Class probabilities of the next archetype from some columns of :func:`model_inputs`."""
    assemble = VectorAssembler(inputCols=inputs, outputCol="features")
    lr = LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=0.0, maxIter=steps, tol=1e-6,
                            standardization=True)
    return Pipeline(stages=[assemble, lr]).fit(train)


def choose_model(train: DataFrame, score_from: str, validation_months: int = VALIDATION_MONTHS,
                 grid: tuple[float, ...] = REG_GRID) -> tuple[str, float]:
    """Input set and regularisation with the lowest log-loss on the last training months.

    Each candidate is fitted on the earlier training months and scored on
    the held-out later ones, so features enter the model only when they
    predict months they were not fitted on; ties prefer the smaller input
    set and the stronger regularisation.
    """
    held_from = F.add_months(F.lit(score_from).cast("date"), -validation_months)
    early = train.filter(F.col("month") < held_from)
    late = train.filter(F.col("month") >= held_from)
    if early.isEmpty() or late.isEmpty():
        return "archetype", grid[len(grid) // 2]
    evaluator = MulticlassClassificationEvaluator(metricName="logLoss", labelCol="label",
                                                  probabilityCol="probability")
    losses = {}
    for rank, (name, inputs) in enumerate(INPUT_SETS.items()):
        for reg in grid:
            losses[(name, reg)] = (evaluator.evaluate(fit_archetypes(early, inputs, reg).transform(late)), rank, -reg)
    return min(losses, key=losses.get)


def predicted_archetype() -> F.Column:
    """The archetype of the largest probability, ties going to the earlier archetype."""
    best = F.greatest(*[F.col(p) for p in PROBABILITY_COLUMNS])
    pick = F.lit(None).cast("string")
    for a, p in reversed(list(zip(ARCHETYPES, PROBABILITY_COLUMNS))):
        pick = F.when(F.col(p) == best, F.lit(a)).otherwise(pick)
    return pick


def next_archetype_model(matrix: DataFrame, score_from: str = SCORE_FROM) -> DataFrame:
    """Class probabilities of next month's archetype for every user-month from ``score_from``."""
    inputs = model_inputs(archetype_examples(matrix)).checkpoint(eager=True)
    cutoff = F.lit(score_from).cast("date")
    train_rows = inputs.filter((F.col("month") < cutoff) & F.col("label").isNotNull())
    ranges = feature_ranges(train_rows)
    train = imputed(train_rows, ranges)
    name, reg = choose_model(train, score_from)
    model = fit_archetypes(train, INPUT_SETS[name], reg)
    scored = model.transform(imputed(inputs.filter(F.col("month") >= cutoff), ranges))
    probs = vector_to_array("probability")
    return scored.select(
        "user_id", "month", *[probs[i].alias(p) for i, p in enumerate(PROBABILITY_COLUMNS)]
    ).withColumn("predicted", predicted_archetype()).select(*OUTPUT_COLUMNS)
