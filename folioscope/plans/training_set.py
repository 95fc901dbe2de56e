"""Writing the leak-free training set: month-end features as known then, with later outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from folioscope.operators.features import DEFAULT_RISK, RiskSettings
from folioscope.operators.point_in_time import TRAINING_COLUMNS, known_versions, training_set
from folioscope.plans.feature_matrix import benchmark_frame
from folioscope.sources.labels import prepare_labels
from folioscope.sources.market import prepare_market


def write_training_set(raw_snapshots: DataFrame, raw_labels: DataFrame, raw_market: DataFrame, path: str,
                       settings: RiskSettings = DEFAULT_RISK) -> DataFrame:
    """Overwrite the training set under ``path``, partitioned by month, and return it as written.

    The versions of all user-days are resolved once and written beside it.
    """
    spark = raw_snapshots.sparkSession
    known_versions(raw_snapshots).write.mode("overwrite").parquet(f"{path}/versions")
    versions = spark.read.parquet(f"{path}/versions")
    rows = training_set(versions, prepare_labels(raw_labels), benchmark_frame(prepare_market(raw_market), settings), settings)
    (
        rows.sortWithinPartitions("month", "user_id").write.mode("overwrite")
        .option("partitionOverwriteMode", "static").partitionBy("month").parquet(f"{path}/rows")
    )
    return spark.read.schema(rows.schema).parquet(f"{path}/rows").select(*TRAINING_COLUMNS)
