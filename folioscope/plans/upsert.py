"""Late and restated snapshots: what they change in the matrix, and merging them in.

A user's features depend only on that user's rows, the labels and the
benchmark, so only users with rows loaded after the cutoff can change.  Both
jobs recompute those users alone, before and after, and compare the rows
key by key (labels compare NULL to NULL).

A merge never touches stored files.  It writes all rows of the users that
changed to a folder of its own, then lists these users; the list makes the new
rows live at once.  Readers take each user's rows from the last merge that
lists the user.  A stop before the list is written leaves the table as it
was, and the next merge takes the unlisted folder's place.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from folioscope.operators.features import FEATURE_COLUMNS
from folioscope.plans import feature_matrix as fm
from folioscope.sources import labels as lab
from folioscope.sources import market as mkt
from folioscope.sources import snapshots as snap
from folioscope.sources.sinks import read_or_none

log = logging.getLogger(__name__)

MATCH_KEY = ["user_id", "month", "archetype", "initial_archetype"]
RELATIVE_TOLERANCE = 1e-9
MERGE = "merge"
USERS_SCHEMA = StructType([StructField("user_id", StringType()), StructField(MERGE, LongType())])


def loaded_by(raw: DataFrame, cutoff) -> DataFrame:
    return raw.filter(F.col("loaded_at") <= F.lit(cutoff).cast("timestamp_ntz"))


def arriving_users(raw: DataFrame, cutoff) -> DataFrame:
    return raw.filter(F.col("loaded_at") > F.lit(cutoff).cast("timestamp_ntz")).select("user_id").distinct()


def matrix_for_users(raw: DataFrame, labels: DataFrame, market: DataFrame, users: DataFrame) -> DataFrame:
    """The matrix rows of ``users`` only (their latest versions, labels and all bars).

    Versions are resolved before users are picked: an account with very many
    versions of each day is then small when its rows meet in one task.
    """
    mine = snap.prepare_snapshots(raw).join(users, "user_id", "left_semi")
    return fm.feature_matrix(mine, labels.join(users, "user_id", "left_semi"), market)


def _differs(a: Column, b: Column, tolerance: float) -> Column:
    one_null = a.isNull() != b.isNull()
    both = a.isNotNull() & b.isNotNull()
    far = F.abs(a - b) > F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
    return one_null | (both & far)


def compare_matrices(before: DataFrame, after: DataFrame, tolerance: float = RELATIVE_TOLERANCE) -> DataFrame:
    """Added, removed and changed rows between two matrices, matched on the label key.

    Values that differ by no more than ``tolerance``, relative to their size, count as equal.
    """
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in fm.MATRIX_COLUMNS])
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in fm.MATRIX_COLUMNS])
    cond = [F.col(f"b_{k}").eqNullSafe(F.col(f"a_{k}")) for k in MATCH_KEY]
    joined = b.join(a, cond, "full")
    in_before = F.col("b_user_id").isNotNull()
    in_after = F.col("a_user_id").isNotNull()
    n_diff = sum((_differs(F.col(f"b_{c}"), F.col(f"a_{c}"), tolerance).cast("int") for c in FEATURE_COLUMNS[1:]),
                 _differs(F.col(f"b_{FEATURE_COLUMNS[0]}"), F.col(f"a_{FEATURE_COLUMNS[0]}"), tolerance).cast("int"))
    change = (
        F.when(~in_before, F.lit("added"))
        .when(~in_after, F.lit("removed"))
        .when(n_diff > 0, F.lit("changed"))
    )
    return joined.select(
        *[F.coalesce(F.col(f"a_{k}"), F.col(f"b_{k}")).alias(k) for k in MATCH_KEY],
        change.alias("change"),
        F.when(in_before & in_after & (n_diff > 0), n_diff).cast("int").alias("changed_features"),
    ).filter(F.col("change").isNotNull())


def feature_matrix_changes(raw: DataFrame, raw_labels: DataFrame, raw_market: DataFrame, cutoff) -> DataFrame:
    labels = lab.prepare_labels(raw_labels)
    market = mkt.prepare_market(raw_market)
    users = arriving_users(raw, cutoff)
    before = matrix_for_users(loaded_by(raw, cutoff), labels, market, users)
    after = matrix_for_users(raw, labels, market, users)
    return compare_matrices(before, after)


def _listed(spark: SparkSession, path: str) -> DataFrame | None:
    """The users of every finished merge; a merge that replaced the whole table lists a null user."""
    return read_or_none(spark, f"{path}/users", USERS_SCHEMA)


def _write_merge(rows: DataFrame, users: DataFrame, path: str) -> None:
    """Write the rows of ``users``, then make them live."""
    listed = _listed(rows.sparkSession, path)
    merge = 1 + ((listed.agg(F.max(MERGE)).first()[0] if listed else None) or 0)
    fm.write_matrix(rows, f"{path}/rows/{MERGE}={merge}")
    users.coalesce(1).write.mode("overwrite").parquet(f"{path}/users/{MERGE}={merge}")


def store_matrix(matrix: DataFrame, path: str) -> None:
    """Replace the whole merged table under ``path``; earlier contents stay on disk."""
    everyone = matrix.sparkSession.createDataFrame([(None,)], "user_id string")
    _write_merge(matrix.select(*fm.MATRIX_COLUMNS), everyone, path)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The live rows of a table kept by :func:`store_matrix` and :func:`upsert_feature_matrix`."""
    listed = _listed(spark, path)
    whole = listed.filter(F.col("user_id").isNull()).agg(F.max(MERGE)).first()[0]
    recent = listed.filter(F.col(MERGE) > whole)
    live = [whole, *[r[0] for r in recent.select(MERGE).distinct().collect()]]  # one number for each merge
    stored = spark.read.schema(StructType([*fm.MATRIX_SCHEMA.fields, USERS_SCHEMA[MERGE]])).parquet(f"{path}/rows")
    latest = recent.groupBy("user_id").agg(F.max(MERGE).alias("latest"))
    rows = stored.filter(F.col(MERGE).isin(live)).join(latest, "user_id", "left")
    return rows.filter(F.col(MERGE) == F.coalesce("latest", F.lit(whole))).select(*fm.MATRIX_COLUMNS)


def upsert_feature_matrix(spark: SparkSession, path: str, raw: DataFrame, raw_labels: DataFrame, raw_market: DataFrame,
                          cutoff) -> DataFrame:
    """Merge the users with rows loaded after ``cutoff`` into the stored matrix, and return the table.

    Only users with a value that differs at all are written.
    """
    labels = lab.prepare_labels(raw_labels)
    market = mkt.prepare_market(raw_market)
    users = arriving_users(raw, cutoff)
    # Read twice below, to find changed users and to write them: computed once.
    fresh = matrix_for_users(raw, labels, market, users).checkpoint(eager=True)
    old = read_merged(spark, path).join(users, "user_id", "left_semi")
    changed = compare_matrices(old, fresh, tolerance=0.0).select("user_id").distinct().checkpoint(eager=True)
    if changed.isEmpty():
        log.info("upsert: nothing to change")
    else:
        _write_merge(fresh.join(changed, "user_id", "left_semi"), changed, path)
    return read_merged(spark, path)
