"""Loader of the daily portfolio snapshot feed.

The feed is append-only and dirty: the same user-day can be sent again later
with changed values (a restatement), rows are repeated, and one account can
send many intraday snapshots per day.  The loader keeps, for every
``(user_id, date)``, the version with the greatest ``loaded_at``; when
differing rows share that ``loaded_at`` the user-day is a conflict and is
rejected, and an older version never stands in for a rejected latest one.

Scale notes: versions are resolved with one aggregation keyed by
``(user_id, date)``.  Its partial (map-side) stage collapses repeats and the
many intraday rows of a hot account before the shuffle, so a key holding a
large share of the feed never lands whole in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.functions.columns import nan_to_null
from folioscope.sources.contracts import (
    SNAPSHOT_ROW_REASONS,
    SNAPSHOT_VALUE_COLUMNS,
    SNAPSHOTS,
    first_failing_reason,
)
from folioscope.sources.tables import coerce, read_table

SNAPSHOT_COLUMNS = [*SNAPSHOTS.names, "loaded_at"]
# Bits that hold the number of the reason why a row is broken, or 0.
_REASON_BITS = len(SNAPSHOT_ROW_REASONS).bit_length()


def read_raw_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored feed with declared types, NaN kept (repeats compare NaN to NaN)."""
    return coerce(read_table(spark, base_dir, SNAPSHOTS.table), SNAPSHOTS, nan_as_null=False)


def row_fingerprint(cols=SNAPSHOT_VALUE_COLUMNS) -> Column:
    """64-bit fingerprint of a row's values, with a null mask so that moving a
    NULL from one column to another changes it.  Used only to tell whether
    rows with the same key and ``loaded_at`` differ."""
    mask = F.lit(0)
    for i, c in enumerate(cols):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return F.xxhash64(*[F.col(c) for c in cols], mask)


def _micros(c: str) -> Column:
    """Microseconds since 1970 by the clock that a timestamp shows, 0 when it is missing."""
    t = F.col(c)
    days, seconds = F.datediff(t, F.lit("1970-01-01")), F.hour(t) * 3600 + F.minute(t) * 60
    micros = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return F.coalesce((days.cast("long") * 86_400 + seconds) * 1_000_000 + micros, F.lit(0).cast("long"))


def _ranked(fingerprint: Column) -> Column:
    """A number that orders versions by ``loaded_at``, then by fingerprint.

    A decimal has a fixed width, so its maximum needs no sort, unlike that of a struct.
    """
    return F.col("_loaded").cast("decimal(18,0)") * F.lit(Decimal(2 ** 64)) + fingerprint.cast("decimal(19,0)")


def snapshot_versions(raw: DataFrame, *also_by: str) -> DataFrame:
    """One row per stored ``(user_id, date)`` with its latest version.

    Columns: the eleven snapshot columns of the chosen (latest) version, with
    NaN turned into NULL, ``conflict`` (differing rows share the latest
    ``loaded_at``) and ``reason`` (NULL when the user-day is kept).
    Further columns ``also_by`` split the rows of a user-day into groups with a
    latest version each.
    """
    fp = row_fingerprint()
    raw = raw.select(*SNAPSHOT_COLUMNS, *also_by, _micros("loaded_at").alias("_loaded"))
    raw = raw.select("*", _ranked(fp).alias("_high"), _ranked(F.bitwise_not(fp)).alias("_low"))
    # Each row is judged before versions are compared, so that a reader of few columns carries only those.
    raw = raw.withColumns({c: _nan_free(c) for c in SNAPSHOT_VALUE_COLUMNS})
    numbered = [(k, breaks) for k, (_, breaks) in enumerate(SNAPSHOT_ROW_REASONS, 1)]
    judged = F.coalesce(first_failing_reason(numbered), F.lit(0))
    agg = raw.withColumn("_judged", F.shiftleft("_loaded", _REASON_BITS) + judged).groupBy("user_id", "date", *also_by).agg(
        # Any of the latest rows will do: if they differ, the user-day is rejected.
        *[F.max_by(c, "_loaded").alias(c) for c in SNAPSHOT_VALUE_COLUMNS],
        F.max("loaded_at").alias("loaded_at"),
        F.max("_judged").alias("_judged"),
        F.max("_high").alias("_high"),
        F.max("_low").alias("_low"),
    )
    # A fingerprint and its complement add up to -1, if the latest rows have only one.
    verdict = F.col("_judged").bitwiseAND((1 << _REASON_BITS) - 1)
    latest = F.shiftright("_judged", _REASON_BITS).cast("decimal(18,0)") * F.lit(Decimal(2 ** 65))
    chosen = agg.withColumn("conflict", F.col("_high") + F.col("_low") != latest - 1)
    key_missing = F.col("user_id").isNull() | F.col("date").isNull()
    reason = F.when(F.col("conflict"), F.lit("conflict")).when(key_missing, F.lit("missing_value"))
    for k, (name, _) in enumerate(SNAPSHOT_ROW_REASONS, 1):
        reason = reason.when(verdict == k, F.lit(name))
    return chosen.select("user_id", "date", *also_by, *SNAPSHOT_VALUE_COLUMNS, "loaded_at", "conflict", reason.alias("reason"))


def prepare_snapshots(raw: DataFrame) -> DataFrame:
    """The prepared daily rows: one valid latest version per user-day."""
    return snapshot_versions(raw).filter(F.col("reason").isNull()).select(*SNAPSHOT_COLUMNS)


def load_portfolio_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the feed under ``base_dir`` and return the prepared daily rows."""
    return prepare_snapshots(read_raw_snapshots(spark, base_dir))


def quarantine_snapshots(raw: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Every distinct stored row the loader does not use, with its reason.

    Reasons, the first that applies: ``superseded`` (a later ``loaded_at``
    exists for the user-day), ``conflict`` (a differing row shares the latest
    ``loaded_at``), then the contract reasons of the chosen row.  ``copies``
    says how many times the row is stored.  Repeats of a kept row are not
    listed.  ``versions`` may pass an already written result of
    :func:`snapshot_versions` to avoid resolving the versions twice.
    """
    distinct_rows = raw.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    versions = (versions if versions is not None else snapshot_versions(raw)).select(
        "user_id", "date", F.col("loaded_at").alias("latest_loaded_at"), "conflict"
    )
    joined = distinct_rows.join(versions, ["user_id", "date"], "left")
    # Rules read NaN-free values; the stored values are returned unchanged.
    stored = [F.col(c).alias(f"stored_{c}") for c in SNAPSHOT_VALUE_COLUMNS]
    normalized = [_nan_free(c) for c in SNAPSHOT_VALUE_COLUMNS]
    checked = joined.select(
        "user_id", "date", "loaded_at", "copies", "latest_loaded_at", "conflict",
        *stored, *normalized,
    )
    reason = (
        F.when(F.col("loaded_at") < F.col("latest_loaded_at"), F.lit("superseded"))
        .when(F.col("conflict"), F.lit("conflict"))
        .when(F.col("user_id").isNull() | F.col("date").isNull(), F.lit("missing_value"))
        .otherwise(first_failing_reason(SNAPSHOT_ROW_REASONS))
    )
    return (
        checked.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            "user_id", "date",
            *[F.col(f"stored_{c}").alias(c) for c in SNAPSHOT_VALUE_COLUMNS],
            "loaded_at", "reason", "copies",
        )
    )


def _nan_free(c: str) -> Column:
    if c in ("num_positions", "num_trades_today"):
        return F.col(c)
    return nan_to_null(c).alias(c)
