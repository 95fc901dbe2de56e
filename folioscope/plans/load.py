"""Loading the three raw tables: prepared rows, written quarantine and gap reports.

Each loader reads a raw table by its declared schema, writes the rows it
rejects (with the rule each breaks) and, for the two daily series, a report
of the entities whose largest gap between consecutive loaded dates exceeds
the declared limit.  The prepared rows come back from a written table, so
later reads do not resolve the versions again.  Every output is
overwritten, so a rerun leaves the same tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.operators.validation import date_gaps
from folioscope.sources import labels as lab
from folioscope.sources import market as mkt
from folioscope.sources import snapshots as snap
from folioscope.sources.contracts import MARKET, SNAPSHOTS

log = logging.getLogger(__name__)

# Entity ids quoted in the log line of a gap report; the whole report is written.
LOGGED_IDS = 20


def _overwrite(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.parquet(path)


def _report_gaps(rows: DataFrame, table: str, entity: str, limit: int, path: str) -> DataFrame:
    report = _overwrite(date_gaps(rows, table, entity, "date", limit).filter(~F.col("passed")), path)
    count = report.count()
    if count:
        ids = [r["entity"] for r in report.orderBy("entity").select("entity").limit(LOGGED_IDS).collect()]
        log.warning("%s: %d %s values with a date gap above %d days (first: %s); report at %s",
                    table, count, entity, limit, ", ".join(ids), path)
    return report


def load_snapshots(raw: DataFrame, work_dir: str) -> DataFrame:
    """Prepared daily rows; quarantine and users with gaps above one day are written."""
    versions = _overwrite(snap.snapshot_versions(raw), f"{work_dir}/snapshot_versions")
    _overwrite(snap.quarantine_snapshots(raw, versions), f"{work_dir}/quarantine/portfolio_snapshots")
    prepared = versions.filter(F.col("reason").isNull()).select(*snap.SNAPSHOT_COLUMNS)
    _report_gaps(prepared, SNAPSHOTS.table, "user_id", SNAPSHOTS.max_gap_days,
                 f"{work_dir}/reports/portfolio_snapshots_gaps")
    return prepared


def load_labels(raw: DataFrame, work_dir: str) -> DataFrame:
    """Prepared labels; rejected label rows are written with their rule."""
    _overwrite(lab.quarantine_labels(raw), f"{work_dir}/quarantine/user_states")
    return _overwrite(lab.prepare_labels(raw), f"{work_dir}/prepared/user_states")


def load_market(raw: DataFrame, work_dir: str) -> DataFrame:
    """Prepared bars; rejected bars and tickers with gaps above five days are written."""
    _overwrite(mkt.quarantine_market(raw), f"{work_dir}/quarantine/market_data")
    prepared = _overwrite(mkt.prepare_market(raw), f"{work_dir}/prepared/market_data")
    _report_gaps(prepared, MARKET.table, "ticker", MARKET.max_gap_days, f"{work_dir}/reports/market_data_gaps")
    return prepared
