"""Trailing statistics of every series in a table, with all frames of a series worked out at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from folioscope.functions.shipping import ship_by_value

ship_by_value(__name__)

KNOWN_VALUES = {"n": 0, "mean": 1, "sd": 2}  # each statistic's least number of known values
SERIES_AT_ONCE = 200  # bounds the memory for the frames of a batch


class LastFrame(NamedTuple):
    """What to take from the last row of a period at which enough values are known."""

    needs: tuple[tuple[str, int, int], ...]  # column, window and least count of known values in the frame
    stats: tuple[tuple[str, str, int], ...]  # statistic, column and window
    carried: tuple[str, ...] = ()  # columns that must be known in the row itself


def frame_counts(known: np.ndarray, window: int) -> np.ndarray:
    """How many values are known among each value and the ``window - 1`` before it."""
    n = np.cumsum(known)
    n[window:] -= n[:-window].copy()
    return n


def frame_stats(known: np.ndarray, values: np.ndarray, window: int, at: np.ndarray | slice = slice(None)) -> dict[str, np.ndarray]:
    """Count, mean and sample standard deviation of the known values among each value and the ``window - 1`` before it.

    Unknown values must be 0.  Every frame is summed up by itself, so a large early value leaves no
    rounding error behind.  ``at`` picks the places whose frames are wanted.
    """
    n = frame_counts(known, window)[at]
    frames = np.lib.stride_tricks.sliding_window_view(np.concatenate([np.zeros(window - 1), values]), window)[at]
    mean = frames.sum(axis=1) / np.maximum(n, 1)
    held = np.lib.stride_tricks.sliding_window_view(np.concatenate([np.zeros(window - 1, bool), known]), window)[at]
    away = (frames - mean[:, None]) * held
    return {"n": n, "mean": mean, "sd": np.sqrt(np.einsum("ij,ij->i", away, away) / np.maximum(n - 1, 1))}


def with_trailing_stats(rows: DataFrame, key: str, order: str, counted: str, stats: set[tuple[str, str, int]],
                        unused: tuple[str, ...] = ()) -> DataFrame:
    """Adds a column ``<statistic>_<column>_<window>`` for each of ``stats``; statistics are ``n``, ``mean`` and ``sd``.

    Frames hold only rows with a true ``counted``, in the order of ``order``; other rows get nulls.
    Columns named in ``unused`` are left out afterwards.  One series must fit in a task.
    """
    frames = sorted({(c, window) for _, c, window in stats})
    kept = [f for f in rows.schema.fields if f.name not in unused]
    names = [f.name for f in kept]
    added = [(stat, c, window) for c, window in frames for stat in KNOWN_VALUES if (stat, c, window) in stats]
    schema = StructType([*kept, *[
        StructField(f"{stat}_{c}_{window}", LongType() if stat == "n" else DoubleType()) for stat, c, window in added]])

    def add(series: pa.Table) -> pa.Table:
        places = np.flatnonzero(series.column(counted).to_numpy())
        places = places[np.argsort(series.column(order).to_numpy()[places], kind="stable")]
        columns = [series.column(name) for name in names]
        for c, window in frames:
            known = series.column(c).is_valid().to_numpy()[places]
            found = frame_stats(known, series.column(c).fill_null(0.0).to_numpy()[places], window)
            for stat in [stat for stat, *frame in added if frame == [c, window]]:
                out, missing = np.zeros(len(series), found[stat].dtype), np.ones(len(series), bool)
                out[places], missing[places] = found[stat], found["n"] < KNOWN_VALUES[stat]
                columns.append(pa.array(out, mask=missing))
        return pa.table(columns, names=schema.names)

    return rows.groupBy(key).applyInArrow(add, schema)


def with_last_frames(series: DataFrame, periods: str, rows: str, order: str, picks: dict[str, LastFrame]) -> DataFrame:
    """One row per period, with what each of ``picks`` takes as ``<pick>_<statistic>_<column>`` and ``<pick>_<carried>``.

    Each row of ``series`` is a whole series: an array ``periods`` of structs, whose field ``rows`` is again an
    array of structs.  Frames follow ``order`` across periods.  Periods without a row that has enough known
    values get nulls.  Many series are worked out at once.
    """
    fields = [f for f in series.schema[periods].dataType.elementType.fields if f.name != rows]
    keys = [f for f in series.schema.fields if f.name != periods]
    added = [f"{pick}_{c}" for pick, last in picks.items()
             for c in [*[f"{stat}_{column}" for stat, column, _ in last.stats], *last.carried]]
    schema = StructType([*keys, *fields, *[StructField(name, DoubleType()) for name in added]])
    # As many unknown values as a frame can reach back to stand between two series.
    apart = max(window for last in picks.values() for _, window, _ in last.needs) - 1

    def ends(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column(periods)
        owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
        own = pa.RecordBatch.from_struct_array(lists.flatten())
        inner = own.column(rows)
        entries = pa.RecordBatch.from_struct_array(inner.flatten())
        period = np.repeat(np.arange(len(owner)), inner.value_lengths().to_numpy())
        place = np.lexsort((entries.column(order).to_numpy(), owner[period]))
        spot = np.arange(len(place)) + apart * owner[period[place]]

        def spread(found: np.ndarray) -> np.ndarray:
            out = np.zeros(spot[-1] + 1 if len(spot) else 0, found.dtype)
            out[spot] = found[place]
            return out

        real, period = spread(np.ones(len(place), bool)), spread(period)
        read = {c for last in picks.values() for c in [*last.carried, *[c for c, *_ in last.needs], *[c for _, c, _ in last.stats]]}
        known = {c: spread(entries.column(c).is_valid().to_numpy(zero_copy_only=False)) for c in read}
        values = {c: spread(entries.column(c).fill_null(0.0).to_numpy()) for c in read}
        columns = [*[batch.column(f.name).take(pa.array(owner)) for f in keys], *[own.column(f.name) for f in fields]]
        for last in picks.values():
            enough = np.logical_and.reduce([real, *[known[c] for c in last.carried]])
            for c, window, least in [*last.needs, *[(c, window, KNOWN_VALUES[stat]) for stat, c, window in last.stats]]:
                enough &= frame_counts(known[c], window) >= least
            at = np.full(len(owner), -1)
            np.maximum.at(at, period[enough], np.flatnonzero(enough))
            found, at = at >= 0, at[at >= 0]
            taken = [frame_stats(known[c], values[c], window, at)[stat] for stat, c, window in last.stats]
            for value in [*taken, *[values[c][at] for c in last.carried]]:
                out = np.zeros(len(owner))
                out[found] = value
                columns.append(pa.array(out, mask=~found))
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SERIES_AT_ONCE):
                yield ends(batch.slice(first, SERIES_AT_ONCE))

    return series.mapInArrow(add, schema)
