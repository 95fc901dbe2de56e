"""Words, spans and hashes of whole Arrow text columns, computed with NumPy.

A column slice is handled as one flat byte array with document offsets, so no Python code runs
per word.  Hashes are 64-bit polynomial hashes over randomised bytes; equal bytes always give
equal hashes, on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text bytes handled at once; the NumPy work arrays take about 40 times as much memory.
SLICE_BYTES = 2_000_000

BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def lower_table() -> np.ndarray:
    """Byte to byte, with A-Z lower-cased."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def blank_table() -> np.ndarray:
    """True for the space and the control characters 0x09 to 0x0D."""
    table = np.zeros(256, dtype=bool)
    table[[9, 10, 11, 12, 13, 32]] = True
    return table


def powers(n: int, base: int = BASE) -> np.ndarray:
    """The first ``n`` powers of ``base``, as 64-bit integers that wrap around."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes together."""
    lengths = np.diff(flat(batch.column(column))[1])
    first, total = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if i > first and total + n > limit:
            yield batch.slice(first, i - first)
            first, total = i, 0
        total += n
    if first < batch.num_rows:
        yield batch.slice(first)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each text; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of non-blank bytes, and the index of each text's first word."""
    n = len(data)
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    solid = ~blank_table()[data]
    after_gap = edge[:-1].copy()
    after_gap[1:] |= ~solid[:-1]
    before_gap = edge[1:].copy()
    before_gap[:-1] |= ~solid[1:]
    starts = np.flatnonzero(solid & after_gap)
    ends = np.flatnonzero(solid & before_gap) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """64-bit hash of each span of bytes, with A-Z lower-cased if ``lower``."""
    if not len(starts):
        return np.empty(0, np.uint64)
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    if lower:
        codes = codes[lower_table()]
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    values = codes[data]
    values *= powers(len(data))
    np.cumsum(values, out=total[1:])
    return mix((total[ends] - total[starts]) * powers(len(data), pow(BASE, -1, 1 << 64))[starts])


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words.

    A text with fewer words has its whole word sequence as its only shingle; a text without
    words has none.
    """
    data, offsets = flat(texts)
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    factors = mix(np.arange(11, 11 + size, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    runs = np.zeros(len(words), dtype=np.uint64)
    for k in range(size):
        runs += padded[k: k + len(words)] * factors[k]
    runs = mix(runs)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a: b - size + 1]))
        elif b > a:
            out.append(mix(np.array([(words[a:b] * factors[: b - a]).sum(dtype=np.uint64)], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out
