"""Finding benchmark passages in texts, with a few edits, by counting shared q-grams.

A passage is any run of m bytes of a benchmark item.  If it occurs in a text with at most e edits,
the two share at least m - q + 1 - q * e q-grams, and these lie on neighbouring diagonals (text
position minus item position).  Items are cut into overlapping pieces, so that every passage lies
within one.  The q-grams that a text shares with a piece are counted in overlapping bands of
diagonals; where a band has enough of them, alignments within the band count the edits of each of
the piece's passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from folioscope.llm.storage import shared
from folioscope.llm.text import blank_table, flat, lower_table, slices

GRAM = 12
PASSAGE = 100  # bytes; a shorter item is one passage
STEP = 50  # passages that begin in one piece
LEAST_PASSAGE = 40  # bytes; shorter items must occur whole, between word boundaries and without edits
EDITS = 0.05  # edits for each byte of a passage
TABLE_BITS = 22
ALIGNED = 2_000  # pieces aligned at once
SHARED = 1_000_000  # shared q-grams counted at once; a run of one character shares very many
BLOCK_BYTES = 2_000_000  # benchmark text searched for in one pass
# Blanks of more than one byte.
WIDE_BLANKS = [c.encode() for c in map(chr, range(128, 0x3001)) if c.isspace()]

MATCHES = "doc_id long, item_id long, start long, passages long, edits long"


class Pieces(NamedTuple):
    ids: list  # the block's item ids
    items: np.ndarray  # item of each piece, then of each short item, as a place in ids
    texts: np.ndarray  # one row for each, filled up with zeros,
    lengths: np.ndarray  # and its length
    grams: np.ndarray  # sorted q-grams of all pieces,
    owner: np.ndarray  # the piece of each
    place: np.ndarray  # and its position there
    table: np.ndarray  # whether a q-gram with the given top bits exists
    short: dict[int, list[tuple[int, bytes]]]  # by first q-gram the short items: place in items, and text


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with A-Z lower-cased and every run of blanks turned into one space.

    Returns their bytes and offsets, and the place in ``data`` of every byte and of the end.
    """
    blank = blank_table()
    blank[28:32] = True
    blank = blank[data]
    lead = np.flatnonzero(np.isin(data, [code[0] for code in WIDE_BLANKS]))
    for code in WIDE_BLANKS if len(lead) else ():
        at = lead[lead <= len(data) - len(code)]
        for k in range(1, len(code)):
            at = at[data[at + k] == code[k]]
        for k in range(len(code)):
            blank[at + k] = True
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    keep[offsets[:-1][np.diff(offsets) > 0]] = True
    place = np.append(np.flatnonzero(keep), len(data))
    return np.where(blank, 32, lower_table()[data])[keep].astype(np.uint8), np.searchsorted(place, offsets), place


def grams(data: np.ndarray) -> np.ndarray:
    """A hash of the q-gram at each position."""
    size = max(0, len(data) - GRAM + 1)
    words = np.ndarray((size + GRAM - 8 if size else 0,), dtype="<u8", buffer=data.tobytes(), strides=(1,))
    return (words[:size] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[GRAM - 8:] * np.uint64(0xC2B2AE3D27D4EB4F))


def allowed(length: int) -> int:
    return int(EDITS * length)


def index_items(items: list[tuple[int | None, str | None]]) -> Pieces:
    numbers, texts, whole = [], [], []
    for item, (_, text) in enumerate(items):
        data = np.frombuffer((text or "").strip().encode(), dtype=np.uint8)
        data = plain(data, np.array([0, len(data)]))[0]
        if len(data) >= LEAST_PASSAGE:
            for start in range(0, max(0, len(data) - PASSAGE) + 1, STEP):
                numbers.append(item)
                texts.append(data[start: start + PASSAGE + STEP - 1])
        elif len(data) >= GRAM:
            whole.append((item, data))
    short = {}
    for k, (item, data) in enumerate(whole):
        short.setdefault(int(grams(data)[0]), []).append((len(numbers) + k, data.tobytes()))
    numbers += [item for item, _ in whole]
    found = [grams(t) for t in texts]
    every = np.concatenate([*found, np.empty(0, np.uint64)])
    order = np.argsort(every, kind="stable")
    owner = np.repeat(np.arange(len(texts)), [len(g) for g in found])
    place = np.concatenate([*(np.arange(len(g)) for g in found), np.empty(0, np.int64)]).astype(np.int64)
    table = np.zeros(1 << TABLE_BITS, dtype=bool)
    table[(every >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] = True
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    rows = np.zeros((len(texts), PASSAGE + STEP - 1), dtype=np.uint8)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.concatenate([*texts, np.empty(0, np.uint8)])
    return Pieces([item for item, _ in items], np.array(numbers, dtype=np.int64), rows, lengths, every[order], owner[order],
                  place[order], table, short)


def fewest_edits(pieces: np.ndarray, size: int, windows: np.ndarray) -> np.ndarray:
    """Edits that turn each run of ``size`` bytes of a piece into some part of its window, along its diagonals."""
    length = pieces.shape[1]
    width = windows.shape[1] - length + 1
    unlike = np.stack([windows[:, k: k + length] != pieces for k in range(width)])
    cost = np.zeros((width, len(pieces), length - size + 1), dtype=np.uint8)  # at most PASSAGE and the width
    for row in range(size):
        new = cost + unlike[:, :, row: row + cost.shape[2]]
        np.minimum(new[:-1], cost[1:] + 1, out=new[:-1])
        for k in range(1, width):
            np.minimum(new[k], new[k - 1] + 1, out=new[k])
        cost = new
    return cost.min(axis=0)


def short_matches(data: np.ndarray, offsets: np.ndarray, values: np.ndarray, known: Pieces) -> Iterator[tuple[int, int, int]]:
    """Row, place in ``items`` and position of every short item that stands whole between word boundaries."""
    part_of_word = np.zeros(256, dtype=bool)
    part_of_word[48:58] = part_of_word[97:123] = part_of_word[128:] = True
    at = np.flatnonzero(np.isin(values, np.fromiter(known.short, np.uint64, len(known.short)))) if known.short else []
    for start, row in zip(at, np.searchsorted(offsets, at, "right") - 1):
        for item, text in known.short[int(values[start])]:
            end = start + len(text)
            if (end <= offsets[row + 1] and data[start:end].tobytes() == text
                    and not (start > offsets[row] and part_of_word[data[start - 1]] and part_of_word[data[start]])
                    and not (end < offsets[row + 1] and part_of_word[data[end]] and part_of_word[data[end - 1]])):
                yield int(row), item, int(start)


def full_bands(near: np.ndarray, values: np.ndarray, offsets: np.ndarray, known: Pieces, step: int) -> np.ndarray:
    """Row, piece and first diagonal of every band that shares enough q-grams with a piece.

    Bands are two steps wide and begin one step apart.  ``near`` are the positions to look up.
    """
    first = np.searchsorted(known.grams, values[near], "left")
    count = np.searchsorted(known.grams, values[near], "right") - first
    passage = np.minimum(known.lengths, PASSAGE)
    least = np.maximum(1, passage - GRAM + 1 - GRAM * (EDITS * passage).astype(np.int64))
    counted: tuple[list, list] = ([], [])
    for part in np.split(np.arange(len(near)), np.flatnonzero(np.diff(np.cumsum(count) // SHARED)) + 1):
        n = count[part]
        at = np.repeat(near[part], n)
        hit = np.repeat(first[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
        owner, start = known.owner[hit], at - known.place[hit]
        row = np.searchsorted(offsets, at, "right") - 1
        for shift, found in zip((0, step), counted):
            found.append(summed(np.stack([row, owner, (start + shift) // (2 * step), np.ones_like(row)])))
    wanted = []
    for shift, found in zip((0, step), counted):
        row, owner, band, shared_grams = summed(np.concatenate(found, axis=1))
        full = shared_grams >= least[owner]
        wanted.append(np.stack([row[full], owner[full], band[full] * 2 * step - shift]))
    return np.concatenate(wanted, axis=1)


def summed(counts: np.ndarray) -> np.ndarray:
    """Columns with equal keys (all rows but the last) put together, with their last row added up."""
    if not counts.shape[1]:
        return counts
    counts = counts[:, np.lexsort(counts[:-1])]
    new = np.flatnonzero(np.append(True, (counts[:-1, 1:] != counts[:-1, :-1]).any(axis=0)))
    return np.concatenate([counts[:-1, new], np.add.reduceat(counts[-1:], new, axis=1)])


def matches(texts: pa.Array, known: Pieces) -> Iterator[tuple[int, int, int, int]]:
    """Row, piece, start byte and edits of the best passage of every piece found in the texts."""
    data, offsets, place = plain(*flat(texts))
    values = grams(data)
    for row, item, start in short_matches(data, offsets, values, known):
        yield row, item, int(place[start] - place[offsets[row]]), 0
    near = np.flatnonzero(known.table[(values >> np.uint64(64 - TABLE_BITS)).astype(np.int64)])
    lengths = np.minimum(known.lengths, PASSAGE)
    step = allowed(PASSAGE) + 1
    wanted = full_bands(near, values, offsets, known, step)
    for size in np.unique(lengths[wanted[1]]).tolist():
        same = wanted[:, lengths[wanted[1]] == size]
        for k in range(0, same.shape[1], ALIGNED):
            rows, owners, begins = same[:, k: k + ALIGNED]
            ends = known.lengths[owners]
            windows = begins[:, None] + np.arange(ends.max() + 2 * step + allowed(size))
            inside = (windows >= offsets[rows][:, None]) & (windows < offsets[rows + 1][:, None])
            text = np.where(inside, data[np.clip(windows, 0, len(data) - 1)], 0)
            edits = fewest_edits(known.texts[owners, : ends.max()], size, text)
            edits[np.arange(edits.shape[1]) > (ends - size)[:, None]] = 255  # beyond the piece
            best = edits.argmin(axis=1)
            starts = place[np.maximum(begins + best, offsets[rows])] - place[offsets[rows]]
            edits = edits.min(axis=1)
            found = edits <= allowed(size)
            yield from zip(*(x[found].tolist() for x in (rows, owners, starts, edits)))


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Pieces]:
    """The benchmark's items in blocks of bounded size; null and very short texts have none."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"] or "")
        if size > BLOCK_BYTES:
            yield index_items(block)
            block, size = [], 0
    if block:
        yield index_items(block)


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item of which a document holds a passage.

    One row for each row of ``docs`` and item: the byte where the first passage begins (within a
    few bytes), how many were found, of those that begin in the same ``STEP`` bytes of the item
    only the best, and their fewest edits.  Case and the kind and number of blanks don't matter.
    An item below ``LEAST_PASSAGE`` bytes counts only whole; one below ``GRAM`` bytes says too little
    and is never found.  Null texts hold nothing; an item may have a null id; an empty benchmark gives
    an empty result.
    """
    result = docs.sparkSession.createDataFrame([], MATCHES)
    for block in benchmark_blocks(benchmark):
        result = result.unionByName(_find(docs, block))
    return result


def _find(docs: DataFrame, block: Pieces) -> DataFrame:
    passages = shared(docs.sparkSession, block)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = passages()
        for whole in batches:
            for batch in slices(whole, "text"):
                found: dict[tuple[int, int], dict[int, tuple[int, int]]] = {}
                for row, passage, start, edits in matches(batch.column("text"), known):
                    own = found.setdefault((row, int(known.items[passage])), {})
                    own[passage] = min(own.get(passage, (edits, start)), (edits, start))
                ids = batch.column("doc_id").to_pylist()
                rows = [(ids[r], known.ids[item], min(s for _, s in own.values()), len(own), min(e for e, _ in own.values()))
                        for (r, item), own in sorted(found.items())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[k] for x in rows], pa.int64()) for k in range(5)],
                    ["doc_id", "item_id", "start", "passages", "edits"])

    return docs.select("doc_id", "text").mapInArrow(find, MATCHES)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark passage; all columns are kept."""
    for block in benchmark_blocks(benchmark):
        docs = _drop(docs, block)
    return docs


def _drop(docs: DataFrame, block: Pieces) -> DataFrame:
    passages = shared(docs.sparkSession, block)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = passages()
        for whole in batches:
            for batch in slices(whole, "text"):
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[m[0] for m in matches(batch.column("text"), known)]] = False
                yield batch.filter(pa.array(keep))

    return docs.mapInArrow(drop, docs.schema)
