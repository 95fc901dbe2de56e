"""Scoring texts with a context-tree weighting model of lower-cased bytes.

A text is its lower-cased words with one blank between them, and an end.  Each of these bytes is
eight binary choices.  A choice is predicted from the bytes before it, across words, by mixing the
Krichevsky-Trofimov estimates of all context lengths from none to ``DEPTH``.  The mixing weight of
a context is the posterior probability that longer contexts don't help there, computed from the
training counts over the whole tree.  Minus a text's log probability is its code length.

The corpus is read in chunks.  Each chunk lists its distinct words and byte n-grams once, with
their training counts; the lists are split by key over the shuffle partitions, where the counts
of all chunks meet and every key's value goes back to the chunks that asked for it.  So no task
holds the whole vocabulary, and a frequent word costs one entry for each chunk.  A partition holds
whole subtrees of two-byte contexts.  What these say about the shorter contexts, at most 65,280
choices, is summed up beforehand and sent to every task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.llm.storage import shared, written
from folioscope.llm.text import flat, lower_table, slices, span_hashes, word_spans

DEPTH = 6  # bytes of the longest context
TOP = 2  # bytes of the shortest context whose subtree stays in one partition
CHUNK_BYTES = 12_000_000
BLANK, END = 32, 10  # neither is part of a word
SPREAD = np.uint64(0x9E35)  # scrambles two-byte contexts
GATHER = np.uint64(pow(0x9E35, -1, 1 << 16))  # undoes it

PIECES = "chunk string, kind string, part int, doc_id long, held_out boolean, data binary, counts binary"
BRANCHES = "bit int, node long, zeros double, ones double, longer double"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, known_log10 double, score double, "
          "bits_per_byte double")

# For each bit and context length: sorted nodes, their zeros and ones, and the weight of stopping there.
Nodes = dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of the given spans, one after another."""
    ends = np.cumsum(lengths)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)]


def unique(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; sorting is much faster here than the hashing of ``np.unique``."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def united(lists: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The sorted distinct keys of several sorted lists, and where those of each list are."""
    keys = unique(np.concatenate(lists))
    return keys, [np.searchsorted(keys, k) for k in lists]


def pack(values: np.ndarray) -> bytes:
    """The array compressed, with the first bytes of all numbers together, then the second, and so on."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return np.int64(values.nbytes).tobytes() + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    size = int(np.frombuffer(packed, np.int64, 1)[0])
    planes = np.frombuffer(pa.decompress(packed[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)


def running_text(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The texts one after another: lower-cased words with a blank between them, and an end."""
    starts, ends, first = word_spans(data, offsets)
    wordless = np.flatnonzero(np.diff(first) == 0)
    starts, ends = (np.insert(x, first[wordless], 0) for x in (starts, ends))
    last = np.cumsum(np.maximum(np.diff(first), 1)) - 1
    lengths = ends - starts
    line = np.full(int(lengths.sum()) + len(lengths), BLANK, dtype=np.uint8)
    line[np.arange(lengths.sum()) + np.repeat(np.arange(len(lengths)), lengths)] = lower_table()[gather(data, starts, lengths)]
    line[np.cumsum(lengths + 1)[last] - 1] = END
    return line


def word_keys(line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for every word and for every text's end, which is 0, and the index of each text's first."""
    ends = np.flatnonzero((line == BLANK) | (line == END))
    starts = np.concatenate([[0], ends[:-1] + 1])
    words = ends > starts
    after = np.cumsum(words)[line[ends] == END]  # words up to each text's end
    keys = np.maximum(span_hashes(line, starts[words], ends[words], lower=False), np.uint64(1))
    return np.insert(keys, after, 0), np.concatenate([[0], after[:-1]]) + np.arange(len(after))


def gram_keys(line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for every byte with the ``DEPTH`` bytes before it, and the index of each text's first.

    From the top, a key holds the bytes before the predicted one, nearest first, then that byte.
    Before a text stand ends.  The two nearest bytes are scrambled, so that key ranges of equal
    width hold similar numbers of keys.
    """
    spaced = np.concatenate([np.full(7, END, dtype=np.uint8), line]).tobytes()
    keys = np.ndarray((len(line),), dtype="<u8", buffer=spaced, strides=(1,)).astype(np.uint64)
    keys = (keys << np.uint64(8)) | (keys >> np.uint64(56))
    first = np.concatenate([[0], np.flatnonzero(line == END)[:-1] + 1])
    lengths = np.diff(first, append=len(line))
    for k in range(DEPTH - 1):  # what stood before the text's last neighbour is not its context
        place = first[lengths > k] + k
        before = (1 << (56 - 8 * k)) - 256
        keys[place] = (keys[place] & ~np.uint64(before)) | np.uint64(before // 255 * END)
    keys &= ~np.uint64((1 << (64 - 8 * DEPTH)) - 256)
    near = (keys >> np.uint64(48)) * SPREAD & np.uint64(0xFFFF)
    return (near << np.uint64(48)) | (keys & np.uint64((1 << 48) - 1)), first


KEYS = {"word": word_keys, "gram": gram_keys}


def part_edges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where the sorted keys of each partition begin and end; partitions don't cut contexts."""
    bounds = np.array([-(-k * 65536 // parts) for k in range(1, parts)], dtype=np.uint64) << np.uint64(48)
    return np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x of 0.5 and more."""
    shift = x.copy()
    for k in range(1, 8):
        shift *= x + k
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - np.log(shift)


def leaves(keys: np.ndarray, counts: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The longest contexts of a bit, each with the byte's earlier bits, and how often 0 and 1 followed."""
    codes = (keys >> np.uint64(64 - 8 * DEPTH) << np.uint64(8)) | (keys & np.uint64(255))
    nodes = codes >> np.uint64(8 - bit)
    first = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
    ones = ((codes >> np.uint64(7 - bit)) & np.uint64(1)).astype(bool)
    counts = counts.astype(np.float64)
    return nodes[first], np.add.reduceat(np.where(ones, 0, counts), first), np.add.reduceat(np.where(ones, counts, 0), first)


def shorter(context: np.ndarray, depth: int) -> np.ndarray:
    """Contexts of ``depth`` bytes without their farthest byte."""
    return (context * GATHER & np.uint64(0xFFFF) if depth == TOP else context) >> np.uint64(8)


def weigh(bit: int, depth: int, least: int, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray,
          longer: np.ndarray | None = None) -> tuple[Nodes, tuple[np.ndarray, ...]]:
    """The tree's nodes for one bit from contexts of ``depth`` bytes up to ``least``, and sums for the next shorter ones.

    ``longer`` is the log probability of the training data under the subtrees of longer contexts.
    """
    tree = {}
    for length in range(depth, least - 1, -1):
        total = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1)
        stop = np.ones(len(nodes))
        if longer is not None:
            here = total + np.log(0.5)
            total = np.logaddexp(here, longer + np.log(0.5))
            stop = np.exp(here - total)
        tree[length] = nodes, zeros, ones, stop
        parents = (shorter(nodes >> np.uint64(bit), length) << np.uint64(bit)) | (nodes & np.uint64((1 << bit) - 1))
        nodes = unique(parents)
        place = np.searchsorted(nodes, parents)
        zeros, ones, longer = (np.bincount(place, weights=x, minlength=len(nodes)) for x in (zeros, ones, total))
    return tree, (nodes, zeros, ones, longer)


def context_tree(keys: np.ndarray, counts: np.ndarray, asked: np.ndarray, top: list[Nodes] | None = None) -> np.ndarray:
    """log10 probability of the byte in each asked key, after training on ``keys``.

    Both key arrays are sorted and distinct.  If ``keys`` are only those of some two-byte contexts,
    ``top`` holds each bit's nodes of shorter ones.  A context that training never saw is predicted
    from its longest part that it saw.
    """
    result = np.zeros(len(asked))
    for bit in range(8):
        tree = {}
        if len(keys):
            tree, above = weigh(bit, DEPTH, TOP, *leaves(keys, counts, bit))
        tree |= top[bit] if top else weigh(bit, TOP - 1, 0, *above)[0]
        chance = np.full(len(asked), np.nan)
        one = ((asked >> np.uint64(7 - bit)) & np.uint64(1)).astype(bool)
        context = asked >> np.uint64(64 - 8 * DEPTH)
        for depth in range(DEPTH, -1, -1):
            if depth in tree:
                nodes, zeros, ones, stop = tree[depth]
                wanted = (context << np.uint64(bit)) | ((asked & np.uint64(255)) >> np.uint64(8 - bit))
                place = np.minimum(np.searchsorted(nodes, wanted), len(nodes) - 1)
                seen = nodes[place] == wanted
                place = place[seen]
                own = (np.where(one[seen], ones[place], zeros[place]) + 0.5) / (zeros[place] + ones[place] + 1)
                deeper = chance[seen]
                chance[seen] = np.where(np.isnan(deeper), own, stop[place] * own + (1 - stop[place]) * deeper)
            context = shorter(context, depth)
        result += np.log10(np.where(np.isnan(chance), 0.5, chance))
    return result


def merged(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of several such lists, with their counts added up."""
    keys, places = united([k for k, _ in lists])
    counts = np.zeros(len(keys), dtype=np.int64)
    for place, (_, n) in zip(places, lists):
        counts[place] += n
    return keys, counts


class Chunk:
    """Texts read so far, to be written as one chunk, with their distinct words and n-grams."""

    def __init__(self, parts: int) -> None:
        self.name = uuid.uuid4().hex
        self.parts = parts
        self.size = 0
        self.texts = 0
        self.lists: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {kind: [] for kind in KEYS}

    def add(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Count the batch's words and n-grams; returns its texts as rows of the chunk."""
        data, offsets = flat(batch.column("text"))
        line = running_text(data, offsets)
        held_out = np.array(batch.column("held_out").to_pylist(), dtype=bool)
        for kind, keys_of in KEYS.items():
            keys, first = keys_of(line)
            out = np.repeat(held_out, np.diff(first, append=len(keys)))
            lists = self.lists[kind]
            lists.append(np.unique(keys[~out], return_counts=True))
            unseen = unique(keys[out])
            lists.append((unseen, np.zeros(len(unseen), np.int64)))
            if len(lists) > 8:
                self.lists[kind] = [merged(lists)]
        self.size += len(line)
        rows = [(self.name, "text", self.texts + k, doc_id, out, None, None)
                for k, (doc_id, out) in enumerate(zip(batch.column("doc_id").to_pylist(), held_out.tolist()))]
        rows.append((self.name, "line", self.texts, None, None, pack(line), None))
        self.texts += len(held_out)
        return rows_of(rows, PIECES)

    def asked(self) -> pa.RecordBatch:
        """The keys whose values the chunk needs, split by partition."""
        rows = []
        for kind, lists in self.lists.items():
            keys, counts = merged(lists)
            edges = part_edges(keys, self.parts)
            rows += [(self.name, kind, p, None, None, pack_sorted(keys[a:b]), pack(counts[a:b]))
                     for p, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
        return rows_of(rows, PIECES)


def rows_of(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Arrow rows with the columns that a Spark schema string of simple types names."""
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(),
             "binary": pa.binary(), "double": pa.float64()}
    fields = [pa.field(name, kinds[kind]) for name, kind in (f.split() for f in schema.split(", "))]
    columns = list(zip(*rows)) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=pa.schema(fields))


def cut_corpus(docs: DataFrame, parts: int) -> DataFrame:
    """The running texts in chunks, with each chunk's lists of words and n-grams."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = Chunk(parts)
        for whole in batches:
            for batch in slices(whole, "text"):
                yield chunk.add(batch)
                if chunk.size >= CHUNK_BYTES:
                    yield chunk.asked()
                    chunk = Chunk(parts)
        if chunk.size:
            yield chunk.asked()

    return docs.select("doc_id", "text", "held_out").mapInArrow(cut, PIECES)


def trained_keys(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """One partition's sorted distinct keys with their training counts, and where each chunk's keys are."""
    asked = [unpack_sorted(k.as_py()) for k in pieces.column("data")]
    keys, places = united(asked)
    totals = np.zeros(len(keys), dtype=np.int64)
    for place, n in zip(places, pieces.column("counts")):
        totals[place] += unpack(n.as_py(), np.int64)
    return keys, totals, places


def branches(pieces: pa.Table) -> pa.Table:
    """What one partition's n-grams say about contexts too short for it."""
    keys, counts, _ = trained_keys(pieces)
    keys, counts = keys[counts > 0], counts[counts > 0]
    columns = []
    for bit in range(8 if len(keys) else 0):
        _, (nodes, zeros, ones, longer) = weigh(bit, DEPTH, TOP, *leaves(keys, counts, bit))
        columns.append(pd.DataFrame({"bit": np.int32(bit), "node": nodes.astype(np.int64), "zeros": zeros, "ones": ones,
                                     "longer": longer}))
    if not columns:
        return pa.Table.from_batches([rows_of([], BRANCHES)])
    return pa.Table.from_pandas(pd.concat(columns), preserve_index=False)


def tree_top(grams: DataFrame) -> list[Nodes]:
    """Each bit's nodes of contexts shorter than ``TOP``, at most 65,280 in all."""
    found = grams.groupBy("part").applyInArrow(branches, BRANCHES)
    sums = found.groupBy("bit", "node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "longer")]).toPandas()
    top = []
    for bit in range(8):
        own = sums[sums["bit"] == bit].sort_values("node")
        values = [own[c].to_numpy() for c in ("zeros", "ones", "longer")]
        top.append(weigh(bit, TOP - 1, 0, own["node"].to_numpy().astype(np.uint64), *values)[0] if len(own) else {})
    return top


def answers(top: Callable[[], list[Nodes]]) -> Callable[[pa.Table], pa.Table]:
    """A function for the values of one partition's keys for every chunk that asked: counts, or byte probabilities.

    Logarithms of probabilities are rounded to half precision, by less than 0.05%.
    """

    def answer(pieces: pa.Table) -> pa.Table:
        kind, part = pieces.column("kind")[0].as_py(), pieces.column("part")[0].as_py()
        keys, totals, places = trained_keys(pieces)
        seen = totals > 0
        if kind == "word":
            values = totals
        else:
            values = context_tree(keys[seen], totals[seen], keys, top()).astype(np.float16)
        rows = [(chunk.as_py(), kind, part, None, None, pack(values[own]), None)
                for chunk, own in zip(pieces.column("chunk"), places)]
        if kind == "word":
            sums = np.array([totals.sum(), seen.sum()], dtype=np.int64)
            rows.append(("", "sums", part, None, None, sums.tobytes(), None))
        return pa.Table.from_batches([rows_of(rows, PIECES)])

    return answer


def score_chunk(pieces: pa.Table) -> pa.Table:
    """Scores of one chunk's texts from its words' counts and its n-grams' probabilities."""
    rows = sorted(pieces.to_pylist(), key=lambda r: r["part"])
    texts = [(r["doc_id"], r["held_out"]) for r in rows if r["kind"] == "text"]
    lines = [unpack(r["data"], np.uint8) for r in rows if r["kind"] == "line"]
    sums = {}
    for kind, number in (("word", np.int64), ("gram", np.float16)):
        values = np.concatenate([unpack(r["data"], number) for r in rows if r["kind"] == kind])
        found, firsts = [], []
        for line in lines:
            keys, first = KEYS[kind](line)
            place, keys = pd.factorize(keys)
            found.append((place.astype(np.int32), keys))
            firsts.append(first)
        every = unique(np.concatenate([keys for _, keys in found]))
        sums[kind] = []
        for (place, keys), first in zip(found, firsts):
            own, order = np.empty(len(keys)), np.argsort(keys)
            own[order] = values[np.searchsorted(every, keys[order])]  # sorted, keys are found much faster
            measures = (own > 0, np.log10(own + 0.1)) if kind == "word" else (own,)
            sums[kind].append((np.diff(first, append=len(place)), *[
                np.add.reduceat(m.astype(np.float64)[place], first) for m in measures]))
    tokens, known, known_log10 = (np.concatenate(m) for m in zip(*sums["word"]))
    size, score = (np.concatenate(m) for m in zip(*sums["gram"]))
    bits = -score * np.log2(10) / size
    out = zip(*zip(*texts), tokens.astype(np.int64), known.astype(np.int64), known_log10, score, bits)
    return pa.Table.from_batches([rows_of([*out], SCORES)])


def score_documents(docs: DataFrame) -> DataFrame:
    """log10 probability of every whole text under a model of the texts not held out.

    ``docs`` holds ``doc_id``, ``text`` and boolean ``held_out``; other columns are not read.
    Null texts count as empty, which leaves the text's end alone.  ``bits_per_byte`` is the code
    length of ``score`` for each byte of the running text and its end.  ``base_score`` is the score
    of single words with additive smoothing, to compare with: ``n_tokens`` words (the text's end is
    one), ``n_known`` of them seen in the ``train_tokens`` words of training.  Repeated rows stay
    repeated; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = written(cut_corpus(docs, parts), "corpus-pieces")
    top = shared(spark, tree_top(pieces.filter("kind = 'gram'").select("part", "data", "counts")))
    asked = pieces.filter(F.col("kind").isin("word", "gram"))
    values = written(asked.groupBy("kind", "part").applyInArrow(answers(top), PIECES), "corpus-counts")
    # Two numbers for each partition.
    sums = [np.frombuffer(r["data"], np.int64) for r in values.filter("kind = 'sums'").select("data").collect()]
    tokens, distinct = (int(x) for x in np.sum(sums, axis=0)) if sums else (0, 0)
    own = pieces.filter(F.col("kind").isin("text", "line")).unionByName(values.filter("kind <> 'sums'"))
    scores = own.groupBy("chunk").applyInArrow(score_chunk, SCORES)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("known_log10") - F.col("n_tokens") * F.lit(float(np.log10(tokens + 0.1 * (distinct + 1))))).alias("base_score"),
        "score", "bits_per_byte",
    )
