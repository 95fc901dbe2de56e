"""Exact similarity join of texts on the Jaccard similarity of their word shingles.

Two sets that are similar enough share elements among the first few of each, in any order that all
sets keep to.  Three orders are used, and a pair must pass the filters of all of them before its
sets are compared:

1. By hash.  Only the first third of each set is sent out.  A set that shares too few of these
   shingles with any other set has no similar one and drops out.  Most texts end here.
2. Rarest first, with positions.  The sets left are joined on the first shingles of this order.
   A shared shingle counts only if enough of both sets lies behind it.
3. By another hash, for the pairs found.

Texts with equal sets are one node.  A shingle's nodes are compared with the one that has the most
common shingles, as a rule the original of a group of near copies, and not in all pairs.  Only where
nodes of one shingle are then still in different components are the pairs between these components
compared too, so no link that would join two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.llm.components import components
from folioscope.llm.storage import shared, written
from folioscope.llm.text import mix, shingle_sets, slices

WORDS = 5
HASH_BYTES = 6  # of each shingle's hash that are kept
BITS = 1 << 24  # of the filter that picks out sets before a shuffle; false hits only cost time
BATCH_BYTES = 24_000_000  # text whose shingles are gathered within a map task
PART_SHINGLES = 2_000_000  # shingles looked through in one group
ROW_SHINGLES = 100_000  # rows sent on at once where sets are taken apart


def sets_of(texts: pa.Array) -> list[np.ndarray]:
    """The sorted shingle hashes of each text."""
    return [s >> np.uint64(64 - 8 * HASH_BYTES) for s in shingle_sets(texts, WORDS)]


def pack(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // HASH_BYTES, 8), dtype=np.uint8)
    out[:, :HASH_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
    return out.view("<u8").ravel()


def node_of(shingles: np.ndarray) -> int:
    """A hash of the set, as a signed 64-bit integer; never 0."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True)).astype(np.int64)[0]) or 1


def describe(docs: DataFrame) -> DataFrame:
    """Set size and node of every document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                sets = sets_of(batch.column("text"))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
                ], ["doc_id", "n_shingles", "node"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, n_shingles long, node long")


def spare(size: int) -> int:
    """How many elements a set of this size may have that a similar set lacks."""
    return size // 4


def needed(size: Column) -> Column:
    """How many of a set's first shingles by hash a similar set must share."""
    return F.greatest(F.lit(1), F.floor(size / 12))


def first_by_hash(shingles: np.ndarray) -> np.ndarray:
    """The elements sent out under the first order: about a third."""
    size = spare(len(shingles)) + max(1, len(shingles) // 12)
    return shingles if size >= len(shingles) else shingles[np.argpartition(mix(shingles), size - 1)[:size]]


def held_by_several(shingles: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs sorted by shingle, and whether other nodes hold the pair's shingle too."""
    order = np.lexsort((nodes, shingles))
    shingles, nodes = shingles[order], nodes[order]
    new = np.ones(len(nodes), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (nodes[1:] != nodes[:-1])
    shingles, nodes = shingles[new], nodes[new]
    same = shingles[1:] == shingles[:-1]
    several = np.zeros(len(nodes), dtype=bool)
    several[1:] |= same
    several[:-1] |= same
    return shingles, nodes, several


def tallies(nodes: np.ndarray) -> tuple[pa.Array, pa.Array]:
    node, count = np.unique(nodes[nodes != 0], return_counts=True)
    return pa.array(node), pa.array(count)


def shared_counts(docs: DataFrame, parts: int) -> DataFrame:
    """``node`` and at least the number ``n`` of its first shingles by hash that other nodes hold too.

    A shingle that several nodes of a map task hold is counted there and sent on once, with node 0,
    so a shingle that a third of all texts hold costs one entry for each map task.
    """

    def gather(shingles: list[np.ndarray], nodes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held, node, several = held_by_several(np.concatenate(shingles), np.concatenate(nodes))
        counted, count = tallies(node[several])
        yield pa.RecordBatch.from_arrays(
            [counted, count, pa.nulls(len(counted), pa.int32()), *(pa.nulls(len(counted), pa.binary()) for _ in range(2))],
            ["node", "n", "part", "shingles", "nodes"])
        once = ~several
        once[1:] |= several[1:] & (held[1:] != held[:-1])
        once[:1] = True
        held, node = held[once], np.where(several, 0, node)[once]
        edges = np.searchsorted(held, np.array([(k << 8 * HASH_BYTES) // parts for k in range(parts)], dtype=np.uint64))
        edges = [*edges.tolist(), len(held)]
        for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            if b > a:
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([k], pa.int32()),
                     pa.array([pack(held[a:b])], pa.binary()), pa.array([node[a:b].tobytes()], pa.binary())],
                    ["node", "n", "part", "shingles", "nodes"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, nodes, seen, size = [], [], set(), 0
        for whole in batches:
            for batch in slices(whole, "text"):
                for s in sets_of(batch.column("text")):
                    node = node_of(s) if len(s) else None
                    if node is not None and node not in seen:
                        seen.add(node)
                        shingles.append(first_by_hash(s))
                        nodes.append(np.full(len(shingles[-1]), node))
                size += batch.nbytes
                if size > BATCH_BYTES and shingles:
                    yield from gather(shingles, nodes)
                    shingles, nodes, seen, size = [], [], set(), 0
        if shingles:
            yield from gather(shingles, nodes)

    def count(pieces: pa.Table) -> pa.Table:
        held = np.concatenate([unpack(x) for x in pieces.column("shingles").to_pylist()])
        node = np.concatenate([np.frombuffer(x, np.int64) for x in pieces.column("nodes").to_pylist()])
        _, node, several = held_by_several(held, node)
        return pa.table(list(tallies(node[several])), ["node", "n"])

    sent = written(docs.select("doc_id", "text").mapInArrow(
        read, "node long, n long, part int, shingles binary, nodes binary"), "first-shingles")
    within = sent.filter("part is null").groupBy("node").agg(F.max("n").alias("n"))
    between = sent.filter("part is not null").groupBy("part").applyInArrow(count, "node long, n long")
    return within.unionByName(between).groupBy("node").agg(F.sum("n").alias("n"))


def pair_key(a, b):
    """A key for a node and a document; the same for NumPy arrays and Spark columns."""
    return (a ^ (b >> 1)) if isinstance(a, np.ndarray) else a.bitwiseXOR(F.shiftright(b, 1))


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bit table of fixed size that holds the low bits of every key."""
    slot = F.col(column).bitwiseAND(BITS - 1)
    words = keys.select(F.shiftright(slot, 5).alias("word"), F.expr(f"shiftleft(1L, cast({column} & 31 as int))").alias("bit"))
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()  # at most BITS / 32 rows
    table = np.zeros(BITS // 32, dtype=np.int64)
    table[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table


def holds(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    low = keys & (BITS - 1)
    return ((table[low >> 5] >> (low & 31)) & 1).astype(bool)


def wanted_sets(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``node`` and the packed ``shingles`` of the documents whose node and id are in the filter."""
    chosen = shared(docs.sparkSession, wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = chosen()
        for whole in batches:
            for batch in slices(whole, "text"):
                ids = batch.column("doc_id").cast(pa.int64()).fill_null(-1).to_numpy()
                sets = sets_of(batch.column("text"))
                nodes = np.array([node_of(s) if len(s) else 0 for s in sets], dtype=np.int64)
                kept = np.flatnonzero(holds(bits, pair_key(nodes, ids)) & (nodes != 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[kept]), pa.array([pack(sets[k]) for k in kept], pa.binary())], ["node", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(read, "node long, shingles binary")


def single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each set."""

    def exploded(rows: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        lengths = [len(r[2]) for r in rows]
        return pa.RecordBatch.from_arrays(
            [*(pa.array(np.repeat(np.array([r[k] for r in rows], np.int64), lengths)) for k in (0, 1)),
             pa.array(np.concatenate([r[2] for r in rows]).astype(np.int64))], ["node", "size", "shingle"])

    for batch in batches:
        rows, held = [], 0
        for node, size, packed in zip(*(batch.column(c).to_pylist() for c in ("node", "size", "shingles"))):
            rows.append((node, size, unpack(packed)))
            held += size
            if held > ROW_SHINGLES:
                yield exploded(rows)
                rows, held = [], 0
        if rows:
            yield exploded(rows)


def ranked_shingles(sets: DataFrame) -> DataFrame:
    """The shingles that several of the ``sets`` hold, with what lies behind them in two orders.

    ``rest`` counts a set's shingles from this one on, rarest first; ``rest_by_hash`` does so in the
    order of a hash.  Shingles of one set alone come first in both orders and are left out.
    ``common`` tells how common the set's shingles are on average.
    """
    rows = written(sets.mapInArrow(single_shingles, "node long, size long, shingle long"), "set-shingles")
    holders = rows.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    node = Window.partitionBy("node")
    return rows.join(holders, "shingle").select(
        "node", "size", "shingle",
        F.row_number().over(node.orderBy(F.desc("holders"), F.desc("shingle"))).alias("rest"),
        F.row_number().over(node.orderBy(F.xxhash64("shingle"), "shingle")).alias("rest_by_hash"),
        (F.sum(F.log2("holders")).over(node) / F.col("size")).alias("common"))


def in_prefix(rest: str) -> Column:
    """Whether a set similar to this one may share nothing before this shingle."""
    return 4 * F.col(rest) >= 3 * F.col("size")


def enough(common: Column, size_a: Column, size_b: Column) -> Column:
    """Whether sets of these sizes with so many common elements have a Jaccard similarity of 0.75."""
    return 7 * common >= 3 * (size_a + size_b)


def similar(pairs: DataFrame, ranked: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of nodes that share a first shingle by hash and whose sets are similar."""
    firsts = ranked.filter(in_prefix("rest_by_hash"))

    def common(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
        a = shingles.select(F.col("node").alias("a"), "shingle", F.col("size").alias("size_a"))
        b = shingles.select(F.col("node").alias("b"), "shingle", F.col("size").alias("size_b"))
        return pairs.join(a, "a").join(b, ["b", "shingle"])

    pairs = written(common(pairs, firsts).select("a", "b").distinct(), "candidate-pairs")
    counted = common(pairs, ranked).groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("common"))
    return written(counted.filter(enough(F.col("common"), F.col("size_a"), F.col("size_b"))).select("a", "b"), "links")


def between_components(firsts: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of nodes of different components that may be similar by a first shingle.

    A set can be similar only to sets up to a size (``reach``) that follows from what lies behind the
    shingle.  Sets that reach no other of the shingle's sets drop out before any are paired.
    """
    reach = F.floor(7 * F.col("rest") / 3) - F.col("size")
    left = firsts.join(roots, "node", "left").select(
        "shingle", "node", "size", "rest", F.coalesce("root", "node").alias("root"), reach.alias("reach"))
    for _ in range(2):
        bounds = left.groupBy("shingle").agg(
            F.min("size").alias("least"), F.max("reach").alias("furthest"), F.min("root").alias("low"), F.max("root").alias("high"))
        left = left.join(bounds.filter("low <> high"), "shingle").filter("reach >= least and furthest >= size")
        left = written(left.drop("least", "furthest", "low", "high"), "open-shingles")
    a, b = (left.select("shingle", *(F.col(c).alias(f"{c}_{s}") for c in ("node", "size", "rest", "root"))) for s in "ab")
    met = a.join(b, "shingle").filter(
        (F.col("root_a") < F.col("root_b")) & enough(F.least("rest_a", "rest_b"), F.col("size_a"), F.col("size_b")))
    return met.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Texts are lower-cased (A-Z) and cut into words at blanks; a text's set holds its distinct
    shingles of five words, or its whole word sequence if it has fewer.  Two texts are linked when
    the Jaccard similarity of their sets is at least 0.75; the component's id is the smallest
    ``doc_id`` that links lead to.  Null texts and texts without words have an empty set and stand
    alone.  Null ids don't count as smallest unless there is no other.  Only ``doc_id`` and
    ``text`` are read.
    """
    rows = written(describe(docs), "text-sets")
    nodes = written(rows.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("smallest"), F.first("n_shingles").alias("size")), "nodes")
    shingles = nodes.agg(F.sum("size")).first()[0] or 0
    counts = shared_counts(docs, 1 + shingles // (3 * PART_SHINGLES))
    met = written(nodes.join(counts, "node").filter(F.col("n") >= needed(F.col("size"))), "sets-met")
    keys = met.select(pair_key(F.col("node"), F.coalesce("smallest", F.lit(-1).cast("long"))).alias("key"))
    # Repeated rows send their set more than once.
    sets = wanted_sets(docs, key_filter(keys, "key")).groupBy("node").agg(F.first("shingles").alias("shingles"))
    ranked = written(ranked_shingles(sets.join(met.select("node", "size"), "node")), "ranked-shingles")

    firsts = written(ranked.filter(in_prefix("rest")).drop("rest_by_hash"), "join-shingles")
    center = firsts.groupBy("shingle").agg(F.max(F.struct("common", "node", "size", "rest")).alias("center"))
    pairs = firsts.join(center, "shingle").filter(
        (F.col("node") != F.col("center.node"))
        & enough(F.least("rest", "center.rest"), F.col("size"), F.col("center.size")))
    links = similar(pairs.select(F.col("node").alias("a"), F.col("center.node").alias("b")).distinct(), ranked)
    roots = written(components(links), "components")
    more = similar(between_components(firsts, roots), ranked)
    if not more.isEmpty():
        roots = written(components(links.unionByName(more)), "components")

    named = nodes.join(roots, "node", "left").select("node", "smallest", F.coalesce("root", "node").alias("root"))
    smallest = named.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = named.join(smallest, "root").select("node", "component_id")
    return rows.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
