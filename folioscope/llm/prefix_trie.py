"""The trie of conversation beginnings: which first turns conversations share, and what sharing saves.

Every turn becomes a 16-byte digest, so a conversation is a path of digests.  Distinct paths are
sorted over the cluster.  Each task joins neighbouring paths with union-find, those with the longest
common beginning first, and every merge of components makes a branching node.  Nodes that reach the
first or last path of a task's block may go on in the next block.  These few travel to the driver,
which merges them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.llm.storage import written

# Bytes of paths that a task joins to one forest at a time.
BLOCK_BYTES = 4_000_000
DIGEST = 16
# Conversation ids are hashed in runs of this width.
ID_RUN = 1000

NODES = pa.struct([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ("side", pa.int64()), ("parent_depth", pa.int64())])
# What a block adds to a node on its border: the side (0 first path, 1 last path), the depth, and the totals.
PIECES = pa.struct([(name, pa.int64()) for name in ("side", "depth", "n", "first", "leaves", "children", "saved")]
                   + [("ends", pa.string())])
FOREST = pa.schema([("block", pa.int64()), ("nodes", pa.list_(NODES)), ("pieces", pa.list_(PIECES)),
                    ("paths", pa.list_(pa.binary())), ("sizes", pa.list_(pa.list_(pa.int64())))])
FOREST_SQL = (
    "block long, nodes array<struct<conv_id: long, depth: long, parent_conv_id: long, n_convs: long, n_children: long,"
    " n_leaves: long, saved_tokens: long, ends_sha256: string, side: long, parent_depth: long>>,"
    " pieces array<struct<side: long, depth: long, n: long, first: long, leaves: long, children: long, saved: long,"
    " ends: string>>, paths array<binary>, sizes array<array<long>>")
RESULT = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
          " saved_tokens long, ends_sha256 string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: the digests of its turns in order, joined, and their code points."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.char_length(text).cast("long").alias("size"))
                        .alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    ordered = rows.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select(F.col("conv_id").cast("long"), F.unhex(F.array_join("turns.digest", "")).alias("path"),
                          F.col("turns.size").alias("sizes"))


def id_digests(paths: DataFrame) -> DataFrame:
    """For each distinct path, its smallest conversation and the SHA-256 of all its conversations' ids.

    A digest needs its ids in order.  Runs of ids are joined in parallel, and one task reads the
    runs of a path one after another, without holding them.
    """
    runs = paths.groupBy(F.md5("path").alias("key"), F.expr(f"conv_id div {ID_RUN}").alias("run")).agg(
        F.min("conv_id").alias("first"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, smallest, running = None, None, None
        for batch in batches:
            done = []
            for key, first, ids in zip(*(batch.column(c).to_pylist() for c in ("key", "first", "ids"))):
                if key == current:
                    running.update(b"," + ids.encode())
                    continue
                if current is not None:
                    done.append((smallest, running.hexdigest()))
                current, smallest, running = key, first, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()),
                                              pa.array([d[1] for d in done], pa.string())], ["first", "ends"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([smallest]), pa.array([running.hexdigest()])], ["first", "ends"])

    return runs.repartition("key").sortWithinPartitions("key", "run").mapInArrow(digest, "first long, ends string")


def common_turns(a: bytes, b: bytes) -> int:
    for k in range(0, min(len(a), len(b)), DIGEST):
        if a[k: k + DIGEST] != b[k: k + DIGEST]:
            return k // DIGEST
    return min(len(a), len(b)) // DIGEST


class Node:
    """A branching node, or the end of a path, with totals over the subtree below it."""

    __slots__ = ("depth", "leaf", "last", "first", "n", "leaves", "children", "saved", "ends", "parent")

    def __init__(self, depth: int, leaf: int):
        self.depth, self.leaf, self.last, self.parent = depth, leaf, leaf, None
        self.first, self.n, self.leaves, self.children, self.saved, self.ends = None, 0, 0, 0, 0, None

    def adopt(self, child: Node, sizes: list[int]) -> None:
        child.parent = self
        self.last = max(self.last, child.last)
        self.n += child.n
        self.first = child.first if self.first is None else min(self.first, child.first)
        self.leaves += child.leaves or 1
        self.children += 1
        self.saved += child.saved + (child.n - 1) * sum(sizes[self.depth: child.depth])


def joined(rows: list[tuple[bytes, list[int], int, int, str]]) -> list[Node]:
    """All branching nodes and path ends over sorted distinct paths, by union-find over neighbours."""
    top, nodes = [], []
    for i, (path, _, first, n, ends) in enumerate(rows):
        node = Node(len(path) // DIGEST, i)
        node.first, node.n, node.ends = first, n, ends
        top.append(node)
        nodes.append(node)
    group = list(range(len(rows)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    common = [0] + [common_turns(a[0], b[0]) for a, b in zip(rows, rows[1:])]
    # Of equal depths the left edge comes first, so a node already exists when its next child joins.
    for i in sorted(range(1, len(rows)), key=lambda i: -common[i]):
        a, b = find(i - 1), find(i)
        left = top[a]
        if left.depth > common[i]:
            left = Node(common[i], top[a].leaf)
            left.adopt(top[a], rows[top[a].leaf][1])
            nodes.append(left)
        left.adopt(top[b], rows[top[b].leaf][1])
        group[b] = a
        top[a] = left
    return nodes


def forest(rows: list[tuple[bytes, list[int], int, int, str]], block: int) -> dict:
    """The finished nodes of a block of sorted paths, and what it adds to the nodes on its border."""
    last = len(rows) - 1
    done, pieces = [], []
    for node in joined(rows):
        if node.leaf == 0 or node.last == last:  # on the border: only the path that ends here is its own
            if node.ends is not None:
                pieces.append((0 if node.leaf == 0 else 1, node.depth, rows[node.leaf][3], rows[node.leaf][2], 0, 0, 0, node.ends))
            continue
        parent, sizes = node.parent, rows[node.leaf][1]
        side = 0 if parent.leaf == 0 else 1 if parent.last == last else None
        saved, children, ends = node.saved, node.children, node.ends
        for depth in range(node.depth, parent.depth, -1):
            saved += (node.n - 1) * sizes[depth - 1]
            top = depth == parent.depth + 1
            above = None if top and side is not None else parent.first if top else node.first
            done.append((node.first, depth, above, node.n, children, node.leaves or 1, saved, ends,
                         side if top else None, parent.depth if top and side is not None else None))
            children, ends = 1, None
        if side is not None:
            pieces.append((side, parent.depth, node.n, node.first, node.leaves or 1, 1, saved, None))
    edge = (rows[0], rows[last])
    return {"block": block, "nodes": done, "pieces": pieces, "paths": [r[0] for r in edge], "sizes": [r[1] for r in edge]}


def structs(rows: list[tuple], kind: pa.StructType) -> pa.Array:
    fields = [kind.field(i) for i in range(kind.num_fields)]
    return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(fields)], fields=fields)


def forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of a task's sorted paths: see :func:`forest`."""
    rows, size, block = [], 0, TaskContext.get().partitionId() << 32

    def packed() -> pa.RecordBatch:
        found = forest(rows, block)
        lists = [pa.ListArray.from_arrays(pa.array([0, len(found[c])], pa.int32()), structs(found[c], kind))
                 for c, kind in (("nodes", NODES), ("pieces", PIECES))]
        return pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int64()), *lists, *(pa.array([found[c]], FOREST.field(c).type) for c in ("paths", "sizes"))],
            schema=FOREST)

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("path", "sizes", "first", "n", "ends"))):
            rows.append(row)
            size += len(row[0])
            if size > BLOCK_BYTES:
                yield packed()
                rows, size, block = [], 0, block + 1
    if rows:
        yield packed()


def merged(borders: Iterator) -> tuple[list[tuple], list[tuple]]:
    """The nodes on the borders of all blocks, put together, and the block, side and depth where each was met.

    Takes memory for the first and last path of every block, whatever the number of conversations.
    """
    nodes = [{"size": 0, "depth": 0, "parent": None, "n": 0, "first": None, "leaves": 0, "children": 0, "saved": 0, "ends": None}]
    below: dict[tuple[int, bytes], int] = {}
    met = []
    for border in borders:
        along = []
        for path, sizes in zip(border["paths"], border["sizes"]):
            steps = [0]
            for depth, size in enumerate(sizes, 1):
                key = (steps[-1], bytes(path[DIGEST * (depth - 1): DIGEST * depth]))
                if key not in below:
                    below[key] = len(nodes)
                    nodes.append(nodes[0] | {"size": size, "depth": depth, "parent": key[0], "n": 0, "first": None,
                                             "leaves": 0, "children": 0, "saved": 0, "ends": None})
                steps.append(below[key])
            along.append(steps)
        for piece in border["pieces"]:
            at = along[piece["side"]][piece["depth"]]
            node = nodes[at]
            for total in ("n", "leaves", "children", "saved"):
                node[total] += piece[total]
            node["first"] = piece["first"] if node["first"] is None else min(node["first"], piece["first"])
            node["ends"] = node["ends"] or piece["ends"]
            if piece["children"]:
                met.append((border["block"], piece["side"], piece["depth"], at))
    for node in reversed(nodes):  # children come after their parents
        node["leaves"] = node["leaves"] or 1
        node["saved"] += (node["n"] - 1) * node["size"]
        if node["parent"] is not None:
            parent = nodes[node["parent"]]
            for total in ("n", "leaves", "saved"):
                parent[total] += node[total]
            parent["children"] += 1
            parent["first"] = node["first"] if parent["first"] is None else min(parent["first"], node["first"])
    rows = [(x["first"], x["depth"], None if x["parent"] is None else nodes[x["parent"]]["first"], x["n"], x["children"],
             x["leaves"], x["saved"], x["ends"]) for x in nodes]
    return rows, [(block, side, depth, nodes[at]["first"]) for block, side, depth, at in set(met)]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning that conversations have, from the empty one on.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name further
    ``conv_id`` values, whose conversations have no turn.  Two turns are alike if role and text are.

    - ``conv_id``: the smallest conversation that begins so; ``depth``: the number of turns;
    - ``parent_conv_id``: the ``conv_id`` of the beginning with one turn less, null for the empty one;
    - ``n_convs``: conversations that begin so; ``n_children``: distinct next turns;
    - ``n_leaves``: beginnings in this subtree that no conversation continues;
    - ``saved_tokens``: code points that needn't be processed again in this subtree if each beginning is kept;
    - ``ends_sha256``: digest of the ascending, comma-joined ids of the conversations that end here.

    Turns are ordered by ``turn``, null first, and turns with equal numbers by digest; a repeated row
    is a turn of its own.  Null roles and texts count as empty.  Rows without ``conv_id`` take no part.
    Without conversations the result is empty.  Other columns play no part.  The digests of one
    conversation's turns (24 bytes a turn) must fit a row.
    """
    spark = turns.sparkSession
    paths = written(conversation_paths(turns, conversations), "conversation-paths")
    distinct = paths.groupBy("path", "sizes").agg(F.min("conv_id").alias("first"), F.count("*").alias("n"))
    ordered = distinct.join(id_digests(paths), "first").repartitionByRange("path").sortWithinPartitions("path")
    found = written(ordered.mapInArrow(forests, FOREST_SQL), "conversation-forests")
    border, met = merged(found.select("block", "pieces", "paths", "sizes").toLocalIterator())
    if border[0][0] is None:
        border = []
    parents = spark.createDataFrame(met, "block long, side long, parent_depth long, above long")
    inner = found.select("block", F.inline("nodes")).join(parents, ["block", "side", "parent_depth"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    nodes = spark.createDataFrame(border, RESULT).unionByName(inner.drop("block", "side", "parent_depth", "above"))
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
