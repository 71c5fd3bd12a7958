"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves of one tree for each language, eight children to a node;
the languages' roots are the leaves of a last tree. Whoever holds the root can
check a single row with its proof, the digests beside its path to the root.

The trees are evaluated by time-forward processing. Nodes are labelled in the
order in which they become known, and a priority queue ordered by label carries
each digest to its parent, so only a few digests per level wait at any time. A
second sweep runs through the labels in reverse and carries to each child the
part of the proof that lies above it. A task sweeps a block of 4096 leaves; the
shuffle carries the blocks' own roots on to the tree above them, so that no
task holds more than a block, however many rows a language has.
"""

from __future__ import annotations

import hashlib
import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pillarscore.llm.numbering import numbered
from pillarscore.session import durable, sized_broadcast

ARITY = 8
BLOCK_LEVELS = 4  # a task sweeps ARITY**BLOCK_LEVELS leaves at a time

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_SIDES = T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())])
_PATH = T.ArrayType(_SIDES)


def leaf_digest(text: Column | str = "text") -> Column:
    """Digest of a row's doc_id, source, lang, n_chars and ``text``.

    Each value is preceded by its length in bytes and a colon, which keeps
    neighbouring values apart; a null is a single dash.
    """
    values = [F.col(c).cast("string") for c in FIELDS[:-1]] + [F.col(text) if isinstance(text, str) else text]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _digest(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def sweep_up(leaves: list[str], levels: int) -> list[tuple[int, int, list[str]]]:
    """The inner nodes over ``leaves``, as (level, place, children), in label order.

    A node's label is its last leaf, then its level: it is due as soon as that
    leaf is known. The queue holds digests under the label of their parent.
    """
    last = len(leaves) - 1
    queue: list[tuple[int, int, int, str]] = []
    nodes = []

    def send(level: int, place: int, digest: str) -> None:
        if level < levels:
            parent = place // ARITY
            due = min((parent + 1) * ARITY ** (level + 1) - 1, last)
            heapq.heappush(queue, (due, level + 1, place, digest))

    for i, leaf in enumerate(leaves):
        send(0, i, leaf)
        while queue and queue[0][0] == i:
            due, level, place, _ = queue[0]
            children = []
            while queue and queue[0][:2] == (due, level):
                children.append(heapq.heappop(queue)[3])
            nodes.append((level, place // ARITY, children))
            send(level, place // ARITY, _digest(children))
    return nodes


def sweep_down(leaves: int, nodes: list[tuple[int, int, list[str]]], above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """Each leaf's path: the digests left and right of it on every level.

    ``above`` is the path of the topmost node. The nodes are read in reverse,
    so each one has its path before its children ask for it.
    """
    if not nodes:
        return [above] * leaves
    paths = {nodes[-1][:2]: above}
    for level, place, children in reversed(nodes):
        own = paths.pop((level, place))
        for k in range(len(children)):
            beside = ("".join(children[:k]), "".join(children[k + 1 :]))
            paths[level - 1, place * ARITY + k] = [beside, *own]
    return [paths[0, i] for i in range(leaves)]


def _levels(leaves: int, most: int) -> int:
    """Levels to sweep: up to the tree's root, or to the root of a block."""
    levels = 0
    while leaves > 1 and levels < most:
        levels, leaves = levels + 1, -(-leaves // ARITY)
    return levels


def _block_root(most: int):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        first, digests = rows.slice(0, 1).to_pylist()[0], rows["digest"].to_pylist()
        nodes = sweep_up(digests, _levels(first["leaves"], most))
        root = {
            "tree": first["tree"],
            "place": first["place"] // ARITY**most,
            "leaves": -(-first["leaves"] // ARITY**most),
            "digest": _digest(nodes[-1][2]) if nodes else digests[0],
        }
        return pa.Table.from_pylist([root])

    return run


def _block_paths(most: int):
    def run(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        digests = rows["digest"].to_pylist()
        top = [(p["left"], p["right"]) for p in above["path"][0].as_py()]
        paths = sweep_down(len(digests), sweep_up(digests, _levels(rows["leaves"][0].as_py(), most)), top)
        sides = [pa.array([beside[k] for path in paths for beside in path], pa.string()) for k in range(2)]
        ends = np.cumsum([0, *map(len, paths)], dtype=np.int32)
        path = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["left", "right"]))
        return rows.append_column("path", path)

    return run


def _roots(nodes: DataFrame, most: int) -> list[DataFrame]:
    """``nodes`` and the roots of their blocks, stage by stage, up to one node a tree."""
    stages = [nodes]
    while len(stages) == 1 or stages[-1].where("leaves > 1").limit(1).count():
        rows = stages[-1].select("tree", "place", "leaves", "digest")
        block = F.floor(F.col("place") / ARITY**most)
        stages.append(rows.groupBy("tree", block).applyInArrow(_block_root(most), rows.schema).transform(durable))
    return stages


def _with_paths(stages: list[DataFrame], above: DataFrame, most: int) -> DataFrame:
    """The rows of the first stage with their paths, from those of every tree's root."""
    for nodes in reversed(stages[:-1]):
        schema = T.StructType([*nodes.schema.fields, T.StructField("path", _PATH)])
        parents = above.select("tree", "place", "path").groupBy("tree", "place")
        blocks = nodes.groupBy("tree", F.floor(F.col("place") / ARITY**most))
        above = blocks.cogroup(parents).applyInArrow(_block_paths(most), schema)
    return above


def folded_root(leaf: str, path: str = "path") -> Column:
    """The root that follows from a row's digest and the path of its proof."""
    return F.aggregate(path, F.col(leaf), lambda d, p: F.sha2(F.concat(p["left"], d, p["right"]).cast("binary"), 256))


def proof(path: str = "path") -> Column:
    """The digests of a path as one text, from the leaf's siblings upwards."""
    return F.array_join(F.transform(path, lambda p: F.concat(p["left"], p["right"])), "")


def manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Proof and roots for each row of ``leaves`` (doc_id, lang, leaf).

    Adds subroot (of the row's language), root and path; other columns are
    kept, except those named like these or like ``tree``, ``place``,
    ``leaves``, ``digest`` and ``position``. A language's leaves stand in the
    order of doc_id, null first; rows that share it, in the order of their
    digests. Languages stand in bytewise order, a missing one first. An empty
    table gives no rows.
    """
    leaves = leaves.drop("subroot", "root", "path", "tree", "place", "leaves", "digest", "position")
    rows = numbered(leaves.transform(durable), ["lang", "doc_id", "leaf"], "position")
    trees = rows.groupBy("lang").agg(F.min("position").alias("begin"), F.count("*").alias("leaves")).transform(durable)
    trees = numbered(trees, ["lang"], "tree").withColumnRenamed("lang", "tree_lang")
    rows = rows.join(sized_broadcast(trees), F.col("lang").eqNullSafe(F.col("tree_lang")))
    rows = rows.select(*leaves.columns, "tree", (F.col("position") - F.col("begin")).alias("place"), "leaves", F.col("leaf").alias("digest"))

    stages = _roots(rows.transform(durable), block_levels)
    # The languages' roots are the leaves of one more tree.
    count = F.lit(trees.count()).cast("long")
    tops = stages[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), count.alias("leaves"), "digest")
    top_stages = _roots(tops, block_levels)
    root = top_stages[-1].select("tree", "place", F.array().cast(_PATH).alias("path"))
    subroots = _with_paths(top_stages, root, block_levels).select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), "path").transform(durable)
    paths = _with_paths(stages, subroots.select("tree", F.lit(0).cast("long").alias("place"), "path"), block_levels)
    ends = subroots.select("tree", "subroot", folded_root("subroot").alias("root"))
    return paths.join(sized_broadcast(ends), "tree").select(*leaves.columns, "subroot", "root", "path")
