"""Short codes for vectors: each part is replaced by the nearest of a few entries.

The entries of every part position are fitted by Lloyd's rounds. So that a
round need not measure every part against every entry, both sides are trees
of boxes. Vectors are kept in blocks; a block has one tree per part position,
whose nodes know their box and the sum of their parts. The entries form a
small tree too. The least and the largest distance between two boxes tell
which entries cannot be nearest to any part of a node. A node left with one
entry is assigned as a whole, by its stored sum; only the parts in leaves left
with several are measured one by one. Everything is integer arithmetic, so
the result is exactly that of measuring all.

Each round is one Spark job over the blocks; what it returns, and the entries
it is sent, do not grow with the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.llm.tables import kept, read
from layerline.llm.whitening import as_integers, rows_of

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
BLOCK_ROWS = 4096
LEAF_ROWS = 16


class Tree(NamedTuple):
    """Boxes over points, as arrays with one row per node; the root is node 0.

    ``first`` and ``size`` place a node's points in the order of ``points``;
    ``left`` and ``right`` are -1 for a leaf.
    """

    points: np.ndarray
    order: np.ndarray
    first: np.ndarray
    size: np.ndarray
    left: np.ndarray
    right: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray


def build_tree(points: np.ndarray, leaf_rows: int) -> Tree:
    """Halves the points along their box's widest side until ``leaf_rows`` or fewer are left."""
    order = np.arange(len(points))
    nodes, children = [(0, len(points))], []
    for first, size in nodes:  # grows while it is read
        if size <= leaf_rows:
            children.append((-1, -1))
            continue
        inside = order[first : first + size]
        values = points[inside]
        half = size // 2
        widest = np.ptp(values, axis=0).argmax()
        order[first : first + size] = inside[np.argpartition(values[:, widest], half)]
        children.append((len(nodes), len(nodes) + 1))
        nodes += [(first, half), (first + half, size - half)]
    first, size = np.array(nodes).T
    left, right = np.array(children).T
    ordered = points[order]
    low, high, sums = (np.array([f(ordered[a : a + n], axis=0) for a, n in nodes]) for f in (np.min, np.max, np.sum))
    return Tree(ordered, order, first, size, left, right, low, high, sums)


class Assignment(NamedTuple):
    """Which entry takes which nodes as a whole, and which single points (places in the tree's order)."""

    nodes: np.ndarray
    node_entries: np.ndarray
    points: np.ndarray
    point_entries: np.ndarray


def _split(pairs: np.ndarray, side: int, tree: Tree) -> np.ndarray:
    """Replaces each pair's node on one side by its two children; leaves stay."""
    leaf = tree.left[pairs[:, side]] < 0
    halves = [pairs[leaf]]
    for child in (tree.left, tree.right):
        half = pairs[~leaf]
        half[:, side] = child[half[:, side]]
        halves.append(half)
    return np.concatenate(halves)


def assign(data: Tree, entries: Tree) -> Assignment:
    """The nearest entry of every point; of equally near ones, the one given first."""
    pairs = np.zeros((1, 2), np.int64)  # nodes of the data and of the entries that may still be nearest
    whole, unsure = [], []
    while len(pairs):
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        node, entry = pairs.T
        below, above = data.low[node] - entries.high[entry], entries.low[entry] - data.high[node]
        least = (np.maximum(0, np.maximum(below, above)) ** 2).sum(1)
        most = (np.minimum(below, above) ** 2).sum(1)
        starts = np.flatnonzero(np.diff(node, prepend=-1))
        counts = np.diff(starts, append=len(node))
        near = least <= np.repeat(np.minimum.reduceat(most, starts), counts)
        left = np.add.reduceat(near.astype(np.int64), starts)
        single = np.logical_and.reduceat(~near | (entries.left[entry] < 0), starts)
        found = np.repeat((left == 1) & single, counts) & near
        leaves = np.repeat((left > 1) & single & (data.left[node[starts]] < 0), counts) & near
        whole.append(pairs[found])
        unsure.append(pairs[leaves])
        pairs = _split(_split(pairs[near & ~found & ~leaves], 0, data), 1, entries)
    node, entry = np.concatenate(whole).T
    points, point_entries = _measure(data, entries, np.concatenate(unsure))
    return Assignment(node, entries.order[entries.first[entry]], points, point_entries)


def _measure(data: Tree, entries: Tree, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Measures the points of leaves against the entries that are left for them."""
    node, entry = pairs.T
    size = data.size[node]
    inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    point, place = np.repeat(data.first[node], size) + inside, np.repeat(entries.first[entry], size)
    distance = np.full((len(data.points), len(entries.points)), np.iinfo(np.int64).max)
    distance[point, entries.order[place]] = ((data.points[point] - entries.points[place]) ** 2).sum(1)
    point = np.unique(point)
    return point, distance[point].argmin(1)


def sums_by_entry(data: Tree, found: Assignment, entries: int) -> np.ndarray:
    """For each entry the number of its points, followed by their sum."""
    totals = np.zeros((entries, 1 + data.points.shape[1]), np.int64)
    np.add.at(totals[:, 0], found.node_entries, data.size[found.nodes])
    np.add.at(totals[:, 1:], found.node_entries, data.sums[found.nodes])
    np.add.at(totals[:, 0], found.point_entries, 1)
    np.add.at(totals[:, 1:], found.point_entries, data.points[found.points])
    return totals


def nearest(data: Tree, entries: Tree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry of every point and its squared distance, in the order in which the points were given."""
    found = assign(data, entries)
    taken = np.empty(len(data.points), np.int64)
    for node, entry in zip(found.nodes.tolist(), found.node_entries.tolist()):
        taken[data.first[node] : data.first[node] + data.size[node]] = entry
    taken[found.points] = found.point_entries
    distance = ((data.points - book[taken]) ** 2).sum(1)
    given = np.argsort(data.order)
    return taken[given], distance[given]


def _one_list(values: pa.Array) -> pa.Array:
    """A list column of one row that holds ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    """``arrays`` as the rows of a list column."""
    ends = np.cumsum([0, *[a.size for a in arrays]], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([a.ravel() for a in arrays])))


def tree_blocks(vectors: DataFrame, parts: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Blocks of integer vectors ``x``, one row per block: its other columns, and a tree per part position.

    Written to the shared folder, so that every round reads the same trees.
    """
    keys = [f for f in vectors.schema if f.name != "x"]
    types = ", ".join(f"`{f.name}` array<{f.dataType.simpleString()}>" for f in keys)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                rows = batch.slice(at, block_rows)
                x = rows_of(rows.column("x"))
                if x.shape[1] % parts:
                    raise ValueError(f"vectors of {x.shape[1]} entries cannot be cut into {parts} equal parts")
                if 4 * int(np.abs(x).max(initial=0)) ** 2 * x.shape[1] >= 1 << 63:
                    raise ValueError("vector entries are too large for exact distances")
                trees = [build_tree(part, LEAF_ROWS) for part in np.split(x, parts, axis=1)]
                columns = [_one_list(rows.column(f.name)) for f in keys]
                arrays = [_one_list(_lists([getattr(t, f) for t in trees])) for f in Tree._fields]
                yield pa.RecordBatch.from_arrays(columns + arrays, [*[f.name for f in keys], *Tree._fields])

    nested = ", ".join(f"`{f}` array<array<long>>" for f in Tree._fields)
    return kept(vectors.mapInArrow(run, f"{types}, {nested}"), "vector-trees")


def trees_of(row: pa.RecordBatch, position: int, width: int) -> Tree:
    """The tree of one part position of a block."""

    def array(name: str) -> np.ndarray:
        values = row.column(name)[0].values[position].values.to_numpy(zero_copy_only=False)
        return values.reshape(-1, width) if name in ("points", "low", "high", "sums") else values

    return Tree(*[array(f) for f in Tree._fields])


def lloyd_round(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: the floor of the mean of each entry's parts; unused entries stay."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [build_tree(book, 1) for book in codebooks]
        totals = np.zeros((parts, entries, 1 + width), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                for p, book in enumerate(books):
                    data = trees_of(batch.slice(i, 1), p, width)
                    totals[p] += sums_by_entry(data, assign(data, book), entries)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["cell", "total"])

    sums = blocks.select(*Tree._fields).mapInArrow(run, "cell long, total long")
    sums = sums.groupBy("cell").agg(F.sum("total").alias("total")).collect()  # parts * entries * (width + 1) rows
    totals = np.zeros(parts * entries * (1 + width), np.int64)
    for cell, total in sums:
        totals[cell] = total
    totals = totals.reshape(parts, entries, 1 + width)
    counts = totals[:, :, :1]
    return np.where(counts > 0, totals[:, :, 1:] // np.maximum(counts, 1), codebooks)


def first_codebooks(vectors: DataFrame, key: str, parts: int, entries: int) -> np.ndarray | None:
    """The parts of the vectors with the smallest keys; None if there are no vectors. Ties are broken by the vectors."""
    rows = vectors.orderBy(F.col(key).asc_nulls_last(), "x").limit(entries).select("x").collect()
    if not rows:
        return None
    x = np.array([r.x for r in rows], np.int64)
    return x.reshape(len(rows), parts, -1).transpose(1, 0, 2)


def encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """One row per vector: the blocks' key columns, ``code`` (two hex digits a part) and its squared ``error``."""
    parts, _, width = codebooks.shape
    keys = [f for f in blocks.schema if f.name not in Tree._fields]
    types = ", ".join(f"`{f.name}` {f.dataType.elementType.simpleString()}" for f in keys)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [build_tree(book, 1) for book in codebooks]
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                codes, errors = zip(*[nearest(trees_of(row, p, width), book, codebooks[p]) for p, book in enumerate(books)])
                text = [bytes(c).hex() for c in np.stack(codes, 1).astype(np.uint8)]
                columns = [row.column(f.name)[0].values for f in keys]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(text), pa.array(sum(errors))], [*[f.name for f in keys], "code", "error"]
                )

    return blocks.mapInArrow(run, f"{types}, code string, error long")


def fit(vectors: DataFrame, blocks: DataFrame, key: str, entries: int = ENTRIES, rounds: int = ROUNDS, parts: int = PARTS) -> np.ndarray | None:
    """Codebooks (part position, entry, place in the part) after Lloyd's rounds; None without vectors."""
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte a part: 1 to 256 entries")
    codebooks = first_codebooks(vectors, key, parts, entries)
    for _ in range(rounds if codebooks is not None else 0):
        before, codebooks = codebooks, lloyd_round(blocks, codebooks)
        if np.array_equal(before, codebooks):
            break  # further rounds would change nothing
    return codebooks


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all usable embeddings, with the error of each vector and of its whole label.

    Vectors that are null or empty, or hold a null or non-finite entry, are left out. With fewer
    vectors than entries, the codebooks are as short; without any, there are no rows.
    """
    rows = read(spark, sf_dir, "embeddings")
    vectors = rows.select("vec_id", "label", as_integers(F.col("embedding"), SCALE).alias("x")).where("x IS NOT NULL")
    blocks = tree_blocks(vectors, PARTS)
    codebooks = fit(vectors, blocks, "vec_id")
    if codebooks is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = kept(encode(blocks, codebooks), "vector-codes")
    totals = kept(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
