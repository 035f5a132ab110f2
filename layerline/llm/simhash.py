"""Near-duplicate groups by SimHash, found with BK-trees.

A document's fingerprint takes, bit by bit, the majority of the hashes of its
word shingles. Fingerprints within the distance limit are linked. To find
them without comparing all, a fingerprint's 64 bits are cut into two more
blocks than bits may differ: two linked fingerprints then agree on at least
two whole blocks. Each pair of blocks and its value names a shard; each shard
has a BK-tree, whose children are keyed by their Hamming distance to the
parent, so a search follows only edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from layerline.llm.blocks import text_blocks, with_columns
from layerline.llm.components import connected_components
from layerline.llm.tables import kept, other_columns_apart, read

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 of every run of ``size`` words, or of all words if there are fewer."""
    words = text.lower().split()
    if len(words) <= size:
        return [xxh64_intdigest(b" ".join(words), SEED)] if words else []
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-size]))
    line = b" ".join(words)
    return [xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts.tolist(), (ends[size - 1 :] - 1).tolist())]


def majority_bits(hashes: np.ndarray) -> int:
    """The number whose bits are set in over half of ``hashes`` (uint64); zero if there are none."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint`` (long, the 64 bits) in place of the text.

    Words are what ASCII white space separates, with A-Z lower-cased; whole
    texts count, with repeated shingles. A text without words, null included,
    has fingerprint zero.
    """
    docs = docs.drop("fingerprint")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            bits = [majority_bits(np.array(shingle_hashes(text, shingle_words), np.uint64)) for text in block.texts()]
            yield with_columns(block.rows, {"fingerprint": pa.array(np.array(bits, np.uint64).view(np.int64))})

    schema = docs.drop("text").withColumn("fingerprint", F.lit(0).cast("long")).schema
    return docs.mapInArrow(run, schema)


class LinkTree:
    """A BK-tree that links each added fingerprint to those within the radius, one link per group it touches.

    Every node knows the group of its subtree while that is a single one; a
    search passes over subtrees whose group it has already joined, so tight
    clusters do not cost a comparison per pair.
    """

    def __init__(self, radius: int):
        self.radius, self.values, self.children, self.subtree, self.group = radius, [], [], [], []

    def _root(self, i: int) -> int:
        while self.group[i] != i:
            self.group[i] = i = self.group[self.group[i]]
        return i

    def add(self, value: int) -> list[int]:
        """Places ``value`` and returns the values to link it with."""
        new, links, todo = len(self.values), [], [0] if self.values else []
        self.values.append(value), self.children.append({}), self.subtree.append(new), self.group.append(new)
        while todo:
            node = todo.pop()
            if self.subtree[node] is not None and self._root(self.subtree[node]) == self._root(new):
                continue
            distance = (self.values[node] ^ value).bit_count()
            if distance <= self.radius and self._root(node) != self._root(new):
                self.group[self._root(new)] = self._root(node)
                links.append(self.values[node])
            reach = range(distance - self.radius, distance + self.radius + 1)
            todo += [child for edge, child in self.children[node].items() if edge in reach]
        node = 0
        while node != new:
            if self.subtree[node] is not None and self._root(self.subtree[node]) != self._root(new):
                self.subtree[node] = None
            node = self.children[node].setdefault((self.values[node] ^ value).bit_count(), new)
        return links


def _shards(fingerprint: Column, max_distance: int) -> Column:
    """One key for each pair of blocks: the pair's number and the bits of both."""
    n = max_distance + 2
    cuts = [64 * i // n for i in range(n + 1)]
    bits = [F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:])]
    return F.array(*[F.struct(F.lit(i).alias("pair"), x.alias("a"), y.alias("b")) for i, (x, y) in enumerate(combinations(bits, 2))])


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``max_distance`` bits of each other."""
    shards = prints.select("fingerprint", F.explode(_shards(F.col("fingerprint"), max_distance)).alias("shard"))
    shards = shards.groupBy("shard").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links: list[tuple[int, int]] = []
            for members in batch.column(0).to_pylist():
                tree = LinkTree(max_distance)
                for value in members:
                    links += [(value, other) for other in tree.add(value & 0xFFFFFFFFFFFFFFFF)]
            a, b = np.array(links, object).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int64)), pa.array(b.astype(np.uint64).view(np.int64))], ["a", "b"])

    return shards.select("members").mapInArrow(run, "a long, b long").distinct()


def _components(prints: DataFrame, max_distance: int) -> DataFrame:
    """Each distinct ``fingerprint`` with its ``component`` and the smallest doc_id in it, ``component_id``."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = connected_components(near_links(distinct.select("fingerprint"), max_distance))
    groups = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    groups = groups.withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return kept(groups.join(firsts, "component").select("fingerprint", "component", "component_id"), "groups")


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long), ``component_id``.

    ``component_id`` is the smallest doc_id that the document reaches over
    links, itself included; documents without words link to each other. A
    null doc_id counts only where a group has no other. Repeated rows stay.
    """
    prints = kept(fingerprints(docs.select("doc_id", "text"), shingle_words), "fingerprints")
    return prints.join(_components(prints, max_distance), "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    groups = near_groups(read(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


@other_columns_apart("doc_id", "text")
def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest doc_id, then the smallest hash of its text.

    Documents of different groups all stay, also if they share a doc_id or have none.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    prints = kept(fingerprints(rows, shingle_words), "fingerprints")
    row = F.struct(F.isnull("doc_id").alias("unnumbered"), F.col("doc_id").alias("_id"), F.col("text_id").alias("_text_id"))
    firsts = prints.groupBy("fingerprint").agg(F.min(row).alias("first")).join(_components(prints, max_distance), "fingerprint")
    firsts = firsts.groupBy("component").agg(F.min("first").alias("first")).select("first._id", "first._text_id")
    found = docs.join(firsts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text_id")))
    return found.dropDuplicates(["_id", "_text_id"]).select(docs.columns)
