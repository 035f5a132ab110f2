"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Every word and word stem of the examples is a term. A term's TF-IDF weight is
multiplied by its information gain about the labels, so chance words of an
example count for little beside telling ones. Each term has a posting list,
cut into blocks of neighbouring examples that store the block's largest
weight; these bound the cosine that any example of a block can reach. A search
visits blocks by falling bound and ends when no block can improve the k
nearest found, so the result is exact. Nearer examples have more weight in
the vote, and a logistic curve, fitted to the votes that examples get from the
others, turns votes into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.llm.blocks import text_blocks, with_columns
from layerline.llm.tables import kept, read

#: Labelled documents that the index is fitted on at most, by the order of a hash of their doc_id,
#: and the bytes that their texts have together at most. Both bound the index, which every task reads.
MAX_EXAMPLES, MAX_EXAMPLE_BYTES = 4_000, 64 << 20
NEIGHBOURS = 15
BLOCK_EXAMPLES = 128
#: Terms that at least this share of the examples has keep their posting lists as rows of a matrix.
COMMON_SHARE = 1 / 8
WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5)
#: Numbers of distinct terms, and how often a text has each.
TermCounts = tuple[np.ndarray, np.ndarray]


def terms(word: str) -> tuple[str, ...]:
    """A word's terms: itself and its stems, the first letters followed by ``*``."""
    return (word, *(word[:n] + "*" for n in STEMS if len(word) > n))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, by the checksum of its number."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, end to end."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class BlockMaxIndex:
    """Examples as unit vectors in posting lists by term, with the largest weight of each block of examples.

    ``vectors`` holds each example's terms and their counts, ``weights`` each
    term's factor. Examples of one label and of like length are neighbours, which
    keeps the bounds close. The lists of common terms are full rows, a weight
    for every example: one product with them is quicker than opening them, and
    gives their part of each cosine in place of a bound.
    """

    def __init__(self, weights: np.ndarray, vectors: list[TermCounts], labels: np.ndarray):
        self.weights, self.labels = weights, labels
        self.order = np.lexsort(([len(v[0]) for v in vectors], labels)) if vectors else np.empty(0, np.int64)
        units = [self.unit(vectors[i]) for i in self.order]
        at = np.concatenate([u[0] for u in units]) if units else np.empty(0, np.int64)
        values = np.concatenate([u[1] for u in units]) if units else np.empty(0)
        place = np.repeat(np.arange(len(units)), [len(u[0]) for u in units])
        self.blocks = -(-len(units) // BLOCK_EXAMPLES)
        common = np.bincount(at, minlength=len(weights)) >= max(1, COMMON_SHARE * len(units))
        self.rows = np.where(common, np.cumsum(common) - 1, -1)
        self.common = np.zeros((common.sum(), self.blocks * BLOCK_EXAMPLES), np.float32)
        full = common[at]
        self.common[self.rows[at[full]], place[full]] = values[full]
        at, place, values = at[~full], place[~full], values[~full]
        by_term = np.argsort(at, kind="stable")
        at, self.places, self.values = at[by_term], place[by_term].astype(np.int32), values[by_term].astype(np.float32)
        # A cell is a term's part of one block.
        cells = at * max(1, self.blocks) + self.places // BLOCK_EXAMPLES
        self.cell_starts = np.flatnonzero(np.diff(cells, prepend=-1))
        self.cell_sizes = np.diff(self.cell_starts, append=len(cells))
        self.cell_blocks = self.places[self.cell_starts] // BLOCK_EXAMPLES
        self.cell_largest = np.maximum.reduceat(self.values, self.cell_starts) if len(cells) else self.values
        self.term_cells = np.searchsorted(at[self.cell_starts], np.arange(len(weights) + 1))

    def unit(self, counts: TermCounts) -> tuple[np.ndarray, np.ndarray]:
        at, times = counts
        values = (1 + np.log(times)) * self.weights[at]
        return at, values / max(np.sqrt((values**2).sum()), 1e-300)

    def nearest(self, counts: TermCounts, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of highest cosine above zero, the first ones among equals, and their cosines."""
        ids, cosines = np.empty(0, np.int64), np.empty(0)
        if not len(counts[0]) or not self.blocks:
            return ids, cosines
        at, values = self.unit(counts)
        rows = self.rows[at]
        full = np.zeros(len(self.common), np.float32)
        full[rows[rows >= 0]] = values[rows >= 0]
        part = full @ self.common
        at, values = at[rows < 0], values[rows < 0]
        first, sizes = self.term_cells[at], self.term_cells[at + 1] - self.term_cells[at]
        cells, values = _ranges(first, sizes), np.repeat(values, sizes)
        bounds = part.reshape(self.blocks, BLOCK_EXAMPLES).max(axis=1) + np.bincount(
            self.cell_blocks[cells], values * self.cell_largest[cells], self.blocks
        )
        order, start, size = np.argsort(-bounds, kind="stable"), 0, 2
        while start < len(order) and bounds[order[start]] > 0 and (len(ids) < k or bounds[order[start]] > cosines[-1] - 2e-6):
            visited = np.zeros(self.blocks, bool)
            visited[order[start : start + size]] = True
            chosen = visited[self.cell_blocks[cells]]
            some, lengths = cells[chosen], self.cell_sizes[cells[chosen]]
            postings = _ranges(self.cell_starts[some], lengths)
            found = part + np.bincount(self.places[postings], np.repeat(values[chosen], lengths) * self.values[postings], len(part))
            places = np.flatnonzero(np.repeat(visited, BLOCK_EXAMPLES) & (found > 0))
            if len(ids) == k:
                places = places[found[places] > cosines[-1] - 2e-6]
            new = self.order[places]
            ids, cosines = np.concatenate((ids, new[new != without])), np.concatenate((cosines, found[places][new != without]))
            best = np.lexsort((ids, -np.round(cosines, 6)))[:k]
            ids, cosines = ids[best], cosines[best]
            start, size = start + size, size * 8
        return ids, cosines


def information_gain(toxic_with: np.ndarray, having: np.ndarray, toxic: int, examples: int) -> np.ndarray:
    """What each term's presence tells about the label, in nats an example, from the counts of examples."""

    def entropy(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        shares = [np.clip(x / np.maximum(whole, 1), 1e-300, 1) for x in (part, whole - part)]
        return -whole * sum(p * np.log(p) for p in shares)

    apart = entropy(toxic_with, having) + entropy(toxic - toxic_with, examples - having)
    return np.maximum(entropy(np.float64(toxic), np.float64(examples)) - apart, 0) / max(1, examples)


def _logistic(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the probability of a label, by Newton's method with a slight pull to zero."""
    x, at = np.stack([votes, np.ones(len(votes))]), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-at @ x))
        at += np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.01 * np.eye(2), x @ (labels - p) - 0.01 * at)
    return float(at[0]), float(at[1])


class TermCounter(dict):
    """Counts a vocabulary's terms in texts; as a dict, remembers which terms a word has."""

    def __init__(self, vocabulary: dict[str, int]):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > 1 << 18:
            self.clear()
        self[word] = found = tuple(self.vocabulary[t] for t in terms(word) if t in self.vocabulary)
        return found

    def count(self, text: str) -> TermCounts:
        counts: dict[int, int] = {}
        for word, n in Counter(WORD.findall(text.lower())).items():
            for t in self[word]:
                counts[t] = counts.get(t, 0) + n
        return np.fromiter(counts, np.int64, len(counts)), np.fromiter(counts.values(), np.int64, len(counts))


class Neighbours(NamedTuple):
    """The labelled examples: their terms, the index over them, and their doc_ids in its order."""

    vocabulary: dict[str, int]
    index: BlockMaxIndex
    ids: list

    def vote(self, counts: TermCounts, without: int = -1) -> tuple[float, list]:
        """The toxic share of the nearest examples, the nearer with more weight, and who they are.

        A text without any known term has no neighbours and a vote of 0.
        """
        near, cosines = self.index.nearest(counts, NEIGHBOURS, without)
        weights = 1 / (1.05 - np.minimum(cosines, 1))
        share = float((weights * self.index.labels[near]).sum() / weights.sum()) if len(near) else 0.0
        return share, [self.ids[i] for i in near]


class ToxicityModel(NamedTuple):
    """The examples, shared with all tasks, and the curve from votes to scores."""

    neighbours: Broadcast
    slope: float
    intercept: float


def _example_terms(examples: DataFrame) -> DataFrame:
    """(``toxic``, ``term``) once for every term of every example."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            for text, toxic in zip(block.texts(), block.rows.column("toxic").to_pylist()):
                found = sorted({t for word in set(WORD.findall(text.decode().lower())) for t in terms(word)})
                yield pa.RecordBatch.from_arrays([pa.array([toxic] * len(found), pa.int64()), pa.array(found, pa.string())], ["toxic", "term"])

    return examples.select("toxic", "text").mapInArrow(run, "toxic long, term string")


def _examples(docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of the labelled documents to learn from, equal texts once."""
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = labels.orderBy(*by_hash).limit(max_examples)
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # max_examples rows
    examples = kept(examples.dropDuplicates(["doc_id"]).dropDuplicates(["text", "toxic"]), "examples")
    # One row per example, at most max_examples, goes through the window.
    sizes = examples.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    so_far = sizes.select("doc_id", F.sum("size").over(Window.orderBy(*by_hash)).alias("so_far"))
    return examples.join(F.broadcast(so_far.where(F.col("so_far") <= max_bytes).select("doc_id")), "doc_id")


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, max_bytes: int = MAX_EXAMPLE_BYTES) -> ToxicityModel:
    """Fits the model on ``labels`` (``doc_id``, ``toxic`` 0 or 1) of at most ``max_examples`` documents.

    Rows without a label or doc_id are left out; of repeated ones the higher
    label counts. Equal texts are one example. Without any label every score
    is 0.5.
    """
    examples = _examples(docs, labels, max_examples, max_bytes)
    found = _example_terms(examples).groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).orderBy("term").toArrow()
    numbers = {t: i for i, t in enumerate(found.column("term").to_pylist())}
    shared_numbers = docs.sparkSession.sparkContext.broadcast(numbers)

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(shared_numbers.value)
        for block in text_blocks(batches):
            counts = [counter.count(text.decode()) for text in block.texts()]
            columns = {name: pa.array([c[i] for c in counts], pa.list_(pa.int64())) for i, name in enumerate(("terms", "times"))}
            yield with_columns(block.rows, columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, toxic long, terms array<long>, times array<long>"
    rows = examples.select("doc_id", "toxic", "text").mapInArrow(vectors, schema).orderBy("doc_id").toArrow()
    counts = [(t.values.to_numpy(), n.values.to_numpy()) for t, n in zip(rows.column("terms"), rows.column("times"))]
    labels_of, having = rows.column("toxic").to_numpy().astype(float), found.column("n").to_numpy()
    gain = information_gain(found.column("toxic").to_numpy(), having, int(labels_of.sum()), len(counts))
    # The small part makes every term count, also where the labels do not differ.
    weights = (np.log((1 + len(counts)) / (1 + having)) + 1) * (gain + 1e-12)
    neighbours = Neighbours(numbers, BlockMaxIndex(weights, counts, labels_of), rows.column("doc_id").to_pylist())
    model = ToxicityModel(docs.sparkSession.sparkContext.broadcast(neighbours), 0.0, 0.0)
    if not counts:
        return model
    votes = _votes(examples, model, leave_out=True).select("toxic", "score").orderBy("score", "toxic").toArrow()
    slope, intercept = _logistic(votes.column("score").to_numpy(), votes.column("toxic").to_numpy())
    return model._replace(slope=slope, intercept=intercept)


def _votes(docs: DataFrame, model: ToxicityModel, leave_out: bool = False) -> DataFrame:
    """``docs`` with each text's vote as ``score``, and ``evidence``, in place of the text.

    With ``leave_out`` the rows are examples, which have no vote on themselves.
    """
    shared = model.neighbours
    schema = docs.drop("text").withColumn("score", F.lit(0.0)).withColumn("evidence", F.array("doc_id")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        neighbours = shared.value
        counter = TermCounter(neighbours.vocabulary)
        places = {doc_id: i for i, doc_id in enumerate(neighbours.ids)} if leave_out else {}
        for block in text_blocks(batches):
            own = [places.get(i, -1) for i in block.rows.column("doc_id").to_pylist()]
            votes, evidence = zip(*(neighbours.vote(counter.count(text.decode()), i) for text, i in zip(block.texts(), own)))
            kind = block.rows.schema.field("doc_id").type
            yield with_columns(block.rows, {"score": pa.array(votes, pa.float64()), "evidence": pa.array(evidence, pa.list_(kind))})

    return docs.mapInArrow(run, schema)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``evidence`` (doc_ids of the nearest examples) in place of the text.

    Whole texts are scored; null and empty ones, and those without any known
    term, get the score of a text that no toxic example is near, and no evidence.
    """
    votes = _votes(docs.drop("score", "evidence"), model)
    return votes.withColumn("score", 1 / (1 + F.exp(-model.slope * F.col("score") - model.intercept)))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit(docs, read(spark, sf_dir, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id"))))
    scored = score(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")
