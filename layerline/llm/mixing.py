"""Mixing the sources of a corpus so that each gives its target share of the words.

Words are added up per source and compared with the source's target; the
quotient is the source's repetition rate. Every document is then taken
floor(rate) times, plus once more if a number drawn from the hash of its key
lies below the rate's fraction. The draw depends on the key alone, so every
run takes the same documents.

A source can hold most of the corpus: its words are added up before they are
shuffled, and its rate reaches its documents in a join with one row per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.llm.tables import kept, read

WORD = r"[^\x20\x09-\x0D]+"
#: How often a document may appear in a mix.
MOST_REPEATS = 3
SEED = 13


def word_count(text: Column) -> Column:
    """Words of a text; a null or empty one has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_sizes(docs: DataFrame) -> DataFrame:
    """``source_size`` of every source, from the columns ``source`` and ``size``; documents without a source form one."""
    return docs.groupBy("source").agg(F.sum("size").alias("source_size"))


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Adds ``weight``: sources in code point order, the null one last, take ``weights`` in turn.

    The sources are sorted in parts, and each part goes on where the one
    before it ends, so that no task needs to see them all.
    """
    order = F.col("source").asc_nulls_last()
    parts = kept(sources.orderBy(order).withColumn("_part", F.spark_partition_id()), "sources")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    first = first.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    place = F.col("_first") + F.row_number().over(Window.partitionBy("_part").orderBy(order)) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    return parts.join(first, "_part").withColumn("weight", weight).drop("_part", "_first")


def with_targets(sources: DataFrame, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Adds ``target``: the words of all sources shared out by ``weight``.

    A source whose share exceeds ``most_repeats`` times its size gets just
    that much, and the others share the rest by weight, until none is above.
    """
    most = F.col("source_size") * F.lit(float(most_repeats))
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, full = (total or 0) / (weights or 1), 0
    while True:
        above = F.col("weight") * F.lit(level) > most
        now_full, taken, open_weight = sources.agg(
            F.count_if(above), F.sum(F.when(above, most)), F.sum(F.when(~above, F.col("weight")))
        ).first()
        if now_full == full or not open_weight:
            return sources.withColumn("target", F.least(most, F.col("weight") * F.lit(level)))
        level, full = (total - taken) / open_weight, now_full


def copies(rate: Column, key: Column, seed: int = SEED) -> Column:
    """How often a document with this ``key`` is taken: ``rate`` times on average; never without a rate."""
    draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(1 << 53))
    rate = F.coalesce(rate, F.lit(0.0))
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def rate() -> Column:
    """Repetition rate of a source with its ``target``; one without words has none."""
    return F.try_divide("target", "source_size")


def mix(docs: DataFrame, sources: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as it is taken, with its own columns.

    ``sources`` has one row per source with ``source_size`` and ``target``.
    Rows with equal keys are taken alike; rows of a source that ``sources``
    lacks are not taken.
    """
    rates = sources.select(F.col("source").alias("of"), rate().alias("rate"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    taken = rows.join(rates, F.col("doc.source").eqNullSafe(F.col("of"))).select(
        "doc", copies(F.col("rate"), F.col(f"doc.`{key}`")).alias("copies")
    )
    return taken.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of every document.

    Sources weigh 1, 2, 3, 1, ... in code point order and share all words; no
    document is taken more than three times. ``taken`` counts repeats, and is
    0 for documents left out or without words.
    """
    docs = kept(read(spark, sf_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = kept(with_targets(with_cyclic_weights(source_sizes(docs), [1, 2, 3])), "targets")
    targets = sources.withColumnRenamed("source", "of")
    times = copies(rate(), F.col("doc_id"))
    return docs.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (times * F.col("size")).alias("taken")
    )
