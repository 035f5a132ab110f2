"""Exact histogram of encoded lengths, and what it answers about context limits.

Documents are aggregated by their number of tokens. Running sums over the
histogram then give, for every limit, how many documents fit, how many tokens
there are in all, and how many remain if longer documents are cut off at the
limit, without reading a document again.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from layerline.llm.blocks import text_blocks
from layerline.llm.byte_bpe import RANKS_FILE, SPLIT_PATTERN, read_ranks
from layerline.llm.tables import kept, read

#: Lengths that one window task sums up; ranges of lengths are summed before them.
RANGE = 4096


def encoded_lengths(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``n_tokens`` of every whole text; null and empty texts have none."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        for block in text_blocks(batches):
            counts = [len(encoding.encode_ordinary(text.decode())) for text in block.texts()]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["n_tokens"])

    return docs.select("text").mapInArrow(run, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct length, with sums over it and all longer ones.

    Columns: ``n_tokens``, ``docs`` of this length, ``docs_from`` and
    ``tokens_from`` (documents at least this long, and their tokens),
    ``total_docs``, ``total_tokens``, and ``truncated_tokens``: what is left
    of all tokens if this length is the limit. Null lengths are left out.
    """
    counts = lengths.where(F.col("n_tokens").isNotNull()).groupBy("n_tokens").agg(F.count(F.lit(1)).alias("docs"))
    # One row per length, read several times; the corpus is encoded once.
    counts = kept(counts, "lengths").withColumn("_range", F.floor(F.col("n_tokens") / RANGE))
    tokens = F.col("docs") * F.col("n_tokens")
    longer = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("_range").agg(F.sum("docs").alias("_d"), F.sum(tokens).alias("_t"))
    totals = ranges.agg(F.sum("_d").alias("total_docs"), F.sum("_t").alias("total_tokens"))
    ranges = ranges.select(
        "_range", F.coalesce(F.sum("_d").over(longer), F.lit(0)).alias("_d"), F.coalesce(F.sum("_t").over(longer), F.lit(0)).alias("_t")
    )
    within = Window.partitionBy("_range").orderBy(F.desc("n_tokens"))
    return (
        counts.join(ranges, "_range")
        .withColumn("docs_from", F.sum("docs").over(within) + F.col("_d"))
        .withColumn("tokens_from", F.sum(tokens).over(within) + F.col("_t"))
        .crossJoin(F.broadcast(totals))  # a single row
        .withColumn("truncated_tokens", F.col("total_tokens") - F.col("tokens_from") + F.col("docs_from") * F.col("n_tokens"))
        .select("n_tokens", "docs", "docs_from", "tokens_from", "total_docs", "total_tokens", "truncated_tokens")
    )


def answer_limits(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each context limit: documents that fit, and tokens left when longer ones are cut off there."""
    fits = F.col("n_tokens") <= F.col("context_limit")
    return (
        histogram.withColumn("context_limit", F.explode(F.array(*[F.lit(int(x)) for x in limits])))
        .groupBy("context_limit")
        .agg(
            F.coalesce(F.sum(F.when(fits, F.col("docs"))), F.lit(0)).alias("docs_fitting"),
            F.sum(F.col("docs") * F.least("n_tokens", "context_limit")).alias("truncated_tokens"),
        )
    )


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of the documents do not exceed."""
    up_to = F.col("total_docs") - F.col("docs_from") + F.col("docs")
    return histogram.where(up_to >= F.lit(share) * F.col("total_docs")).agg(F.min("n_tokens").alias("n_tokens"))


def document_length_histogram(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length histogram of all documents, with the answers for every context limit."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return length_histogram(encoded_lengths(read(spark, sf_dir, "documents"), path))
