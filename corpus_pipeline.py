"""Prepares a text corpus for training: five stages from raw documents to token ids.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one
before it kept. ``run`` writes every stage's result to the shared folder and
reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.llm import byte_bpe, decontamination, line_dedup, quality_rules, simhash
from layerline.llm.tables import kept, other_columns_apart, read


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break a text rule, or whose perplexity is unusual for their language, go."""
    return quality_rules.keep_good_documents(docs)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Later copies of repeated runs of lines are cut out of the texts; all documents stay."""
    return _without_repeated_lines(docs)


@other_columns_apart("doc_id", "text", "n_chars")
def _without_repeated_lines(docs: DataFrame) -> DataFrame:
    rest = line_dedup.delete_repeated_lines(docs)
    n_chars = F.when(F.col("deleted").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType))
    return rest.withColumn("n_chars", n_chars).select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest doc_id stays."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each text's token ids and their number."""
    return byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", delete_repeated_lines),
    ("simhash near-dedup", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
