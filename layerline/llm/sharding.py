"""Shards chosen by rendezvous hashing of a stable record key.

Every shard draws an exponential score from the hash of the record's key and
the shard's number, at a rate equal to the shard's weight; the lowest score
takes the record. A record's scores for the old shards do not change when a
shard is added, so the new shard only takes records into itself, in
proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from layerline.llm.tables import read

SHARDS = 16
#: Parts of a shard that are numbered independently; a shard of 10 billion rows has parts of about 2.4 million.
PARTS = 4096


def _bid(key: Column, shard: int, weight: float) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard"))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that ``key`` belongs to; a null key is a key like any other."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    bids = [_bid(key, shard, weight) for shard, weight in enumerate(weights)]
    return F.array_min(F.array(*bids))["shard"]


def number_rows(rows: DataFrame, shard: str, key: str, ties: Sequence[str], slot: str = "slot") -> DataFrame:
    """Adds ``slot``: 0, 1, 2, ... within each shard, without gaps.

    Rows of a shard are numbered in parts by the hash of their key, each part
    beginning where the one before it ends, so no task sees a whole shard.
    Rows with equal keys are ordered by ``ties``; rows equal in these too are
    interchangeable.
    """
    parts = rows.withColumn("_part", F.shiftrightunsigned(F.xxhash64(key), 52))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        parts.groupBy(shard, "_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(shard, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    )
    inside = Window.partitionBy(shard, "_part").orderBy(key, *ties)
    return (
        parts.withColumn("_place", F.row_number().over(inside) - 1)
        .join(first, [shard, "_part"])
        .withColumn(slot, F.col("_first") + F.col("_place"))
        .drop("_part", "_place", "_first")
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents dealt to 16 equal shards by their doc_id, and their shard if there were 17.

    ``size`` is the text's UTF-8 bytes plus one, so a null or empty text has
    size 1; both have the checksum 0.
    """
    key = F.col("doc_id").cast("string")
    rows = read(spark, sf_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(key, [1.0] * SHARDS).alias("shard"),
        rendezvous_shard(key, [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    numbered = number_rows(rows, "shard", "doc_id", ["size", "text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
