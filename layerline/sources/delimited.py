"""Parsing delimited records: headers, fields, by-name projection, type inference.

Input is a record table as produced by ``landed.read_records``: one row per
record with a file key, ``record_ord`` (1 is the header), ``line_no`` and
``text``, plus each file's delimiter. Every step is a built-in expression or
an aggregate with a map-side combine, so nothing here shuffles raw rows
except the by-file header join, which is broadcast when the header table is
proven small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerline.functions import csv_fields, types

# Largest header table (one row per file) joined by broadcast.
HEADER_BROADCAST_ROWS = 1_000_000


def tokenize(records: DataFrame, delimiter: str = "delimiter") -> DataFrame:
    """Adds ``fields`` (values) and ``field_count``; ``text`` loses what is no part of its fields.

    ``delimiter`` names a column holding the delimiter of each record's file.
    The carriage return ending a record and a byte-order mark at the start of
    a file are removed first.
    """
    text = csv_fields.strip_record_end(F.col("text"))
    text = F.when(F.col("line_no") == 1, csv_fields.strip_byte_order_mark(text)).otherwise(text)
    values = csv_fields.field_values(F.col("text"), F.col(delimiter))
    return records.withColumn("text", text).withColumn("fields", values).withColumn("field_count", F.size("fields"))


def headers(tokenized: DataFrame, file_key: list[str]) -> DataFrame:
    """One row per file: header values, normalized column names, header width."""
    return tokenized.where(F.col("record_ord") == 1).select(
        *file_key,
        F.col("fields").alias("header_fields"),
        F.transform("fields", lambda v: csv_fields.header_name(F.coalesce(v, F.lit("")))).alias(
            "header_names"
        ),
        F.col("field_count").alias("header_count"),
    )


def with_headers(tokenized: DataFrame, file_key: list[str], max_files: int | None = None) -> DataFrame:
    """Data records (``record_no`` counted from 1) joined with their file's header.

    The header table has one row per file. It is broadcast when ``max_files``
    (a known bound on the number of files, such as the size of the delivery
    log) or, failing that, its own count is small; otherwise the join shuffles
    and adaptive execution splits a file that holds most of the rows.
    """
    head = headers(tokenized, file_key)
    bound = max_files if max_files is not None else head.count()
    if bound <= HEADER_BROADCAST_ROWS:
        head = F.broadcast(head)
    data = tokenized.where(F.col("record_ord") > 1).withColumn(
        "record_no", (F.col("record_ord") - 1).cast("long")
    )
    return data.join(head, file_key)


def value_named(name: Column) -> Column:
    """The value that each record has under the header name ``name``; NULL if absent or missing."""
    return F.get("fields", F.array_position("header_names", name).cast("int") - 1)


def by_name(joined: DataFrame, column: str) -> Column:
    """The value of header column ``column`` in each record, under its name."""
    return value_named(F.lit(column)).alias(column)


def with_values(joined: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``values``: what each record has under these header names, in their order.

    One expression looks them all up. A lookup per column makes generated code
    so long that the JVM never compiles it, which slows every row many times.
    """
    return joined.withColumn("values", F.transform(F.array(*[F.lit(c) for c in columns]), value_named))


def project(joined: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Records as text columns named by each file's header, matched by name."""
    return with_values(joined, columns).select(*keep, *[F.get("values", F.lit(i)).alias(c) for i, c in enumerate(columns)])


def header_columns(head: DataFrame, file_key: list[str]) -> DataFrame:
    """One row per header field: ``position`` from 1 and the field text."""
    return head.select(
        *file_key, F.posexplode("header_fields").alias("pos", "column_name")
    ).select(*file_key, (F.col("pos") + 1).alias("position"), "column_name")


def value_masks(joined: DataFrame, group: list[str]) -> DataFrame:
    """Per group and header position: ``bit_and`` of type masks and non-NULL count.

    Surplus fields beyond the header are ignored. The explode happens inside
    the scan stage and the aggregate combines map-side, so only one small row
    per task, group and column is shuffled.
    """
    within = F.slice(F.col("fields"), 1, F.col("header_count"))
    exploded = joined.select(*group, F.posexplode(within).alias("pos", "v"))
    return exploded.groupBy(*group, "pos").agg(
        F.bit_and(types.type_mask(F.col("v"))).alias("mask"),
        F.count("v").alias("non_null"),
    )


def column_masks(joined: DataFrame, group: list[str]) -> DataFrame:
    """Like ``value_masks`` but keyed by normalized column name."""
    within = F.slice(F.col("fields"), 1, F.col("header_count"))
    pairs = F.arrays_zip(F.slice(F.col("header_names"), 1, F.col("header_count")).alias("n"), within.alias("v"))
    exploded = joined.select(*group, F.explode(pairs).alias("p")).select(
        *group, F.col("p.n").alias("column_name"), F.col("p.v").alias("v")
    )
    return exploded.groupBy(*group, "column_name").agg(
        F.bit_and(types.type_mask(F.col("v"))).alias("mask"),
        F.count("v").alias("non_null"),
    )
