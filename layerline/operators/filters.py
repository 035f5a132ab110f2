"""Row filters and projections used by the transform and reporting layers.

All are plain Catalyst expressions, so the filters reach the Parquet scan as
pushed filters and the projections prune the columns it reads.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The normalizer runs in Python workers; ship its code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def filter_false(df: DataFrame, column: str) -> DataFrame:
    """Rows whose boolean ``column`` is false; true and NULL are dropped."""
    return df.where(F.col(column) == F.lit(False))


def project(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Selects ``columns``; a mapping renames source -> alias."""
    if isinstance(columns, Mapping):
        return df.select(*[F.col(f"`{src}`").alias(alias) for src, alias in columns.items()])
    return df.select(*[F.col(f"`{c}`") for c in columns])


def unlisted(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is NULL or equals none of ``keys`` exactly."""
    return df.where(F.col(column).isNull() | ~F.col(column).isin(*keys))


def near_misses(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Rows that miss every key exactly but match one after folding.

    Adds ``matched_key``: the first key (in ``keys`` order) whose folded form
    equals the row's folded value. The keys are configuration, so the match
    is a lookup in a literal map; no join and no shuffle.
    """
    lookup: dict[str, str] = {}
    for k in keys:
        lookup.setdefault(fold_text(k), k)
    mapping = F.create_map(*[x for f, k in lookup.items() for x in (F.lit(f), F.lit(k))])
    misses = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*keys))
    return (
        fold_rows(misses, column, "_folded")
        .withColumn("matched_key", F.try_element_at(mapping, F.col("_folded")))
        .where(F.col("matched_key").isNotNull())
        .drop("_folded")
    )


def respell(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Rows that belong to one of ``keys``, exactly or after folding, with ``column`` spelled as the key is."""
    near = near_misses(df, column, keys).withColumn(column, F.col("matched_key")).drop("matched_key")
    return df.where(F.col(column).isin(*keys)).unionByName(near)


def fold_text(value: str) -> str:
    """Folded form of a configured key: NFC, stripped, lower case."""
    return unicodedata.normalize("NFC", value).strip().lower()


@F.pandas_udf(T.StringType())
def _fold_unicode(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else fold_text(v))


def fold_rows(df: DataFrame, column: str, out: str) -> DataFrame:
    """Adds ``out``, the folded form of ``column``.

    ASCII values are already in NFC, so they fold with built-in functions;
    only values with other characters go through the Arrow-batched Python
    normalizer.
    """
    ascii_only = F.col(column).rlike(r"^[\x00-\x7F]*\z")
    plain = df.where(ascii_only).withColumn(
        out, F.lower(F.regexp_replace(F.col(column), r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", ""))
    )
    other = df.where(~ascii_only).withColumn(out, _fold_unicode(F.col(column)))
    return plain.unionByName(other)
