"""Comparing rows as wholes: which versions a record has, and what differs between them.

Values are compared through hashes, so aggregates carry a few numbers a
column instead of the texts. NULL counts as a value that equals only NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(column: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + column.replace("`", "``") + "`")


def row_hash(columns: Sequence[Column], seed: int = 0) -> Column:
    """64-bit hash of a row's values. ``xxhash64`` passes over NULLs, so which values are NULL is hashed too."""
    nulls = F.concat(*[F.when(c.isNull(), F.lit("0")).otherwise(F.lit("1")) for c in columns])
    return F.xxhash64(F.lit(seed), nulls, *columns)


def restated(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Keys whose rows are not all equal, from one aggregate.

    Columns: the key; ``table_rows``, copies included; ``versions``, distinct
    rows; ``differing_columns`` in table order; and ``flag_disagrees``, true
    if the boolean ``flag`` is both true and false.

    The rows are dealt out by key once. Counting versions would otherwise
    shuffle the states of all columns twice, which are larger than the rows.
    """
    rows = F.count(F.lit(1))

    def differs(name: str) -> Column:
        value = quoted(name)
        known, hashed = F.count(value), F.when(value.isNotNull(), F.xxhash64(value))
        return (F.min(hashed) != F.max(hashed)) | ((known > 0) & (known < rows))

    differing = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in df.columns]))
    return (
        df.repartition(quoted(key))
        .groupBy(quoted(key).alias(key))
        .agg(
            rows.alias("table_rows"),
            F.count_distinct(row_hash([quoted(c) for c in df.columns])).alias("versions"),
            differing.alias("differing_columns"),
            F.coalesce(F.bool_or(quoted(flag)) & F.bool_or(~quoted(flag)), F.lit(False)).alias("flag_disagrees"),
        )
        .where(F.col("versions") > 1)
    )
