"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from layerline.session import fresh_folder


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below ``spark.checkpoint.dir`` and read back.

    Cuts the lineage: later passes read the same rows, also after an executor
    is lost, and Spark knows the table's size when it plans joins with it.
    """
    return kept_in(df, purpose)[0]


def kept_in(df: DataFrame, purpose: str, *parts: str) -> tuple[DataFrame, str]:
    """Like ``kept``, with the table's folder, to be removed once nothing reads the table any more.

    With columns ``parts``, a reader that filters by them reads only those rows' files.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").partitionBy(*parts).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """What is written in this context leaves no shuffle files behind, so that steps do not add up on disk."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def other_columns_apart(*uses: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Decorates a step that passes rows of its first argument on: all columns but ``uses`` keep their names and values.

    They go through the step under names that it cannot clash with.
    """

    def decorate(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(step)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            names = {c if c in uses else f"_column {i}": c for i, c in enumerate(docs.columns)}
            out = step(docs.toDF(*names), *args, **kwargs)
            return out.toDF(*[names.get(c, c) for c in out.columns])

        return run

    return decorate
