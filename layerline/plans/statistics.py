"""What the deliveries say about each statistic: its newest figures, and since when its flag holds.

A statistic is what a few columns identify, such as one disease's figures for
one country, year and group of people. Deliveries restate it; they count in
order of landing, then file id, then record number. Only file versions that
fit the staging table take part, each whole. Records are summed up by
statistic before they are shuffled, so one that is delivered over and over
costs a row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.operators.compare import quoted
from layerline.operators.tables import TableStore
from layerline.plans import deliveries as D
from layerline.plans import health as H
from layerline.plans import jobs
from layerline.session import fresh_folder, remove_own_folders


class MergeReport(NamedTuple):
    """What a merge left out: ``files`` has a row per file version with ``accepted`` and what is amiss;
    ``unidentified`` has the records without a value in an identifying column."""

    files: DataFrame
    unidentified: DataFrame


def _identified(key: Sequence[str]) -> Column:
    return reduce(Column.__and__, [quoted(c).isNotNull() for c in key])


def merge_all(
    spark: SparkSession,
    landing_root: str,
    files_log: D.FilesLog,
    staging: TableStore,
    key: Sequence[str] = H.STATISTIC_COLUMNS,
) -> MergeReport:
    """Brings staging up to date: each delivered statistic's last record replaces all its rows, or is added.

    Other rows stay as they are, repeats and rows without a value in ``key``
    included. The table changes at once and keeps its columns and types.
    Merging the same deliveries again changes nothing.
    """
    current = staging.read(jobs.STAGING_TABLE)
    folder = fresh_folder(spark, "merge")
    delivery = F.struct("landed_at", "file_id", "record_no").alias("_delivery")
    with jobs.judged_deliveries(spark, landing_root, files_log, current.schema) as (parsed, verdicts):
        records = jobs.accepted_rows(parsed, verdicts, current.schema, [delivery])
        records.where(~_identified(key)).select("_delivery.*", F.struct(*map(quoted, current.columns)).alias("record")).write.parquet(
            folder + "/unidentified"
        )
        last = F.max_by(F.struct(*map(quoted, current.columns)), "_delivery").alias("last")
        newest = records.where(_identified(key)).groupBy(*map(quoted, key)).agg(last).select("last.*")
        newest.write.parquet(folder + "/newest")
    newest = spark.read.schema(current.schema).parquet(folder + "/newest")
    try:
        untouched = current.join(newest.select(*map(quoted, key)), list(key), "left_anti").select(*map(quoted, current.columns))
        staging.write(untouched.unionByName(newest), jobs.STAGING_TABLE, "truncate")
    finally:
        remove_own_folders(spark, [folder + "/newest"])
    return MergeReport(verdicts, spark.read.parquet(folder + "/unidentified"))


def flag_history(
    spark: SparkSession,
    landing_root: str,
    files_log: D.FilesLog,
    target: T.StructType,
    key: Sequence[str] = H.STATISTIC_COLUMNS,
    flag: str = H.FLAG_COLUMN,
) -> DataFrame:
    """The periods in which each statistic was delivered with one and the same ``flag``.

    ``valid_from`` is the landing that brought the flag, ``valid_to`` the one
    that changed it, NULL if none has. NULL is a flag of its own: unknown. Of
    several records that land at once the last one counts. ``target`` is the
    schema of the staging table that files must fit.
    """
    folder = fresh_folder(spark, "flag-history")
    delivery = F.struct("landed_at", "file_id", "record_no").alias("_delivery")
    with jobs.judged_deliveries(spark, landing_root, files_log, target) as (parsed, verdicts):
        records = jobs.accepted_rows(parsed, verdicts, target, [delivery]).where(_identified(key))
        landings = records.groupBy(*map(quoted, key), F.col("_delivery.landed_at").alias("valid_from"))
        landings.agg(F.max_by(quoted(flag), "_delivery").alias(flag)).write.parquet(folder)
    in_time = Window.partitionBy(*map(quoted, key)).orderBy("valid_from")
    first = F.row_number().over(in_time) == 1
    changes = spark.read.parquet(folder).withColumn("_starts", first | ~F.lag(quoted(flag)).over(in_time).eqNullSafe(quoted(flag)))
    return changes.where("_starts").select(
        *map(quoted, key), "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), quoted(flag)
    )
