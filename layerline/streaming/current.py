"""A streamed table of every object's current content.

File versions arrive in any order. Each micro-batch adds two partitions: the
records of its newest version of each object, unless a newer one was there
before, and one row for every version that arrived. An object's current
version is the newest of these rows, and reading the table keeps the records
of current versions only. So a rewritten object replaces its earlier rows as
a whole at the moment its version row appears, and no stored record is ever
rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layerline.plans import deliveries as D
from layerline.plans.health import HEALTH_COLUMNS
from layerline.session import remove_own_folders
from layerline.streaming import arrival

OBJECT = ["bucket", "object_name"]
VERSION_SCHEMA = "bucket string, object_name string, generation bigint, landed_at timestamp, file_id bigint, batch_id bigint"


def newest_versions(versions: DataFrame) -> DataFrame:
    """Per object the ``file_id`` of its highest generation; ties go to the later landing, then the higher id."""
    newest = F.max(F.struct("generation", "landed_at", "file_id"))
    return versions.groupBy(*OBJECT).agg(newest.alias("newest")).select(*OBJECT, "newest.file_id")


def arrived_versions(spark: SparkSession, output: str) -> DataFrame:
    """One row for every version with content that the stream has read."""
    try:
        return spark.read.schema(VERSION_SCHEMA).parquet(f"{output}/versions")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], VERSION_SCHEMA)


def keep_current(
    spark: SparkSession,
    landing_root: str,
    files_log: D.FilesLog,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    after_batch: Callable[[int], None] | None = None,
    columns: Sequence[str] = HEALTH_COLUMNS,
) -> StreamingQuery:
    """Reads all newly landed files into the table at ``output``; see ``read_current``.

    A version without a line of text changes nothing. A batch that is run
    again after a failure replaces what it wrote before.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        files = D.current_log(files_log)
        records, parsed = arrival.parse_batch(batch, files, columns)
        log = files.select(*OBJECT, F.col("generation").cast("long"), "landed_at", F.col("file_id").cast("long"))
        mine = log.join(records.file_stats.select("file_id").distinct(), "file_id").select(log.columns)
        earlier = arrived_versions(spark, output).where(F.col("batch_id") != batch_id).select(log.columns)
        newest = newest_versions(earlier.join(mine.select(*OBJECT).distinct(), OBJECT, "left_semi").select(log.columns).union(mine))
        if files.count() <= D.LOG_BROADCAST_ROWS:
            newest = F.broadcast(newest)
        arrival.write_batch(parsed.scan().join(newest.select("file_id"), "file_id"), f"{output}/records", batch_id)
        arrival.write_batch(mine, f"{output}/versions", batch_id)
        remove_own_folders(spark, parsed.folders)
        if after_batch is not None:
            after_batch(batch_id)

    return arrival.run_batches(arrival.landed_stream(spark, landing_root, max_files_per_trigger), write, checkpoint)


def read_current(spark: SparkSession, output: str, columns: Sequence[str] = HEALTH_COLUMNS) -> DataFrame:
    """The records of every object's current version, repeats included."""
    records = arrival.read_raw(spark, f"{output}/records", columns)
    current = newest_versions(arrived_versions(spark, output))
    return records.join(current, "file_id").select(*OBJECT, "file_id", "record_no", *columns)
