"""Ingesting file versions as they land, with Structured Streaming.

The file stream source remembers in its checkpoint which files it has read,
so every landed file version is ingested once, and a restart with the same
checkpoint resumes where the last run stopped. A micro-batch always holds
whole files, so record numbering works per batch exactly as in a batch read.

Each micro-batch is written to its own ``batch_id=<n>`` partition with
dynamic partition overwrite: when a batch is replayed after a failure, it
replaces what its earlier attempt wrote instead of adding it twice. The
working folders a batch made for parsing are removed once its output is
written.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layerline.operators import fanout
from layerline.plans import deliveries as D
from layerline.plans import runs
from layerline.plans.health import HEALTH_COLUMNS, REPORT_COLUMNS, SPLIT_COLUMN, FLAG_COLUMN
from layerline.session import remove_own_folders
from layerline.sources import landed

BATCH_COLUMN = "batch_id"
# Text per micro-batch. Each batch runs some thirty jobs, whatever its size, so
# files are counted by their bytes: very many small ones still fit one batch.
BATCH_BYTES = 8 << 30
# Spellings of a false flag in raw text, compared without regard to case.
FALSE_SPELLINGS = ("false", "f", "no", "n")


def wait_for_first_file(
    spark: SparkSession,
    folder: str,
    poll_s: float = runs.POLL_SECONDS,
    timeout_s: float = runs.TIMEOUT_SECONDS,
    sleep: Callable[[float], None] = time.sleep,
) -> None:
    """Blocks until ``folder`` holds a file; raises after ``timeout_s``."""
    runs.wait_for(lambda: landed.has_files(spark, folder), poll_s, timeout_s, sleep)


def landed_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Physical lines of newly landed files, as a stream, with path and split offset.

    A micro-batch takes files of ``BATCH_BYTES`` in all, or as many as ``max_files_per_trigger`` says.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    raw = spark.readStream.format("text").option("lineSep", "\n").option(*limit).load(f"{landing_root}/*/*/")
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("file_size"),
        "value",
        F.regexp_extract(F.col("_metadata.file_path"), r"file_id=([0-9]+)", 1).cast("long").alias("file_id"),
    )


def parse_batch(
    batch: DataFrame, files_log: DataFrame, columns: Sequence[str] = HEALTH_COLUMNS
) -> tuple[landed.LandedRecords, D.ParsedDeliveries]:
    """The whole files of one micro-batch, as numbered records and parsed."""
    lines = batch.withColumn("pos", F.monotonically_increasing_id())
    records = landed.LandedRecords(D.attach_delimiter(lines, files_log), D.FILE_KEY)
    return records, D.parse_landed(records, files_log, list(columns))


def write_batch(rows: DataFrame, output: str, batch_id: int, partitions: Sequence[str] = ()) -> None:
    """Writes one micro-batch to its own partition, in place of what an earlier attempt left there."""
    (
        rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, BATCH_COLUMN)
        .parquet(output)
    )


def run_batches(lines: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Hands all files present to ``write``, batch by batch, and returns the finished query."""
    query = (
        lines.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def ingest_on_arrival(
    spark: SparkSession,
    landing_root: str,
    files_log: D.FilesLog,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    after_batch: Callable[[int], None] | None = None,
    columns: Sequence[str] = HEALTH_COLUMNS,
) -> StreamingQuery:
    """Appends the records of every newly landed file version to a raw text table.

    Runs until all files present are ingested (``availableNow``) and returns
    the finished query. A file without a row in the delivery log fails its
    batch, which the next run takes up again; give ``files_log`` as a function
    to have every batch read the log afresh. ``after_batch`` is called after each batch is written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_batch(batch, D.current_log(files_log), columns)[1]
        write_batch(parsed.scan(), output, batch_id)
        remove_own_folders(spark, parsed.folders)
        if after_batch is not None:
            after_batch(batch_id)

    return run_batches(landed_stream(spark, landing_root, max_files_per_trigger), write, checkpoint)


def read_raw(spark: SparkSession, output: str, columns: Sequence[str] = HEALTH_COLUMNS) -> DataFrame:
    """The raw table written by ``ingest_on_arrival``."""
    schema = "file_id bigint, record_no bigint, " + ", ".join(f"{c} string" for c in columns)
    return spark.read.schema(schema).parquet(output).select("file_id", "record_no", *columns)


def init_key_folders(spark: SparkSession, output: str, keys: Sequence[str]) -> dict[str, str]:
    """Creates an empty folder per key so every key's table exists before data arrives."""
    schema = "file_id bigint, record_no bigint, " + ", ".join(f"{c} string" for c in HEALTH_COLUMNS)
    tables = {}
    for key, stem in fanout.key_names(keys).items():
        table = stem + "_table"
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(
            f"{output}/table_name={table}/{BATCH_COLUMN}=-1"
        )
        tables[key] = table
    return tables


def stream_split_by_key(
    spark: SparkSession,
    landing_root: str,
    files_log: D.FilesLog,
    keys: Sequence[str],
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> dict[str, str]:
    """Appends each landed record to the folder of its key, as files arrive.

    Records whose key field equals a configured key exactly go to
    ``<output>/table_name=<key>_table/``; others are not written.
    """
    tables = init_key_folders(spark, output, keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_batch(batch, D.current_log(files_log))[1]
        rows = parsed.scan().where(F.col(SPLIT_COLUMN).isin(*keys))
        tagged = rows.withColumn(
            "table_name", F.concat(fanout.split_key_column(F.col(SPLIT_COLUMN), keys), F.lit("_table"))
        )
        write_batch(tagged, output, batch_id, ["table_name"])
        remove_own_folders(spark, parsed.folders)

    run_batches(landed_stream(spark, landing_root, max_files_per_trigger), write, checkpoint)
    return tables


def read_key_folders(spark: SparkSession, output: str) -> DataFrame:
    """All per-key folders, labelled ``table_name``."""
    return spark.read.parquet(output).select("table_name", "file_id", "record_no", *HEALTH_COLUMNS)


def stream_views(spark: SparkSession, output: str, tables: dict[str, str], database: str) -> dict[str, str]:
    """One view per key folder: reporting columns of rows whose flag text is false."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spellings = ", ".join(f"'{s}'" for s in FALSE_SPELLINGS)
    cols = ", ".join(f"`{c}`" for c in REPORT_COLUMNS)
    views = {}
    for key, table in tables.items():
        view = table[: -len("_table")] + "_view"
        fanout.replace_view(
            spark,
            f"{database}.{view}",
            f"SELECT {cols} FROM parquet.`{output}/table_name={table}` "
            f"WHERE lower(`{FLAG_COLUMN}`) IN ({spellings})",
        )
        views[key] = view
    return views
