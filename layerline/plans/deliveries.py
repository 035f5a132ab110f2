"""Inspecting delivered files: records, headers, types, ragged and quoted rows.

All of it starts from the landed files themselves (read with
``sources.landed``) and the delivery log (``delivered_files``), which gives
each file version's id, bucket and declared delimiter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.functions import types
from layerline.plans.health import HEALTH_COLUMNS
from layerline.session import fresh_folder
from layerline.sources import delimited, landed

FILE_KEY = ["file_id"]
# The delivery log, or a function that reads it afresh for jobs that run while files land.
FilesLog = DataFrame | Callable[[], DataFrame]
# Largest delivery log joined by broadcast.
LOG_BROADCAST_ROWS = 1_000_000
# Columns of the raw table of tokenized records.
RAW_COLUMNS = ["file_id", "record_ord", "line_no", "fields", "field_count"]


def current_log(files_log: FilesLog) -> DataFrame:
    """The delivery log as of now; a function is called, so that it can read new rows."""
    return files_log if isinstance(files_log, DataFrame) else files_log()


def landed_lines(
    spark: SparkSession,
    landing_root: str,
    files: DataFrame,
    paths: str | list[str] | None = None,
    delimiter: str | None = None,
) -> landed.LandedRecords:
    """Records of file versions landed under ``landing_root``, whose text is read once.

    The landing layout is ``<root>/bucket=<bucket>/file_id=<id>/<file>``.
    ``paths`` narrows the read to some version folders; by default all.
    Every file is parsed with ``delimiter``, if given, else with its own.
    """
    lines = landed.read_physical_lines(spark, paths or landing_root, landing_root)
    lines = lines.withColumn("file_id", F.col("file_id").cast("long"))
    lines = attach_delimiter(lines, files) if delimiter is None else lines.withColumn("delimiter", F.lit(delimiter))
    return landed.LandedRecords(lines, FILE_KEY)


def parse_landed(
    numbered: landed.LandedRecords,
    files: DataFrame,
    columns: list[str] | None = None,
    materialize: bool = False,
) -> "ParsedDeliveries":
    """Parsed records of landed files; the delivery log bounds the file count."""
    return ParsedDeliveries(numbered, columns, files.count(), materialize)


def file_counts(numbered: landed.LandedRecords) -> DataFrame:
    """Per landed file version: bytes on disk and blank records skipped."""
    return numbered.file_stats.select("file_id", "content_bytes", "blank_records")


def attach_delimiter(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Adds each line's file delimiter from the delivery log, keeping lines in file order.

    A file without a log row keeps its lines but gets no delimiter, so parsing
    it fails instead of losing it. The log has two short values a file, so its
    row count bounds its size. A log above the bound is joined by a shuffle,
    after which each split's lines are put back in order.
    """
    log = files.groupBy(F.col("file_id").cast("long").alias("file_id")).agg(F.min("delimiter").alias("delimiter"))
    if files.count() <= LOG_BROADCAST_ROWS:
        return lines.join(F.broadcast(log), FILE_KEY, "left")
    joined = lines.join(log, FILE_KEY, "left")
    return joined.repartition("path", "block").sortWithinPartitions("path", "block", "pos")


class ParsedDeliveries:
    """Tokenized records of a set of deliveries, with their headers.

    The records come from a table already written once (``LandedRecords``).
    Tokenizing is a built-in expression; the header side filters to first
    records before it, so a query that reads the data once tokenizes each
    record once. Jobs that read the parse several times (infer, then cast)
    pass ``materialize=True`` to write the tokens to a raw table in the
    shared folder once and read Parquet after that. ``folders`` are the
    working copies the parse reads, for jobs to remove once they are done.
    """

    def __init__(
        self,
        landed_records: landed.LandedRecords,
        columns: list[str] | None = None,
        max_files: int | None = None,
        materialize: bool = False,
    ):
        records = landed_records.records
        spark = records.sparkSession
        self.columns = list(columns or HEALTH_COLUMNS)
        tokens = delimited.tokenize(records).select(*RAW_COLUMNS)
        self.folders = list(landed_records.folders)
        if materialize:
            folder = fresh_folder(spark, "raw")
            self.folders.append(folder)
            tokens.write.option("maxRecordsPerFile", landed.ROWS_PER_FILE).parquet(folder)
            tokens = spark.read.parquet(folder)
        self.tokens = tokens
        self.head = delimited.headers(self.tokens, FILE_KEY)
        self.data = delimited.with_headers(self.tokens, FILE_KEY, max_files)

    def scan(self) -> DataFrame:
        """Every data record as text columns named by its file's header."""
        return delimited.project(self.data, self.columns, ["file_id", "record_no"])

    def header_fields(self) -> DataFrame:
        """One row per header field of each file: position and exact text."""
        return delimited.header_columns(self.head, FILE_KEY)

    def inferred_types(self) -> DataFrame:
        """Per file and header column (named as the load names it): the type every value fits."""
        masks = delimited.value_masks(self.data, FILE_KEY)
        cols = self.head.select(
            *FILE_KEY, F.posexplode("header_names").alias("pos", "column_name")
        )
        return cols.join(masks, FILE_KEY + ["pos"], "left").select(
            "file_id",
            "column_name",
            types.type_from_mask(F.col("mask"), F.coalesce(F.col("non_null"), F.lit(0))).alias(
                "inferred_type"
            ),
        )

    def short_records(self, columns: list[str]) -> DataFrame:
        """Records with fewer fields than their header."""
        rows = self.data.where(F.col("field_count") < F.col("header_count"))
        return rows.select(
            "file_id", "record_no", "field_count", *[delimited.by_name(rows, c) for c in columns]
        )

    def long_records(self, columns: list[str]) -> DataFrame:
        """Records with more fields than their header; the surplus is dropped."""
        rows = self.data.where(F.col("field_count") > F.col("header_count"))
        return rows.select(
            "file_id", "record_no", "field_count", *[delimited.by_name(rows, c) for c in columns]
        )

    def quoted_records(self, columns: list[str]) -> DataFrame:
        """Records where one of ``columns`` holds a delimiter, quote or line feed."""
        rows = delimited.project(self.data, columns, ["file_id", "record_no"])
        special = None
        for c in columns:
            hit = F.col(c).rlike('[,;"\n]')
            special = hit if special is None else (special | hit)
        return rows.where(special)


def validate(
    files: DataFrame, parsed: ParsedDeliveries, counts: DataFrame
) -> DataFrame:
    """One row per delivered file version: status, record counts, size check.

    ``counts`` holds per-file physical statistics of the landed lines:
    ``blank_records`` and ``content_bytes`` (UTF-8 length including line feeds).
    """
    rec = parsed.data.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_records"),
        F.sum((F.col("field_count") < F.col("header_count")).cast("long")).alias("short_records"),
        F.sum((F.col("field_count") > F.col("header_count")).cast("long")).alias("long_records"),
    )
    has_header = parsed.head.select("file_id", F.lit(True).alias("has_header"))
    out = (
        files.select(F.col("file_id").cast("long"), "size_bytes")
        .join(counts, "file_id", "left")
        .join(has_header, "file_id", "left")
        .join(rec, "file_id", "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "file_id",
        F.when(F.col("has_header").isNull(), F.lit("empty"))
        .when(F.coalesce(F.col("data_records"), zero) == 0, F.lit("header_only"))
        .otherwise(F.lit("ok"))
        .alias("status"),
        F.coalesce(F.col("data_records"), zero).alias("data_records"),
        F.coalesce(F.col("short_records"), zero).alias("short_records"),
        F.coalesce(F.col("long_records"), zero).alias("long_records"),
        F.coalesce(F.col("blank_records"), zero).alias("blank_records"),
        (F.coalesce(F.col("content_bytes"), zero) == F.col("size_bytes")).alias("size_ok"),
    )


def report_readiness(
    files: DataFrame,
    parsed: ParsedDeliveries,
    required: list[str],
    typed: dict[str, str],
) -> DataFrame:
    """Per delivered file version: would a load-and-report job over it succeed?

    ``required`` columns must all be in the header, and no two header fields
    may give one column name; ``typed`` maps columns to the type they must
    infer to (the flag to boolean, for the views). One
    row per ``files`` row: ``status`` ('empty' without content, else 'ok'),
    ``missing_columns`` (required columns absent from the header), one
    ``<column>_type`` per typed column, and ``report_ready``.
    """
    inferred = parsed.inferred_types()
    pivot = inferred.groupBy("file_id").agg(
        *[
            F.max(F.when(F.col("column_name") == c, F.col("inferred_type"))).alias(f"{c}_type")
            for c in typed
        ],
        F.array_sort(F.collect_set("column_name")).alias("columns"),
        F.count("column_name").alias("fields"),
    )
    need = F.array(*[F.lit(c) for c in required])
    out = files.select(F.col("file_id").cast("long")).join(pivot, "file_id", "left")
    missing = F.when(F.col("columns").isNull(), need).otherwise(F.array_except(need, F.col("columns")))
    ready = F.col("columns").isNotNull() & (F.size(missing) == 0) & (F.size("columns") == F.col("fields"))
    for c, t in typed.items():
        ready = ready & (F.col(f"{c}_type") == F.lit(t))
    return out.select(
        "file_id",
        F.when(F.col("columns").isNull(), F.lit("empty")).otherwise(F.lit("ok")).alias("status"),
        missing.alias("missing_columns"),
        *[F.col(f"{c}_type") for c in typed],
        F.coalesce(ready, F.lit(False)).alias("report_ready"),
    )


def append_compatibility(files: DataFrame, parsed: ParsedDeliveries, target: T.StructType) -> DataFrame:
    """Per delivered file version: would an append of it into a table typed ``target`` succeed?

    An append matches columns by name and refuses the whole batch when a
    column is missing or extra, or when any value of a column does not fit
    its type. One row per ``files`` row: ``accepted``, ``missing_columns``,
    ``extra_columns`` (also names that the header repeats) and
    ``misfit_columns`` (columns with a value that does not fit). A version
    without content is not accepted.
    """
    spark = files.sparkSession
    wanted = [(f.name, f.dataType.simpleString()) for f in target]
    names = F.array(*[F.lit(n) for n, _ in wanted])
    types_tbl = spark.createDataFrame(wanted, "column_name string, target_type string")
    masks = delimited.column_masks(parsed.data, FILE_KEY).join(F.broadcast(types_tbl), "column_name")
    bits = dict(types.TYPE_ORDER)
    fits = F.lit(False)
    for name, bit in bits.items():
        fits = fits | ((F.col("target_type") == name) & (F.col("mask").bitwiseAND(F.lit(bit)) != 0))
    fits = fits | (F.col("target_type") == "string") | (F.col("non_null") == 0)
    misfits = masks.where(~fits).groupBy("file_id").agg(
        F.array_sort(F.collect_list("column_name")).alias("misfit_columns")
    )
    distinct = F.array_distinct("header_names")
    repeats = F.filter(distinct, lambda n: F.size(F.filter("header_names", lambda other: other == n)) > 1)
    heads = parsed.head.select("file_id", distinct.alias("names"), repeats.alias("repeats"))
    out = (
        files.select(F.col("file_id").cast("long"))
        .join(heads, "file_id", "left")
        .join(misfits, "file_id", "left")
    )
    empty = F.array().cast("array<string>")
    missing = F.when(F.col("names").isNull(), names).otherwise(F.array_except(names, F.col("names")))
    extra = F.coalesce(F.array_union(F.array_except(F.col("names"), names), "repeats"), empty)
    misfit = F.coalesce(F.col("misfit_columns"), empty)
    return out.select(
        "file_id",
        (F.col("names").isNotNull() & (F.size(missing) == 0) & (F.size(extra) == 0) & (F.size(misfit) == 0)).alias(
            "accepted"
        ),
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        misfit.alias("misfit_columns"),
    )
