"""The end-to-end jobs: load a delivery into staging, split it, publish views.

``load`` parses landed file versions, infers each column's type over all
their values and casts, then writes staging with the requested write mode.
``split`` builds one table per configured key from one read of staging, and
``report`` puts a view on each table showing the rows whose flag is false.
``load_split_report`` chains the three after waiting for the object.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.functions import types as TY
from layerline.operators import fanout, filters
from layerline.operators.tables import TableStore
from layerline.plans import deliveries as D
from layerline.plans import health as H
from layerline.plans import runs
from layerline.session import fresh_folder, remove_own_folders
from layerline.sources import delimited, landed

STAGING_TABLE = "global_data"


class LoadError(RuntimeError):
    """A load that must not change staging: nothing to read, or headers that differ."""


@dataclass
class Layers:
    """The three layers of one deployment: staging, per-key tables, views."""

    staging: TableStore
    transform: TableStore
    reporting: TableStore

    @classmethod
    def create(cls, spark: SparkSession, prefix: str, root: str) -> "Layers":
        return cls(
            TableStore(spark, f"{prefix}_staging", f"{root}/staging"),
            TableStore(spark, f"{prefix}_transform", f"{root}/transform"),
            TableStore(spark, f"{prefix}_reporting", f"{root}/reporting"),
        )


@dataclass
class ReportSpec:
    """What the reporting views show: split column, flag column, columns kept (a mapping renames them)."""

    split_column: str = H.SPLIT_COLUMN
    flag_column: str = H.FLAG_COLUMN
    columns: Sequence[str] | Mapping[str, str] = field(default_factory=lambda: list(H.REPORT_COLUMNS))


#: The same views over tables that keep the names of the files' header.
HEADER_REPORT = ReportSpec(H.HEADER_SPLIT_COLUMN, H.HEADER_FLAG_COLUMN, H.HEADER_REPORT_COLUMNS)


def version_paths(landing_root: str, file_ids: Sequence[int]) -> list[str]:
    """Folders of landed file versions, whatever bucket they landed in."""
    return [f"{landing_root}/*/file_id={int(f)}" for f in file_ids]


def parse_versions(
    spark: SparkSession,
    landing_root: str,
    file_ids: Sequence[int],
    files_log: DataFrame,
    delimiter: str | None = None,
) -> D.ParsedDeliveries:
    """Parses landed file versions; fails when one has no content (zero bytes or never landed).

    With ``delimiter`` every file is parsed with it; otherwise each with its
    declared one.
    """
    ids = {int(f) for f in file_ids}
    log = files_log.where(F.col("file_id").isin(*ids))
    try:
        numbered = D.landed_lines(spark, landing_root, log, version_paths(landing_root, sorted(ids)), delimiter)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise LoadError(f"nothing to load for file versions {sorted(ids)}: {exc}") from exc
    parsed = D.ParsedDeliveries(numbered, max_files=len(ids), materialize=True)
    if parsed.head.agg(F.count_distinct("file_id")).first()[0] < len(ids):
        remove_own_folders(spark, parsed.folders)
        raise LoadError(f"some of the file versions {sorted(ids)} have no content")
    return parsed


def parse_paths(spark: SparkSession, paths: str | Sequence[str], delimiter: str = ",") -> D.ParsedDeliveries:
    """Parses plain CSV files, given by their paths, folders or patterns."""
    lines = landed.read_physical_lines(spark, paths if isinstance(paths, str) else list(paths))
    lines = lines.withColumn("file_id", F.col("path")).withColumn("delimiter", F.lit(delimiter))
    return D.ParsedDeliveries(landed.LandedRecords(lines, D.FILE_KEY), materialize=True)


def column_names(parsed: D.ParsedDeliveries, as_in_header: bool = False) -> dict[str, str]:
    """The columns that all files share, in order, with the name each gets in the table.

    That is its own name, or with ``as_in_header`` the header's text, spaces and
    case included. Fails when the files' header records differ field by field.
    """
    heads = parsed.head.select("header_fields", "header_names").distinct().limit(2).collect()
    if not heads:
        raise LoadError("nothing to load: no file has content")
    if len(heads) > 1:
        raise LoadError("the files' header records differ")
    names = list(heads[0].header_names)
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise LoadError(f"header fields that give the same column name: {repeated}")
    return dict(zip(names, heads[0].header_fields if as_in_header else names))


def text_rows(parsed: D.ParsedDeliveries, as_in_header: bool = False) -> DataFrame:
    """The files' rows as text, columns in header order."""
    return parsed.data.select(*_cast_each("fields", {name: "string" for name in column_names(parsed, as_in_header).values()}))


def typed_rows(parsed: D.ParsedDeliveries, as_in_header: bool = False) -> DataFrame:
    """The files' rows, each column with the type that all its values fit, in header order.

    As all files have one header, a column is the same field in each.
    """
    names = column_names(parsed, as_in_header)
    found = delimited.value_masks(parsed.data, []).select("pos", TY.type_from_mask(F.col("mask"), F.col("non_null")).alias("type"))
    inferred = {r.pos: r.type for r in found.collect()}  # one row a column
    return parsed.data.select(*_cast_each("fields", {name: inferred.get(i, "string") for i, name in enumerate(names.values())}))


def _cast_each(array: str, types: Mapping[str, str]) -> list[Column]:
    """The elements of a column of text arrays in turn, each cast to its type, under these names."""
    return [TY.cast_text(F.get(array, F.lit(i)), kind).alias(name) for i, (name, kind) in enumerate(types.items())]


def _stage(parsed: D.ParsedDeliveries, staging: TableStore, mode: str, as_in_header: bool = False) -> str:
    """Writes parsed files to staging, then removes the working copies made to parse them.

    Rows added to a table are cast from their text to its types.
    """
    adds = mode == "append" and staging.exists(STAGING_TABLE)
    try:
        staging.write((text_rows if adds else typed_rows)(parsed, as_in_header), STAGING_TABLE, mode)
    finally:
        remove_own_folders(staging.spark, parsed.folders)
    return staging.qualified(STAGING_TABLE)


def load(
    spark: SparkSession,
    landing_root: str,
    file_ids: Sequence[int],
    files_log: DataFrame,
    staging: TableStore,
    mode: str = "truncate",
    delimiter: str | None = None,
) -> str:
    """Loads landed file versions into the staging table with ``mode``."""
    return _stage(parse_versions(spark, landing_root, file_ids, files_log, delimiter), staging, mode)


def load_paths(
    spark: SparkSession,
    paths: str | Sequence[str],
    staging: TableStore,
    mode: str = "truncate",
    delimiter: str = ",",
    as_in_header: bool = False,
) -> str:
    """Loads plain CSV files into the staging table, given their paths and delimiter only.

    With ``as_in_header`` the table keeps the header's own column names.
    """
    return _stage(parse_paths(spark, paths, delimiter), staging, mode, as_in_header)


def append_all(spark: SparkSession, landing_root: str, files_log: D.FilesLog, staging: TableStore) -> DataFrame:
    """Appends every delivered file version that fits the staging table, superseded ones too.

    Each is taken whole or refused whole, by its own header and values, so the
    others do not matter to it. Returns the report: one row per version with
    ``accepted`` and what is amiss (see ``deliveries.append_compatibility``).
    All accepted rows appear in the table at once.
    """
    target = staging.read(STAGING_TABLE).schema
    with judged_deliveries(spark, landing_root, files_log, target) as (parsed, verdicts):
        staging.write(accepted_rows(parsed, verdicts, target), STAGING_TABLE, "append")
    return verdicts


@contextmanager
def judged_deliveries(
    spark: SparkSession, landing_root: str, files_log: D.FilesLog, target: T.StructType
) -> Iterator[tuple[D.ParsedDeliveries, DataFrame]]:
    """Every delivered file version, parsed, and the report of which fit a table typed ``target``.

    The report stays; the parsed files are removed at the end of the ``with`` block.
    """
    files = D.current_log(files_log)
    parsed = D.parse_landed(D.landed_lines(spark, landing_root, files), files, materialize=True)
    report_folder = fresh_folder(spark, "append-report")
    try:
        verdicts = D.append_compatibility(files, parsed, target)
        verdicts.join(files.select(F.col("file_id").cast("long"), "landed_at"), "file_id").write.parquet(report_folder)
        yield parsed, spark.read.parquet(report_folder)
    finally:
        remove_own_folders(spark, parsed.folders)


def accepted_rows(
    parsed: D.ParsedDeliveries, verdicts: DataFrame, target: T.StructType, keep: Sequence[Column] = ()
) -> DataFrame:
    """Rows of the accepted file versions with ``target``'s columns and types.

    Before them come the columns to ``keep``, made of ``file_id``, ``landed_at`` and ``record_no``.
    """
    data = parsed.data.join(verdicts.where("accepted").select("file_id", "landed_at"), "file_id")
    types = {f.name: f.dataType.simpleString() for f in target}
    return delimited.with_values(data, list(types)).select(*keep, *_cast_each("values", types))


def split(layers: Layers, keys: Sequence[str], spec: ReportSpec | None = None) -> dict[str, str]:
    """One transform table per key from one read of staging."""
    spec = spec or ReportSpec()
    staging = layers.staging.read(STAGING_TABLE)
    return fanout.split_tables(staging, spec.split_column, keys, layers.transform)


def split_changed(layers: Layers, keys: Sequence[str], spec: ReportSpec | None = None) -> tuple[dict[str, str], list[str]]:
    """Brings all key tables up to date with staging, but writes only those whose rows changed.

    Returns the tables by key, and the keys whose tables were written.
    """
    spec = spec or ReportSpec()
    staging = layers.staging.read(STAGING_TABLE)
    changed = fanout.changed_keys(staging, spec.split_column, keys, layers.transform)
    if changed:
        fanout.split_tables(staging, spec.split_column, changed, layers.transform)
    return {k: stem + "_table" for k, stem in fanout.key_names(keys).items()}, changed


def split_cleaned(layers: Layers, keys: Sequence[str], spec: ReportSpec | None = None) -> dict[str, str]:
    """One transform table per key from cleaned rows.

    Rows that miss a key only through case, outer white space or Unicode form
    go to its table, spelled as the key; of rows that are then equal in all
    columns, one stays.
    """
    spec = spec or ReportSpec()
    fanout.key_names(keys)
    rows = filters.respell(layers.staging.read(STAGING_TABLE), spec.split_column, keys).dropDuplicates()
    return fanout.split_tables(rows, spec.split_column, keys, layers.transform)


def load_and_split(
    spark: SparkSession,
    landing_root: str,
    file_ids: Sequence[int],
    files_log: DataFrame,
    keys: Sequence[str],
    layers: Layers,
    mode: str = "truncate",
) -> dict[str, str]:
    """Loads staging and splits it; keys whose table names collide fail before any table changes."""
    fanout.key_names(keys)
    load(spark, landing_root, file_ids, files_log, layers.staging, mode)
    return split(layers, keys)


def gated_load_and_split(
    spark: SparkSession,
    landing_root: str,
    files_log: D.FilesLog,
    bucket: str,
    object_name: str,
    keys: Sequence[str],
    layers: Layers,
    mode: str = "truncate",
    clock: WallClock | ReplayClock | None = None,
) -> dict[str, str]:
    """Waits for an object, loads it and splits staging; colliding keys fail before any table changes."""
    fanout.key_names(keys)
    gated_load(spark, landing_root, files_log, bucket, object_name, layers.staging, mode, clock)
    return split(layers, keys)


def report(layers: Layers, tables: dict[str, str], spec: ReportSpec | None = None) -> dict[str, str]:
    """One reporting view per transform table: rows whose flag is false.

    The flag must be boolean; a flag inferred as text makes the job fail here,
    after the tables were written.
    """
    spec = spec or ReportSpec()
    for table in tables.values():
        flag = layers.transform.read(table).schema[spec.flag_column].dataType
        if not isinstance(flag, T.BooleanType):
            raise TypeError(
                f"{spec.flag_column} of {table} is {flag.simpleString()}, not boolean; views not made"
            )
    predicate = f"{fanout.quoted_name(spec.flag_column)} = false"
    return fanout.create_views(layers.transform, tables, layers.reporting, spec.columns, predicate)


def report_from_paths(
    spark: SparkSession,
    paths: str | Sequence[str],
    keys: Sequence[str],
    layers: Layers,
    delimiter: str = ",",
    spec: ReportSpec = HEADER_REPORT,
    poll_s: float = runs.POLL_SECONDS,
    timeout_s: float = runs.TIMEOUT_SECONDS,
    sleep: Callable[[float], None] = time.sleep,
) -> dict[str, str]:
    """The whole job for plain CSV files: wait for them at their path, load, split, publish the views.

    Needs no delivery log. The tables keep the header's own column names and
    the views rename them. On timeout no table changes.
    """
    fanout.key_names(keys)
    paths = paths if isinstance(paths, str) else list(paths)
    runs.wait_for(lambda: landed.has_files(spark, paths), poll_s, timeout_s, sleep)
    load_paths(spark, paths, layers.staging, delimiter=delimiter, as_in_header=True)
    return report(layers, split(layers, keys, spec), spec)


def read_views(layers: Layers, views: dict[str, str]) -> DataFrame:
    """The union of the reporting views, each row labelled ``view_name``."""
    return fanout.union_labelled(layers.reporting, list(views.values()), "view_name")


def read_tables(layers: Layers, tables: dict[str, str]) -> DataFrame:
    """The union of the transform tables, each row labelled ``table_name``."""
    return fanout.union_labelled(layers.transform, list(tables.values()), "table_name")


class WallClock:
    """Real time, in microseconds since the epoch."""

    def now(self) -> int:
        return int(time.time() * 1_000_000)

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)


class ReplayClock:
    """A clock that starts at a recorded trigger time and moves only when slept.

    Replaying a run against the delivery log with it answers each check as
    the object store would have answered at that moment.
    """

    def __init__(self, start_micros: int):
        self.now_us = int(start_micros)

    def now(self) -> int:
        return self.now_us

    def sleep(self, seconds: float) -> None:
        self.now_us += int(seconds * 1_000_000)


def versions_landed(files_log: DataFrame, bucket: str, object_name: str, as_of_micros: int) -> DataFrame:
    """Versions of one object that had landed by ``as_of_micros``."""
    return files_log.where(
        (F.col("bucket") == F.lit(bucket))
        & (F.col("object_name") == F.lit(object_name))
        & (F.unix_micros("landed_at") <= F.lit(as_of_micros))
    )


def gated_load(
    spark: SparkSession,
    landing_root: str,
    files_log: D.FilesLog,
    bucket: str,
    object_name: str,
    staging: TableStore,
    mode: str = "truncate",
    clock: WallClock | ReplayClock | None = None,
    poll_s: float = runs.POLL_SECONDS,
    timeout_s: float = runs.TIMEOUT_SECONDS,
) -> int:
    """Waits for an object to land, then loads its newest landed version into staging.

    Checks now and every ``poll_s`` seconds up to ``timeout_s``; on timeout,
    or when the version found is zero bytes, raises and leaves staging as it
    was. Returns the loaded file id. Give ``files_log`` as a function that reads
    the log to see objects that land during the wait: a DataFrame over files
    keeps the list of files it was made with.
    """
    clock = clock or WallClock()
    runs.wait_for(
        lambda: not versions_landed(D.current_log(files_log), bucket, object_name, clock.now()).isEmpty(),
        poll_s,
        timeout_s,
        clock.sleep,
    )
    newest = (
        versions_landed(D.current_log(files_log), bucket, object_name, clock.now())
        .orderBy(F.col("generation").desc(), F.col("landed_at").desc())
        .select("file_id", "size_bytes")
        .first()
    )
    if newest.size_bytes == 0:
        raise LoadError(f"file version {newest.file_id} is zero bytes")
    load(spark, landing_root, [newest.file_id], D.current_log(files_log), staging, mode)
    return int(newest.file_id)


def load_split_report(
    spark: SparkSession,
    landing_root: str,
    files_log: D.FilesLog,
    bucket: str,
    object_name: str,
    keys: Sequence[str],
    layers: Layers,
    mode: str = "truncate",
    clock: WallClock | ReplayClock | None = None,
) -> dict[str, str]:
    """The whole job: wait, load staging, split by key, publish one view per key."""
    return report(layers, gated_load_and_split(spark, landing_root, files_log, bucket, object_name, keys, layers, mode, clock))


def table_row_counts(layers: Layers, tables: dict[str, str]) -> DataFrame:
    """Rows held by each transform table, zero for an empty one."""
    spark = layers.transform.spark
    config = spark.createDataFrame([(t,) for t in tables.values()], "table_name string")
    counts = read_tables(layers, tables).groupBy("table_name").agg(F.count(F.lit(1)).alias("table_rows"))
    return config.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("table_rows", F.lit(0).cast("long")).alias("table_rows")
    )


def _fits(names: Column, masks: Column, schema_names: Column, schema_types: Column) -> Column:
    """True when a file with these header names and value masks can be appended.

    The file must have the same column names as the table, and every value of
    a typed column must cast to that column's type (a column with no values
    fits any type); ``schema_types`` maps each table column to its type, and
    a column it leaves out is a string.
    """

    def column_fits(n: Column) -> Column:
        t = F.coalesce(F.try_element_at(schema_types, n), F.lit("string"))
        v = F.try_element_at(masks, n)
        return (
            (t == "string")
            | (F.coalesce(v["non_null"], F.lit(0)) == 0)
            | (F.coalesce(v["mask"], F.lit(0)).bitwiseAND(TY.type_bit(t)) != 0)
        )

    return (F.array_sort(names) == F.array_sort(schema_names)) & F.forall(schema_names, column_fits)


def _types_of(masks: Column) -> Column:
    return F.transform_values(masks, lambda k, v: TY.type_from_mask(v["mask"], v["non_null"]))


def _file_profiles(parsed: D.ParsedDeliveries) -> DataFrame:
    """One row per file: its distinct header names, per-column value masks, row count."""
    masks = delimited.column_masks(parsed.data, ["file_id"]).groupBy("file_id").agg(
        F.map_from_entries(
            F.collect_list(F.struct("column_name", F.struct("mask", "non_null")))
        ).alias("masks")
    )
    rows = parsed.data.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    return (
        parsed.head.select("file_id", F.array_distinct("header_names").alias("names"))
        .join(masks, "file_id", "left")
        .join(rows, "file_id", "left")
        .select("file_id", "names", "masks", F.coalesce("rows", F.lit(0)).alias("rows"))
    )


def _last_reset_so_far(seq: DataFrame) -> DataFrame:
    """Adds ``g``: the latest reset run at or before each run, in (t, run_id) order.

    The runs come sorted with a ``part`` column, the index of their part of
    the global order. Within a part a window carries the latest reset
    forward; a part with none takes the latest of the earlier parts, from a
    table with one row per part.
    """
    key = F.struct("t", "run_id", "file_id")
    within = Window.partitionBy("part").orderBy("t", "run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry = (
        seq.groupBy("part")
        .agg(F.max(F.when(F.col("reset"), key)).alias("last"))
        .select("part", F.max("last").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carry"))
    )
    return seq.withColumn("g", F.last(F.when(F.col("reset"), key), ignorenulls=True).over(within)).join(
        F.broadcast(carry), "part"
    ).withColumn("g", F.coalesce("g", "carry")).drop("carry")


def replay_runs(
    spark: SparkSession, landing_root: str, runs_log: DataFrame, files_log: DataFrame
) -> DataFrame:
    """Final staging rows after every triggered run, replayed in the order they load.

    Runs load when their object is found (ties by run id); runs that time
    out, miss or hit a zero-byte version change nothing. Truncate replaces
    staging; if_empty loads only into an absent or empty staging table;
    append adds rows when the file's columns and values fit staging's types,
    and is refused otherwise.

    A truncate that loads replaces staging whatever came before it, so only
    the runs from the last one on matter. From there, staging is reset (its
    columns and types taken from the run's file) by the first run and by each
    if_empty run while it is still empty; once a reset or a fitting append
    brings rows, nothing can reset it again. So the final reset is the latest
    reset at or before the first run that brings rows (or the last reset if
    none does), and staging then holds its file plus every later append that
    fits it. Each step is a Spark aggregate, join or window over one row per
    run or per file; the rows of the loaded files are read and cast once.
    """
    decisions = (
        runs.arrival_decisions(runs_log, files_log)
        .where(F.col("outcome") == "loaded")
        .select("run_id", "write_mode", "file_id", F.unix_micros("found_at").alias("t"))
    )
    last = decisions.where(F.col("write_mode") == "truncate").agg(F.max(F.struct("t", "run_id")).alias("k")).first().k
    tail = decisions
    if last is not None:
        tail = decisions.where(
            (F.col("t") > F.lit(last.t)) | ((F.col("t") == F.lit(last.t)) & (F.col("run_id") >= F.lit(last.run_id)))
        )
    # The file versions to read, as paths (one per delivered file).
    ids = sorted(int(r.file_id) for r in tail.select("file_id").distinct().collect())
    if not ids:
        raise LoadError("no run loaded anything")
    numbered = D.landed_lines(spark, landing_root, files_log, version_paths(landing_root, ids))
    parsed = D.parse_landed(numbered, files_log.where(F.col("file_id").isin(*ids)), materialize=True)
    folder = fresh_folder(spark, "replay")
    _file_profiles(parsed).write.parquet(folder + "/profiles")
    profiles = spark.read.parquet(folder + "/profiles")
    if len(ids) <= delimited.HEADER_BROADCAST_ROWS:
        profiles = F.broadcast(profiles)

    # Runs whose file yields no header change nothing. The runs are sorted and
    # numbered by their part of the order once, and written, so every later
    # step sees the same parts.
    tail.join(profiles.select("file_id", "rows"), "file_id").orderBy("t", "run_id").withColumn(
        "part", F.spark_partition_id()
    ).write.parquet(folder + "/runs")
    seq = spark.read.parquet(folder + "/runs")
    first = seq.agg(F.min(F.struct("t", "run_id")).alias("k")).first().k
    if first is None:
        raise LoadError("no run loaded anything")
    is_first = (F.col("t") == F.lit(first.t)) & (F.col("run_id") == F.lit(first.run_id))
    seq = _last_reset_so_far(seq.withColumn("reset", is_first | (F.col("write_mode") == "if_empty")))

    own = profiles.select("file_id", "names", "masks")
    reset_file = profiles.select(
        F.col("file_id").alias("g_file"), F.col("names").alias("g_names"), _types_of(F.col("masks")).alias("g_types")
    )
    checked = seq.join(own, "file_id").join(reset_file, F.col("g.file_id") == F.col("g_file"))
    brings_rows = (F.col("rows") > 0) & (
        F.col("reset") | ((F.col("write_mode") == "append") & _fits("names", "masks", "g_names", "g_types"))
    )
    found = checked.agg(
        F.min(F.when(brings_rows, F.struct("t", "run_id", F.col("g").alias("g")))).alias("first_rows"),
        F.max(F.when(F.col("reset"), F.struct("t", "run_id", "file_id"))).alias("last_reset"),
    ).first()
    final = found.first_rows.g if found.first_rows is not None else found.last_reset

    head = profiles.where(F.col("file_id") == F.lit(final.file_id)).select("names", "masks").first()
    masks = head.masks or {}
    columns = list(head.names)
    schema = {c: _type_of(*(masks[c] if c in masks else (None, 0))) for c in columns}
    schema_names = F.array(*[F.lit(c) for c in columns])
    schema_types = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(schema[c]))])
    later = (F.col("t") > F.lit(final.t)) | ((F.col("t") == F.lit(final.t)) & (F.col("run_id") > F.lit(final.run_id)))
    loaded = seq.join(own, "file_id").where(
        ((F.col("t") == F.lit(final.t)) & (F.col("run_id") == F.lit(final.run_id)))
        | (later & (F.col("write_mode") == "append") & _fits("names", "masks", schema_names, schema_types))
    )
    copies = loaded.groupBy("file_id").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    if len(ids) <= delimited.HEADER_BROADCAST_ROWS:
        copies = F.broadcast(copies)
    data = parsed.data.join(copies, "file_id").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies")))
    )

    return delimited.with_values(data, columns).select(*_cast_each("values", schema))


def _type_of(mask: int | None, non_null: int) -> str:
    if non_null == 0 or mask is None:
        return "string"
    for name, bit in TY.TYPE_ORDER:
        if mask & bit:
            return name
    return "string"


# Types of the reporting columns that are not text.
REPORT_TYPES = {"year": "bigint", "prevalence_rate": "double", "incidence_rate": "double"}


def all_deliveries_report(
    spark: SparkSession, landing_root: str, files_log: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The per-key reports over every delivered file version at once, superseded ones too.

    Rows whose flag text is false are shown, labelled with their view name and
    file. Year and rates are read as numbers, whatever else their column holds
    in that file; a value that is not such a number gives NULL. The files are
    parsed in one pass, without inferring types.
    """
    stems = fanout.key_names(keys)
    data = D.parse_landed(D.landed_lines(spark, landing_root, files_log), files_log).data
    mapping = F.create_map(*[x for k, s in stems.items() for x in (F.lit(k), F.lit(s + "_view"))])

    def value(c: str) -> Column:
        text, kind = delimited.by_name(data, c), REPORT_TYPES.get(c, "string")
        return F.when(TY.fits(text, kind), TY.cast_text(text, kind)).alias(c)

    out = data.select(
        F.try_element_at(mapping, delimited.by_name(data, H.SPLIT_COLUMN)).alias("view_name"),
        "file_id",
        TY.cast_text(delimited.by_name(data, H.FLAG_COLUMN), "boolean").alias("_flag"),
        *[value(c) for c in H.REPORT_COLUMNS],
    )
    return out.where(F.col("view_name").isNotNull() & ~F.col("_flag")).drop("_flag")
