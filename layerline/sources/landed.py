"""Reading landed CSV files back as records, in file order, at any scale.

Spark's CSV reader cannot say how many fields a record had, which record of
its file it was, or where a file's own header ended, and in multi-line mode it
reads every file in a single task. This reader keeps files splittable and
reads the text once:

1. Physical lines are read, split at line feeds only (a carriage return stays
   at the end of its line). Built-in expressions tell whether a line ends
   inside a quoted field, once for each way it could begin. One Arrow pass per
   file split then adds running counts, again for both ways the split could
   begin, and the lines are written to the shared folder. From here on every
   row carries its own position, so no later step depends on how the text was
   divided or in which order rows are read.
2. One small row per file split, folded in file order by a window, tells how
   each split begins and how many lines and records precede it.
3. Joined with that table, a line's record number is plain arithmetic. Records
   that span several lines are grouped and joined; all others stay where they
   are.

The result has one row per record: the record's ordinal in its file (the
header is record 1), the line it starts on, and its text with the line feeds
of quoted fields restored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.functions import csv_fields
from layerline.session import fresh_folder

# The Arrow pass below runs in Python workers; ship its code with the task so
# executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest table of file splits joined by broadcast, at about 200 bytes a row; a
# million splits of 128 MiB hold 120 TB. Beyond it the join shuffles the text.
SPLIT_BROADCAST_ROWS = 1_000_000

# Rows in a stored file of lines or fields. Such a file is small but takes long
# to parse, and one task reads it whole: short files give all tasks an even share.
ROWS_PER_FILE = 50_000

# What the Arrow pass adds to each line. ``in`` and ``out`` tell whether the
# line begins and ends inside a quoted field, ``starts`` counts the records
# begun so far in the split; 0 and 1 stand for a split that begins outside or
# inside a quoted field.
_COUNTS = [
    T.StructField("idx", T.LongType()),
    *[T.StructField(f"{c}{e}", T.BooleanType()) for e in (0, 1) for c in ("in", "out")],
    *[T.StructField(f"starts{e}", T.LongType()) for e in (0, 1)],
]


def _segments(path: pa.Array, block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Segment id of each row and the start index of each segment (one split)."""
    n = len(path)
    new = np.ones(n, dtype=bool)
    if n > 1:
        same = pc.and_(
            pc.equal(path.slice(1), path.slice(0, n - 1)),
            pc.equal(block.slice(1), block.slice(0, n - 1)),
        )
        new[1:] = ~same.to_numpy(zero_copy_only=False)
    return np.cumsum(new) - 1, np.flatnonzero(new)


def _running_sum(x: np.ndarray, seg: np.ndarray, starts: np.ndarray, carry: int) -> np.ndarray:
    """Inclusive running sum restarting at each segment; segment 0 starts at ``carry``."""
    cs = np.cumsum(x, dtype=np.int64)
    base = np.zeros(len(starts), dtype=np.int64)
    base[1:] = cs[starts[1:] - 1]
    out = cs - base[seg]
    out[seg == 0] += carry
    return out


def _quote_states(
    opens: np.ndarray, stays: np.ndarray, seg: np.ndarray, starts: np.ndarray, entry: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Whether each line begins, and ends, inside a quoted field.

    ``opens`` and ``stays`` tell how a line ends if it begins outside or
    inside one; ``entry`` how each segment begins. Where both agree the line
    settles the state, and after it only lines that swap the state matter.
    """
    at = np.arange(len(opens))
    swaps = np.cumsum(opens & ~stays)
    settled = np.maximum.accumulate(np.where(opens == stays, at, -1))
    known = settled >= starts[seg]
    before_segment = swaps[starts] - (opens & ~stays)[starts]
    since = swaps - np.where(known, swaps[settled], before_segment[seg])
    after = np.where(known, opens[settled], entry[seg]) ^ (since % 2 == 1)
    before = np.roll(after, 1)
    before[starts] = entry
    return before, after


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``_COUNTS`` to the lines of each split, which arrive in file order."""
    last: dict = {}
    for batch in batches:
        if batch.num_rows == 0:
            continue

        def flags(name: str) -> np.ndarray:
            return batch.column(name).to_numpy(zero_copy_only=False).astype(bool)

        path, block = batch.column("path"), batch.column("block")
        seg, starts = _segments(path, block)
        carried = last if last.get("split") == (path[0].as_py(), block[0].as_py()) else {}
        idx = _running_sum(np.ones(len(seg)), seg, starts, carried.get("idx", 0))
        file_start = (idx == 1) & (block.to_numpy(zero_copy_only=False) == 0)
        opens = np.where(file_start, flags("opens_file"), flags("opens"))
        last = {"split": (path[-1].as_py(), block[-1].as_py()), "idx": int(idx[-1])}
        states, counts = [], []
        for e in (0, 1):
            entry = np.full(len(starts), bool(e))
            entry[0] = carried.get(f"out{e}", bool(e))
            before, after = _quote_states(opens, flags("stays"), seg, starts, entry)
            begun = _running_sum(~before & ~flags("blank"), seg, starts, carried.get(f"starts{e}", 0))
            last.update({f"out{e}": bool(after[-1]), f"starts{e}": int(begun[-1])})
            states += [pa.array(before), pa.array(after)]
            counts.append(pa.array(begun))
        kept = [c for c in batch.schema.names if c not in ("opens", "opens_file", "stays")]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in kept] + [pa.array(idx), *states, *counts],
            names=kept + [f.name for f in _COUNTS],
        )


def numbered_lines(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Lines with their running counts within their split (see ``_COUNTS``)."""
    value, delimiter = F.col("value"), F.col("delimiter")
    quoted = value.contains('"')
    opens = quoted & csv_fields.ends_in_quotes(value, delimiter)
    bare = csv_fields.strip_byte_order_mark(value)
    marked = quoted & (bare != value)
    kept = ["path", "block", "file_size", *keep, "delimiter", "value"]
    flagged = lines.select(
        *kept,
        value.isin("", "\r").alias("blank"),
        opens.alias("opens"),
        F.when(marked, csv_fields.ends_in_quotes(bare, delimiter)).otherwise(opens).alias("opens_file"),
        (~quoted | csv_fields.ends_in_quotes(F.concat(F.lit('"'), value), delimiter)).alias("stays"),
    )
    schema = T.StructType([flagged.schema[c] for c in [*kept, "blank"]] + _COUNTS)
    return flagged.mapInArrow(_number_lines, schema)


def split_table(numbered: DataFrame) -> DataFrame:
    """Per file split: how it begins, and the lines and records before it in its file."""
    splits = numbered.groupBy("path", "block").agg(
        F.max("idx").alias("lines"),
        *[F.max(f"starts{e}").alias(f"starts{e}") for e in (0, 1)],
        *[F.max_by(f"out{e}", "idx").alias(f"out{e}") for e in (0, 1)],
    )
    in_file = Window.partitionBy("path").orderBy("block")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)

    def preceding(c: Column) -> Column:
        return F.coalesce(F.sum(c).over(before), F.lit(0))

    # As within a split: the last split that settles the state, then the swaps since.
    swap = (F.col("out0") & ~F.col("out1")).cast("long")
    settled = F.when(F.col("out0") == F.col("out1"), F.struct(F.col("out0").cast("long").alias("state"), "swaps"))
    return (
        splits.withColumn("swaps", preceding(swap))
        .withColumn("settled", F.last(settled, ignorenulls=True).over(before))
        .withColumn(
            "inside",
            F.coalesce(F.col("settled.state") + F.col("swaps") - F.col("settled.swaps"), F.col("swaps")) % 2 == 1,
        )
        .select(
            "path",
            "block",
            "inside",
            preceding(F.col("lines")).alias("lines_before"),
            preceding(F.when(F.col("inside"), F.col("starts1")).otherwise(F.col("starts0"))).alias("records_before"),
        )
    )


def read_physical_lines(
    spark: SparkSession, paths: str | list[str], base_path: str | None = None
) -> DataFrame:
    """Physical lines of text files with file path, split offset, file size and position.

    Partition folders below ``base_path`` (such as ``file_id=7``) become
    columns. Lines are split at line feeds only. ``pos`` increases by one per
    line within a task, in file order.
    """
    reader = spark.read.format("text").option("lineSep", "\n")
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    raw = reader.load(paths)
    extra = [c for c in raw.columns if c != "value"]
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("file_size"),
        F.monotonically_increasing_id().alias("pos"),
        "value",
        *extra,
    )


def has_files(spark: SparkSession, paths: str | list[str]) -> bool:
    """True when a path, folder or pattern holds at least one file; one that does not exist holds none."""
    try:
        return bool(spark.read.format("text").load(paths).inputFiles())
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


class LandedRecords:
    """Records of a set of landed files, whose text is read once.

    ``lines`` has each file's ``delimiter`` and, within a split, its lines in
    file order. ``records`` has ``path``, the kept per-file columns,
    ``delimiter``, ``record_ord``, ``line_no`` and ``text``. ``file_stats``
    has, per file, its bytes on disk and the blank records skipped.
    ``unclosed_quotes`` has the files that end inside a quoted field.
    """

    def __init__(self, lines: DataFrame, keep: list[str] | None = None):
        spark = lines.sparkSession
        keep = list(keep or [])
        line_folder, split_folder = fresh_folder(spark, "lines"), fresh_folder(spark, "splits")
        self.folders = [line_folder, split_folder]
        numbered_lines(lines, keep).write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(line_folder)
        stored = spark.read.parquet(line_folder)
        split_table(stored).write.parquet(split_folder)

        def entered(name: str) -> Column:
            return F.when(F.col("inside"), F.col(f"{name}1")).otherwise(F.col(f"{name}0"))

        per_file = ["path", *keep, "delimiter"]
        splits = spark.read.parquet(split_folder)
        if splits.count() <= SPLIT_BROADCAST_ROWS:
            splits = F.broadcast(splits)
        placed = stored.join(splits, ["path", "block"]).select(
            *per_file,
            "file_size",
            (F.col("records_before") + entered("starts")).alias("record_ord"),
            (F.col("lines_before") + F.col("idx")).alias("line_no"),
            F.col("value").alias("text"),
            (F.col("blank") & ~entered("in")).alias("skipped"),
            entered("in").alias("begins_inside"),
            entered("out").alias("ends_inside"),
            (entered("in") | entered("out")).alias("spans_lines"),
        )
        columns = [*per_file, "record_ord", "line_no", "text"]
        content = placed.where(~F.col("skipped"))
        spanning = (
            content.where(F.col("spans_lines"))
            .groupBy(*per_file, "record_ord")
            .agg(F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("parts"))
            .select(
                *per_file,
                "record_ord",
                F.col("parts")[0]["line_no"].alias("line_no"),
                F.array_join(F.col("parts.text"), "\n").alias("text"),
            )
        )
        self.records = content.where(~F.col("spans_lines")).select(columns).unionByName(spanning)
        self.file_stats = placed.groupBy("path", *keep).agg(
            F.max("file_size").alias("content_bytes"),
            F.count_if("skipped").alias("blank_records"),
        )
        # The quote that never closes is on the last line where one opens and stays open.
        opens = F.col("ends_inside") & (~F.col("begins_inside") | csv_fields.has_closing_quote(F.col("text")))
        self.unclosed_quotes = (
            placed.groupBy("path", *keep)
            .agg(
                F.max_by("ends_inside", "line_no").alias("unclosed"),
                F.max(F.when(opens, F.col("line_no"))).alias("opens_at_line"),
                F.max("line_no").alias("lines"),
            )
            .where("unclosed")
            .select("path", *keep, "opens_at_line", (F.col("lines") - F.col("opens_at_line")).alias("lines_swallowed"))
        )
