"""What changes from one delivery to the next: an object's records, a producer's column types.

Every file version is summed up once, as one small row per record id or
column; each summary then serves both comparisons the version takes part in,
with the one before it and with the one after. No text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerline.functions import types
from layerline.operators.compare import row_hash
from layerline.plans import deliveries as D
from layerline.sources import delimited

OBJECT = ["bucket", "object_name"]
#: Order of an object's versions.
VERSION_ORDER = ["generation", "landed_at", "file_id"]


def version_pairs(files: DataFrame) -> DataFrame:
    """Each file version that has an earlier one of the same object, with that one."""
    previous = F.lag("file_id").over(Window.partitionBy(*OBJECT).orderBy(*VERSION_ORDER))
    return files.select("file_id", previous.alias("previous_file_id")).where("previous_file_id IS NOT NULL")


def rewrite_changes(files: DataFrame, parsed: D.ParsedDeliveries, key: str = "record_id") -> DataFrame:
    """Per rewritten version: how many record ids it adds, removes, changes or leaves as they were.

    An id is unchanged if both versions hold the same records under it, each
    as often; records are equal if all columns are, whatever their order,
    delimiter or quoting in the file. NULL is an id like any other.
    """
    pairs = version_pairs(files)
    sides = F.array(
        F.struct(F.col("file_id").alias("pair"), F.lit(True).alias("new"), F.col("file_id").alias("version")),
        F.struct(F.col("file_id").alias("pair"), F.lit(False).alias("new"), F.col("previous_file_id").alias("version")),
    )
    roles = pairs.select(F.explode(sides).alias("side")).select("side.*")
    if files.count() <= D.LOG_BROADCAST_ROWS:
        roles = F.broadcast(roles)
    rows = parsed.scan()
    values = [F.col(c) for c in parsed.columns]
    # Two sums of independent hashes stand for the bag of records under an id.
    hashes = rows.select("file_id", F.col(key).alias("id"), *[row_hash(values, seed).alias(f"h{seed}") for seed in (1, 2)])
    records = hashes.groupBy("file_id", "id").agg(
        F.struct(F.count(F.lit(1)).alias("n"), *[F.sum(F.col(h).cast("decimal(38,0)")).alias(h) for h in ("h1", "h2")]).alias("bag")
    )
    ids = (
        records.join(roles, F.col("file_id") == F.col("version"))
        .groupBy("pair", "id")
        .agg(F.max(F.when(F.col("new"), F.col("bag"))).alias("after"), F.max(F.when(~F.col("new"), F.col("bag"))).alias("before"))
    )
    added, removed = F.col("before").isNull(), F.col("after").isNull()
    same = F.coalesce(F.col("before") == F.col("after"), F.lit(False))
    counts = ids.groupBy(F.col("pair").alias("file_id")).agg(
        F.count_if(added).alias("added"),
        F.count_if(removed).alias("removed"),
        F.count_if(~added & ~removed & ~same).alias("changed"),
        F.count_if(same).alias("unchanged"),
    )
    kinds = ["added", "removed", "changed", "unchanged"]
    return pairs.join(counts, "file_id", "left").select(
        "file_id", "previous_file_id", *[F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in kinds]
    )


def type_drift(files: DataFrame, parsed: D.ParsedDeliveries) -> DataFrame:
    """Columns whose inferred type differs from that in the producer's delivery before.

    Deliveries count in order of landing, then file id; a file without values
    in a column is passed over. ``first_misfit`` is the first record whose
    value does not fit the former type, NULL if all do.
    """
    log = files.select(F.col("file_id").cast("long"), "producer", "landed_at")
    before = Window.partitionBy("producer", "column_name").orderBy("landed_at", "file_id")
    drifts = (
        delimited.column_masks(parsed.data, ["file_id"])
        .where("non_null > 0")
        .join(log, "file_id")
        .withColumn("inferred_type", types.type_from_mask(F.col("mask"), F.col("non_null")))
        .withColumn("previous_file_id", F.lag("file_id").over(before))
        .withColumn("previous_type", F.lag("inferred_type").over(before))
        .where("previous_type <> inferred_type")
        .select("file_id", "column_name", "inferred_type", "previous_file_id", "previous_type")
    )
    # A file has few columns, and only files with a drift are read again.
    former = F.collect_list(F.struct("column_name", types.type_bit(F.col("previous_type")).alias("bit")))
    suspects = parsed.data.join(drifts.where("previous_type <> 'string'").groupBy("file_id").agg(former.alias("former")), "file_id")
    values = suspects.select("*", F.explode("former").alias("drift")).select(
        "file_id", "record_no", "drift.*", delimited.value_named(F.col("drift.column_name")).alias("value")
    )
    misfits = values.where(types.type_mask(F.col("value")).bitwiseAND(F.col("bit")) == 0)
    first = misfits.groupBy("file_id", "column_name").agg(F.min("record_no").alias("first_misfit"))
    return drifts.join(first, ["file_id", "column_name"], "left")
