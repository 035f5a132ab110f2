"""Triggered runs: when each run's object was found, which version it loaded.

A gated run waits for its object: it checks at the trigger time and then
every ``poll_s`` seconds up to ``timeout_s``. A plain load checks once. The
first check at which some version of the object has landed finds it, and the
run loads the highest generation landed by then. Decisions for every run are
computed at once from the delivery log with one aggregate and one join, the
same answer a poll loop would reach at each run's own time.

``wait_for`` is the live form of the same rule, polling any existence test.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POLL_SECONDS = 30
TIMEOUT_SECONDS = 300
# Jobs that check once, without waiting.
NO_WAIT_JOBS = ("load",)


class ObjectNotFoundError(TimeoutError):
    """No version of the object landed before the wait ended."""


def wait_for(
    exists: Callable[[], bool],
    poll_s: float = POLL_SECONDS,
    timeout_s: float = TIMEOUT_SECONDS,
    sleep: Callable[[float], None] = time.sleep,
) -> int:
    """Checks ``exists`` now and every ``poll_s`` until ``timeout_s``; returns the check count.

    Raises ``ObjectNotFoundError`` after the last check finds nothing.
    """
    checks = int(timeout_s // poll_s) + 1
    for i in range(checks):
        if exists():
            return i + 1
        if i + 1 < checks:
            sleep(poll_s)
    raise ObjectNotFoundError(f"not found after {checks} checks over {timeout_s} s")


def arrival_decisions(
    runs: DataFrame,
    files: DataFrame,
    poll_s: int = POLL_SECONDS,
    timeout_s: int = TIMEOUT_SECONDS,
) -> DataFrame:
    """One row per run: ``run_id``, ``outcome``, ``found_at``, ``file_id``, plus run columns.

    ``outcome`` is 'loaded', 'failed' (the chosen version is zero bytes),
    'missing' (a no-wait load found nothing) or 'timed_out'.
    """
    obj = ["bucket", "object_name"]
    versions = files.select(*obj, "file_id", "generation", "landed_at", "size_bytes")
    first = versions.groupBy(*obj).agg(F.min("landed_at").alias("first_landed"))
    step = poll_s * 1_000_000
    checks = F.when(F.col("job").isin(*NO_WAIT_JOBS), F.lit(1)).otherwise(
        F.lit(int(timeout_s // poll_s) + 1)
    )
    wait = F.unix_micros("first_landed") - F.unix_micros("triggered_at")
    k = F.greatest(F.lit(0), F.ceil(wait / F.lit(step))).cast("long")
    found_at = F.when(
        F.col("first_landed").isNotNull() & (k < checks),
        F.timestamp_micros(F.unix_micros("triggered_at") + k * F.lit(step)),
    )
    decided = runs.join(first, obj, "left").withColumn("found_at", found_at)
    # As-of lookup without pairing runs with versions: versions and found
    # runs of each object are merged in time order (a version landing at the
    # check time comes first), and each run takes the best version seen so
    # far. Linear in the rows of an object, however many runs wait on it.
    events = versions.select(
        *obj,
        F.col("landed_at").alias("t"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("long").alias("run_id"),
        F.struct(
            F.col("generation").cast("long").alias("generation"),
            F.col("landed_at").cast("timestamp").alias("landed_at"),
            F.col("file_id").cast("long").alias("file_id"),
            F.col("size_bytes").cast("long").alias("size_bytes"),
        ).alias("v"),
    ).unionByName(
        decided.where(F.col("found_at").isNotNull()).select(
            *obj,
            F.col("found_at").alias("t"),
            F.lit(1).alias("kind"),
            "run_id",
            F.lit(None).cast("struct<generation:bigint,landed_at:timestamp,file_id:bigint,size_bytes:bigint>").alias("v"),
        )
    )
    upto = Window.partitionBy(*obj).orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    chosen = (
        events.withColumn("best", F.max("v").over(upto))
        .where(F.col("kind") == 1)
        .select("run_id", F.col("best.file_id").alias("file_id"), F.col("best.size_bytes").alias("size_bytes"))
    )
    out = decided.join(chosen, "run_id", "left")
    outcome = (
        F.when(F.col("found_at").isNull() & F.col("job").isin(*NO_WAIT_JOBS), F.lit("missing"))
        .when(F.col("found_at").isNull(), F.lit("timed_out"))
        .when(F.col("size_bytes") == 0, F.lit("failed"))
        .otherwise(F.lit("loaded"))
    )
    return out.withColumn("outcome", outcome).drop("first_landed", "size_bytes")


def missed_objects(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Objects whose current version no run has loaded, and the reason.

    ``reason`` is 'empty' (the version has no content), 'never_run' (no run
    names the object), 'outdated' (runs loaded only earlier versions, the
    newest of them in ``loaded_file_id``) or 'not_loaded' (all its runs looked
    too early or failed). One aggregate per object over the delivery log.
    """
    obj = ["bucket", "object_name"]
    loaded = arrival_decisions(runs, files).where("outcome = 'loaded'").select("file_id").distinct()
    version = F.struct("generation", "landed_at", "file_id", "size_bytes")
    newest = (
        files.join(loaded.withColumn("loaded", F.lit(True)), "file_id", "left")
        .groupBy(*obj)
        .agg(F.max(version).alias("current"), F.max(F.when(F.col("loaded"), version)).alias("last"))
        .where(~F.col("current.file_id").eqNullSafe(F.col("last.file_id")))
    )
    named = runs.select(*obj).distinct().withColumn("named", F.lit(True))
    reason = (
        F.when(F.col("current.size_bytes") == 0, "empty")
        .when(F.col("named").isNull(), "never_run")
        .when(F.col("last").isNotNull(), "outdated")
        .otherwise("not_loaded")
    )
    return newest.join(named, obj, "left").select(
        *obj, "current.file_id", "current.landed_at", "current.size_bytes", reason.alias("reason"),
        F.col("last.file_id").alias("loaded_file_id"),
    )
