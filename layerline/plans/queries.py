"""Queries over the staging table, the key configuration and the delivery log.

Each function takes the session and the folder holding the Parquet tables,
and returns a DataFrame; none collects rows. They are the checks and reports
a data team runs around the load: what staging holds, what the split will do
with it, which objects a load would read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.functions import names as N
from layerline.operators import compare, fanout, filters
from layerline.plans import health as H
from layerline.plans import runs


def staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table as loaded."""
    return H.table(spark, tables_dir, "health_records")


def select_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging whole: every column, with its name, type and position."""
    return staging(spark, tables_dir).select("*")


def filter_equals(spark: SparkSession, tables_dir: str, key: str = "USA") -> DataFrame:
    """Staging rows whose split key equals ``key`` exactly."""
    return filters.filter_equals(staging(spark, tables_dir), H.SPLIT_COLUMN, key)


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five reporting columns of staging, as the views name them."""
    return filters.project(staging(spark, tables_dir), H.REPORT_COLUMNS)


def filter_false(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows whose vaccine-or-treatment flag is false (not true, not unknown)."""
    return filters.filter_false(staging(spark, tables_dir), H.FLAG_COLUMN)


def unlisted_key_rows(
    spark: SparkSession, tables_dir: str, key_list: str = H.DEFAULT_KEY_LIST
) -> DataFrame:
    """Staging rows that reach no key table: NULL or not exactly a configured key."""
    keys = H.split_keys(spark, tables_dir, key_list)
    return filters.unlisted(staging(spark, tables_dir), H.SPLIT_COLUMN, keys)


def near_miss_keys(
    spark: SparkSession, tables_dir: str, key_list: str = H.DEFAULT_KEY_LIST
) -> DataFrame:
    """Rows that miss a key table only through case, outer white space or Unicode form."""
    keys = H.split_keys(spark, tables_dir, key_list)
    rows = filters.near_misses(staging(spark, tables_dir), H.SPLIT_COLUMN, keys)
    return rows.select("record_id", H.SPLIT_COLUMN, "matched_key")


def split_summary(
    spark: SparkSession, tables_dir: str, key_list: str = H.DEFAULT_KEY_LIST
) -> DataFrame:
    """Rows per key table and per reporting view, from one aggregate over staging.

    The aggregate keeps only listed keys and combines map-side, so a hot key
    costs one partial count per task.
    """
    keys = H.split_keys(spark, tables_dir, key_list)
    counts = (
        staging(spark, tables_dir)
        .where(F.col(H.SPLIT_COLUMN).isin(*keys))
        .groupBy(F.col(H.SPLIT_COLUMN).alias("key_value"))
        .agg(
            F.count(F.lit(1)).alias("table_rows"),
            F.count(F.when(F.col(H.FLAG_COLUMN) == F.lit(False), F.lit(1))).alias("view_rows"),
        )
    )
    config = spark.createDataFrame(
        [(k, N.table_name(k)) for k in keys], "key_value string, table_name string"
    )
    return config.join(F.broadcast(counts), "key_value", "left").select(
        "key_value",
        "table_name",
        F.coalesce("table_rows", F.lit(0)).alias("table_rows"),
        F.coalesce("view_rows", F.lit(0)).alias("view_rows"),
    )


def reported_rows(spark: SparkSession, tables_dir: str, keys: list[str]) -> DataFrame:
    """The staging rows that the keys' reporting views show, labelled ``view_name``."""
    key = F.col(H.SPLIT_COLUMN)
    shown = filters.filter_false(staging(spark, tables_dir).where(key.isin(*keys)), H.FLAG_COLUMN)
    return shown.withColumn("view_name", F.concat(fanout.split_key_column(key, keys), F.lit(N.VIEW_SUFFIX)))


def report_freshness(spark: SparkSession, tables_dir: str, key_list: str = H.DEFAULT_KEY_LIST) -> DataFrame:
    """How recent each key's report is: the newest report date and year it shows, and the years between them."""
    keys = H.split_keys(spark, tables_dir, key_list)
    newest = reported_rows(spark, tables_dir, keys).groupBy("view_name").agg(
        F.max("report_date").alias("newest_report_date"), F.max("year").alias("newest_year")
    )
    config = spark.createDataFrame([(k, N.view_name(k)) for k in keys], "key_value string, view_name string")
    lag = F.year("newest_report_date").cast("long") - F.col("newest_year")
    return config.join(newest, "view_name", "left").select(
        "key_value", "view_name", "newest_report_date", "newest_year", lag.alias("lag_years")
    )


def untreated_trends(spark: SparkSession, tables_dir: str, key_list: str = H.DEFAULT_KEY_LIST) -> DataFrame:
    """Mean rates of each reported disease by key and year, beside the latest earlier year that has any.

    Rows are summed up first, so the window sees one row per disease and year.
    """
    series, rates = ["view_name", "disease_name"], ["prevalence_rate", "incidence_rate"]
    rows = reported_rows(spark, tables_dir, H.split_keys(spark, tables_dir, key_list))
    years = (
        rows.where(F.col("disease_name").isNotNull() & F.col("year").isNotNull())
        .groupBy(*series, "year")
        .agg(F.count(F.lit(1)).alias("records"), *[F.avg(r).alias(r) for r in rates])
    )
    before = Window.partitionBy(*series).orderBy("year")
    return years.select("*", *[F.lag(c).over(before).alias(f"previous_{c}") for c in ("year", *rates)])


def restated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that staging holds in differing versions, what differs, and whether the flag is one of both."""
    return compare.restated(staging(spark, tables_dir), "record_id", H.FLAG_COLUMN)


def split_table_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table and view name of every configured key, flagging names that collide."""
    keys = H.table(spark, tables_dir, "split_keys")
    stem = N.key_name_col(F.col("key_value"))
    named = keys.select("key_id", "key_list", "key_value", stem.alias("stem"))
    clashes = named.groupBy("key_list", "stem").agg(F.count(F.lit(1)).alias("n"))
    return named.join(clashes, ["key_list", "stem"]).select(
        "key_id",
        "key_list",
        "key_value",
        F.concat("stem", F.lit(N.TABLE_SUFFIX)).alias("table_name"),
        F.concat("stem", F.lit(N.VIEW_SUFFIX)).alias("view_name"),
        (F.col("n") > 1).alias("collides"),
    )


def current_object_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object: the version a load reads now, and how often it was rewritten."""
    files = H.table(spark, tables_dir, "delivered_files")
    return files.groupBy("bucket", "object_name").agg(
        F.max_by(F.struct("file_id", "generation", "size_bytes"), F.struct("generation", "file_id")).alias(
            "cur"
        ),
        F.count(F.lit(1)).alias("versions"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    ).select(
        "bucket",
        "object_name",
        F.col("cur.file_id").alias("file_id"),
        F.col("cur.generation").alias("generation"),
        "versions",
        "first_landed_at",
        "last_landed_at",
        (F.col("cur.size_bytes") == 0).alias("is_empty"),
    )


def gated_run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every triggered run: found in time or not, the version loaded, the outcome."""
    decisions = runs.arrival_decisions(
        H.table(spark, tables_dir, "load_runs"), H.table(spark, tables_dir, "delivered_files")
    )
    return decisions.select("run_id", "outcome", "found_at", "file_id")


def missed_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects whose current content never reached staging, and why, to load or send again."""
    return runs.missed_objects(H.table(spark, tables_dir, "load_runs"), H.table(spark, tables_dir, "delivered_files"))


# SQL (DuckDB dialect) stating what each query above returns, over the tables
# registered under their own names.
SELECT_ALL_SQL = "SELECT * FROM health_records"

FILTER_EQUALS_SQL = "SELECT * FROM health_records WHERE country = 'USA'"

PROJECT_RENAME_SQL = (
    "SELECT year, disease_name, disease_category, prevalence_rate, incidence_rate FROM health_records"
)

FILTER_FALSE_SQL = (
    "SELECT * FROM health_records WHERE availability_of_vaccines_treatment = false"
)

UNLISTED_KEY_ROWS_SQL = """
SELECT * FROM health_records
WHERE country IS NULL
   OR country NOT IN (SELECT key_value FROM split_keys WHERE key_list = 'reference')
"""

SPLIT_SUMMARY_SQL = """
SELECT k.key_value,
       regexp_replace(lower(k.key_value), '[^a-z0-9_]', '_', 'g') || '_table' AS table_name,
       count(h.country) AS table_rows,
       count(CASE WHEN h.availability_of_vaccines_treatment = false THEN 1 END) AS view_rows
FROM split_keys k LEFT JOIN health_records h ON h.country = k.key_value
WHERE k.key_list = 'reference'
GROUP BY k.key_value
"""

_REPORTED = """
SELECT regexp_replace(lower(country), '[^a-z0-9_]', '_', 'g') || '_view' AS view_name, * FROM health_records
WHERE country IN (SELECT key_value FROM split_keys WHERE key_list = 'reference')
  AND availability_of_vaccines_treatment = false
"""

REPORT_FRESHNESS_SQL = f"""
WITH newest AS (SELECT country, max(report_date) AS d, max(year) AS y FROM ({_REPORTED}) GROUP BY country)
SELECT k.key_value, regexp_replace(lower(k.key_value), '[^a-z0-9_]', '_', 'g') || '_view' AS view_name,
       n.d AS newest_report_date, n.y AS newest_year, year(n.d) - n.y AS lag_years
FROM split_keys k LEFT JOIN newest n ON n.country = k.key_value
WHERE k.key_list = 'reference'
"""

UNTREATED_TRENDS_SQL = f"""
WITH years AS (
  SELECT view_name, disease_name, year, count(*) AS records,
         avg(prevalence_rate) AS prevalence_rate, avg(incidence_rate) AS incidence_rate
  FROM ({_REPORTED}) WHERE disease_name IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)
SELECT y.*, p.year AS previous_year, p.prevalence_rate AS previous_prevalence_rate,
       p.incidence_rate AS previous_incidence_rate
FROM years y LEFT JOIN years p
  ON p.view_name = y.view_name AND p.disease_name = y.disease_name
 AND p.year = (SELECT max(year) FROM years e
               WHERE e.view_name = y.view_name AND e.disease_name = y.disease_name AND e.year < y.year)
"""

_DIFFERING = ", ".join(
    f"CASE WHEN count(DISTINCT {c}) + CAST(count({c}) < count(*) AS INT) > 1 THEN '{c}' END" for c in H.HEALTH_COLUMNS
)

RESTATED_RECORDS_SQL = f"""
SELECT record_id, count(*) AS table_rows, count(DISTINCT h) AS versions,
       list_filter([{_DIFFERING}], lambda c: c IS NOT NULL) AS differing_columns,
       coalesce(bool_or(availability_of_vaccines_treatment) AND bool_or(NOT availability_of_vaccines_treatment), false)
         AS flag_disagrees
FROM health_records h GROUP BY record_id HAVING count(DISTINCT h) > 1
"""

SPLIT_TABLE_NAMES_SQL = """
WITH named AS (
  SELECT key_id, key_list, key_value,
         regexp_replace(lower(key_value), '[^a-z0-9_]', '_', 'g') AS stem
  FROM split_keys
)
SELECT key_id, key_list, key_value, stem || '_table' AS table_name, stem || '_view' AS view_name,
       count(*) OVER (PARTITION BY key_list, stem) > 1 AS collides
FROM named
"""

CURRENT_OBJECT_VERSIONS_SQL = """
SELECT bucket, object_name,
       arg_max(file_id, generation) AS file_id,
       max(generation) AS generation,
       count(*) AS versions,
       min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at,
       arg_max(size_bytes, generation) = 0 AS is_empty
FROM delivered_files
GROUP BY bucket, object_name
"""

GATED_RUN_OUTCOMES_SQL = """
WITH first AS (
  SELECT bucket, object_name, min(landed_at) AS first_landed FROM delivered_files GROUP BY ALL
), decided AS (
  SELECT r.run_id, r.job, r.bucket, r.object_name, r.triggered_at,
         CASE WHEN f.first_landed IS NULL THEN NULL
              ELSE greatest(0, ceil((epoch_us(f.first_landed) - epoch_us(r.triggered_at)) / 30000000.0))
         END AS k,
         CASE WHEN r.job = 'load' THEN 1 ELSE 11 END AS checks
  FROM load_runs r LEFT JOIN first f USING (bucket, object_name)
), found AS (
  SELECT *, CASE WHEN k < checks THEN triggered_at + to_microseconds(CAST(k * 30000000 AS BIGINT)) END AS found_at
  FROM decided
), chosen AS (
  SELECT f.run_id, arg_max(v.file_id, v.generation) AS file_id, arg_max(v.size_bytes, v.generation) AS size_bytes
  FROM found f JOIN delivered_files v
    ON v.bucket = f.bucket AND v.object_name = f.object_name AND v.landed_at <= f.found_at
  GROUP BY f.run_id
)
SELECT f.run_id,
       CASE WHEN f.found_at IS NULL AND f.job = 'load' THEN 'missing'
            WHEN f.found_at IS NULL THEN 'timed_out'
            WHEN c.size_bytes = 0 THEN 'failed'
            ELSE 'loaded' END AS outcome,
       f.found_at, c.file_id
FROM found f LEFT JOIN chosen c USING (run_id)
"""

MISSED_DELIVERIES_SQL = f"""
WITH loaded AS (SELECT DISTINCT file_id FROM ({GATED_RUN_OUTCOMES_SQL}) WHERE outcome = 'loaded'
), ranked AS (
  SELECT f.*, f.file_id IN (SELECT file_id FROM loaded) AS loaded,
         row_number() OVER (PARTITION BY bucket, object_name ORDER BY generation DESC, landed_at DESC, file_id DESC) AS age
  FROM delivered_files f
), last AS (
  SELECT bucket, object_name, arg_min(file_id, age) AS file_id FROM ranked WHERE loaded GROUP BY ALL
)
SELECT r.bucket, r.object_name, r.file_id, r.landed_at, r.size_bytes,
       CASE WHEN r.size_bytes = 0 THEN 'empty'
            WHEN (r.bucket, r.object_name) NOT IN (SELECT (bucket, object_name) FROM load_runs) THEN 'never_run'
            WHEN l.file_id IS NOT NULL THEN 'outdated'
            ELSE 'not_loaded' END AS reason,
       l.file_id AS loaded_file_id
FROM ranked r LEFT JOIN last l USING (bucket, object_name)
WHERE r.age = 1 AND NOT r.loaded
"""
