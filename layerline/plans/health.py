"""The health-statistics preset: column names, report projection, split key.

Operators are generic; only this module knows the health columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Staging columns in header order, as named from the delivered CSV header.
HEALTH_COLUMNS = [
    "record_id",
    "country",
    "year",
    "disease_name",
    "disease_category",
    "prevalence_rate",
    "incidence_rate",
    "mortality_rate",
    "age_group",
    "gender",
    "population_affected",
    "treatment_type",
    "availability_of_vaccines_treatment",
    "report_date",
    "notes",
]

SPLIT_COLUMN = "country"
# What tells one statistic from another.
STATISTIC_COLUMNS = ["country", "year", "disease_name", "age_group", "gender"]
FLAG_COLUMN = "availability_of_vaccines_treatment"
# Columns of each reporting view, in order.
REPORT_COLUMNS = ["year", "disease_name", "disease_category", "prevalence_rate", "incidence_rate"]
# The same columns as the files' header spells them.
HEADER_SPLIT_COLUMN = "Country"
HEADER_FLAG_COLUMN = "Availability of Vaccines Treatment"
HEADER_REPORT_COLUMNS = {c.replace("_", " ").title(): c for c in REPORT_COLUMNS}
DEFAULT_KEY_LIST = "reference"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the Parquet tables in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def split_keys(spark: SparkSession, tables_dir: str, key_list: str = DEFAULT_KEY_LIST) -> list[str]:
    """The configured keys of ``key_list`` in position order.

    A key list is configuration (a handful of names), read once on the Spark driver.
    """
    rows = (
        table(spark, tables_dir, "split_keys")
        .where(F.col("key_list") == key_list)
        .orderBy("position", "key_id")
        .select("key_value")
        .collect()
    )
    return [r.key_value for r in rows]
