"""Catalog tables that are replaced, appended to or loaded only when empty.

A table is an external Parquet table whose location is one version folder.
Writes never touch the live folder in place:

* truncate writes a new version folder and then points the table at it, so
  a failed write leaves the old table complete, and readers see the old or
  the new rows, never a mix;
* append writes the new rows outside the live version and moves their folder
  into it once all are written; the values are cast to the table's types with
  a guard that fails the whole job on a value that does not fit;
* if_empty loads only into an absent or empty table, else refuses.

Views are stored queries with schema evolution, so they follow a table whose
column types change when it is replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.functions import names as N
from layerline.functions import types as TY
from layerline.session import move_own_folder, remove_own_folders

WRITE_MODES = ("truncate", "append", "if_empty")


class TableNotEmptyError(RuntimeError):
    """An if-empty load found rows in its target table."""


def sql_text(value: str) -> str:
    """``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class TableStore:
    """Tables of one catalog database, with their version folders under ``root``."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark = spark
        self.database = N.check_identifier(database)
        self.root = root.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")

    def qualified(self, table: str) -> str:
        return f"{self.database}.{N.check_identifier(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").collect()
        for r in rows:
            if r.col_name == "Location":
                return r.data_type
        raise RuntimeError(f"no location for {table}")

    def new_folder(self, table: str) -> str:
        return f"{self.root}/{table}/v-{uuid.uuid4().hex}"

    def write(self, df: DataFrame, table: str, mode: str = "truncate") -> None:
        """Loads ``df`` into ``table`` with write mode truncate, append or if_empty."""
        if mode not in WRITE_MODES:
            raise ValueError(f"write mode must be one of {WRITE_MODES}, got {mode!r}")
        if mode == "append" and self.exists(table):
            self._append(df, table)
            return
        if mode == "if_empty" and self.exists(table) and not self.read(table).isEmpty():
            raise TableNotEmptyError(f"{self.qualified(table)} already holds rows")
        self.replace(df, table)

    def replace(self, df: DataFrame, table: str) -> str:
        """Writes ``df`` to a new version folder, then publishes it as ``table``."""
        folder = self.new_folder(table)
        df.write.parquet(folder)
        self.publish(table, folder, df.schema)
        return folder

    def publish(self, table: str, folder: str, schema: T.StructType | None = None) -> None:
        """Points ``table`` at ``folder``, creating or recreating it as needed.

        With an unchanged schema the location moves in one catalog update;
        otherwise the table is dropped and created over the new folder (its
        old files stay for readers still running).
        """
        name = self.qualified(table)
        new_schema = schema if schema is not None else self.spark.read.parquet(folder).schema
        if self.exists(table):
            old = self.read(table).schema
            if [(f.name, f.dataType) for f in old] == [(f.name, f.dataType) for f in new_schema]:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_text(folder)}")
                self.spark.sql(f"REFRESH TABLE {name}")
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(
            f"CREATE TABLE {name} USING parquet "
            f"OPTIONS ('recursiveFileLookup' = 'true') LOCATION {sql_text(folder)}"
        )

    def _append(self, df: DataFrame, table: str) -> None:
        target = self.read(table).schema
        batch = conform(df, target)
        folder = self.new_folder(table)
        try:
            batch.write.parquet(folder)
        except Exception:
            remove_own_folders(self.spark, [folder])
            raise
        move_own_folder(self.spark, folder, f"{self.location(table)}/append-{uuid.uuid4().hex}")
        self.spark.sql(f"REFRESH TABLE {self.qualified(table)}")

    def replace_as(self, query: DataFrame, table: str) -> None:
        """Materializes ``query`` as ``table``, replacing any earlier one, schema included."""
        self.replace(query, table)

    def create_empty(self, table: str, schema: T.StructType) -> None:
        """Creates or replaces ``table`` with ``schema`` and no rows."""
        self.replace(self.spark.createDataFrame([], schema), table)

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")


def conform(df: DataFrame, target: T.StructType) -> DataFrame:
    """``df`` with ``target``'s columns, matched by name and cast to their types.

    Columns missing from ``df`` fail; extra columns fail. Text values are cast
    with a guard that raises on a value that does not fit, never turning it
    into NULL.
    """
    have = {c.lower(): c for c in df.columns}
    missing = [f.name for f in target if f.name.lower() not in have]
    extra = sorted(set(have) - {f.name.lower() for f in target})
    if missing or extra:
        raise ValueError(f"columns do not match the table: missing {missing}, extra {extra}")
    out = []
    for f in target:
        src = df.schema[have[f.name.lower()]]
        col = F.col(have[f.name.lower()])
        if src.dataType == f.dataType:
            out.append(col.alias(f.name))
        elif isinstance(src.dataType, T.StringType):
            out.append(TY.guarded_cast(col, f.dataType.simpleString(), f.name).alias(f.name))
        else:
            out.append(
                TY.guarded_cast(col.cast("string"), f.dataType.simpleString(), f.name).alias(f.name)
            )
    return df.select(*out)


def replace_view(spark: SparkSession, view: str, query_sql: str) -> None:
    """Stores ``query_sql`` as ``view``, replacing an earlier definition.

    Schema evolution lets the view follow base tables whose column types
    change when they are replaced.
    """
    N.check_identifier(view)
    spark.sql(f"CREATE OR REPLACE VIEW {view} WITH SCHEMA EVOLUTION AS {query_sql}")


def run_sql(spark: SparkSession, statement: str, table: str, **values) -> DataFrame:
    """Runs a stored SQL transform with its table and values bound as parameters.

    ``statement`` names the table as ``IDENTIFIER(:table)`` and values as
    ``:name`` markers; values are bound, never spliced into the text, so
    quotes need no escaping. A table name that is not a plain identifier is
    refused before anything runs.
    """
    N.check_identifier(table)
    return spark.sql(statement, args={"table": table, **values})
