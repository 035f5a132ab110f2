"""Fan-out: one table per configured key in a single pass, one view per table.

The split reads staging once. Rows whose key equals a configured value
exactly are tagged with that key's table name, and one
partitioned write puts every key's rows in its own folder. No repartition by
key: a hot key is written by every task that holds its rows, not by one.
Each folder is then registered as its key's table; a key without rows gets an
empty table with the staging schema. Keys whose table names collide fail the
job before anything is written, and each run writes fresh folders, so a key
that vanished from staging ends up with an empty table, not stale rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerline.functions import names as N
from layerline.operators.compare import row_hash
from layerline.operators.tables import TableStore, replace_view
from layerline.session import subfolders


class NameCollisionError(ValueError):
    """Two configured keys give the same table name."""


def key_names(keys: Sequence[str]) -> dict[str, str]:
    """Table-name stem per key, after checking that no two collide."""
    clashes = N.colliding_names(list(keys))
    if clashes:
        raise NameCollisionError(f"keys give the same table name: {clashes}")
    return {k: N.key_name(k) for k in keys}


def split_key_column(column: Column, keys: Sequence[str]) -> Column:
    """The table-name stem of each row's key; NULL for an unlisted or NULL key."""
    mapping = F.create_map(*[x for k, n in key_names(keys).items() for x in (F.lit(k), F.lit(n))])
    return F.when(column.isin(*keys), F.try_element_at(mapping, column))


def split_tables(
    staging: DataFrame, column: str, keys: Sequence[str], store: TableStore
) -> dict[str, str]:
    """Writes one table ``<name>_table`` per key in ``store``; returns key -> table."""
    stems = key_names(keys)
    folder = store.new_folder("split")
    tag = "split_key"
    while tag in [c.lower() for c in staging.columns]:
        tag = "_" + tag
    key = F.col(quoted_name(column))
    tagged = staging.where(key.isin(*keys)).withColumn(tag, split_key_column(key, keys))
    # A few keys: keep one open writer per key instead of sorting each task by key.
    writers = str(max(len(keys) + 1, 2))
    previous = store.spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    store.spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", writers)
    try:
        tagged.write.partitionBy(tag).parquet(folder)
    finally:
        store.spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", previous)
    written = subfolders(store.spark, folder)
    tables = {}
    for key, stem in stems.items():
        table = stem + N.TABLE_SUFFIX
        part = f"{tag}={stem}"
        if part not in written:
            store.spark.createDataFrame([], staging.schema).write.parquet(f"{folder}/{part}")
        store.publish(table, f"{folder}/{part}", staging.schema)
        tables[key] = table
    return tables


def _contents(rows: DataFrame, column: str) -> dict[str, tuple]:
    """Per key a summary that two bags of rows share only if they are equal, whatever their order."""
    values = [F.col(quoted_name(c)) for c in rows.columns]
    sums = [F.sum(row_hash(values, seed).cast("decimal(38,0)")) for seed in (1, 2)]
    found = rows.groupBy(F.col(quoted_name(column))).agg(F.count(F.lit(1)), *sums).collect()  # one row per key
    return {r[0]: tuple(r[1:]) for r in found}


def changed_keys(staging: DataFrame, column: str, keys: Sequence[str], store: TableStore) -> list[str]:
    """Keys whose table in ``store`` is missing, or holds other rows or columns than staging has for the key."""

    def columns(df: DataFrame) -> list[tuple]:
        return [(f.name, f.dataType) for f in df.schema]

    tables = {k: stem + N.TABLE_SUFFIX for k, stem in key_names(keys).items()}
    same = [k for k, t in tables.items() if store.exists(t) and columns(store.read(t)) == columns(staging)]
    if not same:
        return list(tables)
    kept = store.read(tables[same[0]])
    for key in same[1:]:
        kept = kept.union(store.read(tables[key]))
    before = _contents(kept, column)
    now = _contents(staging.where(F.col(quoted_name(column)).isin(*same)), column)
    return [k for k in tables if k not in same or before.get(k) != now.get(k)]


def quoted_name(column: str) -> str:
    """A column name as SQL text, whatever characters it holds."""
    return "`" + column.replace("`", "``") + "`"


def view_query(table: str, columns: Sequence[str] | Mapping[str, str], predicate_sql: str) -> str:
    """A view's SQL: ``columns`` of ``table``, renamed if they come as a mapping, where the predicate holds."""
    names = columns if isinstance(columns, Mapping) else {c: c for c in columns}
    cols = ", ".join(f"{quoted_name(source)} AS {quoted_name(name)}" for source, name in names.items())
    return f"SELECT {cols} FROM {table} WHERE {predicate_sql}"


def create_views(
    tables_store: TableStore,
    tables: dict[str, str],
    views_store: TableStore,
    columns: Sequence[str] | Mapping[str, str],
    predicate_sql: str,
) -> dict[str, str]:
    """One view ``<name>_view`` over each key's table: ``columns`` where ``predicate_sql``.

    Views hold no data; reading one plans straight down to its table's files.
    """
    views = {}
    for key, table in tables.items():
        view = table[: -len(N.TABLE_SUFFIX)] + N.VIEW_SUFFIX
        query = view_query(tables_store.qualified(table), columns, predicate_sql)
        replace_view(views_store.spark, views_store.qualified(view), query)
        views[key] = view
    return views


def union_labelled(store: TableStore, names: Sequence[str], label: str) -> DataFrame:
    """The union of the named tables or views, each row labelled with its name."""
    frames = [store.read(n).select(F.lit(n).alias(label), "*") for n in names]
    if not frames:
        raise ValueError("no tables to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
