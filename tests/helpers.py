"""Small helpers shared by the tests: landing files, a CSV parser built on the csv module."""

from __future__ import annotations

import csv
import io
import os


def land(root: str, files: dict[int, str], bucket: str = "b1") -> str:
    """Writes each content as ``<root>/bucket=<bucket>/file_id=<id>/part.csv``."""
    for fid, content in files.items():
        folder = os.path.join(root, f"bucket={bucket}", f"file_id={fid}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(content)
    return root


def csv_module_records(content: str, delimiter: str = ","):
    """Header and data records of one file, parsed with Python's csv module."""
    if content.startswith("﻿"):
        content = content[1:]
    recs = [r for r in csv.reader(io.StringIO(content, newline=""), delimiter=delimiter, strict=False) if r]
    return (recs[0], recs[1:]) if recs else (None, [])


def files_log(spark, delimiters: dict[int, str], bucket: str = "b1"):
    rows = [(fid, bucket, f"obj{fid}.csv", 1, d) for fid, d in delimiters.items()]
    return spark.createDataFrame(rows, "file_id bigint, bucket string, object_name string, generation bigint, delimiter string")


def duckdb_bag(tables_dir: str, sql: str, tables=("health_records", "delivered_files", "load_runs", "split_keys")):
    """Rows of ``sql`` run by DuckDB over the Parquet tables, as a multiset."""
    from collections import Counter

    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def spark_bag(df):
    from collections import Counter

    return list(df.columns), Counter(tuple(_norm(v) for v in r) for r in df.collect())


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v
