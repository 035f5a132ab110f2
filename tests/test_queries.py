"""Staging, key and delivery-log queries against SQL stating their expected rows."""

import os

import pytest

from layerline.plans import queries as q
from tests.helpers import duckdb_bag, spark_bag

CASES = [
    (q.select_all, q.SELECT_ALL_SQL),
    (q.filter_equals, q.FILTER_EQUALS_SQL),
    (q.project_rename, q.PROJECT_RENAME_SQL),
    (q.filter_false, q.FILTER_FALSE_SQL),
    (q.unlisted_key_rows, q.UNLISTED_KEY_ROWS_SQL),
    (q.split_summary, q.SPLIT_SUMMARY_SQL),
    (q.report_freshness, q.REPORT_FRESHNESS_SQL),
    (q.untreated_trends, q.UNTREATED_TRENDS_SQL),
    (q.restated_records, q.RESTATED_RECORDS_SQL),
    (q.split_table_names, q.SPLIT_TABLE_NAMES_SQL),
    (q.current_object_versions, q.CURRENT_OBJECT_VERSIONS_SQL),
    (q.gated_run_outcomes, q.GATED_RUN_OUTCOMES_SQL),
    (q.missed_deliveries, q.MISSED_DELIVERIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_expected_sql(spark, data_root, scale, query, sql):
    tables = os.path.join(data_root, scale)
    got_cols, got = spark_bag(query(spark, tables))
    want_cols, want = duckdb_bag(tables, sql)
    assert got_cols == want_cols
    assert got == want


def test_near_miss_keys(spark, data_root):
    """Every near miss folds to its key and is not an exact key."""
    import unicodedata

    tables = os.path.join(data_root, "sf0.01")
    rows = q.near_miss_keys(spark, tables).collect()
    keys = ["USA", "India", "Germany", "Japan", "France", "Canada", "Italy"]
    assert rows
    for r in rows:
        assert r.country not in keys
        assert unicodedata.normalize("NFC", r.country).strip().lower() == r.matched_key.lower()
    # Brute force over the whole table.
    from collections import Counter

    import duckdb

    con = duckdb.connect()
    every = con.execute(f"SELECT record_id, country FROM '{tables}/health_records.parquet'").fetchall()
    folded = {k.lower(): k for k in keys}
    want = Counter(
        (rid, c, folded[unicodedata.normalize("NFC", c).strip().lower()])
        for rid, c in every
        if c is not None and c not in keys and unicodedata.normalize("NFC", c).strip().lower() in folded
    )
    assert Counter(tuple(r) for r in rows) == want


def test_split_summary_law(spark, data_root):
    """Rows in key tables plus unlisted rows equal all staging rows."""
    tables = os.path.join(data_root, "sf0.01")
    listed = sum(r.table_rows for r in q.split_summary(spark, tables).collect())
    assert listed + q.unlisted_key_rows(spark, tables).count() == q.select_all(spark, tables).count()
