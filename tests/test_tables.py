import pytest
from pyspark.sql import functions as F

from layerline.operators.tables import TableNotEmptyError, TableStore, replace_view, run_sql
from layerline.session import fresh_name

SCHEMA = "id bigint, name string, flag boolean"
ROWS = [(1, "a", False), (2, "b", True), (2, "b", True), (3, None, None), (4, "it's", False)]


@pytest.fixture()
def store(spark, scratch):
    return TableStore(spark, fresh_name("t"), scratch)


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_truncate_replaces_whole(spark, store):
    df = spark.createDataFrame(ROWS, SCHEMA)
    store.write(df.where("id % 2 = 0"), "t", "truncate")
    store.write(df.where("id % 2 = 1"), "t", "truncate")
    store.write(df.where("id % 2 = 1"), "t", "truncate")
    assert _bag(store.read("t")) == sorted(r for r in ROWS if r[0] % 2 == 1)


def test_append_keeps_duplicates_and_matches_names(spark, store):
    df = spark.createDataFrame(ROWS, SCHEMA)
    store.write(df, "t", "append")
    store.write(df.select("flag", "name", "id"), "t", "append")
    assert _bag(store.read("t")) == sorted(ROWS + ROWS)
    assert store.read("t").columns == ["id", "name", "flag"]


def test_append_that_does_not_fit_changes_nothing(spark, store):
    df = spark.createDataFrame(ROWS, SCHEMA)
    store.write(df, "t", "truncate")
    text = spark.createDataFrame([("5", "x", "true"), ("abc", "y", "false")], "id string, name string, flag string")
    with pytest.raises(Exception):
        store.write(text, "t", "append")
    assert _bag(store.read("t")) == sorted(ROWS)
    store.write(text.where("id = '5'"), "t", "append")
    assert (5, "x", True) in _bag(store.read("t"))


def test_if_empty(spark, store):
    df = spark.createDataFrame(ROWS, SCHEMA)
    store.create_empty("t", df.schema)
    store.write(df.where("id = 1"), "t", "if_empty")
    with pytest.raises(TableNotEmptyError):
        store.write(df, "t", "if_empty")
    assert _bag(store.read("t")) == [(1, "a", False)]


def test_failed_truncate_keeps_previous(spark, store):
    df = spark.createDataFrame(ROWS, SCHEMA)
    store.write(df, "t", "truncate")
    broken = df.withColumn("id", F.when(F.col("id") == 3, F.raise_error(F.lit("boom")).cast("bigint")).otherwise(F.col("id")))
    with pytest.raises(Exception):
        store.write(broken, "t", "truncate")
    assert _bag(store.read("t")) == sorted(ROWS)


def test_replace_table_with_new_schema(spark, store):
    df = spark.createDataFrame(ROWS, SCHEMA)
    store.replace_as(df, "t")
    store.replace_as(df.select("id"), "t")
    assert store.read("t").columns == ["id"]


def test_view_follows_replaced_table_and_new_type(spark, store):
    df = spark.createDataFrame(ROWS, SCHEMA)
    store.write(df, "t", "truncate")
    v = store.qualified("v")
    replace_view(spark, v, f"SELECT id, name FROM {store.qualified('t')} WHERE flag = false")
    store.write(df.withColumn("id", F.col("id").cast("double") + 0.5), "t", "truncate")
    assert _bag(spark.table(v)) == [(1.5, "a"), (4.5, "it's")]


def test_run_sql_binds_values_and_checks_names(spark, store):
    df = spark.createDataFrame(ROWS, SCHEMA)
    store.write(df, "t", "truncate")
    stmt = "SELECT * FROM IDENTIFIER(:table) WHERE name = :value"
    assert _bag(run_sql(spark, stmt, store.qualified("t"), value="it's")) == [(4, "it's", False)]
    with pytest.raises(ValueError):
        run_sql(spark, stmt, "t; DROP TABLE x", value="a")


def test_refused_append_leaves_no_rows_with_direct_commits(spark, store):
    """Committer version 2 puts each task's files in place before the job has succeeded."""
    store.write(spark.createDataFrame(ROWS, SCHEMA), "t", "truncate")
    good, bad = spark.range(300).selectExpr("string(id) id"), spark.range(1).selectExpr("'abc' id")
    text = good.coalesce(1).union(bad.coalesce(1)).selectExpr("id", "'x' name", "'true' flag")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.algorithm.version", "2")
    try:
        with pytest.raises(Exception, match="does not fit"):
            store.write(text, "t", "append")
    finally:
        conf.unset("mapreduce.fileoutputcommitter.algorithm.version")
    spark.catalog.refreshTable(store.qualified("t"))
    assert _bag(store.read("t")) == sorted(ROWS)
