import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from layerline.functions import names as N
from layerline.operators import fanout
from layerline.operators.tables import TableStore
from layerline.session import fresh_folder, fresh_name

SCHEMA = "id bigint, country string, flag boolean"
KEYS = ["USA", "India", "South Korea", "Côte d'Ivoire", "Atlantis"]


def test_names():
    assert N.table_name("South Korea") == "south_korea_table"
    assert N.view_name("Côte d'Ivoire") == "c_te_d_ivoire_view"
    assert N.colliding_names(["USA", "usa", "Japan"]) == {"usa": ["USA", "usa"]}


def _split(spark, rows, keys):
    store = TableStore(spark, fresh_name("f"), fresh_folder(spark, "fanout"))
    df = spark.createDataFrame(rows, SCHEMA)
    return store, fanout.split_tables(df, "country", keys, store)


def test_split_exact_keys_and_empty_tables(spark):
    # Made-up rows with the usual dirt: wrong case, spaces, NULL, empty, repeats.
    rows = [(1, "USA", False), (2, "usa", True), (3, " USA", False), (4, None, False),
            (5, "", True), (6, "India", None), (6, "India", None), (7, "Côte d'Ivoire", False)]
    store, tables = _split(spark, rows, KEYS)
    got = {k: sorted(tuple(r) for r in store.read(t).collect()) for k, t in tables.items()}
    assert got["USA"] == [(1, "USA", False)]
    assert got["India"] == [(6, "India", None), (6, "India", None)]
    assert got["Côte d'Ivoire"] == [(7, "Côte d'Ivoire", False)]
    assert got["Atlantis"] == [] and got["South Korea"] == []
    assert store.read(tables["Atlantis"]).columns == ["id", "country", "flag"]


def test_colliding_keys_fail_before_writing(spark):
    with pytest.raises(fanout.NameCollisionError):
        _split(spark, [(1, "USA", False)], ["USA", "usa"])


def test_rerun_empties_vanished_key(spark):
    store = TableStore(spark, fresh_name("f"), fresh_folder(spark, "fanout"))
    first = spark.createDataFrame([(1, "USA", False), (2, "India", True)], SCHEMA)
    fanout.split_tables(first, "country", ["USA", "India"], store)
    second = spark.createDataFrame([(3, "USA", True)], SCHEMA)
    tables = fanout.split_tables(second, "country", ["USA", "India"], store)
    assert store.read(tables["India"]).count() == 0
    assert [tuple(r) for r in store.read(tables["USA"]).collect()] == [(3, "USA", True)]


countries = st.sampled_from(["USA", "usa", "India", " India", "Japan", None, "", "Brazil"])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), countries, st.sampled_from([True, False, None])), max_size=25))
def test_tables_are_disjoint_and_cover_listed_rows(spark, rows):
    keys = ["USA", "India", "Japan"]
    store, tables = _split(spark, rows, keys)
    union = []
    for k, t in tables.items():
        part = [tuple(r) for r in store.read(t).collect()]
        assert all(r[1] == k for r in part)
        union += part
    assert sorted(union, key=repr) == sorted([r for r in rows if r[1] in keys], key=repr)


def test_only_tables_whose_rows_changed_are_written_again(spark):
    from pyspark.sql import functions as F

    keys = ["USA", "India", "Japan", "Atlantis"]
    rows = [(1, "USA", False), (2, "USA", None), (3, "India", True), (4, "Japan", True)]
    store, tables = _split(spark, rows, keys)
    df = spark.createDataFrame(rows, SCHEMA)
    places = {k: store.location(t) for k, t in tables.items()}
    assert fanout.changed_keys(df.orderBy(F.desc("id")).repartition(3), "country", keys, store) == []
    swapped = df.withColumn("flag", F.when(F.col("id") == 1, None).when(F.col("id") == 2, False).otherwise(F.col("flag")))
    repeated = df.union(df.where("id = 3")).where("id <> 4")
    assert fanout.changed_keys(swapped, "country", keys, store) == ["USA"]
    assert fanout.changed_keys(repeated, "country", keys, store) == ["India", "Japan"]
    assert fanout.changed_keys(df.withColumn("more", F.lit(1)), "country", keys, store) == keys
    fanout.split_tables(repeated, "country", ["India", "Japan"], store)
    assert [store.location(tables[k]) == places[k] for k in keys] == [True, False, False, True]
    assert (store.read(tables["India"]).count(), store.read(tables["Japan"]).count()) == (2, 0)
