"""Merged statistics and the history of their flag, against a plain walk over made-up deliveries."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from layerline.plans import jobs, statistics
from layerline.session import fresh_folder, fresh_name, shared_root, subfolders
from tests.helpers import land

T0 = datetime(2026, 3, 1, 8, 0, 0)
KEY = ["country", "year"]
HEADER = "Record Id,Country,Year,Flag\n"
SCHEMA = "record_id bigint, country string, year bigint, flag boolean"


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """Made-up files: many restate the same few statistics, several land at once, every fifth is refused."""
    rnd = random.Random(3)
    files, records = {}, {}
    for f in range(1, 25):
        rows = [(f * 100 + i, rnd.choice(["USA", "usa", "India", None]), rnd.choice([2020, 2021, None]), rnd.choice([True, False, None])) for i in range(rnd.randint(0, 6))]
        text = HEADER + "".join(",".join("" if v is None else str(v).lower() if v is True or v is False else str(v) for v in r) + "\n" for r in rows)
        if f % 5 == 0:
            text += "1,USA,soon,true\n"
        files[f], records[f] = text, rows
    landed = {f: T0 + timedelta(hours=rnd.randint(0, 8)) for f in files}
    root = land(str(tmp_path_factory.mktemp("landing")), files)
    log = spark.createDataFrame(
        [(f, "b1", f"{f}.csv", 1, landed[f], len(t), ",") for f, t in files.items()],
        "file_id bigint, bucket string, object_name string, generation bigint, landed_at timestamp, size_bytes bigint, delimiter string",
    )
    ordered = [(landed[f], r) for f in sorted(files, key=lambda f: (landed[f], f)) if f % 5 for r in records[f]]
    return root, log, ordered


def test_merge_replaces_each_delivered_statistic_and_repeats_without_effect(spark, deliveries):
    root, log, ordered = deliveries
    layers = jobs.Layers.create(spark, fresh_name("merge"), fresh_folder(spark, "merge-test"))
    before = [(1, "USA", 2020, True), (2, "USA", 2020, None), (3, "Peru", 2020, True), (3, "Peru", 2020, True), (4, None, 2020, False), (5, "USA", None, False)]
    layers.staging.write(spark.createDataFrame(before, SCHEMA), jobs.STAGING_TABLE)
    last = {(r[1], r[2]): r for _, r in ordered if None not in r[1:3]}
    want = Counter(last.values()) + Counter(r for r in before if (r[1], r[2]) not in last)
    for _ in range(2):
        report = statistics.merge_all(spark, root, log, layers.staging, KEY)
        staged = layers.staging.read(jobs.STAGING_TABLE)
        assert Counter(tuple(r) for r in staged.collect()) == want
        assert [(f.name, f.dataType.simpleString()) for f in staged.schema] == [tuple(c.split()) for c in SCHEMA.split(", ")]
    assert sorted(r.file_id for r in report.files.where("not accepted").collect()) == [5, 10, 15, 20]
    assert Counter(tuple(r.record) for r in report.unidentified.collect()) == Counter(r for _, r in ordered if None in r[1:3])


def test_periods_of_a_flag_equal_a_walk_over_the_deliveries(spark, deliveries):
    root, log, ordered = deliveries
    flags = {}
    for at, (_, country, year, flag) in ordered:
        if country and year:
            flags.setdefault((country, year), {})[at] = flag
    want = set()
    for key, by_time in flags.items():
        starts = []
        for at, flag in sorted(by_time.items()):
            if not starts or starts[-1][1] is not flag:
                starts.append((at, flag))
        want |= {(*key, at, end, flag) for (at, flag), (end, _) in zip(starts, [*starts[1:], (None, None)])}
    target = spark.createDataFrame([], SCHEMA).schema
    got = statistics.flag_history(spark, root, log, target, KEY, "flag")
    assert got.columns == [*KEY, "valid_from", "valid_to", "flag"]
    rows = got.collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_merge_removes_its_working_copies(spark, deliveries):
    root, log, _ = deliveries
    layers = jobs.Layers.create(spark, fresh_name("merge"), fresh_folder(spark, "merge-test"))
    layers.staging.write(spark.createDataFrame([], SCHEMA), jobs.STAGING_TABLE)
    before = set(subfolders(spark, f"{shared_root(spark)}/layerline"))
    statistics.merge_all(spark, root, log, layers.staging, KEY)
    new = set(subfolders(spark, f"{shared_root(spark)}/layerline")) - before
    assert sorted(n.rsplit("-", 1)[0] for n in new) == ["append-report", "merge"]


def test_cleaned_tables_hold_respelt_rows_once(spark):
    layers = jobs.Layers.create(spark, fresh_name("clean"), fresh_folder(spark, "clean-test"))
    # Made-up spellings: case, outer spaces, a decomposed accent, another word, and a row that differs in one value.
    rows = [(1, "Perú", 2020, None), (1, " PERU\u0301", 2020, None), (1, "Perú", 2020, True), (2, "Per u", 2020, None), (3, None, 2020, None), (4, "chile\t", 1, False)]
    layers.staging.write(spark.createDataFrame(rows, SCHEMA), jobs.STAGING_TABLE)
    tables = jobs.split_cleaned(layers, ["Perú", "Chile", "Cuba"])
    assert sorted(map(tuple, layers.transform.read(tables["Perú"]).collect()), key=str) == [(1, "Perú", 2020, None), (1, "Perú", 2020, True)]
    assert [tuple(r) for r in layers.transform.read(tables["Chile"]).collect()] == [(4, "Chile", 1, False)]
    assert layers.transform.read(tables["Cuba"]).schema == layers.staging.read(jobs.STAGING_TABLE).schema
    with pytest.raises(ValueError):
        jobs.split_cleaned(layers, ["a b", "a_b"])
