"""Load, gated load, split, report and replay on small made-up deliveries."""

from datetime import datetime, timedelta, timezone

import pytest

from layerline.plans import deliveries as D
from layerline.plans import jobs
from layerline.session import fresh_folder, fresh_name, shared_root, subfolders
from tests.helpers import land

T0 = datetime(2026, 3, 1, 8, 0, 0)
HEADER = "Record Id,Country,Year,Availability of Vaccines Treatment,Note\n"
# Made-up deliveries: a typical file, a rewrite, a header-only file, a file
# whose flag holds 'maybe', and one with the columns in another order.
FILES = {
    1: HEADER + "1,USA,2020,No,a\n2,usa,2021,Yes,\n3,India,2020,n\n4,USA,2022,,x,extra\n",
    2: HEADER + "5,Japan,2019,false,\"q\nr\"\n6,USA,2020,TRUE,\n",
    3: HEADER,
    4: HEADER + "7,USA,2020,maybe,\n",
    5: "Country,Record Id,Year,Availability of Vaccines Treatment,Note\nUSA,8,2020,no,\n",
    7: HEADER.replace(",", ";") + "9;USA;2020;no;\n",
}


@pytest.fixture()
def setup(spark, scratch):
    root = land(scratch, FILES)
    log = spark.createDataFrame(
        [
            (1, "b1", "feed.csv", 1, T0, len(FILES[1]), ","),
            (2, "b1", "feed.csv", 2, T0 + timedelta(hours=1), len(FILES[2]), ","),
            (3, "b1", "empty_header.csv", 1, T0, len(FILES[3]), ","),
            (4, "b1", "maybe.csv", 1, T0, len(FILES[4]), ","),
            (5, "b1", "swapped.csv", 1, T0, len(FILES[5]), ","),
            (6, "b1", "zero.csv", 1, T0, 0, ","),
            (7, "b1", "semicolon.csv", 1, T0, len(FILES[7]), ";"),
        ],
        "file_id bigint, bucket string, object_name string, generation bigint, landed_at timestamp, "
        "size_bytes bigint, delimiter string",
    )
    layers = jobs.Layers.create(spark, fresh_name("jobs"), fresh_folder(spark, "jobs"))
    return root, log, layers


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_types_and_replaces(spark, setup):
    root, log, layers = setup
    jobs.load(spark, root, [1], log, layers.staging)
    staged = layers.staging.read(jobs.STAGING_TABLE)
    assert [f.dataType.simpleString() for f in staged.schema] == ["bigint", "string", "bigint", "boolean", "string"]
    assert _rows(staged) == [
        (1, "USA", 2020, False, "a"), (2, "usa", 2021, True, None),
        (3, "India", 2020, False, None), (4, "USA", 2022, None, "x"),
    ]
    jobs.load(spark, root, [3], log, layers.staging)
    staged = layers.staging.read(jobs.STAGING_TABLE)
    assert staged.count() == 0 and {f.dataType.simpleString() for f in staged.schema} == {"string"}


def test_zero_byte_and_differing_headers_fail_and_keep_staging(spark, setup):
    root, log, layers = setup
    jobs.load(spark, root, [2], log, layers.staging)
    with pytest.raises(jobs.LoadError):
        jobs.load(spark, root, [6], log, layers.staging)
    with pytest.raises(jobs.LoadError):
        jobs.load(spark, root, [1, 5], log, layers.staging)
    with pytest.raises(jobs.LoadError):
        jobs.load(spark, root, [1, 7], log, layers.staging, delimiter=",")
    assert layers.staging.read(jobs.STAGING_TABLE).count() == 2


def test_multi_file_load_types_over_all_files(spark, setup):
    root, log, layers = setup
    jobs.load(spark, root, [1, 2, 4], log, layers.staging)
    staged = layers.staging.read(jobs.STAGING_TABLE)
    assert staged.count() == 7
    assert staged.schema["availability_of_vaccines_treatment"].dataType.simpleString() == "string"


def _micros(t):
    return int(t.replace(tzinfo=timezone.utc).timestamp() * 1_000_000)


def test_gated_load_waits_then_later_run_reads_rewrite(spark, setup):
    root, log, layers = setup
    clock = jobs.ReplayClock(_micros(T0 - timedelta(seconds=50)))
    assert jobs.gated_load(spark, root, log, "b1", "feed.csv", layers.staging, clock=clock) == 1
    assert clock.now() - _micros(T0 - timedelta(seconds=50)) == 60 * 1_000_000
    later = jobs.ReplayClock(_micros(T0 + timedelta(hours=2)))
    assert jobs.gated_load(spark, root, log, "b1", "feed.csv", layers.staging, clock=later) == 2
    assert layers.staging.read(jobs.STAGING_TABLE).count() == 2


def test_a_load_leaves_only_its_table(spark, setup):
    root, log, layers = setup
    base = f"{shared_root(spark)}/layerline"
    before = set(subfolders(spark, base))
    jobs.load(spark, root, [1], log, layers.staging)
    jobs.load(spark, root, [2], log, layers.staging, "append")
    for broken in ([6], [1, 5]):
        with pytest.raises(jobs.LoadError):
            jobs.load(spark, root, broken, log, layers.staging)
    assert set(subfolders(spark, base)) - before <= {layers.staging.root.split("/")[-2]}
    assert layers.staging.read(jobs.STAGING_TABLE).count() == 6


def test_gated_split_changes_nothing_when_keys_collide_or_the_object_is_late(spark, setup):
    root, log, layers = setup
    at = jobs.ReplayClock(_micros(T0))
    tables = jobs.gated_load_and_split(spark, root, log, "b1", "feed.csv", ["USA", "Japan"], layers, clock=at)
    expected = [("japan_table", 0), ("usa_table", 2)]
    assert _rows(jobs.table_row_counts(layers, tables)) == expected
    with pytest.raises(ValueError):
        jobs.gated_load_and_split(spark, root, log, "b1", "swapped.csv", ["USA", "usa"], layers, clock=at)
    early = jobs.ReplayClock(_micros(T0 - timedelta(minutes=10)))
    with pytest.raises(TimeoutError):
        jobs.gated_load_and_split(spark, root, log, "b1", "swapped.csv", ["USA"], layers, clock=early)
    assert _rows(jobs.table_row_counts(layers, tables)) == expected
    assert layers.staging.read(jobs.STAGING_TABLE).count() == 4


def test_append_all_takes_fitting_files_whole_and_refuses_the_others(spark, setup, scratch):
    root, log, layers = setup
    # Made-up files: a repeated column, a code with leading zeros, a number where text was, a missing column.
    more = {
        8: HEADER[:-1] + ",note\n10,USA,2020,No,a,b\n",
        9: HEADER + "11,007,2020,,+5\n",
        10: HEADER + "12,USA,99999999999999999999,No,\n",
        11: "Record Id,Country,Year,Note\n13,USA,2020,x\n",
    }
    land(root, more)
    log = log.union(spark.createDataFrame([(i, "b1", f"{i}.csv", 1, T0, len(t), ",") for i, t in more.items()], log.schema))
    jobs.load(spark, root, [1], log, layers.staging)
    schema = layers.staging.read(jobs.STAGING_TABLE).schema
    report = jobs.append_all(spark, root, log, layers.staging)
    refused = {r.file_id: (r.missing_columns, r.extra_columns, r.misfit_columns) for r in report.where("not accepted").collect()}
    columns = ["record_id", "country", "year", "availability_of_vaccines_treatment", "note"]
    assert refused == {
        4: ([], [], ["availability_of_vaccines_treatment"]), 6: (columns, [], []), 8: ([], ["note"], []),
        10: ([], [], ["year"]), 11: (["availability_of_vaccines_treatment"], [], []),
    }
    staged = layers.staging.read(jobs.STAGING_TABLE)
    assert staged.schema == schema
    assert sorted(r.record_id for r in staged.collect()) == [1, 1, 2, 2, 3, 3, 4, 4, 5, 6, 8, 9, 11]
    assert [tuple(r) for r in staged.where("record_id = 11").collect()] == [(11, "007", 2020, None, "+5")]


def test_report_from_paths_waits_and_keeps_the_headers_names(spark, scratch):
    layers = jobs.Layers.create(spark, fresh_name("plain"), fresh_folder(spark, "plain"))
    header = "Country;Year;Disease Name;Disease Category;Prevalence Rate;Incidence Rate;Availability of Vaccines Treatment;split_key\n"
    waits = []

    def land_late(seconds):
        waits.append(seconds)
        if len(waits) == 2:
            with open(f"{scratch}/late.csv", "w") as f:
                f.write(header + "USA;2020;flu;Viral;0.5;1;no;a\nUSA;2021;flu;Viral;0.5;1;yes;b\nusa;2020;x;y;1;1;no;c\n")

    path = f"{scratch}/*.csv"
    with pytest.raises(TimeoutError):
        jobs.report_from_paths(spark, path, ["USA"], layers, ";", sleep=lambda seconds: None)
    assert not layers.staging.exists(jobs.STAGING_TABLE)
    views = jobs.report_from_paths(spark, path, ["USA", "India"], layers, ";", sleep=land_late)
    assert waits == [30, 30]
    got = jobs.read_views(layers, views)
    assert got.columns == ["view_name", "year", "disease_name", "disease_category", "prevalence_rate", "incidence_rate"]
    assert _rows(got) == [("usa_view", 2020, "flu", "Viral", 0.5, 1)]
    table = layers.transform.read("usa_table")
    assert table.columns == header.strip().split(";") and sorted(r.split_key for r in table.collect()) == ["a", "b"]


def test_gated_load_times_out_without_staging(spark, setup):
    root, log, layers = setup
    clock = jobs.ReplayClock(_micros(T0 - timedelta(minutes=10)))
    with pytest.raises(TimeoutError):
        jobs.gated_load(spark, root, log, "b1", "feed.csv", layers.staging, clock=clock)
    assert not layers.staging.exists(jobs.STAGING_TABLE)


def test_report_needs_boolean_flag(spark, setup):
    root, log, layers = setup
    jobs.load(spark, root, [4], log, layers.staging)
    tables = jobs.split(layers, ["USA"])
    with pytest.raises(TypeError):
        jobs.report(layers, tables, jobs.ReportSpec(columns=["year"]))
    assert layers.transform.read(tables["USA"]).count() == 1


def test_split_and_report(spark, setup):
    root, log, layers = setup
    jobs.load(spark, root, [1], log, layers.staging)
    spec = jobs.ReportSpec(columns=["year"])
    views = jobs.report(layers, jobs.split(layers, ["USA", "India", "Japan"]), spec)
    got = _rows(jobs.read_views(layers, views).select("view_name", "year"))
    assert got == [("india_view", 2020), ("usa_view", 2020)]
    jobs.load(spark, root, [2], log, layers.staging)
    jobs.report(layers, jobs.split(layers, ["USA", "India", "Japan"]), spec)
    got = _rows(jobs.read_views(layers, views).select("view_name", "year"))
    assert got == [("japan_view", 2019)]


def test_replay_runs(spark, setup):
    root, log, layers = setup
    runs_log = spark.createDataFrame(
        [
            (1, "load", T0 + timedelta(minutes=5), "b1", "feed.csv", "truncate"),
            (2, "load", T0 + timedelta(minutes=6), "b1", "swapped.csv", "append"),
            (3, "load", T0 + timedelta(minutes=7), "b1", "maybe.csv", "append"),
            (4, "load", T0 + timedelta(minutes=8), "b1", "feed.csv", "if_empty"),
            (5, "load", T0 + timedelta(minutes=9), "b1", "zero.csv", "truncate"),
        ],
        "run_id bigint, job string, triggered_at timestamp, bucket string, object_name string, write_mode string",
    )
    final = jobs.replay_runs(spark, root, runs_log, log)
    # Run 1 loads file 1; run 2 appends the swapped file by name; run 3 is
    # refused ('maybe' is not boolean); run 4 is refused (staging has rows);
    # run 5 hits a zero-byte file and changes nothing.
    assert _rows(final.select("record_id", "country")) == [
        (1, "USA"), (2, "usa"), (3, "India"), (4, "USA"), (8, "USA"),
    ]


# Object names of the made-up deliveries, with the file each one is at T0.
OBJECTS = {
    "feed.csv": 1, "empty_header.csv": 3, "maybe.csv": 4, "swapped.csv": 5, "zero.csv": 6,
    "semicolon.csv": 7,
}


@pytest.mark.parametrize(
    "steps",
    [
        # Resets while staging is empty, then an append that brings rows.
        [("if_empty", "empty_header.csv"), ("if_empty", "maybe.csv"), ("append", "feed.csv"),
         ("if_empty", "swapped.csv")],
        # Typed values appended into an all-text staging table.
        [("append", "maybe.csv"), ("truncate", "empty_header.csv"), ("append", "feed.csv"),
         ("if_empty", "swapped.csv"), ("append", "semicolon.csv")],
        # Refused appends, a zero-byte run and a refused if_empty.
        [("truncate", "feed.csv"), ("append", "maybe.csv"), ("append", "zero.csv"),
         ("append", "swapped.csv"), ("append", "feed.csv"), ("if_empty", "feed.csv")],
        # Staging never gets rows: every if_empty resets it.
        [("append", "empty_header.csv"), ("if_empty", "maybe.csv"), ("if_empty", "empty_header.csv")],
    ],
)
def test_replay_equals_loading_run_by_run(spark, setup, steps):
    root, log, layers = setup
    runs_log = spark.createDataFrame(
        # Runs come in pairs triggered at the same time; run id orders each pair.
        [(i + 1, "load", T0 + timedelta(minutes=5 + i // 2), "b1", obj, mode) for i, (mode, obj) in enumerate(steps)],
        "run_id bigint, job string, triggered_at timestamp, bucket string, object_name string, write_mode string",
    )
    for mode, obj in steps:
        try:
            jobs.load(spark, root, [OBJECTS[obj]], log, layers.staging, mode)
        except Exception:
            pass
    expected = layers.staging.read(jobs.STAGING_TABLE)
    final = jobs.replay_runs(spark, root, runs_log, log)
    assert [(f.name, f.dataType) for f in final.schema] == [(f.name, f.dataType) for f in expected.schema]
    assert sorted(map(repr, final.collect())) == sorted(map(repr, expected.collect()))


def test_object_that_lands_during_the_wait_is_loaded(spark, setup, scratch):
    root, log, layers = setup
    path = fresh_folder(spark, "log")
    log.where("file_id <> 2 and file_id <> 1").write.parquet(path)

    class LandsWhileWaiting(jobs.WallClock):
        def sleep(self, seconds):
            log.where("file_id = 1").write.mode("append").parquet(path)

    loaded = jobs.gated_load(
        spark, root, lambda: spark.read.parquet(path), "b1", "feed.csv", layers.staging, clock=LandsWhileWaiting()
    )
    assert loaded == 1
    assert layers.staging.read(jobs.STAGING_TABLE).count() == 4


def test_header_names_that_normalize_alike_are_refused(spark, scratch):
    root = land(scratch, {1: "id,note,Note\n1,a,b\n"})
    log = spark.createDataFrame([(1, ",")], "file_id bigint, delimiter string")
    with pytest.raises(jobs.LoadError, match="note"):
        jobs.typed_rows(jobs.parse_versions(spark, root, [1], log))


def test_colliding_keys_leave_staging_unchanged(spark, setup):
    root, log, layers = setup
    assert set(jobs.load_and_split(spark, root, [1], log, ["USA", "India"], layers)) == {"USA", "India"}
    before = _rows(layers.staging.read(jobs.STAGING_TABLE).select("record_id"))
    with pytest.raises(ValueError):
        jobs.load_and_split(spark, root, [2], log, ["USA", "usa"], layers)
    assert _rows(layers.staging.read(jobs.STAGING_TABLE).select("record_id")) == before


def test_plain_files_load_by_path(spark, setup, scratch):
    layers = setup[2]
    for name, text in {"a": "id|Note\n007|x\n", "b": 'id|Note\n8|"y|z"\n'}.items():
        with open(f"{scratch}/{name}.psv", "w") as f:
            f.write(text)
    jobs.load_paths(spark, [f"{scratch}/a.psv", f"{scratch}/b.psv"], layers.staging, delimiter="|")
    assert _rows(layers.staging.read(jobs.STAGING_TABLE)) == [(7, "x"), (8, "y|z")]


def test_appended_text_stays_exact(spark, setup, scratch):
    layers = setup[2]
    for name, text in {"words": "code,flag\nabc,maybe\n", "numbers": "code,flag\n007,No\n+5,\n"}.items():
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(text)
    jobs.load_paths(spark, f"{scratch}/words.csv", layers.staging)
    jobs.load_paths(spark, f"{scratch}/numbers.csv", layers.staging, "append")
    rows = layers.staging.read(jobs.STAGING_TABLE).collect()
    assert {tuple(r) for r in rows} == {("abc", "maybe"), ("007", "No"), ("+5", None)}


def test_readiness_agrees_with_running_the_job(spark, setup):
    root, log, layers = setup
    spec = jobs.ReportSpec(columns=["year", "note"])
    parsed = D.parse_landed(D.landed_lines(spark, root, log), log)
    flag = spec.flag_column
    ready = D.report_readiness(log, parsed, [spec.split_column, flag, *spec.columns], {flag: "boolean"})
    for r in ready.select("file_id", "report_ready").collect():
        try:
            jobs.load(spark, root, [r.file_id], log, layers.staging)
            jobs.report(layers, jobs.split(layers, ["USA"]), spec)
            ran = True
        except (jobs.LoadError, TypeError):
            ran = False
        assert r.report_ready == ran, r.file_id


def test_report_over_all_files_keeps_every_version(spark, scratch):
    header = "country,year,disease_name,disease_category,prevalence_rate,incidence_rate,availability_of_vaccines_treatment\n"
    # Made-up files: whole-number rates, and a flag column that also holds another word.
    root = land(scratch, {1: header + "USA,2020,d,c,1,2,No\nUSA,2021,d,c,1,2,yes\n", 2: header + "USA,x,d,c,0.5,,n\nusa,2020,d,c,1,1,n\nUSA,2020,d,c,1,1,maybe\n"})
    log = spark.createDataFrame([(1, "b1", "o", 1, ","), (2, "b1", "o", 2, ",")], "file_id bigint, bucket string, object_name string, generation bigint, delimiter string")
    rows = jobs.all_deliveries_report(spark, root, log, ["USA"]).collect()
    assert {tuple(r) for r in rows} == {("usa_view", 1, 2020, "d", "c", 1.0, 2.0), ("usa_view", 2, None, "d", "c", 0.5, None)}
