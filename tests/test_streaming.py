"""Arrival ingest: every landed version once, across a crash and restart."""

import os
from datetime import datetime

import pytest

from layerline.plans import runs
from layerline.session import fresh_name
from layerline.streaming import arrival, current
from tests.helpers import files_log, land

# Made-up deliveries, one record each way of quoting.
FILES = {
    1: "id,country,availability_of_vaccines_treatment\n1,USA,No\n2,usa,no\n",
    2: "country,id,availability_of_vaccines_treatment\r\nIndia,3,\"y\"\r\nUSA,4,\" no\"\r\n",
    3: "id,country,availability_of_vaccines_treatment\n",
    4: "id,country,availability_of_vaccines_treatment\n5,\"US\nA\",F\n6,USA,n\n",
}
COLUMNS = ["id", "country", "availability_of_vaccines_treatment"]


class Crash(RuntimeError):
    pass


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_wait_times_out_with_nothing_written(spark, scratch):
    slept = []
    with pytest.raises(runs.ObjectNotFoundError):
        arrival.wait_for_first_file(spark, os.path.join(scratch, "never"), sleep=slept.append)
    assert len(slept) == 10


def test_restart_neither_loses_nor_repeats(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "raw", "ckpt"))
    log = files_log(spark, {f: "," for f in FILES})
    land(landing, {1: FILES[1], 2: FILES[2]})

    def crash(batch_id):
        if batch_id == 1:
            raise Crash("stopped after writing batch 1")

    with pytest.raises(Exception):
        arrival.ingest_on_arrival(spark, landing, log, out, ckpt, 1, after_batch=crash, columns=COLUMNS)
    land(landing, {3: FILES[3], 4: FILES[4]})
    arrival.ingest_on_arrival(spark, landing, log, out, ckpt, columns=COLUMNS)
    arrival.ingest_on_arrival(spark, landing, log, out, ckpt, columns=COLUMNS)
    got = _rows(arrival.read_raw(spark, out, COLUMNS))
    assert got == [
        (1, 1, "1", "USA", "No"),
        (1, 2, "2", "usa", "no"),
        (2, 1, "3", "India", "y"),
        (2, 2, "4", "USA", " no"),
        (4, 1, "5", "US\nA", "F"),
        (4, 2, "6", "USA", "n"),
    ]


def test_file_that_lands_before_its_log_row_is_ingested_later(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    land(landing, FILES)
    known = {f: "," for f in list(FILES)[1:]}
    logs = iter([files_log(spark, known), files_log(spark, {f: "," for f in FILES})])
    with pytest.raises(Exception, match="a delimiter is one character"):
        arrival.ingest_on_arrival(spark, landing, lambda: next(logs), out, ckpt, columns=COLUMNS)
    arrival.ingest_on_arrival(spark, landing, lambda: next(logs), out, ckpt, columns=COLUMNS)
    assert {r.file_id for r in arrival.read_raw(spark, out, COLUMNS).select("file_id").distinct().collect()} == {1, 2, 4}  # 3 is a header alone


def test_batches_are_cut_by_the_size_of_their_files(spark, scratch, monkeypatch):
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    header = ",".join(COLUMNS) + "\n"
    land(landing, {i: header + f"{i},USA,No\n" for i in range(1, 7)})
    monkeypatch.setattr(arrival, "BATCH_BYTES", 3 * len(header + "1,USA,No\n"))
    batches = []
    arrival.ingest_on_arrival(spark, landing, files_log(spark, dict.fromkeys(range(1, 7), ",")), out, ckpt, after_batch=batches.append, columns=COLUMNS)
    assert batches == [0, 1]
    assert [r[0] for r in _rows(arrival.read_raw(spark, out, COLUMNS))] == [1, 2, 3, 4, 5, 6]


VERSIONS = {  # made-up files: object, generation, content
    1: ("a", 1, "id,country,availability_of_vaccines_treatment\n1,USA,No\n1,USA,No\n"),
    2: ("a", 2, "id,country,availability_of_vaccines_treatment\n2,USA,No\n3,India,No\n"),
    3: ("A", 1, "id,country,availability_of_vaccines_treatment\n4,USA,No\n"),
    4: ("b", 1, "id,country,availability_of_vaccines_treatment\n5,USA,No\n"),
    5: ("b", 2, "id,country,availability_of_vaccines_treatment\n"),  # header alone: the object has no rows
    6: ("c", 1, "id,country,availability_of_vaccines_treatment\n6,USA,No\n"),
    7: ("c", 2, ""),  # zero bytes: refused
}


@pytest.mark.parametrize("order", [[1, 2, 3, 4, 5, 6, 7], [7, 5, 2, 6, 4, 3, 1], [2, 4, 1, 6, 5, 7, 3]])
def test_current_table_does_not_depend_on_order_or_stops(spark, scratch, order):
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    log = spark.createDataFrame(
        [(i, "b1", o, g, datetime(2026, 3, 1), ",") for i, (o, g, _) in VERSIONS.items()],
        "file_id long, bucket string, object_name string, generation long, landed_at timestamp, delimiter string",
    )

    def crash(batch_id):
        if batch_id == 1:
            raise Crash("stopped after writing batch 1")

    for at, stop in ((0, crash), (3, None), (7, None)):
        land(landing, {i: VERSIONS[i][2] for i in order[at : at + 4 if at else 3]})
        try:
            current.keep_current(spark, landing, log, out, ckpt, 1, stop, COLUMNS)
        except Exception:
            assert stop
    got = _rows(current.read_current(spark, out, COLUMNS).select("object_name", "file_id", "record_no", "id"))
    assert got == [("A", 3, 1, "4"), ("a", 2, 1, "2"), ("a", 2, 2, "3"), ("c", 6, 1, "6")]


def test_streamed_key_folders_and_views_hold_the_keys_records(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    header = "country,record_id,availability_of_vaccines_treatment,year\n"
    land(landing, {1: header + "USA,1,No,2020\nusa,2,No,2020\n"})
    log = files_log(spark, {1: ",", 2: ","})
    tables = arrival.stream_split_by_key(spark, landing, log, ["USA", "Japan"], out, ckpt)
    land(landing, {2: header + "USA,3,yes,2021\nUSA,4,F,\nUSA,4,F,\n,5,no,2020\n"})
    arrival.stream_split_by_key(spark, landing, log, ["USA", "Japan"], out, ckpt)
    got = _rows(arrival.read_key_folders(spark, out).select("table_name", "file_id", "record_no", "record_id"))
    assert got == [("usa_table", 1, 1, "1"), ("usa_table", 2, 1, "3"), ("usa_table", 2, 2, "4"), ("usa_table", 2, 3, "4")]
    views = arrival.stream_views(spark, out, tables, database := fresh_name("streamed"))
    assert sorted(r.year or "" for r in spark.table(f"{database}.{views['USA']}").collect()) == ["", "", "2020"]
    assert spark.table(f"{database}.{views['Japan']}").count() == 0
