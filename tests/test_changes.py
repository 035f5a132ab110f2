"""Restated records and rewritten objects, on rows and files made up for the tests."""

import random
from collections import Counter
from datetime import datetime, timedelta

from layerline.operators import compare
from layerline.plans import changes
from layerline.plans import deliveries as D
from tests.helpers import csv_module_records, land

T0 = datetime(2026, 3, 1)
COLUMNS = ["record_id", "country", "rate"]


def test_restated_rows_name_what_differs(spark):
    rows = [
        (1, "a", 1.0, False), (1, "a", 1.0, False),  # copies only
        (2, "a", None, False), (2, "a", 1.0, True), (2, "a", 1.0, True),
        (3, None, None, None), (3, "", None, None),
        (4, "a", None, False), (4, None, 2.0, None),
        (None, "x", 1.0, True), (None, "X", 1.0, True),
    ]
    df = spark.createDataFrame(rows, "id long, `odd.name` string, rate double, flag boolean")
    got = {r.id: tuple(r)[1:] for r in compare.restated(df, "id", "flag").collect()}
    assert got == {
        2: (3, 2, ["rate", "flag"], True),
        3: (2, 2, ["odd.name"], False),
        4: (2, 2, ["odd.name", "rate", "flag"], False),
        None: (2, 2, ["odd.name"], False),
    }


def test_swapped_nulls_make_another_row(spark):
    df = spark.createDataFrame([("x", None), (None, "x")], "a string, b string")
    assert len({r[0] for r in df.select(compare.row_hash([df.a, df.b])).collect()}) == 2


def _write(rnd, records, delimiter):
    """The records as a file, with its own column order, quoting and line ends."""
    order = rnd.sample(range(3), 3)
    end = rnd.choice(["\n", "\r\n"])
    head = delimiter.join(["Record Id", "Country", "Rate"][i] for i in order)
    lines = [delimiter.join(rnd.choice(['"%s"', "%s"]) % r[i] for i in order) for r in records]
    return rnd.choice(["", "﻿"]) + end.join([head, *rnd.sample(lines, len(lines))]) + end


def test_changes_between_versions_equal_comparing_the_files(spark, scratch):
    rnd = random.Random(5)
    log, contents = [], {}
    for obj in ("a", "A"):
        records = [(str(i % 6 or ""), rnd.choice("xy"), rnd.choice(["", "1"])) for i in range(9)]
        for generation in range(1, 6):
            file_id = len(log) + 1
            delimiter = rnd.choice(",;")
            if generation != 3:
                contents[file_id] = _write(rnd, records, delimiter)
            log.append((file_id, "b1", obj, generation, T0 + timedelta(days=rnd.randint(0, 3)), delimiter))
            if generation > 1:
                records = [r for r in records if rnd.random() < 0.8] + [(str(rnd.randint(4, 9)), "z", "")]
    files = spark.createDataFrame(
        log, "file_id long, bucket string, object_name string, generation long, landed_at timestamp, delimiter string"
    )
    parsed = D.parse_landed(D.landed_lines(spark, land(scratch, contents), files), files, COLUMNS)
    got = {r.file_id: tuple(r)[1:] for r in changes.rewrite_changes(files, parsed).collect()}

    def bags(file_id, delimiter):
        out = {}
        header, records = csv_module_records(contents.get(file_id, ""), delimiter)
        for r in records:
            row = dict(zip(header, r))
            out.setdefault(row["Record Id"], Counter())[(row["Country"], row["Rate"])] += 1
        return out

    expected = {}
    for before, after in zip(log, log[1:]):
        if before[2] == after[2]:
            old, new = bags(before[0], before[5]), bags(after[0], after[5])
            both = [old[k] == new[k] for k in old.keys() & new.keys()]
            expected[after[0]] = (before[0], len(new.keys() - old.keys()), len(old.keys() - new.keys()), both.count(False), both.count(True))
    assert got == expected
    assert any(e[4] for e in expected.values()) and any(e[3] for e in expected.values())


def test_a_column_drifts_when_its_type_leaves_the_one_before(spark, scratch):
    # Made-up deliveries of two producers; file 3 has no rates, file 6 lands before file 5.
    contents = {
        1: "Id,Rate,Flag\n1,1,Yes\n2,2,\n",
        2: "Rate,Id\n7,x\n",
        3: "Id,Rate,Flag\n3,,no\n",
        4: "Flag;Id;Rate\nno;4;5\nmaybe;5;\n;6;1.5\n",
        5: "Id,Rate,Flag\n7,2,no\n",
        6: "Id,Rate,Flag\n007,n/a,no\n",
    }
    log = [(i, "q" if i == 2 else "p", ";" if i == 4 else ",", T0 + timedelta(days={5: 9}.get(i, i))) for i in contents]
    files = spark.createDataFrame(log, "file_id long, producer string, delimiter string, landed_at timestamp")
    parsed = D.parse_landed(D.landed_lines(spark, land(scratch, contents), files), files, ["id", "rate", "flag"])
    assert {tuple(r) for r in changes.type_drift(files, parsed).collect()} == {
        (4, "rate", "double", 1, "bigint", 3), (4, "flag", "string", 3, "boolean", 2),
        (6, "rate", "string", 4, "double", 1), (6, "flag", "boolean", 4, "string", None),
        (5, "rate", "bigint", 6, "string", None),
    }
