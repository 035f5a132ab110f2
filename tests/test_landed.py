"""Reading landed files: record order, quoted line breaks and splits."""

import pytest
from pyspark.sql import functions as F

from layerline.plans import deliveries as D
from layerline.sources import delimited, landed
from tests.helpers import files_log, land, csv_module_records

# Made-up delivery contents exercising the CSV dialect: CRLF endings, a
# byte-order mark, blank lines, quoted delimiters, doubled quotes, quoted
# line breaks, short and long records.
CONTENTS = {
    1: "﻿id,name,note\r\n1,a,plain\r\n\r\n2,\"b, c\",\"say \"\"hi\"\"\"\r\n3,d,\"two\nlines\"\r\n4,e\r\n",
    2: "name,id,note\n\nx,10,\"q\n\nr\"\ny,11,z,extra,more\n\"last\",12,\n",
    3: "id,name,note\n",
    4: "id;name;note\n5;\"semi;colon\";ok\n",
}
DELIMS = {1: ",", 2: ",", 3: ",", 4: ";"}


def _expected():
    out = {}
    for fid, content in CONTENTS.items():
        header, recs = csv_module_records(content, DELIMS[fid])
        names = [h.lower().replace(" ", "_") for h in header]
        for i, r in enumerate(recs, 1):
            row = {}
            for c in ("id", "name", "note"):
                p = names.index(c)
                v = r[p] if p < len(r) else None
                row[c] = None if v == "" else v
            out[(fid, i)] = (row["id"], row["name"], row["note"], len(r))
    return out


@pytest.mark.parametrize("split_bytes", [None, 16])
def test_records_match_csv_module(spark, scratch, split_bytes):
    root = land(scratch, CONTENTS)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    old_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    if split_bytes:
        # Many small splits per file: numbering and stitching cross split edges.
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        numbered = D.landed_lines(spark, root, files_log(spark, DELIMS))
        parsed = D.parse_landed(numbered, files_log(spark, DELIMS), ["id", "name", "note"])
        rows = parsed.data.select(
            "file_id", "record_no", "field_count",
            *[delimited.by_name(parsed.data, c) for c in ("id", "name", "note")],
        ).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.set("spark.sql.files.openCostInBytes", old_cost)
    got = {(r.file_id, r.record_no): (r.id, r.name, r.note, r.field_count) for r in rows}
    assert got == _expected()


def test_lines_and_fields_are_stored_in_short_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(landed, "ROWS_PER_FILE", 10)
    root = land(scratch, {1: "id,name\n" + "".join(f"{i},a\n" for i in range(1, 96))})
    parsed = D.ParsedDeliveries(D.landed_lines(spark, root, files_log(spark, {1: ","})), ["id"], materialize=True)
    for folder in (parsed.folders[0], parsed.folders[-1]):
        assert [r["count"] for r in spark.read.parquet(folder).groupBy(F.input_file_name()).count().orderBy(F.desc("count")).collect()] == [10] * 9 + [6]
    assert sorted((r.record_no, r.id) for r in parsed.scan().collect()) == [(i, str(i)) for i in range(1, 96)]


def test_blank_lines_and_sizes(spark, scratch):
    root = land(scratch, CONTENTS)
    numbered = D.landed_lines(spark, root, files_log(spark, DELIMS))
    counts = {r.file_id: (r.blank_records, r.content_bytes) for r in D.file_counts(numbered).collect()}
    assert counts[1] == (1, len(CONTENTS[1].encode("utf-8")))
    # The blank line inside the quoted field of file 2 is not a blank record.
    assert counts[2][0] == 1


def test_header_only_file_has_no_data(spark, scratch):
    root = land(scratch, {3: CONTENTS[3]})
    parsed = D.parse_landed(D.landed_lines(spark, root, files_log(spark, DELIMS)), files_log(spark, {3: ","}))
    assert parsed.data.count() == 0
    assert [r.column_name for r in parsed.header_fields().orderBy("position").collect()] == ["id", "name", "note"]


def test_large_split_and_header_tables_take_the_shuffle_path(spark, scratch, monkeypatch):
    """With both size bounds at zero, the joins shuffle and must give the same records."""
    monkeypatch.setattr(D, "LOG_BROADCAST_ROWS", 0)
    monkeypatch.setattr(delimited, "HEADER_BROADCAST_ROWS", 0)
    root = land(scratch, CONTENTS)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    old_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    old_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = D.landed_lines(spark, root, files_log(spark, DELIMS))
        parsed = D.parse_landed(numbered, files_log(spark, DELIMS), ["id", "name", "note"])
        rows = parsed.data.select(
            "file_id", "record_no", "field_count",
            *[delimited.by_name(parsed.data, c) for c in ("id", "name", "note")],
        ).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.set("spark.sql.files.openCostInBytes", old_cost)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old_threshold)
    got = {(r.file_id, r.record_no): (r.id, r.name, r.note, r.field_count) for r in rows}
    assert got == _expected()


@pytest.mark.parametrize("split_bytes", [24, 40, 64])
def test_splits_spanning_many_arrow_batches(spark, scratch, split_bytes):
    """Running counts carry across Arrow batches of one split, into the next split."""
    root = land(scratch, CONTENTS)
    saved = {
        k: spark.conf.get(k)
        for k in (
            "spark.sql.execution.arrow.maxRecordsPerBatch",
            "spark.sql.files.maxPartitionBytes",
            "spark.sql.files.openCostInBytes",
        )
    }
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        numbered = D.landed_lines(spark, root, files_log(spark, DELIMS))
        parsed = D.parse_landed(numbered, files_log(spark, DELIMS), ["id", "name", "note"])
        rows = parsed.data.select(
            "file_id", "record_no", "field_count",
            *[delimited.by_name(parsed.data, c) for c in ("id", "name", "note")],
        ).collect()
        blanks = {r.file_id: r.blank_records for r in D.file_counts(numbered).collect()}
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    got = {(r.file_id, r.record_no): (r.id, r.name, r.note, r.field_count) for r in rows}
    assert got == _expected()
    assert blanks[1] == 1 and blanks[2] == 1


def test_counts_carry_across_batches():
    """A split seen in two batches, the first of which ends inside a quoted field."""
    import pyarrow as pa

    from layerline.sources import landed

    def batch(values, opens, stays):
        n = len(values)
        return pa.RecordBatch.from_pydict({
            "path": ["f"] * n, "block": [0] * n, "value": values, "blank": [v == "" for v in values],
            "opens": opens, "opens_file": opens, "stays": stays,
        })

    first = batch(["h", 'a,"x'], [False, True], [True, False])
    second = batch(['y"', "", "b"], [False] * 3, [False, True, True])
    rows = [r for b in landed._number_lines(iter([first, second])) for r in b.to_pylist()]
    assert [r["idx"] for r in rows] == [1, 2, 3, 4, 5]
    assert [r["in0"] for r in rows] == [False, False, True, False, False]
    assert [r["out0"] for r in rows] == [False, True, False, False, False]
    # The blank line begins no record.
    assert [r["starts0"] for r in rows] == [1, 2, 2, 2, 3]
    # Entered inside a quoted field, the first two lines belong to it.
    assert [r["in1"] for r in rows] == [True, True, False, False, False]


# Made-up files with quotes that open no field, next to fields that span lines.
STRAY = {
    1: 'id,name,note\n1,USA,5" pipe\n' + "".join(f"{i},x,plain\n" for i in range(2, 101)),
    2: '\ufeff"id","name","no\nte"\n1,a "b" c,"two\n3"" lines"\n2,"x"y,6"\n3,"p,""q""\n\n",r"\n',
    3: "id#name#note\n1#\"a#\nb\"#c\"\n2#,\"#d\n",
    4: 'id,name,note\n1,a,b\n2,c,"never\nclosed,\n3,d',
}
STRAY_DELIMS = {1: ",", 2: ",", 3: "#", 4: ","}


def _fields(spark, root, delimiters):
    numbered = D.landed_lines(spark, root, files_log(spark, delimiters))
    rows = delimited.tokenize(numbered.records).select("file_id", "record_ord", "fields").collect()
    return {(r.file_id, r.record_ord): r.fields for r in rows}, len(rows)


@pytest.mark.parametrize("split_bytes", [None, 21, 64])
def test_stray_quotes_open_no_field(spark, scratch, monkeypatch, split_bytes):
    from layerline.sources import landed

    root = land(scratch, STRAY)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}

    def restore():
        for k, v in saved.items():
            spark.conf.set(k, v)

    # Tiny splits for the text only, not for the tables written from it.
    split_table = landed.split_table
    monkeypatch.setattr(landed, "split_table", lambda stored: restore() or split_table(stored))
    if split_bytes:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got, n = _fields(spark, root, STRAY_DELIMS)
    finally:
        restore()
    want = {}
    for fid, content in STRAY.items():
        header, records = csv_module_records(content, STRAY_DELIMS[fid])
        for i, r in enumerate([header, *records], 1):
            want[(fid, i)] = [v or None for v in r]
    assert n == len(want)
    assert got == want


def test_split_sizes_may_change_during_a_read(spark, scratch, monkeypatch):
    """Each step of the read plans its own splits; the records stay the same."""
    from layerline.sources import landed

    root = land(scratch, {1: "id,name,note\n" + "".join(f"{i},n{i},t\n" for i in range(2000))})
    key = "spark.sql.files.minPartitionNum"
    made = landed.fresh_folder
    counts = iter([3, 17, 5, 29])

    def fresh_folder(session, purpose):
        session.conf.set(key, str(next(counts)))
        return made(session, purpose)

    monkeypatch.setattr(landed, "fresh_folder", fresh_folder)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        lines = landed.read_physical_lines(spark, root, root)
        lines = D.attach_delimiter(lines, files_log(spark, {1: ","}))
        numbered = landed.LandedRecords(lines, D.FILE_KEY)
        spark.conf.set(key, "41")
        rows = numbered.records.select("record_ord", "line_no").collect()
    finally:
        spark.conf.unset(key)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(tuple(r) for r in rows) == [(i, i) for i in range(1, 2002)]


def test_file_without_a_log_row_fails_instead_of_vanishing(spark, scratch):
    root = land(scratch, CONTENTS)
    log = files_log(spark, {k: v for k, v in DELIMS.items() if k != 2})
    with pytest.raises(Exception, match="a delimiter is one character"):
        D.parse_landed(D.landed_lines(spark, root, log), log).data.collect()


def test_a_quote_that_never_closes_is_found_where_it_opens(spark, scratch):
    # Made-up files: file -> (content, line of the quote that never closes, or None).
    files = {
        1: ('a,b\n1,"x\ny"\n2,"z\n3,4\n\n5,6\n', 4),
        2: ('a,b\n1,"x ""y""\n,\nz"\n2,it"s\n', None),
        3: ('a,b\n1,"x\ny","z\n""w"\n', None),
        4: ('a,b\n1,"x\ny","z\n""w""\n', 3),
        5: ('﻿"a,b\n1,2\n', 1),
        6: ('a,b\n1,"', 2),
    }
    root = land(scratch, {i: text for i, (text, _) in files.items()})
    records = D.landed_lines(spark, root, files_log(spark, {i: "," for i in files}))
    got = {r.file_id: (r.opens_at_line, r.lines_swallowed) for r in records.unclosed_quotes.collect()}
    lines = {i: text.rstrip("\n").count("\n") + 1 + text.endswith("\n\n") for i, (text, _) in files.items()}
    assert got == {i: (at, lines[i] - at) for i, (_, at) in files.items() if at}
