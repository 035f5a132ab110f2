import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layerline.functions import csv_fields


def _parse(spark, texts, delimiter=","):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    raw = csv_fields.split_fields(F.col("t"), delimiter)
    out = df.select("i", csv_fields.unquote_all(raw).alias("f"), F.size(raw).alias("n")).orderBy("i")
    return [(r.f, r.n) for r in out.collect()]


def test_fields_edge_cases(spark):
    cases = {
        "a,b,c": ["a", "b", "c"],
        ",a": [None, "a"],
        "a,": ["a", None],
        "a,,b": ["a", None, "b"],
        ",,": [None, None, None],
        '"a,b",c': ["a,b", "c"],
        'x,"q""r"': ["x", 'q"r'],
        'a,"l1\nl2",b': ["a", "l1\nl2", "b"],
        '"",x': [None, "x"],
        " a , b ": [" a ", " b "],
        'ab"c,d': ['ab"c', "d"],
    }
    got = _parse(spark, list(cases))
    for (text, want), (fields, n) in zip(cases.items(), got):
        assert fields == want, text
        assert n == len(want)


def test_semicolon_delimiter(spark):
    (fields, n), = _parse(spark, ['1;"a;b";x,y'], ";")
    assert fields == ["1", "a;b", "x,y"] and n == 3


field_text = st.text(alphabet=st.sampled_from(list('ab ,;"\n\t1é')), max_size=8)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(field_text, min_size=1, max_size=5), min_size=1, max_size=8))
def test_matches_python_csv_writer(spark, rows):
    """Records written by Python's csv module read back to the same values."""
    texts = []
    for row in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(row)
        texts.append(buf.getvalue())
    got = _parse(spark, texts)
    for row, (fields, n) in zip(rows, got):
        assert fields == [v if v != "" else None for v in row]
        assert n == len(row)


def test_header_names(spark):
    df = spark.createDataFrame([("Record Id",), ("Availability of Vaccines Treatment",)], "h string")
    got = [r[0] for r in df.select(csv_fields.header_name(F.col("h"))).collect()]
    assert got == ["record_id", "availability_of_vaccines_treatment"]


quote_heavy = st.text(alphabet=st.sampled_from(list('ab,"')), min_size=1, max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(quote_heavy, min_size=1, max_size=10))
def test_single_line_records_match_python_csv(spark, lines):
    """Lines with balanced quotes split as Python's csv reader splits them."""
    lines = [t for t in lines if t.count('"') % 2 == 0]
    if not lines:
        return
    want = []
    for t in lines:
        rows = list(csv.reader(io.StringIO(t, newline=""), strict=False))
        want.append([v if v != "" else None for v in rows[0]] if rows else [None])
    got = [f for f, _ in _parse(spark, lines)]
    assert got == want
