from pyspark.sql import functions as F

from layerline.functions import types as TY


def _infer(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    row = df.agg(
        F.bit_and(TY.type_mask(F.col("v"))).alias("m"), F.count("v").alias("n")
    ).select(TY.type_from_mask(F.col("m"), F.col("n"))).first()
    return row[0]


def test_inference_order(spark):
    assert _infer(spark, ["0", "1"]) == "bigint"
    assert _infer(spark, ["1", "2.5"]) == "double"
    assert _infer(spark, ["1e3", "-.5"]) == "double"
    assert _infer(spark, ["Yes", "n", "TRUE", None]) == "boolean"
    assert _infer(spark, ["No", "maybe"]) == "string"
    assert _infer(spark, ["1d"]) == "string"
    assert _infer(spark, [None, None]) == "string"
    assert _infer(spark, ["2020-01-02"]) == "date"
    assert _infer(spark, ["2020-02-30"]) == "string"
    assert _infer(spark, ["2020-01-02 03:04:05"]) == "timestamp"
    assert _infer(spark, ["2020-01-02", "2020-01-02 03:04:05"]) == "string"
    assert _infer(spark, [" 1"]) == "string"
    assert _infer(spark, ["99999999999999999999"]) == "double"


def test_mask_of_each_value(spark):
    bigint, double, boolean, date, timestamp = TY.BIGINT | TY.DOUBLE, TY.DOUBLE, TY.BOOLEAN, TY.DATE, TY.TIMESTAMP
    expected = {
        "+7": bigint, "-9223372036854775808": bigint, "000000000000000000000012": bigint, "123456789012345678": bigint,
        "9223372036854775808": double, "1.": double, "+.5E-3": double, "1e999": double,
        "FALSE": boolean, "y": boolean, "2024-02-29": date, "2024-02-29 23:59:59.5": timestamp,
        "": 0, "+": 0, ".": 0, "-": 0, "1 ": 0, "1f": 0, "NaN": 0, "Infinity": 0, "falsey": 0, "no ": 0, "é": 0, "2023-02-29": 0, "2024-02-29 25:00:00": 0,
    }
    df = spark.createDataFrame([(v,) for v in [*expected, None]], "v string")
    assert {r.v: r.mask for r in df.select("v", TY.type_mask(F.col("v")).alias("mask")).collect()} == {**expected, None: None}


def test_guarded_cast_fails_instead_of_null(spark):
    df = spark.createDataFrame([("1",), ("abc",)], "v string")
    try:
        df.select(TY.guarded_cast(F.col("v"), "bigint", "v")).collect()
        raise AssertionError("expected a failure")
    except AssertionError:
        raise
    except Exception as exc:
        assert "does not fit" in str(exc)


def test_boolean_cast(spark):
    df = spark.createDataFrame([("Yes",), ("n",), ("FALSE",), (None,)], "v string")
    got = [r[0] for r in df.select(TY.cast_text(F.col("v"), "boolean")).collect()]
    assert got == [True, False, False, None]
