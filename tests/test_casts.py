"""Text-to-number casts and the diplomat flag on small rows built here, odd values included."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from civicflow.functions.casts import diplomat_flag, lenient_int, strict_int, strict_long


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_lenient_int_turns_junk_into_null(spark):
    values = ["1", " 2", "02", "1 ", "+3", "-4", "", "X", "1.5", "1e2", "0x1F", None, "99999999999", "  "]
    got = [r[0] for r in _one_col(spark, values).select(lenient_int("v")).collect()]
    assert got == [1, 2, 2, 1, 3, -4, None, None, None, None, None, None, None, None]


def test_strict_long_drops_leading_zeros_and_keeps_null(spark):
    got = [r[0] for r in _one_col(spark, ["0001234567", "1234567", " 42 ", None]).select(strict_long("v")).collect()]
    assert got == [1234567, 1234567, 42, None]


@pytest.mark.parametrize("bad", ["", "X", "1.5", "12a", "99999999999"])
def test_strict_int_fails_the_job_on_junk(spark, bad):
    df = _one_col(spark, ["1", bad]).select(strict_int("v", "Gender").alias("g"))
    with pytest.raises(PySparkException) as err:
        df.collect()
    assert "Gender" in str(err.value)


def test_strict_long_fails_on_overflow(spark):
    df = _one_col(spark, ["99999999999999999999"]).select(strict_long("v"))
    with pytest.raises(PySparkException):
        df.collect()


def test_diplomat_flag_is_never_null(spark):
    values = ["0000123", "000123", "p0000123", " 0000123", None, "0000", "A123"]
    got = [r[0] for r in _one_col(spark, values).select(diplomat_flag("v")).collect()]
    assert got == [1, 0, 0, 0, 0, 1, 0]


def test_casts_stay_in_generated_code(spark):
    df = _one_col(spark, ["1"]).select(strict_int("v"), lenient_int("v"), diplomat_flag("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None


def test_text_ending_in_a_newline_is_no_integer(spark):
    from civicflow.functions.casts import lenient_int

    rows = spark.createDataFrame([("7",), (" 7 ",), ("7\n",), ("\n7",)], "code string")
    assert [r[0] for r in rows.select(lenient_int("code")).collect()] == [7, 7, None, None]
