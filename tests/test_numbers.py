import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shapemeter.functions.numbers import parse_number
from tests.model import to_number

TRICKY = [
    "5", " 5 ", "\t52\n", " \xa040\n", "　5　", "+6", "-0", "0", "1_000", "1__0", "_1", "1_",
    "1_0.0_1", "1e1_0", "1_e5", ".5", "5.", ".", "-.5", "1.e5", ".e5", "1e", "e5", "1E+05",
    "4.5e2", "nan", "NaN", "-nan", "+NaN", "inf", "-inf", "+Infinity", "iNfInItY", "infinit",
    "0x10", "3d", "7f", "1,5", "4/3", "12cm", "n/a", "", " ", "five", "１２", "٣.٥", "\U0001D7D8",
    "​5", "5​", "\x1c5", "\x855", "1" + "0" * 400, "1e400", "-1e400", "1e-400",
    "0000089", "+-5", "--5", "5-", "1.2.3", "²", "1 000",
]


def spark_numbers(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    p = parse_number(F.col("t"))
    rows = df.select("i", p.numeric.alias("n"), p.value.alias("v")).collect()
    return {r.i: (r.n, r.v) for r in rows}


def check(texts, got):
    for i, t in enumerate(texts):
        want = to_number(t)
        numeric, value = got[i]
        assert numeric == (want is not None), t
        if want is None:
            assert value is None, t
        elif math.isnan(want):
            assert math.isnan(value), t
        else:
            assert value == want and math.copysign(1, value) == math.copysign(1, want), t


def test_tricky_texts_follow_python_float(spark):
    check(TRICKY, spark_numbers(spark, TRICKY))


def test_null_is_not_numeric(spark):
    got = spark_numbers(spark, [None])
    assert got[0] == (False, None)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789_.eE+-nNaAiIfFtTy \t\xa0١", max_size=8),
                min_size=1, max_size=40))
def test_random_texts_follow_python_float(spark, texts):
    check(texts, spark_numbers(spark, texts))
