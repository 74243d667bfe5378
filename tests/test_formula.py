import math

import pytest
from pyspark.sql import functions as F

from shapemeter.functions.formula import (
    BinOp, FormulaError, Name, Num, Sqrt, check_formula, compile_formula, parse_formula,
)


def test_precedence_and_associativity():
    assert parse_formula("a - b - c") == BinOp("-", BinOp("-", Name("a"), Name("b")), Name("c"))
    assert parse_formula("a / b * c") == BinOp("*", BinOp("/", Name("a"), Name("b")), Name("c"))
    assert parse_formula("a ^ b ^ c") == BinOp("^", Name("a"), BinOp("^", Name("b"), Name("c")))
    assert parse_formula("2 * a ^ 2") == BinOp("*", Num(2.0), BinOp("^", Name("a"), Num(2.0)))
    assert parse_formula("sqrt((a))") == Sqrt(Name("a"))


@pytest.mark.parametrize("text", ["", "a +", "(a", "a)", "sqrt a", "a $ b", "2 a", "-a", "a ** 2"])
def test_bad_formulas(text):
    with pytest.raises(FormulaError):
        parse_formula(text)


def test_check_formula_names():
    assert check_formula("pi * radius ^ 2", ["radius"]) is None
    assert check_formula("side * 2", ["radius"]) is not None
    assert check_formula(None, ["radius"]) is not None


def evaluate(spark, text, **values):
    tree = parse_formula(text)
    cols = {k: F.lit(float(v)) for k, v in values.items()}
    c = compile_formula(tree, cols)
    row = spark.range(1).select(c.value.alias("v"), c.error.alias("e")).first()
    return row.v, row.e


def test_evaluation_and_errors(spark):
    assert evaluate(spark, "3 * sqrt(3) / 2 * side ^ 2", side=2.0) == (3 * math.sqrt(3) / 2 * 4.0, False)
    assert evaluate(spark, "pi * radius ^ 2", radius=1e200)[1] is True
    assert evaluate(spark, "pi * radius ^ 2", radius=float("inf")) == (float("inf"), False)
    assert evaluate(spark, "a / b", a=1.0, b=0.0)[1] is True
    assert evaluate(spark, "sqrt(a)", a=-1.0)[1] is True
    assert evaluate(spark, "a * b", a=1e200, b=1e200) == (float("inf"), False)
    assert evaluate(spark, "a ^ 3", a=2.0) == (8.0, False)
