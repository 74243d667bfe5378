"""Sums of areas that can be taken back without a trace.

Subtracting a double from a sum of doubles leaves a rounding error, and a NaN or
an infinity can't be subtracted at all. Here a finite area is kept as a whole
number of units of its own order of magnitude, and whole numbers add up
exactly. NaNs and infinities are counted.

``summed`` gives one row per group and order of magnitude, ``merged`` adds such
rows up, and ``total`` turns a group's rows into one double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapemeter.functions.numbers import is_finite

_BITS = 53  # precision of a double


def _scaled(value: Column, bits: Column) -> Column:
    """``value`` times two to the power of ``bits``, in two steps that cannot overflow early."""
    half = F.floor(bits / 2)
    return value * F.pow(F.lit(2.0), half) * F.pow(F.lit(2.0), bits - half)


def summed(rows: DataFrame, keys: list[str], area: str = "area", times: str | None = None,
           counts: tuple[str, ...] = ()) -> DataFrame:
    """Per group and order of magnitude: units, the numbers of NaNs and infinities, and summed ``counts``.

    ``times`` names a column with how often a row counts: -1 takes it back.
    """
    value, n = F.col(area), F.col(times) if times else F.lit(1)
    order = F.when(is_finite(value) & (value != 0), F.floor(F.log2(F.abs(value))).cast("int"))
    units = _scaled(value, F.lit(_BITS) - order).cast("decimal(20,0)")
    return rows.groupBy(*keys, order.alias("magnitude")).agg(
        F.sum(F.coalesce(units, F.lit(0)) * n.cast("decimal(1,0)")).cast("decimal(38,0)").alias("units"),
        F.sum(F.when(F.isnan(value), n).otherwise(0)).alias("nans"),
        F.sum(F.when(value == float("inf"), n).otherwise(0)).alias("infinities"),
        F.sum(F.when(value == float("-inf"), n).otherwise(0)).alias("minus_infinities"),
        *[F.sum(F.col(c).cast("long") * n).alias(c) for c in counts])


def merged(sums: DataFrame, keys: list[str], counts: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``summed`` added up."""
    return sums.groupBy(*keys, "magnitude").agg(
        F.sum("units").cast("decimal(38,0)").alias("units"),
        *[F.sum(c).alias(c) for c in ("nans", "infinities", "minus_infinities", *counts)])


def total() -> Column:
    """The sum of a group's rows of ``merged``, as an aggregate; 0.0 for no area."""
    above, below = F.sum("infinities") > 0, F.sum("minus_infinities") > 0
    finite = F.sum(_scaled(F.col("units").cast("double"), F.col("magnitude") - _BITS))
    return (F.when((F.sum("nans") > 0) | (above & below), float("nan"))
            .when(above, float("inf")).when(below, float("-inf"))
            .otherwise(F.coalesce(finite, F.lit(0.0))))
