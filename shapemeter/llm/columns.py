"""Column helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words are runs of anything but these: space, tab, line feed, vertical tab,
# form feed and carriage return.
BLANKS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_of(df: DataFrame, column: str) -> Column:
    """The column's text, a null counting as empty."""
    return F.coalesce(df[column].cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def running_total(df: DataFrame, group: list[str], bucket: str, order: list[str],
                  value: str, output: str) -> DataFrame:
    """Add the sum of ``value`` over the group's rows that sort before each row.

    ``bucket`` must not decrease along ``order`` within a group. Totals are
    first taken per (group, bucket) and carried over the buckets, then rows
    are ranked inside their own bucket only, so a group that holds a large
    share of the table is worked on by as many tasks as it has buckets.
    """
    keys = [*group, bucket]
    carry = (df.groupBy(*keys).agg(F.sum(value).alias("__sum"))
             .withColumn("__carry", F.coalesce(
                 F.sum("__sum").over(Window.partitionBy(*group).orderBy(bucket)
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], "__carry"))
    inside = F.coalesce(
        F.sum(value).over(Window.partitionBy(*keys).orderBy(*order)
                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"__k{i}"))
    return (df.withColumn("__inside", inside).join(carry, same)
            .withColumn(output, F.col("__inside") + F.col("__carry"))
            .drop("__inside", "__carry", *[f"__k{i}" for i in range(len(keys))]))
