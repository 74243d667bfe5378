"""Compare two states of a keyed table by checksums, and repair one from the other.

Keys are dealt into buckets. A bucket's checksum doesn't depend on the order of
its rows, so equal buckets are recognized from one row each and only the others
are compared record by record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARED = ("msg_seq", "source_id", "kind", "status", "area")
BUCKETS = 65_536


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def _checksums(table: DataFrame, key: str, columns: tuple[str, ...], buckets: int) -> DataFrame:
    # A null is hashed like a missing column, so each value is hashed with its place.
    row = F.xxhash64(key, *[F.struct(F.lit(i), F.col(c)) for i, c in enumerate(columns)])
    return table.groupBy(_bucket(key, buckets).alias("__bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(20,0)")).alias("checksum"))


def differing_buckets(stored: DataFrame, fresh: DataFrame, key: str = "record_id",
                      columns: tuple[str, ...] = COMPARED, buckets: int = BUCKETS) -> DataFrame:
    """(__bucket): buckets of keys whose rows aren't the same in both tables."""
    left, right = (_checksums(t, key, columns, buckets) for t in (stored, fresh))
    # Equal buckets cancel out, so each table is summed once.
    both = left.unionByName(right.select("__bucket", (-F.col("rows")).alias("rows"),
                                         (-F.col("checksum")).alias("checksum")))
    sums = both.groupBy("__bucket").agg(F.sum("rows").alias("rows"), F.sum("checksum").alias("checksum"))
    return sums.where("rows <> 0 or checksum <> 0").select("__bucket")


def table_differences(stored: DataFrame, fresh: DataFrame, key: str = "record_id",
                      columns: tuple[str, ...] = COMPARED, buckets: int = BUCKETS) -> DataFrame:
    """Keys that only one table holds, or whose ``columns`` differ, with both rows as structs.

    problem is missing (only in ``fresh``), surplus (only in ``stored``) or
    different. Null equals null and NaN equals NaN. Each key must be unique in
    each table; keys are never null.
    """
    # One number per differing bucket stays small at any table size, so every task gets them all and
    # only rows of those buckets are shuffled. Without the shuffle, tables computed by key would be
    # joined in the tasks that compute them, which would then hold the rows of both.
    suspects = F.broadcast(differing_buckets(stored, fresh, key, columns, buckets))
    sides = []
    for name, table in (("stored", stored), ("fresh", fresh)):
        side = table.select(key, F.struct(*columns).alias(name), _bucket(key, buckets).alias("__bucket"))
        sides.append(side.join(suspects, "__bucket").repartition("__bucket", key))
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"stored.{c}").eqNullSafe(F.col(f"fresh.{c}"))
    problem = (F.when(F.col("stored").isNull(), "missing").when(F.col("fresh").isNull(), "surplus")
               .when(~same, "different"))
    return (sides[0].join(sides[1], ["__bucket", key], "full_outer").withColumn("problem", problem)
            .where("problem is not null").select(key, "problem", "stored", "fresh"))


def repaired(stored: DataFrame, fresh: DataFrame, differences: DataFrame, key: str = "record_id") -> DataFrame:
    """``stored`` with missing rows added, different ones replaced and surplus ones removed."""
    wrong = differences.select(key)
    right = fresh.join(wrong, key, "left_semi")
    return stored.join(wrong, key, "left_anti").unionByName(right)


def record_differences(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The differences of two record-area tables, with both sides' version, status and area."""
    found = table_differences(stored, fresh)
    return found.select("record_id", "problem", *[
        F.col(f"{side}.{c}").alias(f"{side}_{c}")
        for c in ("msg_seq", "status", "area") for side in ("stored", "fresh")])
