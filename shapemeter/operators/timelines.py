"""Joins and windows along time: the latest earlier fact, covering intervals, silences and baselines.

Rows are dealt by their key and a stretch of time, never by the key alone, so a
tag or source with a large share of all rows is worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shapemeter.operators.catalog import BASIC_KIND_NAMES
from shapemeter.operators.reports import sum_area, utc_date
from shapemeter.operators.scoring import score_records, shape_kind
from shapemeter.operators.versions import latest_record_areas

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR


def stretch(at: Column, width: int) -> Column:
    """Number of the stretch of ``width`` microseconds that holds a time."""
    return F.floor(F.unix_micros(at) / F.lit(width))


def latest_before(rows: DataFrame, facts: DataFrame, key: str, at: str, fact: str,
                  width: int = DAY) -> DataFrame:
    """Add ``fact``: of the facts with the row's key, the latest that isn't later than the row.

    ``facts`` has the columns ``key``, ``at`` and ``fact``. Of facts at one time
    the smallest counts. Rows without a key, a time or an earlier fact get null.

    Facts and rows are sorted together within each key and stretch of
    ``width`` microseconds. A stretch that has rows opens with the last fact of
    the stretches before it, found from one row per key and stretch.
    """
    part = stretch(F.col(at), width)
    told = (facts.where(F.col(key).isNotNull() & F.col(at).isNotNull())
            .groupBy(key, at).agg(F.min(fact).alias(fact)).withColumn("__part", part))
    placed = rows.withColumn("__part", F.when(F.col(key).isNotNull(), part))
    known = placed.where(F.col("__part").isNotNull())

    last_told = told.groupBy(key, "__part").agg(F.max(F.struct(at, fact)).alias("__last"))
    parts = (known.select(key, "__part").distinct().withColumn("__last", F.lit(None))
             .unionByName(last_told).groupBy(key, "__part").agg(F.max("__last").alias("__last")))
    earlier = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    opening = parts.select(key, "__part", F.last("__last", ignorenulls=True).over(earlier).alias("__last"))
    opening = opening.where(F.col("__last").isNotNull()).select(
        key, "__part", F.col(f"__last.{at}").alias(at), F.col(f"__last.{fact}").alias(fact))

    both = (known.withColumn("__row", F.lit(True))
            .unionByName(told.unionByName(opening).withColumn("__row", F.lit(False)), allowMissingColumns=True))
    so_far = (Window.partitionBy(key, "__part").orderBy(at, "__row")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = both.withColumn(fact, F.last(fact, ignorenulls=True).over(so_far)).where("__row").drop("__row")
    rest = placed.where(F.col("__part").isNull())
    return joined.unionByName(rest, allowMissingColumns=True).drop("__part")


def areas_as_of_arrival(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Score records with the tag aliases that were approved when each of them arrived.

    ``aliases`` has raw_type, kind and approved_at; tags are compared
    lower-cased. Known kinds are never mapped and a mapped tag is not mapped
    again, so approving an alias changes no record that came before.
    """
    tag = shape_kind(F.col("type"))
    known = F.coalesce(tag.isin(*BASIC_KIND_NAMES), F.lit(True))
    approved = aliases.select(shape_kind(F.col("raw_type")).alias("__tag"), F.col("approved_at").alias("ingested_at"),
                              F.struct("kind", "approved_at").alias("__alias"))
    # Only records with an unknown tag are dealt by tag and day.
    unknown = latest_before(records.where(~known).withColumn("__tag", tag), approved,
                            "__tag", "ingested_at", "__alias")
    rows = records.where(known).unionByName(unknown, allowMissingColumns=True).withColumn(
        "__type", F.coalesce("__alias.kind", "type"))
    return score_records(rows, type_col="__type").select(
        "record_id", "msg_seq", F.col("__alias.approved_at").alias("alias_approved_at"), "kind", "status", "area")


def within_intervals(points: DataFrame, intervals: DataFrame, key: str, at: str, start: str, end: str,
                     width: int = DAY) -> DataFrame:
    """Every point with every interval of its key that it lies inside, both ends excluded.

    An interval is written once for each stretch of ``width`` microseconds that it
    touches, so the join is on key and stretch; times are compared after it.
    """
    covered = intervals.withColumn("__part", F.explode(F.sequence(
        stretch(F.col(start), width), stretch(F.col(end), width))))
    return (points.withColumn("__part", stretch(F.col(at), width)).join(covered, [key, "__part"])
            .where((F.col(at) > F.col(start)) & (F.col(at) < F.col(end))).drop("__part"))


def silences(records: DataFrame, hours: int = 6) -> DataFrame:
    """Times longer than ``hours`` in which a source delivered nothing: silent_since, alert_at, resumed_at.

    A silence that still lasts (resumed_at null) counts once the latest arrival
    of any source is late enough. Two arrivals of one stretch of that length are
    never too far apart, so a source's first and last arrival per stretch are enough.
    """
    width = hours * HOUR
    ends = (records.groupBy("source_id", stretch(F.col("ingested_at"), width).alias("part"))
            .agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("since")))
    clock = F.lit(records.agg(F.max("ingested_at")).first()[0]).cast("timestamp")
    resumed = F.lead("first").over(Window.partitionBy("source_id").orderBy("part"))
    long_ago = F.unix_micros(F.coalesce("resumed_at", clock)) - F.unix_micros("since") > width
    return (ends.where("source_id is not null").withColumn("resumed_at", resumed).where(long_ago)
            .select("source_id", F.col("since").alias("silent_since"),
                    F.timestamp_micros(F.unix_micros("since") + width).alias("alert_at"), "resumed_at"))


def silence_backfill(records: DataFrame, usual_delay: int = HOUR) -> DataFrame:
    """For each silence that ended: the records measured during it that arrived afterwards.

    A record counts in its latest version, if its first version came when the
    source was back and later than the ``usual_delay`` after its measurement.
    """
    ended = silences(records).where("resumed_at is not null").drop("alert_at")
    arrived = records.groupBy("record_id").agg(F.min("ingested_at").alias("first_at"))
    # Records that came within the usual delay can't have made up for anything.
    late = arrived.join(latest_record_areas(records).select("record_id", "source_id", "event_time", "area"), "record_id")
    late = late.where(F.unix_micros("first_at") - F.unix_micros("event_time") > usual_delay)
    found = within_intervals(late, ended, "source_id", "event_time", "silent_since", "resumed_at")
    made_up = found.where("first_at >= resumed_at").groupBy("source_id", "silent_since").agg(
        F.count(F.lit(1)).alias("records"), sum_area().alias("total_area"), F.max("first_at").alias("complete_at"))
    return ended.join(made_up, ["source_id", "silent_since"], "left").select(
        "source_id", "silent_since", "resumed_at", F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("total_area", F.lit(0.0)).alias("total_area"), "complete_at")


def source_area_baseline(latest: DataFrame, days: int = 28) -> DataFrame:
    """Each source's daily area against the median of its own days in the ``days`` calendar days before.

    ``latest`` has one row per record (``latest_record_areas``). Days without
    records neither count nor stretch the period: the frame is a distance in
    days, not a number of rows.
    """
    daily = (latest.where("source_id is not null and event_time is not null")
             .groupBy("source_id", utc_date(F.col("event_time")).alias("day"))
             .agg(F.count(F.lit(1)).alias("records"), sum_area().alias("total_area")))
    before = Window.partitionBy("source_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    areas = F.sort_array(F.collect_list("total_area").over(before))
    n = F.col("base_days")
    middle = (F.get("__areas", F.floor((n - 1) / 2).cast("int")) + F.get("__areas", F.floor(n / 2).cast("int"))) / 2
    # Halving each would keep a sum of two huge areas finite, but an odd middle must stay as it is.
    middle = F.when(n % 2 == 1, F.get("__areas", F.floor(n / 2).cast("int"))).when(n > 0, middle)
    return (daily.withColumn("__areas", areas).withColumn("base_days", F.size("__areas"))
            .withColumn("base_area", middle)
            .select("source_id", "day", "records", "total_area", "base_days", "base_area",
                    F.when(F.col("base_area") != 0, F.col("total_area") / F.col("base_area")).alias("ratio")))
