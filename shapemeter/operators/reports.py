"""Totals and grouped reports over scored shape records.

Every report groups with an aggregate that combines partial results on the
map side before the shuffle, so a hot kind, source or file (say a third of all
rows) costs one pre-aggregated row per partition, not a third of the data in
one task.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapemeter.functions.numbers import is_finite
from shapemeter.operators.catalog import BASIC_KIND_NAMES
from shapemeter.operators.scoring import COUNTED_STATUSES, NON_POSITIVE, OK

REPORT_LABEL = "Total area: "

# The report's pandas UDF travels to the Python workers by value, so they do
# not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` holds."""
    return F.count(F.when(cond, F.lit(1)))


def sum_area(where: Column | None = None) -> Column:
    """Sum of ``area`` (over rows where ``where`` holds), 0.0 when there is none."""
    area = F.col("area") if where is None else F.when(where, F.col("area"))
    return F.coalesce(F.sum(area), F.lit(0.0))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def measured_total(scored: DataFrame, on_invalid: str = "zero",
                   require_positive: bool = False,
                   named_by: tuple[str, ...] = ("msg_seq",)) -> DataFrame:
    """One row: the total area, rows read and rows whose area entered the sum.

    A row counts when its status is ok, or non_positive unless
    ``require_positive``. Other rows add 0.0 (``on_invalid="zero"``, the
    project's rule), are left out of ``rows`` too (``"drop"``), or stop the
    job with an error naming the row's ``named_by`` columns and status
    (``"fail"``); the error is raised inside the aggregation, on the executors.
    """
    counted = (F.col("status") == OK) if require_positive \
        else F.col("status").isin(*COUNTED_STATUSES)
    if on_invalid == "drop":
        scored = scored.where(counted)
    area = F.when(counted, F.col("area"))
    if on_invalid == "fail":
        area = area.otherwise(F.raise_error(F.concat(
            F.lit("cannot measure record "),
            F.concat_ws(", ", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in named_by]),
            F.lit(": status "), F.col("status"))).cast("double"))
    elif on_invalid not in ("zero", "drop"):
        raise ValueError(f"on_invalid must be zero, drop or fail, not {on_invalid!r}")
    return scored.agg(
        F.coalesce(F.sum(area), F.lit(0.0)).alias("total_area"),
        F.count(F.lit(1)).alias("rows"),
        count_if(counted).alias("n_counted"),
    )


def total_area(scored: DataFrame) -> DataFrame:
    """One row: total area, rows read and rows whose area entered the sum."""
    return measured_total(scored)


def strict_total_area(scored: DataFrame) -> DataFrame:
    """One row: total area of ok records only, with ok and rejected counts."""
    totals = measured_total(scored, require_positive=True)
    return totals.select("total_area", F.col("n_counted").alias("n_ok"),
                         (F.col("rows") - F.col("n_counted")).alias("n_rejected"))


def fail_fast_total(scored: DataFrame) -> DataFrame:
    """One row: the total area, or an error at the first record that cannot be measured."""
    return measured_total(scored, on_invalid="fail").select("total_area")


@F.pandas_udf(T.StringType())
def _two_decimals(values: pd.Series) -> pd.Series:
    # Rounds the exact binary value, half to even; nan, inf and -inf as words.
    return values.map(lambda v: f"{v:.2f}")


def format_report(total: Column) -> Column:
    """``Total area: `` and the total to two decimals, no thousands separator.

    Formatting is done by Python's own float formatting, which rounds the
    exact binary value; it runs once, on the one-row total.
    """
    return F.concat(F.lit(REPORT_LABEL), _two_decimals(total))


def total_area_report(scored_lines: DataFrame) -> DataFrame:
    """One row: total area of all scored lines and its report line."""
    totals = scored_lines.agg(sum_area().alias("total_area"))
    return totals.select("total_area", format_report(F.col("total_area")).alias("report"))


def measured_report(scored_lines: DataFrame, on_invalid: str = "zero",
                    require_positive: bool = False) -> DataFrame:
    """One row: non-blank lines, lines counted, their total area and its report line.

    The choices are those of ``measured_total``; an error names the line's
    file, number and status.
    """
    totals = measured_total(scored_lines, on_invalid, require_positive, ("file_name", "line_no"))
    return totals.select(F.col("rows").alias("lines"), "n_counted", "total_area",
                         format_report(F.col("total_area")).alias("report"))


def area_by_type(scored: DataFrame) -> DataFrame:
    """Per kind (null kind included): counts by outcome, total area and mean ok area."""
    is_ok = F.col("status") == OK
    return scored.groupBy("kind").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(is_ok).alias("n_ok"),
        count_if(F.col("status") == NON_POSITIVE).alias("n_non_positive"),
        count_if(~F.col("status").isin(*COUNTED_STATUSES)).alias("n_failed"),
        sum_area().alias("total_area"),
        F.avg(F.when(is_ok, F.col("area"))).alias("mean_ok_area"),
    )


def area_by_source(scored: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source id found in either table: details, counts, area, bad share and quality rank.

    Records are aggregated per source before the join, so the join sees one
    row per source on each side.
    """
    per_source = scored.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("status") == OK).alias("n_ok"),
        count_if(F.col("status") == NON_POSITIVE).alias("n_non_positive"),
        sum_area().alias("total_area"),
    )
    info = sources.select("source_id", "source_name", "source_kind", F.lit(True).alias("known"))
    joined = per_source.join(info, on="source_id", how="full_outer")
    rows = F.coalesce(F.col("rows"), F.lit(0))
    out = joined.select(
        "source_id", "source_name", "source_kind",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        rows.alias("rows"),
        F.coalesce(F.col("n_ok"), F.lit(0)).alias("n_ok"),
        F.coalesce(F.col("n_non_positive"), F.lit(0)).alias("n_non_positive"),
        F.coalesce(F.col("total_area"), F.lit(0.0)).alias("total_area"),
    ).withColumn(
        "bad_share",
        F.when(F.col("rows") > 0,
               (F.col("rows") - F.col("n_ok") - F.col("n_non_positive")) / F.col("rows")),
    )
    # One row per source: ranking them in a single partition is cheap.
    w = Window.orderBy(F.col("rows") == 0, "bad_share")
    return out.withColumn(
        "quality_rank", F.when(F.col("rows") > 0, F.rank().over(w)).cast("int")
    )


def daily_area_by_type(scored: DataFrame) -> DataFrame:
    """Per UTC measurement date and basic kind: rows, ok rows, area and the running total."""
    daily = (
        scored.where(F.col("event_time").isNotNull() & F.col("kind").isin(*BASIC_KIND_NAMES))
        .groupBy(utc_date(F.col("event_time")).alias("event_date"), "kind")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            count_if(F.col("status") == OK).alias("n_ok"),
            sum_area().alias("total_area"),
        )
    )
    w = Window.partitionBy("kind").orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_area", F.sum("total_area").over(w))


def area_histogram(scored: DataFrame) -> DataFrame:
    """Per basic kind and order of magnitude b (10^b <= area < 10^(b+1)) of ok, finite, positive areas."""
    area = F.col("area")
    guess = F.floor(F.log10(area))
    bucket = (
        F.when(F.pow(F.lit(10.0), guess) > area, guess - 1)
        .when(F.pow(F.lit(10.0), guess + 1) <= area, guess + 1)
        .otherwise(guess)
    )
    return (
        scored.where((F.col("status") == OK) & is_finite(area) & (area > 0)
                     & F.col("kind").isin(*BASIC_KIND_NAMES))
        .groupBy("kind", bucket.cast("int").alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(area).alias("total_area"),
            F.min(area).alias("min_area"),
            F.max(area).alias("max_area"),
        )
    )


def area_quantiles(scored: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate p50, p90, p99 of ok, finite areas per basic kind, with exact counts.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    partial on every partition; the rank error is at most n / accuracy, a
    tenth of the 1% of n that the report allows.
    """
    q = F.percentile_approx("area", [0.5, 0.9, 0.99], accuracy)
    return (
        scored.where((F.col("status") == OK) & is_finite(F.col("area"))
                     & F.col("kind").isin(*BASIC_KIND_NAMES))
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("kind", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def distinct_records_by_source(records: DataFrame, log_buckets: int = 16) -> DataFrame:
    """Per source (null as one group): exact rows and a sketch's estimate of distinct record ids.

    A HyperLogLog sketch of 2^16 buckets has a standard error near 0.4%, and
    counts small groups exactly from their list of hashes. Only sketches cross
    the shuffle.
    """
    return records.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("record_id", log_buckets)), F.lit(0))
        .alias("distinct_records"),
    )


def top_largest(latest: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` largest ok areas (NaN excluded), ties by smaller record id, ranked 1..n.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n and one merge of
    n rows per partition, never a full sort.
    """
    top = (
        latest.where((F.col("status") == OK) & ~F.isnan("area"))
        .orderBy(F.col("area").desc(), F.col("record_id").asc())
        .limit(n)
    )
    w = Window.orderBy(F.col("area").desc(), F.col("record_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "record_id", "source_id", "kind", "area"
    )


def review_sample(scored: DataFrame, per_status: int = 20, seed: int | None = None) -> DataFrame:
    """Up to ``per_status`` random rows of each status other than ok.

    Each row gets a random key and the smallest keys per status are kept.
    Spark limits every partition to its own top rows per status before the
    shuffle, so a status holding a third of the data moves only
    ``per_status`` rows per partition.
    """
    key = F.rand(seed) if seed is not None else F.rand()
    w = Window.partitionBy("status").orderBy("__key")
    return (
        scored.where(F.col("status") != OK)
        .withColumn("__key", key)
        .withColumn("__n", F.row_number().over(w))
        .where(F.col("__n") <= per_status)
        .select("status", "record_id", "msg_seq", "type", "width", "height", "base", "radius")
    )


def late_arrival_report(records: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per source and UTC arrival date: rows, missing event times, late and early arrivals, max delay."""
    delay = (F.unix_micros("ingested_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return records.groupBy("source_id", utc_date(F.col("ingested_at")).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("event_time").isNull()).alias("null_event"),
        count_if(delay > late_after_seconds).alias("late"),
        count_if(delay < 0).alias("early"),
        F.max(delay).alias("max_delay_seconds"),
    )


def orphan_source_records(scored: DataFrame, sources: DataFrame) -> DataFrame:
    """Records whose source is null, unknown or inactive, counted and measured per source."""
    per_source = scored.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("rows"), sum_area().alias("total_area"))
    info = sources.select("source_id", "active")
    joined = per_source.join(info, on="source_id", how="left")
    reason = (
        F.when(F.col("source_id").isNull(), "null_source")
        .when(F.col("active").isNull(), "unknown_source")
        .when(~F.col("active"), "inactive_source")
    )
    return (
        joined.select(reason.alias("reason"), "source_id", "rows", "total_area")
        .where(F.col("reason").isNotNull())
    )


def silent_sources(records: DataFrame, sources: DataFrame) -> DataFrame:
    """Unbroken runs of days on which an active source delivered nothing.

    Days run from the first to the last UTC ingest date of all records, and
    for each source from its creation on. Records are reduced to one row per
    source and day first; only the first and last day come to the driver.
    """
    delivered = records.select("source_id", utc_date(F.col("ingested_at")).alias("day")).distinct()
    period = delivered.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    first, last = (F.lit(period[c]).cast("date") for c in ("first", "last"))
    start = F.greatest(first, utc_date(F.col("created_at")))
    expected = (sources.where(F.col("active") & (start <= last))
                .select("source_id", "source_name", F.explode(F.sequence(start, last)).alias("day")))
    silent = expected.join(delivered, ["source_id", "day"], "left_anti")
    # Days of one run keep the same distance to their rank.
    rank = F.row_number().over(Window.partitionBy("source_id").orderBy("day"))
    return (
        silent.withColumn("__run", F.date_sub("day", rank))
        .groupBy("source_id", "source_name", "__run")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
             F.count(F.lit(1)).cast("int").alias("days"))
        .select("source_id", "source_name", "first_day", "last_day", "days",
                (F.col("last_day") == last).alias("ongoing"))
    )


def source_daily_quality(scored: DataFrame) -> DataFrame:
    """Per source and UTC ingest date: rows, failed rows, bad share and its change from the
    source's previous ingest date, to alert on a sender whose feed degrades.

    Rows are aggregated per (source, day) first; the day-to-day comparison is
    a window over those few rows per source.
    """
    daily = scored.groupBy("source_id", utc_date(F.col("ingested_at")).alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(~F.col("status").isin(*COUNTED_STATUSES)).alias("n_failed"),
    ).withColumn("bad_share", F.col("n_failed") / F.col("rows"))
    w = Window.partitionBy("source_id").orderBy("ingest_date")
    return daily.withColumn("prev_bad_share", F.lag("bad_share").over(w)).withColumn(
        "bad_share_change", F.col("bad_share") - F.col("prev_bad_share"))


def source_kind_mix(scored: DataFrame) -> DataFrame:
    """Per source: rows and the share of rows of each basic kind and of everything else.

    The pivot values are fixed, so Spark needs no extra pass to find them.
    """
    kind = F.when(F.col("kind").isin(*BASIC_KIND_NAMES), F.col("kind")).otherwise(F.lit("other"))
    counts = (
        scored.withColumn("__kind", kind)
        .groupBy("source_id")
        .pivot("__kind", [*BASIC_KIND_NAMES, "other"])
        .agg(F.count(F.lit(1)))
    )
    names = [*BASIC_KIND_NAMES, "other"]
    rows = sum((F.coalesce(F.col(k), F.lit(0)) for k in names), F.lit(0))
    return counts.select(
        "source_id", rows.alias("rows"),
        *[(F.coalesce(F.col(k), F.lit(0)) / rows).alias(f"{k}_share") for k in names],
    )
