"""Versions and repeated deliveries of shape records.

A message (``msg_seq``) may be delivered more than once; its copies are
identical. A record (``record_id``) may be sent again as a corrected version
under a new ``msg_seq``; the latest version has the greatest
``(ingested_at, msg_seq)``.

Versions are picked with ``max``/``min`` over structs, which Spark aggregates
partially on every partition before the shuffle. A record or message that is
repeated very often therefore never gathers all its copies in one task, as a
window over the record would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shapemeter.operators.catalog import BASIC_KINDS, DIMENSION_FIELDS, ShapeKind, catalog_fields
from shapemeter.operators.reports import count_if, sum_area, utc_date
from shapemeter.operators.scoring import score_columns, score_records, with_parsed_fields

RAW_RECORD_FIELDS = ("type",) + DIMENSION_FIELDS


def _version_struct(df: DataFrame, extra: tuple[str, ...]):
    cols = ["ingested_at", "msg_seq", *extra]
    return F.struct(*[F.col(c) for c in cols if c in df.columns])


def latest_versions(records: DataFrame, count_versions: bool = True) -> DataFrame:
    """One row per record_id: the raw fields of its latest version (and its version count)."""
    payload = ("source_id", "event_time", *RAW_RECORD_FIELDS)
    aggs = [F.max(_version_struct(records, payload)).alias("v")]
    if count_versions:
        aggs.append(F.count_distinct("msg_seq").alias("versions"))
    latest = records.groupBy("record_id").agg(*aggs)
    return latest.select("record_id", "v.*", *(["versions"] if count_versions else []))


def latest_record_areas(records: DataFrame, catalog: tuple[ShapeKind, ...] = BASIC_KINDS) -> DataFrame:
    """Current state of every record: latest version scored, with its version count."""
    names = catalog_fields(catalog)
    raw = {f: F.col(f) for f in names}
    latest, parsed, _ = with_parsed_fields(latest_versions(records), raw, names)
    score = score_columns(F.col("type"), raw, catalog, parsed)
    return latest.select(
        "record_id", "msg_seq", "source_id",
        score.kind.alias("kind"), score.status.alias("status"), score.area.alias("area"),
        "event_time", "ingested_at", "versions",
    )


def version_changes(records: DataFrame, catalog: tuple[ShapeKind, ...] = BASIC_KINDS) -> DataFrame:
    """Records with two or more versions: kind, status and area of the first and last version.

    Only the two chosen versions are scored, after the aggregation.
    """
    versions = (
        records.groupBy("record_id")
        .agg(
            F.count_distinct("msg_seq").alias("versions"),
            F.min(_version_struct(records, RAW_RECORD_FIELDS)).alias("first"),
            F.max(_version_struct(records, RAW_RECORD_FIELDS)).alias("last"),
        )
        .where(F.col("versions") >= 2)
    )
    names = catalog_fields(catalog)
    first_raw = {f: F.col(f"first.{f}") for f in names}
    last_raw = {f: F.col(f"last.{f}") for f in names}
    versions, first_parsed, _ = with_parsed_fields(versions, first_raw, names, "__first_")
    versions, last_parsed, _ = with_parsed_fields(versions, last_raw, names, "__last_")
    first = score_columns(F.col("first.type"), first_raw, catalog, first_parsed)
    last = score_columns(F.col("last.type"), last_raw, catalog, last_parsed)
    out = versions.select(
        "record_id", "versions",
        first.kind.alias("first_kind"), last.kind.alias("last_kind"),
        first.status.alias("first_status"), last.status.alias("last_status"),
        first.area.alias("first_area"), last.area.alias("last_area"),
    )
    # Null equals null; in Spark, NaN also equals NaN.
    same = (
        F.col("first_kind").eqNullSafe(F.col("last_kind"))
        & F.col("first_status").eqNullSafe(F.col("last_status"))
        & F.col("first_area").eqNullSafe(F.col("last_area"))
    )
    return out.withColumn("changed", ~same)


def daily_restatement(records: DataFrame, catalog: tuple[ShapeKind, ...] = BASIC_KINDS) -> DataFrame:
    """Per UTC measurement date: records and area as known when the day ended, and as known now.

    What is known of a record at the end of a day is the last version
    received by then, so only the last version of each record and ingest day
    is kept, and it holds until the record's next ingest day.
    """
    day = utc_date(F.col("ingested_at"))
    last = (records.groupBy("record_id", day.alias("from_day"))
            .agg(F.max(_version_struct(records, ("event_time", *RAW_RECORD_FIELDS))).alias("v")))
    until = F.lead("from_day").over(Window.partitionBy("record_id").orderBy("from_day"))
    held = last.withColumn("until", until).select(
        "from_day", "until", "v.*", utc_date(F.col("v.event_time")).alias("event_date"))
    current = F.col("until").isNull()
    reported = (F.col("from_day") <= F.col("event_date")) & (current | (F.col("event_date") < F.col("until")))
    flagged = held.withColumns({"current": current, "reported": reported}).where(
        F.col("event_date").isNotNull() & (F.col("current") | F.col("reported")))
    return score_records(flagged, catalog).groupBy("event_date").agg(
        count_if(F.col("reported")).alias("reported_records"),
        sum_area(F.col("reported")).alias("reported_area"),
        count_if(F.col("current")).alias("current_records"),
        sum_area(F.col("current")).alias("current_area"),
    )


def repeated_deliveries(records: DataFrame) -> DataFrame:
    """Messages delivered more than once, with their copy count."""
    return (
        records.groupBy("msg_seq")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.any_value("record_id").alias("record_id"),
            F.any_value("source_id").alias("source_id"),
        )
        .where(F.col("copies") > 1)
        .select("msg_seq", "record_id", "source_id", "copies")
    )
