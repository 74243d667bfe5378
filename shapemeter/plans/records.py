"""Jobs over the shape record feed (``shape_records``).

Each job takes the Spark session and the folder holding the tables and returns
a DataFrame; nothing is computed until the caller acts on it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shapemeter.operators import history, quality, reports, timelines, versions
from shapemeter.operators.catalog import (
    BASIC_KINDS, CIRCLE, EXTENDED_KINDS, RECTANGLE, TRIANGLE, ShapeKind, catalog_from_table,
)
from shapemeter.operators.scoring import score_records
from shapemeter.session import write_table
from shapemeter.sources.tables import (
    TAG_ALIASES, read_kinds, read_records, read_sources, read_table,
)

logger = logging.getLogger("shapemeter")

SCORE_COLUMNS = ("record_id", "msg_seq", "kind", "status", "area")


def scored_records(spark: SparkSession, data_dir: str,
                   catalog: tuple[ShapeKind, ...] = BASIC_KINDS) -> DataFrame:
    return score_records(read_records(spark, data_dir), catalog)


def record_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and area of every record row, repeated rows kept."""
    return scored_records(spark, data_dir).select(*SCORE_COLUMNS)


def extended_shape_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """As record_areas, with square and regular hexagon measured by their side."""
    return scored_records(spark, data_dir, EXTENDED_KINDS).select(*SCORE_COLUMNS)


def custom_shape_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records scored against the catalog table ``shape_kinds`` (fields and formulas per kind)."""
    catalog = catalog_from_table(read_kinds(spark, data_dir))
    return scored_records(spark, data_dir, catalog).select(*SCORE_COLUMNS)


def total_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship figure: total area of all record rows, rows read and rows counted."""
    return reports.total_area(scored_records(spark, data_dir))


def strict_total_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total area of fully valid (ok) records only."""
    return reports.strict_total_area(scored_records(spark, data_dir))


def fail_fast_total(spark: SparkSession, data_dir: str, *,
                    output: str | None = None) -> DataFrame:
    """Total area that stops with an error naming a record that cannot be measured.

    The total is written as a one-row table (to ``output``, or a fresh folder
    under the shared checkpoint folder); the error stops the write, so a
    failing run writes and returns nothing.
    """
    return write_table(reports.fail_fast_total(scored_records(spark, data_dir)),
                       "fail_fast_total", output)


def record_diagnostics(spark: SparkSession, data_dir: str, *,
                       output: str | None = None) -> DataFrame:
    """One row per problem found in a record: reason, field and raw value.

    The diagnostics are written as a Parquet table (to ``output``, or a fresh
    folder under the shared checkpoint folder) and returned from there.
    """
    return write_table(quality.record_diagnostics(read_records(spark, data_dir)),
                       "record_diagnostics", output)


def field_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, numeric and positive checks of every required field of recognized records."""
    return quality.field_checks(read_records(spark, data_dir))


def tag_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw tag with its kind, whether it is recognized and its row count."""
    return quality.tag_classification(read_records(spark, data_dir))


def dimension_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct dimension text with the number it converts to and its cell count."""
    return quality.dimension_parsing(read_records(spark, data_dir))


def triangle_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangle records with numeric base and height, and base*height/2."""
    return quality.formula_areas(read_records(spark, data_dir), TRIANGLE)


def circle_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circle records with a numeric radius whose square does not overflow, and pi*radius^2."""
    return quality.formula_areas(read_records(spark, data_dir), CIRCLE)


def rectangle_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rectangle records with numeric width and height, and width*height."""
    return quality.formula_areas(read_records(spark, data_dir), RECTANGLE)


def shape_perimeters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perimeter of every record whose dimensions fix one (null for triangles)."""
    return quality.perimeters(read_records(spark, data_dir))


def area_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind: rows, outcome counts, total area and mean ok area."""
    return reports.area_by_type(scored_records(spark, data_dir))


def area_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending source: details, counts, total area, bad share and quality rank."""
    return reports.area_by_source(scored_records(spark, data_dir), read_sources(spark, data_dir))


def daily_area_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC measurement date and basic kind: totals and the running total over days."""
    return reports.daily_area_by_type(scored_records(spark, data_dir))


def area_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per basic kind: ok areas by order of magnitude."""
    return reports.area_histogram(scored_records(spark, data_dir))


def area_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of ok areas per basic kind."""
    return reports.area_quantiles(scored_records(spark, data_dir))


def distinct_records_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: rows and approximate distinct record ids."""
    return reports.distinct_records_by_source(read_records(spark, data_dir))


def review_sample_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to twenty random records of each failing status, for review."""
    return reports.review_sample(scored_records(spark, data_dir))


def unknown_tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrecognized kinds with counts and the nearest basic kind."""
    return quality.unknown_tag_report(scored_records(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and arrival date: late, early and undated records."""
    return reports.late_arrival_report(read_records(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once."""
    return versions.repeated_deliveries(read_records(spark, data_dir))


def record_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records sent in several versions: what changed from the first to the latest."""
    return versions.version_changes(read_records(spark, data_dir))


def orphan_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose sender is missing, unknown or retired, per sender."""
    return reports.orphan_source_records(scored_records(spark, data_dir),
                                         read_sources(spark, data_dir))


def latest_record_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every record with its status, area and version count."""
    return versions.latest_record_areas(read_records(spark, data_dir))


def top_largest_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred largest valid shapes, each record once in its latest version."""
    return reports.top_largest(latest_record_areas(spark, data_dir))


def source_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and ingest day: bad share and its change from the previous day."""
    return reports.source_daily_quality(scored_records(spark, data_dir))


def source_kind_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: share of rectangles, triangles, circles and other tags among its records."""
    return reports.source_kind_mix(scored_records(spark, data_dir))


def silent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days on which an active source delivered no records."""
    return reports.silent_sources(read_records(spark, data_dir), read_sources(spark, data_dir))


def daily_area_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measurement date: records and area as known when the day ended, and as known now."""
    return versions.daily_restatement(read_records(spark, data_dir))


def rescored_with_tag_aliases(spark: SparkSession, data_dir: str, *,
                              output: str | None = None) -> DataFrame:
    """Records scored after mapping reviewed tag aliases; the area recovered goes to the job log.

    Written as a Parquet table, like ``record_diagnostics``.
    """
    aliases = read_table(spark, data_dir, TAG_ALIASES)
    rescored = write_table(quality.rescore_with_aliases(read_records(spark, data_dir), aliases),
                           "rescored_with_tag_aliases", output)
    recovered = rescored.where("mapped").agg(reports.sum_area().alias("area")).first()
    logger.info("Area recovered by tag aliases: %s", recovered.area)
    return rescored


def areas_as_of_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records scored with the tag aliases approved by the time each arrived, as reported then."""
    return timelines.areas_as_of_arrival(read_records(spark, data_dir),
                                         read_table(spark, data_dir, TAG_ALIASES))


def silence_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silence of a source: records measured during it that were delivered afterwards."""
    return timelines.silence_backfill(read_records(spark, data_dir))


def source_area_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's daily area against its own preceding 28 calendar days."""
    return timelines.source_area_baseline(latest_record_areas(spark, data_dir))


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area and failures by site, source, kind and day, with all subtotals."""
    return history.area_rollup(scored_records(spark, data_dir), read_sources(spark, data_dir))


def daily_total_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the total of all current records moved from day to day."""
    return history.daily_total_ledger(read_records(spark, data_dir))


def failure_repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and status: failures, those that still stand, and time to repair."""
    return history.failure_repairs(read_records(spark, data_dir))
