"""Readers for the shape tables stored as Parquet.

Each reader takes the folder holding the tables; Spark prunes columns and
pushes filters into the Parquet scan, so a query that needs two columns reads
two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORDS = "shape_records"
LINES = "shape_lines"
SOURCES = "shape_sources"
KINDS = "shape_kinds"
TAG_ALIASES = "shape_tag_aliases"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split but untyped shape records: record_id, msg_seq, source_id, type, the six
    dimension texts, event_time and ingested_at."""
    return read_table(spark, data_dir, RECORDS)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered JSON Lines: file_name, line_no, line, received_at."""
    return read_table(spark, data_dir, LINES)


def read_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SOURCES)


def read_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, KINDS)
