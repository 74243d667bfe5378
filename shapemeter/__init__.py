"""Measuring shape records at scale with Spark.

Shape records (rectangles, triangles, circles and user-defined kinds) arrive
as JSON Lines or as split text fields. This package checks every record,
computes areas and perimeters, reports totals and data quality, and keeps
results current in batch, incremental and streaming jobs, all as Spark
DataFrame plans.

The most used pieces::

    from shapemeter import score_records, scan_lines, parse_number, ShapeKind
"""

from shapemeter.functions.numbers import parse_number
from shapemeter.operators.catalog import BASIC_KINDS, EXTENDED_KINDS, ShapeKind
from shapemeter.operators.scoring import score_records

__version__ = "0.1.0"

__all__ = [
    "BASIC_KINDS", "EXTENDED_KINDS", "ShapeKind", "parse_number",
    "score_records",
]
