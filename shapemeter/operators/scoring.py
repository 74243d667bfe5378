"""Status and area of every shape record, as Column expressions.

A record gets the first matching case:

=============  ==============================================  ==============
status         case                                            area
=============  ==============================================  ==============
missing_type   the tag is null                                 0.0
unknown_type   the lower-cased tag is not a catalog kind       0.0
missing_field  the first failing required field is null        0.0
non_numeric    the first failing required field is not a number 0.0
math_error     the formula raises (e.g. a finite radius whose  0.0
               square overflows)
non_positive   some required field is <= 0                     the formula
ok             everything else (NaN is not <= 0)               the formula
=============  ==============================================  ==============

Zero and negative dimensions are reported but still measured, so a rectangle
of -2 by 4 counts -8. Fields a kind does not use are ignored, and ``diameter``
never stands in for ``radius``.

All of it compiles to one CASE expression per output column; nothing leaves
the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapemeter.functions.formula import compile_formula
from shapemeter.functions.numbers import ParsedNumber, number_value, parse_number
from shapemeter.operators.catalog import BASIC_KINDS, ShapeKind, catalog_fields

OK = "ok"
NON_POSITIVE = "non_positive"
MALFORMED = "malformed"
MISSING_TYPE = "missing_type"
UNKNOWN_TYPE = "unknown_type"
MISSING_FIELD = "missing_field"
NON_NUMERIC = "non_numeric"
MATH_ERROR = "math_error"

# Statuses whose area enters a total.
COUNTED_STATUSES = (OK, NON_POSITIVE)
# Every status a delivered line can get, in report order.
LINE_STATUSES = (
    OK, NON_POSITIVE, MALFORMED, MISSING_TYPE, UNKNOWN_TYPE, MISSING_FIELD, NON_NUMERIC, MATH_ERROR,
)


def shape_kind(type_col: Column) -> Column:
    """The tag lower-cased by Unicode rules, nothing trimmed; null stays null."""
    return F.lower(type_col)


class Score(NamedTuple):
    """Columns describing how one record was scored."""

    kind: Column
    status: Column
    area: Column
    field: Column  # the field that decided a field-level failure, else null


class _KindParts(NamedTuple):
    status: Column
    field: Column
    valid: Column
    area: Column


def _kind_parts(kind: ShapeKind, raw: Mapping[str, Column],
                parsed: Mapping[str, ParsedNumber]) -> _KindParts:
    compiled = compile_formula(kind.area_tree, {f: parsed[f].value for f in kind.fields})
    status = None
    deciding = None
    for f in kind.fields:
        missing = raw[f].isNull()
        bad = ~parsed[f].numeric
        status = (F.when(missing, MISSING_FIELD) if status is None
                  else status.when(missing, MISSING_FIELD)).when(bad, NON_NUMERIC)
        deciding = (F.when(missing | bad, f) if deciding is None
                    else deciding.when(missing | bad, f))
    non_positive = F.lit(False)
    for f in kind.fields:
        non_positive = non_positive | F.coalesce(parsed[f].value <= 0, F.lit(False))
    status = status.when(compiled.error, MATH_ERROR).when(non_positive, NON_POSITIVE).otherwise(OK)
    deciding = deciding.when(compiled.error, kind.fields[0])
    valid = F.lit(True)
    for f in kind.fields:
        valid = valid & parsed[f].numeric
    valid = valid & ~compiled.error
    return _KindParts(status, deciding, valid, compiled.value)


def parse_fields(raw: Mapping[str, Column], names) -> dict[str, ParsedNumber]:
    return {f: parse_number(raw[f]) for f in names}


def with_parsed_fields(df: DataFrame, raw: Mapping[str, Column], names,
                       prefix: str = "__") -> tuple[DataFrame, dict[str, ParsedNumber], list[str]]:
    """Read each field as a number once, into helper columns of ``df``.

    Scoring refers to a field's number many times. The numbers are
    produced by ``inline`` of a one-element array, which yields exactly one
    row per input row and acts as a binding: Catalyst cannot push a filter
    on the scores below it, so a filter such as ``status = 'ok'`` refers
    to the bound numbers instead of repeating the whole text parser.
    Returns the widened DataFrame, the parsed columns and the helper names.
    """
    cols = [number_value(raw[f]).alias(f"{prefix}val_{f}") for f in names]
    parsed = {f: ParsedNumber(F.col(f"{prefix}val_{f}").isNotNull(), F.col(f"{prefix}val_{f}"))
              for f in names}
    if not cols:
        return df, parsed, []
    wide = df.select("*", F.inline(F.array(F.struct(*cols))))
    return wide, parsed, [f"{prefix}val_{f}" for f in names]


def score_columns(type_col: Column, raw: Mapping[str, Column],
                  catalog: tuple[ShapeKind, ...] = BASIC_KINDS,
                  parsed: Mapping[str, ParsedNumber] | None = None) -> Score:
    """Score records given their tag and raw (text) dimension columns."""
    names = catalog_fields(catalog)
    if parsed is None:
        parsed = parse_fields(raw, names)
    kind = shape_kind(type_col)
    status = F.when(type_col.isNull(), MISSING_TYPE)
    field = F.when(type_col.isNull(), F.lit(None).cast("string"))
    area = F.when(type_col.isNull(), F.lit(0.0))
    for k in catalog:
        parts = _kind_parts(k, raw, parsed)
        is_kind = kind == k.name
        status = status.when(is_kind, parts.status)
        field = field.when(is_kind, parts.field)
        area = area.when(is_kind & parts.valid, parts.area)
    status = status.otherwise(UNKNOWN_TYPE)
    area = area.otherwise(F.lit(0.0))
    return Score(kind, status, area, field)


def score_records(df: DataFrame, catalog: tuple[ShapeKind, ...] = BASIC_KINDS,
                  type_col: str = "type") -> DataFrame:
    """Add ``kind``, ``status`` and ``area`` to a DataFrame of raw shape records.

    Dimension columns the catalog needs but the input lacks count as absent.
    """
    names = catalog_fields(catalog)
    raw = {f: (F.col(f) if f in df.columns else F.lit(None).cast("string")) for f in names}
    wide, parsed, helpers = with_parsed_fields(df, raw, names)
    score = score_columns(F.col(type_col), raw, catalog, parsed)
    return wide.withColumns(
        {"kind": score.kind, "status": score.status, "area": score.area}).drop(*helpers)


def perimeter_column(type_col: Column, parsed: Mapping[str, ParsedNumber], status: Column,
                     catalog: tuple[ShapeKind, ...] = BASIC_KINDS) -> Column:
    """Perimeter where the status is ok or non_positive and the kind's fields fix one."""
    kind = shape_kind(type_col)
    out = None
    for k in catalog:
        if k.perimeter_tree is None:
            continue
        compiled = compile_formula(k.perimeter_tree, {f: parsed[f].value for f in k.fields})
        cond = (kind == k.name) & status.isin(*COUNTED_STATUSES) & ~compiled.error
        out = F.when(cond, compiled.value) if out is None else out.when(cond, compiled.value)
    if out is None:
        return F.lit(None).cast("double")
    return out.otherwise(F.lit(None).cast("double"))
