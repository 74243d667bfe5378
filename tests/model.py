"""A plain-Python statement of the scoring rules, used to check the Spark jobs.

It reads numbers with Python's own ``float()``, evaluates formulas with
Python arithmetic (where an overflowing power raises), and walks records one
at a time. It is slow and only meant for small test tables.
"""

from __future__ import annotations

import math

BASIC = {
    "rectangle": (("width", "height"), lambda v: v["width"] * v["height"]),
    "triangle": (("base", "height"), lambda v: v["base"] * v["height"] / 2),
    "circle": (("radius",), lambda v: math.pi * v["radius"] ** 2),
}
EXTENDED = {
    **BASIC,
    "square": (("side",), lambda v: v["side"] ** 2),
    "hexagon": (("side",), lambda v: 3 * math.sqrt(3) / 2 * v["side"] ** 2),
}

# The catalog table's seven kinds.
CATALOG = {
    **EXTENDED,
    "parallelogram": (("base", "height"), lambda v: v["base"] * v["height"]),
    "semicircle": (("radius",), lambda v: math.pi * v["radius"] ** 2 / 2),
}


def to_number(text):
    if text is None:
        return None
    try:
        return float(text)
    except ValueError:
        return None


def score(type_, fields, kinds=BASIC):
    """(kind, status, area, deciding field) of one record."""
    if type_ is None:
        return None, "missing_type", 0.0, None
    kind = type_.lower()
    if kind not in kinds:
        return kind, "unknown_type", 0.0, None
    names, formula = kinds[kind]
    values = {}
    for f in names:
        raw = fields.get(f)
        if raw is None:
            return kind, "missing_field", 0.0, f
        v = to_number(raw)
        if v is None:
            return kind, "non_numeric", 0.0, f
        values[f] = v
    try:
        area = formula(values)
    except (OverflowError, ZeroDivisionError, ValueError):
        return kind, "math_error", 0.0, names[0]
    status = "non_positive" if any(values[f] <= 0 for f in names) else "ok"
    return kind, status, area, None


def same_float(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def close_float(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
