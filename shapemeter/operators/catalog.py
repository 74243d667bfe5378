"""Shape kinds: the fields each kind needs and the formulas that measure it.

The default catalog holds the three basic kinds. Users add kinds by passing
their own ``ShapeKind`` values, or by loading a catalog table with columns
``kind``, ``fields`` (array of field names, in check order), ``area_expr`` and
``perimeter_expr``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from shapemeter.functions.formula import FormulaError, Node, check_formula, parse_formula

# Dimension columns a shape record may carry.
DIMENSION_FIELDS = ("width", "height", "base", "radius", "diameter", "side")


@dataclass(frozen=True)
class ShapeKind:
    """One kind of shape: lower-case name, required fields in check order, formulas."""

    name: str
    fields: tuple[str, ...]
    area_expr: str
    perimeter_expr: str | None = None
    area_tree: Node = field(init=False, repr=False, compare=False)
    perimeter_tree: Node | None = field(init=False, repr=False, compare=False)

    def __post_init__(self):
        object.__setattr__(self, "fields", tuple(self.fields))
        problem = check_formula(self.area_expr, self.fields)
        if problem:
            raise FormulaError(f"kind {self.name!r}: area formula: {problem}")
        object.__setattr__(self, "area_tree", parse_formula(self.area_expr))
        tree = None
        if self.perimeter_expr is not None:
            problem = check_formula(self.perimeter_expr, self.fields)
            if problem:
                raise FormulaError(f"kind {self.name!r}: perimeter formula: {problem}")
            tree = parse_formula(self.perimeter_expr)
        object.__setattr__(self, "perimeter_tree", tree)


# The three kinds the project has always measured.
RECTANGLE = ShapeKind("rectangle", ("width", "height"), "width * height", "2 * (width + height)")
TRIANGLE = ShapeKind("triangle", ("base", "height"), "base * height / 2", None)
CIRCLE = ShapeKind("circle", ("radius",), "pi * radius ^ 2", "2 * pi * radius")
BASIC_KINDS: tuple[ShapeKind, ...] = (RECTANGLE, TRIANGLE, CIRCLE)
BASIC_KIND_NAMES = tuple(k.name for k in BASIC_KINDS)

# Square and regular hexagon, both measured by their side.
SQUARE = ShapeKind("square", ("side",), "side ^ 2", "4 * side")
HEXAGON = ShapeKind("hexagon", ("side",), "3 * sqrt(3) / 2 * side ^ 2", "6 * side")
EXTENDED_KINDS: tuple[ShapeKind, ...] = BASIC_KINDS + (SQUARE, HEXAGON)


def catalog_fields(catalog: tuple[ShapeKind, ...]) -> tuple[str, ...]:
    """Every field some kind of the catalog requires, in first-use order."""
    seen: list[str] = []
    for kind in catalog:
        for f in kind.fields:
            if f not in seen:
                seen.append(f)
    return tuple(seen)


def catalog_from_table(kinds: DataFrame) -> tuple[ShapeKind, ...]:
    """Load a catalog table into ShapeKind values.

    The table is configuration of fixed size and is read by the driver; a kind
    listed twice is refused.
    """
    rows = kinds.select("kind", "fields", "area_expr", "perimeter_expr").collect()
    out: list[ShapeKind] = []
    names: set[str] = set()
    for r in rows:
        if r.kind in names:
            raise ValueError(f"shape catalog lists kind {r.kind!r} twice")
        names.add(r.kind)
        out.append(ShapeKind(r.kind, tuple(r.fields or ()), r.area_expr, r.perimeter_expr))
    return tuple(out)
