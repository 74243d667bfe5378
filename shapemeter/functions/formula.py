"""Area and perimeter formulas of shape kinds, compiled to Spark Columns.

A formula is text over numbers, field names, ``pi``, ``sqrt(x)``, parentheses
and the operators ``+ - * /`` (left-associative) and ``^`` (power, binding
tighter than ``*`` and ``/``, right-associative). For example::

    3 * sqrt(3) / 2 * side ^ 2

A catalog holds a handful of formulas, so they are parsed once on the driver
and turned into one Column expression per kind. Evaluation then runs inside
Spark, in doubles, with an error flag beside the value: a power of finite
values whose result overflows, a division by zero and the square root of a
negative number are errors. Other overflows give infinities.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

from shapemeter.functions.numbers import is_finite, is_infinite


class FormulaError(ValueError):
    """The text is not a formula of the grammar, or uses an unknown name."""


@dataclass(frozen=True)
class Num:
    value: float


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Sqrt:
    arg: "Node"


@dataclass(frozen=True)
class BinOp:
    op: str
    left: "Node"
    right: "Node"


Node = Union[Num, Name, Sqrt, BinOp]

_TOKEN = re.compile(r"\s*(?:([0-9]+\.?[0-9]*|\.[0-9]+)|([A-Za-z_][A-Za-z_0-9]*)|(\S))")


def _tokens(text: str) -> list[tuple[str, str]]:
    out = []
    pos = 0
    while pos < len(text):
        if text[pos:].strip() == "":
            break
        m = _TOKEN.match(text, pos)
        if m is None:
            raise FormulaError(f"cannot read formula at {pos}: {text!r}")
        number, name, symbol = m.groups()
        if number is not None:
            out.append(("num", number))
        elif name is not None:
            out.append(("name", name))
        elif symbol in "+-*/^()":
            out.append(("op", symbol))
        else:
            raise FormulaError(f"unexpected {symbol!r} in formula {text!r}")
        pos = m.end()
    return out


class _Parser:
    """Recursive descent over the token list; one method per precedence level."""

    def __init__(self, text: str):
        self.text = text
        self.toks = _tokens(text)
        self.i = 0

    def peek(self) -> tuple[str, str] | None:
        return self.toks[self.i] if self.i < len(self.toks) else None

    def take(self, kind: str, value: str | None = None) -> str:
        tok = self.peek()
        if tok is None or tok[0] != kind or (value is not None and tok[1] != value):
            raise FormulaError(f"expected {value or kind} in formula {self.text!r}")
        self.i += 1
        return tok[1]

    def parse(self) -> Node:
        node = self.sum()
        if self.peek() is not None:
            raise FormulaError(f"unexpected {self.peek()[1]!r} in formula {self.text!r}")
        return node

    def sum(self) -> Node:
        node = self.product()
        while (tok := self.peek()) is not None and tok in (("op", "+"), ("op", "-")):
            self.i += 1
            node = BinOp(tok[1], node, self.product())
        return node

    def product(self) -> Node:
        node = self.power()
        while (tok := self.peek()) is not None and tok in (("op", "*"), ("op", "/")):
            self.i += 1
            node = BinOp(tok[1], node, self.power())
        return node

    def power(self) -> Node:
        base = self.atom()
        if self.peek() == ("op", "^"):
            self.i += 1
            return BinOp("^", base, self.power())
        return base

    def atom(self) -> Node:
        tok = self.peek()
        if tok is None:
            raise FormulaError(f"formula ends too early: {self.text!r}")
        kind, value = tok
        if kind == "num":
            self.i += 1
            return Num(float(value))
        if kind == "name" and value == "sqrt":
            self.i += 1
            self.take("op", "(")
            arg = self.sum()
            self.take("op", ")")
            return Sqrt(arg)
        if kind == "name":
            self.i += 1
            return Name(value)
        if tok == ("op", "("):
            self.i += 1
            node = self.sum()
            self.take("op", ")")
            return node
        raise FormulaError(f"unexpected {value!r} in formula {self.text!r}")


def parse_formula(text: str) -> Node:
    """Parse formula text; raises FormulaError when it does not follow the grammar."""
    if text is None:
        raise FormulaError("formula is null")
    return _Parser(text).parse()


def formula_names(node: Node) -> set[str]:
    """Names a formula refers to, ``pi`` included."""
    if isinstance(node, Name):
        return {node.name}
    if isinstance(node, Sqrt):
        return formula_names(node.arg)
    if isinstance(node, BinOp):
        return formula_names(node.left) | formula_names(node.right)
    return set()


def check_formula(text: str | None, fields: list[str] | tuple[str, ...]) -> str | None:
    """Return None for a formula that parses and uses only ``fields`` and pi, else the reason."""
    try:
        node = parse_formula(text)
    except FormulaError as err:
        return str(err)
    unknown = formula_names(node) - set(fields) - {"pi"}
    if unknown:
        return f"unknown names {sorted(unknown)}"
    return None


class Compiled:
    """A formula as two Columns: its double value and a flag for a math error."""

    def __init__(self, value: Column, error: Column):
        self.value = value
        self.error = error


def compile_formula(node: Node, values: dict[str, Column]) -> Compiled:
    """Turn a parsed formula into Spark expressions over the typed field ``values``."""
    if isinstance(node, Num):
        return Compiled(F.lit(node.value), F.lit(False))
    if isinstance(node, Name):
        if node.name == "pi" and node.name not in values:
            return Compiled(F.pi(), F.lit(False))
        if node.name not in values:
            raise FormulaError(f"unknown name {node.name!r}")
        return Compiled(values[node.name], F.lit(False))
    if isinstance(node, Sqrt):
        arg = compile_formula(node.arg, values)
        return Compiled(F.sqrt(arg.value), arg.error | F.coalesce(arg.value < 0, F.lit(False)))
    left = compile_formula(node.left, values)
    right = compile_formula(node.right, values)
    error = left.error | right.error
    a, b = left.value, right.value
    if node.op == "+":
        return Compiled(a + b, error)
    if node.op == "-":
        return Compiled(a - b, error)
    if node.op == "*":
        return Compiled(a * b, error)
    if node.op == "/":
        by_zero = F.coalesce(b == 0, F.lit(False))
        return Compiled(F.when(~by_zero, a / b), error | by_zero)
    # Power: squaring is written as a product so it rounds exactly as x * x.
    result = a * a if node.right == Num(2.0) else F.pow(a, b)
    overflow = F.coalesce(is_finite(a) & is_finite(b) & is_infinite(result), F.lit(False))
    return Compiled(result, error | overflow)
