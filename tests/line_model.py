"""A plain-Python reading of delivered JSON Lines, used to check the Spark scan.

Python's json module already takes NaN and Infinity and refuses unquoted
keys, trailing commas, leading zeros and text after the value; single-quoted
strings are rewritten to double quotes before parsing.
"""

from __future__ import annotations

import json

from tests.model import BASIC, score

FIELDS = ("type", "width", "height", "base", "radius", "diameter", "side")
SPACE = " \t\r\n"


def _requote(line: str) -> str | None:
    out = []
    i, n = 0, len(line)
    while i < n:
        c = line[i]
        if c == '"':
            j = i + 1
            while j < n and line[j] != '"':
                j += 2 if line[j] == "\\" else 1
            out.append(line[i:j + 1])
            i = j + 1
        elif c == "'":
            j = i + 1
            buf = []
            while j < n and line[j] != "'":
                if line[j] == "\\" and j + 1 < n:
                    buf.append(line[j + 1] if line[j + 1] == "'" else line[j:j + 2])
                    j += 2
                    continue
                buf.append('\\"' if line[j] == '"' else line[j])
                j += 1
            if j >= n:
                return None
            out.append('"' + "".join(buf) + '"')
            i = j + 1
        else:
            out.append(c)
            i += 1
    return "".join(out)


def parse(line: str):
    """The decoded object, or None when the line is malformed."""
    text = _requote(line)
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_blank(line: str) -> bool:
    return line.strip() == ""


def field_value(v):
    """A scanned field as (kind, value) for comparison with the all-text scan."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def line_score(obj):
    """(kind, status, area) of a parsed line under the record rules."""
    if obj is None:
        return None, "malformed", 0.0
    type_ = obj.get("type")
    if type_ is not None and not isinstance(type_, str):
        type_ = field_value(type_) if not isinstance(type_, (int, float)) or isinstance(type_, bool) \
            else json.dumps(type_)
    fields = {}
    for f in FIELDS[1:]:
        v = obj.get(f)
        if isinstance(v, bool) or isinstance(v, (list, dict)):
            fields[f] = "not a number"
        elif isinstance(v, (int, float)):
            fields[f] = repr(float(v))
        else:
            fields[f] = v
    kind, status, area, _ = score(type_, fields, BASIC)
    return kind, status, area
