import math

import pandas as pd
import pytest

from shapemeter.operators.catalog import EXTENDED_KINDS
from shapemeter.operators.scoring import score_records
from shapemeter.plans import records as jobs
from tests.model import BASIC, CATALOG, EXTENDED, close_float, same_float, score

COLS = "record_id long, msg_seq long, type string, width string, height string, base string, radius string, side string"

# Rows made up for the test, one per rule; (type, width, height, base, radius, side, status, area).
CASES = [
    ("rectangle", "1.25", "8", None, None, None, "ok", 10.0),
    ("circle", None, None, "9", None, "9", "missing_field", 0.0),
    ("triangle", None, "11", "4", None, None, "ok", 22.0),
    ("circle", None, None, None, "0.5", None, "ok", math.pi / 4),
    ("rectangle", "0", "6", None, None, None, "non_positive", 0.0),
    ("hexagon", None, None, None, None, "3", "unknown_type", 0.0),
    ("circle", None, None, None, "3\u2028", None, "ok", math.pi * 9),
    ("circle", None, None, None, "3\x85", None, "ok", math.pi * 9),
    ("CIRCLE", None, None, None, "2", None, "ok", math.pi * 4),
    ("triangle", None, " 2.5 ", "6", None, None, "ok", 7.5),
    ("rectangle", "-2", "4", None, None, None, "non_positive", -8.0),
    ("rectangle", "-2", "-5", None, None, None, "non_positive", 10.0),
    ("circle", None, None, None, "-2", None, "non_positive", math.pi * 4),
    (" circle", None, None, None, "2", None, "unknown_type", 0.0),
    (None, None, None, None, "2", None, "missing_type", 0.0),
    ("rectangle", "2", None, None, None, None, "missing_field", 0.0),
    ("triangle", None, "tall", "-1", None, None, "non_numeric", 0.0),
    ("triangle", None, "5", "four", None, None, "non_numeric", 0.0),
    ("circle", None, None, None, "3d", None, "non_numeric", 0.0),
    ("circle", None, None, None, "1e200", None, "math_error", 0.0),
    ("circle", None, None, None, "nan", None, "ok", float("nan")),
    ("rectangle", "inf", "2", None, None, None, "ok", float("inf")),
    ("rectangle", "1e200", "1e200", None, None, None, "ok", float("inf")),
    ("triangle", None, "1_0", "２", None, None, "ok", 10.0),
    ("circle", None, None, None, "-0", None, "non_positive", 0.0),
]


def frame(spark, cases):
    rows = [(i, i, *c[:6]) for i, c in enumerate(cases)]
    return spark.createDataFrame(rows, COLS)


def test_rules_on_constructed_rows(spark):
    got = score_records(frame(spark, CASES)).orderBy("record_id").collect()
    for row, case in zip(got, CASES):
        assert row.status == case[6], case
        assert same_float(row.area, case[7]), (case, row.area)


def test_extended_kinds(spark):
    cases = [("square", None, None, None, None, "3", "ok", 9.0),
             ("Hexagon", None, None, None, None, "2", "ok", 3 * math.sqrt(3) / 2 * 4.0),
             ("square", None, None, None, None, "1e300", "math_error", 0.0),
             ("parallelogram", None, "2", "3", None, None, "unknown_type", 0.0)]
    got = score_records(frame(spark, cases), EXTENDED_KINDS).orderBy("record_id").collect()
    for row, case in zip(got, cases):
        assert row.status == case[6] and same_float(row.area, case[7]), (case, row)


def records_pdf(data_dir):
    return pd.read_parquet(f"{data_dir}/shape_records.parquet")


def model_rows(pdf, kinds=BASIC):
    out = []
    for r in pdf.itertuples(index=False):
        fields = {f: getattr(r, f) for f in ("width", "height", "base", "radius", "diameter", "side")}
        kind, status, area, _ = score(r.type, fields, kinds)
        out.append((r.record_id, r.msg_seq, kind, status, area))
    return out


def compare(got, want):
    key = lambda t: (t[0], t[1], t[3], str(t[2]))
    got = sorted(got, key=key)
    want = sorted(want, key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4], (g, w)
        assert same_float(g[4], w[4]), (g, w)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_record_areas_match_model(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = [tuple(r) for r in jobs.record_areas(spark, data_dir).collect()]
    compare(got, model_rows(records_pdf(data_dir)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_extended_areas_match_model(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = [tuple(r) for r in jobs.extended_shape_areas(spark, data_dir).collect()]
    compare(got, model_rows(records_pdf(data_dir), EXTENDED))


def test_custom_catalog_matches_basic_and_extended(spark, data_root):
    data_dir = f"{data_root}/odd"
    custom = {(r.record_id, r.msg_seq): r for r in jobs.custom_shape_areas(spark, data_dir).collect()}
    for r in jobs.extended_shape_areas(spark, data_dir).collect():
        c = custom[(r.record_id, r.msg_seq)]
        if r.kind in ("rectangle", "triangle", "circle"):
            assert (c.status, c.kind) == (r.status, r.kind)
            assert same_float(c.area, r.area)
        elif r.kind in ("square", "hexagon"):
            assert c.status == r.status and close_float(c.area, r.area)


def test_total_area_matches_model(spark, data_root):
    data_dir = f"{data_root}/odd"
    want = model_rows(records_pdf(data_dir))
    row = jobs.total_area(spark, data_dir).first()
    assert row.rows == len(want)
    assert row.n_counted == sum(1 for w in want if w[3] in ("ok", "non_positive"))
    assert close_float(row.total_area, math.fsum(w[4] for w in want))
    strict = jobs.strict_total_area(spark, data_dir).first()
    assert strict.n_ok == sum(1 for w in want if w[3] == "ok")
    assert strict.n_ok + strict.n_rejected == len(want)
    assert close_float(strict.total_area, math.fsum(w[4] for w in want if w[3] == "ok"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_custom_catalog_matches_model(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = [tuple(r) for r in jobs.custom_shape_areas(spark, data_dir).collect()]
    want = model_rows(records_pdf(data_dir), CATALOG)
    key = lambda t: (t[0], t[1], t[3], str(t[2]))
    got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4], (g, w)
        assert close_float(g[4], w[4], rel=1e-12), (g, w)
    kinds = {w[2] for w in want if w[3] in ("ok", "non_positive")}
    assert {"parallelogram", "semicircle", "square", "hexagon"} <= kinds
