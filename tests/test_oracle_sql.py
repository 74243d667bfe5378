"""The record jobs against their DuckDB statements, on the small and the odd tables."""

import datetime as dt
import math

import duckdb
import pytest

from shapemeter.plans import records
from shapemeter.plans.records_sql import ORACLE_SQL
from tests.model import close_float

BATCH_JOBS = {name: getattr(records, name) for name in ORACLE_SQL if hasattr(records, name)}


def normalize(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((0, "" if v is None else str(v)))
    return out


def same_rows(got, want):
    got = sorted((tuple(normalize(v) for v in r) for r in got), key=sort_key)
    want = sorted((tuple(normalize(v) for v in r) for r in want), key=sort_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert close_float(a, b), (g, w)
            else:
                assert a == b, (g, w)


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("shape_records", "shape_sources"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_batch_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = [tuple(r) for r in BATCH_JOBS[name](spark, data_dir).collect()]
    same_rows(got, duck(data_dir, ORACLE_SQL[name]))
