import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from shapemeter.plans import records as jobs
from tests.model import score


def scored_pdf(data_dir):
    pdf = pd.read_parquet(f"{data_dir}/shape_records.parquet")
    out = []
    for r in pdf.itertuples(index=False):
        fields = {f: getattr(r, f) for f in ("width", "height", "base", "radius")}
        kind, status, area, _ = score(r.type, fields)
        out.append((r.record_id, r.msg_seq, r.source_id, kind, status, area))
    return pd.DataFrame(out, columns=["record_id", "msg_seq", "source_id", "kind", "status", "area"])


def test_quantiles_within_rank_bound(spark, data_root):
    s = scored_pdf(f"{data_root}/sf0.01")
    got = {r.kind: r for r in jobs.area_quantiles_approx(spark, f"{data_root}/sf0.01").collect()}
    for kind in ("rectangle", "triangle", "circle"):
        areas = sorted(a for a, st, k in zip(s.area, s.status, s.kind)
                       if k == kind and st == "ok" and math.isfinite(a))
        n = len(areas)
        r = got[kind]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(areas) if a == v]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n, (kind, q)


def test_distinct_records_within_two_percent(spark, data_root):
    pdf = pd.read_parquet(f"{data_root}/sf0.01/shape_records.parquet")
    exact = pdf.groupby("source_id", dropna=False).agg(rows=("record_id", "size"),
                                                       distinct=("record_id", "nunique"))
    got = {r.source_id: r for r in jobs.distinct_records_approx(spark, f"{data_root}/sf0.01").collect()}
    assert len(got) == len(exact)
    for sid, row in exact.iterrows():
        key = None if pd.isna(sid) else int(sid)
        r = got[key]
        assert r.rows == row.rows
        assert abs(r.distinct_records - row.distinct) <= 0.02 * row.distinct


def test_review_sample(spark, data_root):
    s = scored_pdf(f"{data_root}/odd")
    counts = s[s.status != "ok"].groupby("status").size().to_dict()
    got = jobs.review_sample_by_status(spark, f"{data_root}/odd").collect()
    by_status = {}
    for r in got:
        by_status.setdefault(r.status, []).append(r)
    assert set(by_status) == set(counts)
    raw = pd.read_parquet(f"{data_root}/odd/shape_records.parquet")
    occurrences = raw.groupby("msg_seq").size().to_dict()
    status_of = dict(zip(zip(s.record_id, s.msg_seq), s.status))
    for status, rows in by_status.items():
        assert len(rows) == min(20, counts[status])
        picked = {}
        for r in rows:
            assert status_of[(r.record_id, r.msg_seq)] == status
            picked[r.msg_seq] = picked.get(r.msg_seq, 0) + 1
        assert all(picked[m] <= occurrences[m] for m in picked)


def test_fail_fast(spark, data_root, scratch):
    failed_out = f"{scratch}/failed_total"
    with pytest.raises(Exception, match="msg_seq="):
        jobs.fail_fast_total(spark, f"{data_root}/sf0.001", output=failed_out).collect()
    import glob
    assert not glob.glob(f"{failed_out}/*.parquet")
    records = spark.read.parquet(f"{data_root}/sf0.001/shape_records.parquet")
    from shapemeter.operators.scoring import score_records
    clean = score_records(records).where(F.col("status").isin("ok", "non_positive")) \
        .drop("kind", "status", "area")
    clean.write.parquet(f"{scratch}/shape_records.parquet")
    total = jobs.fail_fast_total(spark, scratch).first().total_area
    assert math.isclose(total, jobs.total_area(spark, scratch).first().total_area, rel_tol=1e-12)
    clean.limit(0).write.mode("overwrite").parquet(f"{scratch}/shape_records.parquet")
    assert jobs.fail_fast_total(spark, scratch).first().total_area == 0.0


def test_unknown_tags(spark, data_root):
    got = {r.kind: r for r in jobs.unknown_tag_report(spark, f"{data_root}/odd").collect()}
    s = scored_pdf(f"{data_root}/odd")
    unknown = s[s.status == "unknown_type"].groupby("kind").size().to_dict()
    assert set(got) == set(unknown)

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    for kind, n in unknown.items():
        r = got[kind]
        assert r.rows == n
        d, name = min((lev(kind.strip(), b), b) for b in ("circle", "rectangle", "triangle"))
        assert r.distance == d and r.nearest == (name if d <= 2 else None), kind


def test_source_daily_quality_and_kind_mix(spark, data_root):
    data_dir = f"{data_root}/odd"
    s = scored_pdf(data_dir)
    raw = pd.read_parquet(f"{data_dir}/shape_records.parquet")
    s["day"] = pd.to_datetime(raw["ingested_at"], utc=True).dt.date
    s["failed"] = ~s.status.isin(["ok", "non_positive"])
    got = {(r.source_id, r.ingest_date): r for r in jobs.source_daily_quality(spark, data_dir).collect()}
    for sid, g in s.groupby(s.source_id.fillna(-1)):
        prev = None
        for day, d in sorted(g.groupby("day"), key=lambda t: t[0]):
            r = got[(None if sid == -1 else int(sid), day)]
            share = d.failed.sum() / len(d)
            assert r.rows == len(d) and r.n_failed == d.failed.sum()
            assert math.isclose(r.bad_share, share)
            assert (r.prev_bad_share is None) == (prev is None)
            if prev is not None:
                assert math.isclose(r.bad_share_change, share - prev, abs_tol=1e-12)
            prev = share
    mix = {r.source_id: r for r in jobs.source_kind_mix(spark, data_dir).collect()}
    for sid, g in s.groupby(s.source_id.fillna(-1)):
        r = mix[None if sid == -1 else int(sid)]
        assert r.rows == len(g)
        for k in ("rectangle", "triangle", "circle"):
            assert math.isclose(getattr(r, f"{k}_share"), (g.kind == k).sum() / len(g))
        assert math.isclose(r.rectangle_share + r.triangle_share + r.circle_share + r.other_share, 1.0)


def test_measured_total_options(spark, data_root):
    from shapemeter.operators.reports import measured_total
    from shapemeter.operators.scoring import score_records

    s = scored_pdf(f"{data_root}/odd")
    scored = score_records(spark.read.parquet(f"{data_root}/odd/shape_records.parquet"))
    counted = s[s.status.isin(["ok", "non_positive"])]
    ok = s[s.status == "ok"]
    zero = measured_total(scored).first()
    assert (zero.rows, zero.n_counted) == (len(s), len(counted))
    dropped = measured_total(scored, on_invalid="drop", require_positive=True).first()
    assert dropped.rows == dropped.n_counted == len(ok)
    assert math.isclose(dropped.total_area, math.fsum(ok.area), rel_tol=1e-12)
    with pytest.raises(ValueError):
        measured_total(scored, on_invalid="skip")
