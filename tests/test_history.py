"""Jobs along time against plain Python, on the odd tables and on rows the tests build."""

import bisect
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shapemeter.functions import exact
from shapemeter.operators import differences, timelines
from shapemeter.operators.scoring import score_records
from shapemeter.operators.versions import latest_record_areas
from shapemeter.plans import records as jobs
from tests import history_model as model
from tests.model import score
from tests.test_oracle_sql import same_rows


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def rows(spark, odd):
    records = score_records(spark.read.parquet(f"{odd}/shape_records.parquet"))
    return records.withColumns({c: F.unix_micros(c) for c in ("event_time", "ingested_at")}).collect()


@pytest.mark.parametrize("name", ["silence_backfill", "source_area_baseline", "daily_total_ledger",
                                  "failure_repair_report"])
def test_job_matches_model(spark, odd, rows, name):
    same_rows(getattr(jobs, name)(spark, odd).collect(), getattr(model, name)(rows))


def test_rollup_matches_model(spark, odd, rows):
    sites = {r.source_id: r.site for r in spark.read.parquet(f"{odd}/shape_sources.parquet").collect()}
    same_rows(jobs.area_rollup(spark, odd).collect(), model.area_rollup(rows, sites))


def test_areas_as_of_arrival_match_model(spark, odd, rows):
    aliases = spark.read.parquet(f"{odd}/shape_tag_aliases.parquet").select(
        F.lower("raw_type").alias("tag"), "kind", F.unix_micros("approved_at").alias("at")).collect()
    want = []
    for r in rows:
        known = [(-a.at, a.kind) for a in aliases if r.status == "unknown_type" and a.tag == r.kind
                 and a.at <= r.ingested_at]
        if known:
            at, kind = min(known)
            want.append((r.record_id, r.msg_seq, model.moment(-at), *score(kind, r.asDict())[:3]))
        else:
            want.append((r.record_id, r.msg_seq, None, r.kind, r.status, r.area))
    same_rows(jobs.areas_as_of_arrival(spark, odd).collect(), want)


def test_latest_before_takes_facts_from_earlier_stretches(spark):
    def at(hour):
        return dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour)

    facts = spark.createDataFrame([("a", at(1), 1), ("a", at(30), 3), ("a", at(30), 2), ("b", at(5), 9)],
                                  "k string, at timestamp, fact int")
    asked = spark.createDataFrame([(1, "a", at(0)), (2, "a", at(1)), (3, "a", at(29)), (4, "a", at(30)), (5, "a", at(500)),
                                   (6, None, at(9)), (7, "b", None), (8, "c", at(9)), (9, "b", at(50))],
                                  "id int, k string, at timestamp")
    got = {r.id: r.fact for r in timelines.latest_before(asked, facts, "k", "at", "fact").collect()}
    assert got == {1: None, 2: 1, 3: 1, 4: 2, 5: 2, 6: None, 7: None, 8: None, 9: 9}


def test_sums_are_taken_back_without_a_trace(spark):
    areas = [0.1, 1e300, 5e-324, float("nan"), float("inf"), -2.5, 1.7e308, 0.0]
    taken = [(a, 1) for a in areas] + [(a, -1) for a in areas if a not in (0.1, -2.5)] + [(0.2, 1)]
    sums = exact.summed(spark.createDataFrame(taken, "area double, times int").withColumn("k", F.lit("x")), ["k"],
                        times="times")
    assert math.isclose(sums.groupBy("k").agg(exact.total().alias("t")).first().t, 0.1 - 2.5 + 0.2, rel_tol=1e-15)


def test_differences_and_repair(spark, odd):
    records = spark.read.parquet(f"{odd}/shape_records.parquet")
    fresh = latest_record_areas(records)
    stored = latest_record_areas(records.where("msg_seq % 50 <> 0")).unionByName(
        fresh.orderBy("record_id").limit(1).withColumn("record_id", F.lit(-1).cast("long")))
    want = {c: {r.record_id: tuple(map(str, r)) for r in t.select("record_id", *differences.COMPARED).collect()}
            for c, t in (("stored", stored), ("fresh", fresh))}
    found = differences.table_differences(stored, fresh)
    got = {r.record_id: r.problem for r in found.collect()}
    ids = want["stored"].keys() | want["fresh"].keys()
    assert got == {i: "missing" if i not in want["stored"] else "surplus" if i not in want["fresh"] else "different"
                   for i in ids if want["stored"].get(i) != want["fresh"].get(i)}
    assert set(got.values()) == {"missing", "surplus", "different"}
    whole = differences.repaired(stored, fresh, found)
    assert differences.table_differences(whole, fresh).isEmpty()
    assert whole.count() == fresh.count()


def test_differences_shuffle_only_rows_of_differing_buckets(spark, odd):
    records = spark.read.parquet(f"{odd}/shape_records.parquet")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as if the tables were large
    try:
        found = differences.table_differences(
            latest_record_areas(records.where("msg_seq % 50 <> 0")), latest_record_areas(records))
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set(setting, before)
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line and "Reused" not in line]
    # Of each table the versions, the checksums and the rows of differing buckets.
    assert len(shuffles) == 6, plan
    assert plan.count("BroadcastHashJoin [__bucket") == 2


def test_differences_of_odd_rows(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "record_id long, msg_seq long, source_id long, kind string, "
                                           "status string, area double")

    def problems(stored, fresh, buckets):
        found = differences.table_differences(stored, fresh, buckets=buckets)
        return sorted((str(r.record_id), r.problem) for r in found.collect())

    keyless, nan, empty = (None, 1, 1, "circle", "ok", 1.0), (1, 2, 1, "circle", "ok", math.nan), (2, *[None] * 5)
    once = table(keyless, nan, empty)
    assert problems(once, once, 1) == problems(table(), table(), 1) == []
    assert problems(table(), table(nan, empty), 8) == [("1", "missing"), ("2", "missing")]
    assert problems(table(nan, empty), table(), 8) == [("1", "surplus"), ("2", "surplus")]
    assert problems(table(nan, empty), table(nan, (2, None, None, "", None, None)), 8) == [("2", "different")]
    # A repeated row makes its bucket differ, and rows without a key never meet.
    assert problems(table(keyless, nan, nan, empty), once, 1) == [("None", "missing"), ("None", "surplus")]
