"""Replays of the quarantine against the plain-Python scoring rules."""

import pytest
from pyspark.sql import functions as F
from shapemeter.operators.versions import latest_record_areas
from shapemeter.plans.quarantine import quarantine_replay
from tests.model import CATALOG, score
from tests.test_oracle_sql import same_rows

MEASURED = ("ok", "non_positive")


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return {name: spark.read.parquet(f"{data_root}/odd/shape_{name}.parquet")
            for name in ("records", "kinds", "tag_aliases")}


def replayed(tables):
    """{msg_seq: (record_id, old status, kind, status, area)} of every failed message."""
    aliases = {}
    for a in sorted(tables["tag_aliases"].withColumn("at", F.unix_micros("approved_at")).collect(),
                    key=lambda a: (-a.at, a.kind)):
        aliases.setdefault(a.raw_type.lower(), a.kind)
    want = {}
    for r in tables["records"].collect():
        old = score(r.type, r.asDict())[1]
        if old not in MEASURED:
            result = score(r.type, r.asDict(), CATALOG)
            if result[1] == "unknown_type" and r.type.lower() in aliases:
                result = score(aliases[r.type.lower()], r.asDict(), CATALOG)
            want[r.msg_seq] = (r.record_id, old, *result[:3])
    return want


def test_replay_matches_model(spark, data_root, tables):
    want = [(seq, *row) for seq, row in replayed(tables).items()]
    assert len({r[3] for r in want if r[2] == "unknown_type"}) > 2
    same_rows(quarantine_replay(spark, f"{data_root}/odd").collect(), want)
