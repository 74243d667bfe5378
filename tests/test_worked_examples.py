"""Reports on small tables made up for the tests, with results worked out by hand."""

from datetime import date, datetime
from shapemeter.operators import reports, versions

RECORD = ("record_id long, msg_seq long, source_id long, type string, width string, height string, "
          "base string, radius string, diameter string, side string, event_time timestamp, "
          "ingested_at timestamp")


def record(record_id, msg_seq, kind, width, height, event, ingested, source=1):
    return (record_id, msg_seq, source, kind, width, height, None, None, None, None, event, ingested)


def at(day, hour=12):
    return datetime(2024, 3, day, hour)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def lines_of(spark, texts):
    return spark.createDataFrame(
        [(f"in/src={i % 2}/f{i}.jsonl", 1, text, at(1 + i % 3)) for i, text in enumerate(texts)],
        "file_name string, line_no long, line string, received_at timestamp")


def test_silent_sources(spark):
    records = spark.createDataFrame(
        [record(i, i, "circle", None, None, None, at(day), source)
         for i, (day, source) in enumerate([(1, 1), (4, 1), (4, 1), (6, 9), (2, 3)])], RECORD)
    sources = spark.createDataFrame(
        [(1, "a", True, at(1)), (2, "b", True, at(5, 23)), (3, "c", False, at(1)), (4, "d", True, at(9))],
        "source_id long, source_name string, active boolean, created_at timestamp")
    assert rows(reports.silent_sources(records, sources)) == [
        (1, "a", date(2024, 3, 2), date(2024, 3, 3), 2, False),
        (1, "a", date(2024, 3, 5), date(2024, 3, 6), 2, True),
        (2, "b", date(2024, 3, 5), date(2024, 3, 6), 2, True)]
    assert reports.silent_sources(records.where("false"), sources).count() == 0


VERSIONS = [
    record(1, 1, "rectangle", "1", "2", at(1), at(1)),             # known on its day
    record(1, 2, "rectangle", "1", "5", at(1), at(1, 20)),         # corrected the same day
    record(1, 2, "rectangle", "1", "5", at(1), at(1, 20)),         # delivered again
    record(1, 3, "square", None, None, at(1), at(3)),              # corrected later, to nothing
    record(2, 4, "rectangle", "3", "3", at(1), at(2)),             # late
    record(3, 5, "rectangle", "nan", "1", at(2), at(2)),           # moved to no date
    record(3, 6, "rectangle", "2", "2", None, at(4)),
]


def test_daily_restatement(spark):
    got = versions.daily_restatement(spark.createDataFrame(VERSIONS, RECORD)).orderBy("event_date").collect()
    assert tuple(got[0]) == (date(2024, 3, 1), 1, 5.0, 2, 9.0)
    assert got[1].reported_records == 1 and got[1].reported_area != got[1].reported_area
    assert (got[1].current_records, got[1].current_area, len(got)) == (0, 0.0, 2)


def test_version_changes(spark):
    got = rows(versions.version_changes(spark.createDataFrame(VERSIONS[:5], RECORD)))
    assert got == [(1, 3, "rectangle", "square", "ok", "unknown_type", 2.0, 0.0, True)]
