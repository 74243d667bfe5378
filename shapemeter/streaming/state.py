"""Streaming jobs that remember something about every record or source.

What is known of records lies in tables with one folder per micro-batch, which
Spark joins and groups as a whole: a call of Python for each record would take
longer than all the rest. ``foreachBatch`` adds what changed to the results of the
batch before, which are small (per kind, or per source and half hour), and writes
them to the folder of the new batch. A replayed batch reads the same tables and
writes the same folder. Sources are few, so each has a state and a timer of its own.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from shapemeter.functions import exact
from shapemeter.operators.catalog import BASIC_KINDS, ShapeKind
from shapemeter.operators.scoring import COUNTED_STATUSES, NON_POSITIVE, OK, score_records
from shapemeter.operators.timelines import HOUR
from shapemeter.streaming.jobs import batch_before, start_stream

COUNTS = ("records", "n_ok", "n_non_positive", "n_failed")


def _keyed(rows: DataFrame, keys: list[str], update, output: str, state: str,
           timeout: str = GroupStateTimeout.NoTimeout) -> DataFrame:
    return rows.groupBy(*keys).applyInPandasWithState(update, output, state, "update", timeout)


# Current totals ------------------------------------------------------------------

def run_current_areas(feed: DataFrame, out_dir: str, checkpoint: str,
                      catalog: tuple[ShapeKind, ...] = BASIC_KINDS,
                      available_now: bool = True) -> StreamingQuery:
    """Keep totals per kind over every record's latest version.

    Each micro-batch writes the versions that became a record's latest, beside
    those they replace, into ``versions``. One join-like aggregation with the
    versions written before finds them. The old ones are then taken back from the
    totals and the new ones added. Totals are exact, so what is taken back leaves
    no trace. Read them with ``current_areas``.
    """
    columns = ("at", "msg_seq", "kind", "status", "area")
    scored = score_records(feed, catalog).withColumn("at", F.unix_micros("ingested_at")).select("record_id", *columns)
    status = F.col("status")
    spark = feed.sparkSession
    versions = f"{out_dir}/versions"

    def add(batch: DataFrame, batch_id: int) -> None:
        before = batch_before(spark, out_dir, batch_id)
        rows = batch.select("record_id", F.struct(*columns).alias("new"), F.lit(None).alias("old"))
        if before is not None:
            held = spark.read.parquet(versions).where(F.col("batch_id") < batch_id)
            rows = rows.unionByName(held.select("record_id", F.lit(None).alias("new"), F.col("new").alias("old")))
        else:
            rows = rows.withColumn("old", F.col("old").cast(rows.schema["new"].dataType))
        later = F.struct("new.at", "new.msg_seq") > F.struct("old.at", "old.msg_seq")
        (rows.groupBy("record_id").agg(F.max("new").alias("new"), F.max("old").alias("old"))
         .where(F.col("new").isNotNull() & (F.col("old").isNull() | later))
         .write.mode("overwrite").parquet(f"{versions}/batch_id={batch_id}"))

        changed = spark.read.schema(rows.schema).parquet(f"{versions}/batch_id={batch_id}")
        changes = changed.select("new.*", F.lit(1).alias("times")).unionByName(
            changed.where("old is not null").select("old.*", F.lit(-1).alias("times")))
        counted = changes.withColumns({
            "records": F.lit(1),
            "n_ok": (status == OK).cast("int"), "n_non_positive": (status == NON_POSITIVE).cast("int"),
            "n_failed": (~status.isin(*COUNTED_STATUSES)).cast("int")})
        sums = exact.summed(counted, ["kind"], times="times", counts=COUNTS)
        if before is not None:
            sums = exact.merged(sums.unionByName(before), ["kind"], COUNTS)
        sums.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return start_stream(scored, add, checkpoint, "append", available_now)


def current_areas(sums: DataFrame) -> DataFrame:
    """Totals per kind from the rows that ``run_current_areas`` wrote for a micro-batch."""
    return sums.groupBy("kind").agg(
        *[F.sum(c).alias(c) for c in COUNTS], exact.total().alias("total_area")).where("records > 0")


# Silence alerts ------------------------------------------------------------------

def _thin(width: int):
    """Keep the first and last arrival of each source and stretch of ``width`` microseconds."""
    def thin(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            part = pa.compute.divide(table["at"], width)
            ends = table.append_column("part", part).group_by(["source_id", "part"]).aggregate(
                [("at", "min"), ("at", "max")])
            for end in ("at_min", "at_max"):
                yield pa.RecordBatch.from_arrays(
                    [ends["source_id"].combine_chunks(), ends[end].combine_chunks()], ["source_id", "at"])
    return thin


def _watch_source(width: int, allowance: int):
    """Tell of every pause longer than ``width``, and by a timer of one that still lasts."""
    def watch(key, batches, state):
        if pd.isna(key[0]):  # such arrivals only move the clock
            return
        last = state.get[0] if state.exists else None
        pauses = []
        if state.hasTimedOut:
            pauses.append((last, None))
        else:
            for at in sorted(t for rows in batches for t in rows["at"].tolist()):
                if last is not None and at - last > width:
                    pauses.append((last, at))
                last = at if last is None else max(last, at)
            state.update((last,))
            # The clock runs ``allowance`` behind the latest arrival.
            due = (last + width - allowance) // 1000
            state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs()) + 1)
        if pauses:
            yield pd.DataFrame({"source_id": int(key[0]), "since": [p[0] for p in pauses],
                                "resumed": pd.array([p[1] for p in pauses], "Int64")})
    return watch


def run_silence_alerts(feed: DataFrame, out_dir: str, checkpoint: str, hours: int = 6,
                       allowance_minutes: int = 60, available_now: bool = True) -> StreamingQuery:
    """Write an alert when a source has delivered nothing for ``hours``, and again when it is back.

    Time passes with the arrivals of all sources. The state is each source's
    latest arrival, with a timer that goes off when the time is up; a timer is
    exact to the millisecond. Arrivals may come up to ``allowance_minutes`` out
    of order. Read the alerts with ``jobs.latest_rows`` by source and silent_since.
    """
    width, allowance = hours * HOUR, allowance_minutes * HOUR // 60
    arrivals = (feed.select("source_id", F.unix_micros("ingested_at").alias("at"))
                .mapInArrow(_thin(width), "source_id long, at long")
                .withColumn("time", F.timestamp_micros("at"))
                .withWatermark("time", f"{allowance_minutes} minutes"))
    pauses = _keyed(arrivals, ["source_id"], _watch_source(width, allowance),
                    "source_id long, since long, resumed long", "last long", GroupStateTimeout.EventTimeTimeout)
    alerts = pauses.select("source_id", F.timestamp_micros("since").alias("silent_since"),
                           F.timestamp_micros(F.col("since") + width).alias("alert_at"),
                           F.timestamp_micros("resumed").alias("resumed_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return start_stream(alerts, write, checkpoint, "update", available_now, small_state=True)


# Measuring sessions ----------------------------------------------------------------

def run_measuring_sessions(feed: DataFrame, out_dir: str, checkpoint: str, minutes: int = 30,
                           available_now: bool = True) -> StreamingQuery:
    """Keep what is needed to tell each source's unbroken runs of measurements, however late they come.

    Two measurements at most ``minutes`` apart belong to one session. Per source
    and stretch of ``minutes`` the first and last time are enough to find sessions,
    so a micro-batch updates those (``cells``). It also writes which records were
    measured in which stretch (``measured``), as a record delivered again must not
    count twice. Read the sessions with ``measuring_sessions``.
    """
    width = minutes * HOUR // 60
    at = F.unix_micros("event_time")
    points = feed.where("source_id is not null and event_time is not null").select(
        "source_id", F.floor(at / width).alias("part"), "record_id", at.alias("at"))
    spark = feed.sparkSession

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.select("source_id", "part", "record_id").write.mode("overwrite").parquet(
            f"{out_dir}/measured/batch_id={batch_id}")
        cells = batch.select("source_id", "part", F.col("at").alias("first"), F.col("at").alias("last"))
        before = batch_before(spark, f"{out_dir}/cells", batch_id)
        if before is not None:
            cells = cells.unionByName(before)
        (cells.groupBy("source_id", "part").agg(F.min("first").alias("first"), F.max("last").alias("last"))
         .write.mode("overwrite").parquet(f"{out_dir}/cells/batch_id={batch_id}"))

    return start_stream(points, add, checkpoint, "append", available_now)


def measuring_sessions(spark: SparkSession, out_dir: str, minutes: int = 30) -> DataFrame:
    """Sessions so far per source: start, end and distinct records."""
    width = minutes * HOUR // 60
    cells = batch_before(spark, f"{out_dir}/cells")
    order = Window.partitionBy("source_id").orderBy("part")
    opens = F.coalesce(F.col("first") - F.lag("last").over(order) > width, F.lit(True))
    cells = cells.withColumn("opens", opens).withColumn("session", F.sum(F.col("opens").cast("int")).over(order))
    records = (spark.read.parquet(f"{out_dir}/measured").join(cells, ["source_id", "part"])
               .groupBy("source_id", "session").agg(F.count_distinct("record_id").alias("records")))
    sessions = cells.groupBy("source_id", "session").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return sessions.join(records, ["source_id", "session"]).select(
        "source_id", F.timestamp_micros("first").alias("session_start"),
        F.timestamp_micros("last").alias("session_end"), "records")
