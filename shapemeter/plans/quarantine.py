"""Keep failed records until kinds or tag aliases are approved that can measure them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapemeter.operators.catalog import BASIC_KINDS, ShapeKind, catalog_from_table
from shapemeter.operators.quality import with_alias_types
from shapemeter.operators.scoring import COUNTED_STATUSES, score_records
from shapemeter.operators.versions import RAW_RECORD_FIELDS
from shapemeter.plans.incremental import MERGED_COLUMNS, CommitLog, RecordAreaTable
from shapemeter.session import new_run_dir
from shapemeter.sources.tables import TAG_ALIASES, read_kinds, read_records, read_table

HELD_FIELDS = ("msg_seq", "record_id", "source_id", "event_time", "ingested_at", *RAW_RECORD_FIELDS)


class Quarantine:
    """Records without a measured area, one row per message, with their raw fields.

    Every change writes a table of its own and then commits the list of tables
    that hold the quarantine from there on. A change that was stopped before
    its commit is simply made again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log = CommitLog(spark, f"{self.path}/_commits")

    def _tables(self) -> list[str]:
        states = self.log.entries()
        return states[-1][1].split("\n") if states else []

    def _write(self, scored: DataFrame) -> str:
        table = f"{self.path}/tables/{uuid.uuid4().hex}"
        recovered = F.col("status").isin(*COUNTED_STATUSES)
        (scored.select(*HELD_FIELDS, "old_status", "kind", "status", "area", recovered.alias("recovered"))
         .write.parquet(table))
        return table

    def _commit(self, tables: list[str]) -> None:
        self.log.commit(f"{len(self.log.entries()):08d}", "\n".join(tables))

    def hold(self, records: DataFrame, catalog: tuple[ShapeKind, ...] = BASIC_KINDS) -> None:
        """Add those of ``records`` that can't be measured with ``catalog``."""
        failed = score_records(records, catalog).where(~F.col("status").isin(*COUNTED_STATUSES))
        new = self._write(failed.withColumn("old_status", F.lit(None).cast("string")))
        self._commit([*self._tables(), new])

    def held(self) -> DataFrame:
        """What is in quarantine now. Nothing can be read before the first ``hold``."""
        rows = self.spark.read.parquet(*self._tables()).where("not recovered")
        return rows.dropDuplicates(["msg_seq"])

    def replay(self, catalog: tuple[ShapeKind, ...], aliases: DataFrame, areas: RecordAreaTable) -> DataFrame:
        """Score what is held again; move what can be measured now to ``areas``, keep the rest.

        A tag that isn't a kind of ``catalog`` is read as the kind its alias
        names. Recovered records are merged before the quarantine lets go of
        them, and merging them twice changes nothing, so a stopped replay
        loses none. Returns every row that was held, with its old and new status.
        """
        held = self.held().select(*HELD_FIELDS, F.col("status").alias("old_status"))
        outcome = self._write(score_records(with_alias_types(held, aliases, catalog), catalog, "__type"))
        rows = self.spark.read.parquet(outcome)
        areas.merge_scored(rows.where("recovered").select(*MERGED_COLUMNS), "replay")
        self._commit([outcome])
        return rows.select("msg_seq", "record_id", "old_status", "kind", "status", "area")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed records of the feed, scored again with the approved kinds and tag aliases.

    The feed is first merged into a record-area table with the basic kinds, which
    is what leaves the failures behind; recovered records then enter that table.
    """
    folder = new_run_dir(spark, "quarantine_replay")
    records = read_records(spark, data_dir)
    areas = RecordAreaTable(spark, f"{folder}/areas")
    areas.merge(records, "feed")
    quarantine = Quarantine(spark, f"{folder}/quarantine")
    quarantine.hold(records)
    catalog = catalog_from_table(read_kinds(spark, data_dir))
    return quarantine.replay(catalog, read_table(spark, data_dir, TAG_ALIASES), areas)
