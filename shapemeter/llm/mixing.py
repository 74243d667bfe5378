"""Mix sources to target weights along a training run.

Every source has a weight that moves linearly from the start of the run to
its end. The mean weight over the run sets the source's share of all words;
the slope sets where in the run those words are met. A document's training
position is found by inverting the source's cumulative demand at the words
that come before the document in its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shapemeter.llm.columns import running_total, text_of, word_count
from shapemeter.session import ensure_checkpoint_dir, write_table

# Weights at the start and at the end of the run, given to the sources in
# order of their names and repeated; their means are 5, 2 and 1.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
MAX_REPEATS = 3  # a source is read at most so many times
_BUCKET_BITS = 12


def source_targets(sizes: DataFrame, schedules=SCHEDULES,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: its share by mean weight, at most ``max_repeats`` times
    its size; what a capped source leaves is shared by weight among the others.

    ``sizes`` has (source, source_size). Capped sources are those with the
    least size per weight, so one pass over the sources in that order finds
    the common factor of the uncapped ones. It works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(schedules) + 1
    starts, ends = (F.array(*[F.lit(float(s[i])) for s in schedules]) for i in (0, 1))
    weighed = (sizes.withColumn("turn", turn)
               .withColumn("start_weight", F.element_at(starts, F.col("turn")))
               .withColumn("end_weight", F.element_at(ends, F.col("turn")))
               .withColumn("weight", (F.col("start_weight") + F.col("end_weight")) / 2)
               .withColumn("most", F.col("source_size").cast("double") * max_repeats))
    tight = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = tight.rowsBetween(Window.unboundedPreceding, -1)
    onward = tight.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    return (weighed.withColumn("factor", left / F.sum("weight").over(onward))
            .withColumn("factor", F.max(F.when(F.col("factor") * F.col("weight") <= F.col("most"),
                                               F.col("factor"))).over(everything))
            .select("source", "source_size", "start_weight", "end_weight",
                    F.least("most", F.col("factor") * F.col("weight")).alias("target")))


def _position(done: Column, start: Column, end: Column) -> Column:
    """When, from 0 to 1, a source whose weight moves from ``start`` to ``end`` has met the
    share ``done`` of its demand: the inverse of the integral of its weight."""
    slope = end - start
    root = F.sqrt(start * start + slope * (start + end) * done)
    return (start + end) * done / (start + root)


def _plan(docs: DataFrame, schedules, max_repeats: int, id_column: str, text_column: str,
          source_column: str, row: Column) -> DataFrame:
    """The rows of :func:`plan_mixture` in any order, each with its document's ``row``."""
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(docs[id_column].cast("long").alias("doc_id"),
                        docs[source_column].cast("string").alias("source"),
                        word_count(text_of(docs, text_column)).alias("size"), row.alias("row"))
    # Counted once: the texts are long, the counts are small and read three times.
    sized = (sized.withColumn("place", F.xxhash64("doc_id", F.lit("mixture")))
             .withColumn("bucket", F.shiftright("place", 64 - _BUCKET_BITS)).checkpoint())
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             schedules, max_repeats)
    placed = running_total(sized, ["source"], "bucket", ["place", "doc_id", "size", "row"],
                           "size", "offset")
    named = targets.withColumnRenamed("source", "__source")
    words = F.round("target").cast("long")
    rounds = F.coalesce(F.expr("words div nullif(source_size, 0)"), F.lit(0))
    last = F.least(F.greatest(F.col("words") - F.col("rounds") * F.col("source_size")
                              - F.col("offset"), F.lit(0)), F.col("size"))
    position = _position(F.try_divide("offset", "words"), F.col("start_weight"),
                         F.col("end_weight"))
    return (placed.join(named, placed["source"].eqNullSafe(named["__source"]))
            .withColumn("words", words).withColumn("rounds", rounds)
            .withColumn("taken", F.col("size") * F.col("rounds") + last)
            .withColumn("position", F.when(F.col("taken") > 0, position))
            .select("doc_id", "size", "source_size", "target", "taken", "position", "source",
                    "start_weight", "end_weight", "offset", "row"))


def plan_mixture(docs: DataFrame, schedules=SCHEDULES, max_repeats: int = MAX_REPEATS,
                 id_column: str = "doc_id", text_column: str = "text",
                 source_column: str = "source") -> DataFrame:
    """One row per document, in training order: the words taken from it and its first position.

    A source's documents follow each other in a fixed pseudo-random order,
    again and again until the source's target is met; the last one is taken
    in part, so a source gives exactly its target rounded to words. Sizes are
    counted in words, null text has none, null sources form one source, and
    documents that are not taken (``taken`` 0) have a null position and come
    last. Repeated rows are documents of their own. Other columns are ignored.

    Columns: doc_id, size, source_size, target, taken, position, source,
    start_weight, end_weight, offset (words of the source before the document).
    """
    return (_plan(docs, schedules, max_repeats, id_column, text_column, source_column, F.lit(0))
            .drop("row").orderBy(F.col("position").asc_nulls_last(), "doc_id"))


def mix_documents(docs: DataFrame, schedules=SCHEDULES, max_repeats: int = MAX_REPEATS,
                  id_column: str = "doc_id", text_column: str = "text",
                  source_column: str = "source") -> DataFrame:
    """The training stream: whole documents, repeated as often as the mixture takes them,
    range-sorted by position. A document that the mixture takes in part enters whole.

    Empty documents take no words and leave. The documents are stored with row
    numbers first, so that rows may share an id or have none.
    """
    docs = write_table(docs.withColumn("__row", F.monotonically_increasing_id()), "mixture")
    plan = (_plan(docs, schedules, max_repeats, id_column, text_column, source_column, docs["__row"])
            .where("taken > 0")
            .withColumn("copy", F.explode(F.sequence(
                F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)))
            .withColumn("done", F.least(F.lit(1.0), F.try_divide(
                F.col("copy") * F.col("source_size") + F.col("offset"), F.col("target"))))
            .select(F.col("row").alias("__planned"), F.col("doc_id").alias("__doc"), _position(
                F.col("done"), F.col("start_weight"), F.col("end_weight")).alias("__position")))
    return (docs.join(plan, docs["__row"] == plan["__planned"])
            .repartitionByRange("__position", "__doc", "__row")
            .sortWithinPartitions("__position", "__doc", "__row")
            .drop("__row", "__planned", "__doc", "__position"))
