"""Exact de-duplication of texts that differ in white space at most.

Copies are combined in three steps, so that no task ever meets a whole group:
each map task combines its own copies, the rows of one digest then meet in up
to 64 salted groups, and last one row per salted group is combined into the
winner. Rows are grouped by digest and full text together, so two texts are
only ever merged after comparing their whole content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapemeter.llm.columns import BLANKS, text_of

SALTS = 64  # one bit each in a 64-bit set of the salts that a text occurs in

# A candidate's rank packs (length, smallest id first) into one decimal, which
# hash aggregation can update in place; id 0 of the packing stands for null.
_BASE = "100000000000000000000BD"
_TOP = "9223372036854775808BD"


def _rank(length: Column, doc_id: Column) -> Column:
    reverse = F.coalesce(F.expr(_TOP) - doc_id.cast("decimal(19,0)"),
                         F.lit(0).cast("decimal(20,0)"))
    return (length.cast("decimal(10,0)") * F.expr(_BASE) + reverse).cast("decimal(38,0)")


def _ranked_id(rank: Column) -> Column:
    reverse = (rank % F.expr(_BASE)).cast("decimal(20,0)")
    return F.when(reverse > 0, (F.expr(_TOP) - reverse).cast("long"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One row per input row: which document its group of equal texts keeps.

    Texts are equal when identical after all blanks are deleted. The group
    keeps the row with the longest original text, then the smallest id (a
    null id comes last). Null text counts as empty, and all empty texts form
    one group. Repeated rows are members of their group like any other; rows
    that share the kept row's id all read ``kept``. An empty table gives an
    empty result, and other columns of ``docs`` are never read.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    text = text_of(docs, text_column)
    keyed = (docs.select(docs[id_column].cast("long").alias("doc_id"), text.alias("original"))
             .select("doc_id", F.length("original").alias("length"),
                     F.translate("original", BLANKS, "").alias("content"))
             .withColumn("digest", F.unhex(F.sha2("content", 256)))
             .withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")))
    salted = (keyed.groupBy("salt", "digest", "content")
              .agg(F.max(_rank(F.col("length"), F.col("doc_id"))).alias("rank"),
                   F.count(F.lit(1)).alias("n")))
    groups = (salted.groupBy("digest", "content")
              .agg(F.max("rank").alias("rank"), F.sum("n").alias("group_size"),
                   F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"))
              .select("digest", "group_size", _ranked_id(F.col("rank")).alias("keep_id"),
                      F.explode(F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)),
                                         lambda s: F.getbit("salts", s) == 1)).alias("salt")))
    members = keyed.select("doc_id", "digest", "salt")
    return (members.join(groups, ["digest", "salt"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """The documents that :func:`exact_duplicates` keeps, one for each text, with all their columns.

    Rows are matched by id and text together, so different texts may share an id or have none.
    """
    keep = (exact_duplicates(docs, id_column, text_column).where("kept")
            .select(F.col("keep_id").alias("__keep"), F.col("text_sha256").alias("__kept_text")).distinct())
    content = F.translate(text_of(docs, text_column), BLANKS, "")
    return (docs.withColumn("__id", docs[id_column].cast("long"))
            .withColumn("__text", F.sha2(content, 256))
            .join(keep, F.col("__id").eqNullSafe(F.col("__keep"))
                  & (F.col("__text") == F.col("__kept_text")), "left_semi")
            .dropDuplicates(["__id", "__text"]).drop("__id", "__text"))
