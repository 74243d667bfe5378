"""Prepare a training corpus: from a table of documents to token ids.

Documents that are toxic leave first, then exact and near copies; what is left
is mixed to the sources' target weights and encoded. ``run`` writes every
stage's result to the shared folder, so a stopped run has lost one stage at
most and each stage reads stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapemeter.llm import exact_dedup, mixing, near_duplicates, tokens, toxicity
from shapemeter.session import new_run_dir, remove_folder, temporary_tables, write_table
from shapemeter.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = toxicity.learn(docs, read_table(spark, data_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids with each document's ``position`` in training.

    ``docs`` are the stored mixed documents. They were written in training order,
    so their files' numbers and their rows' places in them tell it.
    """
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    placed = docs.withColumn("position", F.shiftleft(part, 40) + F.col("_metadata.row_index"))
    coded = tokens.encode_documents(placed, tokens.read_vocabulary(), keep=("position",))
    return coded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns (doc_id, ids, position, n_tokens).

    Documents are trained on by rising position; one that is repeated has a row
    for each time. What the stages store on the way is deleted once it has been
    used. No documents give no rows.
    """
    docs, stored = read_table(spark, data_dir, "documents"), None
    for _, stage in STAGES:
        output = new_run_dir(spark, "corpus")
        with temporary_tables(spark):
            result = write_table(stage(spark, docs, data_dir), "corpus", output)
        if stored:
            remove_folder(spark, stored)
        docs, stored = result, output
    return docs
