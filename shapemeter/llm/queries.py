"""The training-data jobs as functions of (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shapemeter.llm import (
    conversation_repair, conversation_trie, exact_dedup, language_id, mixing, near_duplicates, quality,
    substring_dedup, tokens, toxicity, url_filter, vector_search)
from shapemeter.llm.digests import joined_digests
from shapemeter.session import write_table
from shapemeter.sources.tables import read_table


def _fold(folds: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    models = language_id.train_models(docs.where(_fold(4) != 2).select("lang", "text"))
    return language_id.identify_languages(docs, models).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score",
        "bits_per_char", "rejected")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), rules)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share most of their five-word sequences."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and their decoded text."""
    return tokens.token_digests(read_table(spark, data_dir, "documents"), tokens.read_vocabulary())


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and the one that each group keeps."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.learn(docs, read_table(spark, data_dir, "labels").where(_fold(5) != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from every document so that sources meet their target weights."""
    return mixing.plan_mixture(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "position")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once, as counts and a digest."""
    left = substring_dedup.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    docs = write_table(quality.measure_texts(read_table(spark, data_dir, "documents")), "text_measures")
    model = quality.learn(docs, read_table(spark, data_dir, "labels").where(_fold(4) != 2))
    return quality.score_quality(docs, model).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= quality.GOOD).cast("int").alias("predicted"))


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The prefix tree of all conversations, with a digest of the ids of those that end at each node."""
    paths = write_table(conversation_trie.conversation_paths(turns, conversations), "conversation_paths")
    ends = joined_digests(conversation_trie.ending_conversations(paths), "key", "place", "conv_ids", ",")
    return conversation_trie.prefix_tree(paths).join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def conversation_audit(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation, with a digest of the repaired one."""
    audits = write_table(conversation_repair.audit_conversations(turns, conversations), "conversation_audit")
    repaired = conversation_repair.repair_conversations(turns, audits)
    digests = joined_digests(repaired.withColumn("said", F.concat("role", F.lit(":"), "text")),
                             "conv_id", "place", "said", "\n")
    return audits.join(digests, "conv_id", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
