"""Judge urls by allow and block rules on hosts and paths.

A rule names a host and the beginning of a path and holds for the host and
all its subdomains. Each url is expanded into its host suffixes, each with the
directories on its path; rules are looked up by a short hash of these
expressions, and a match counts only if the full digest and the rest of the
rule's path agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def url_host(url: Column) -> Column:
    """From behind the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _directory(path: Column) -> Column:
    """The path up to its last slash; a rule is looked up under its directory."""
    return F.regexp_replace(path, r"[^/]*$", "")


def _prefix(expression: Column) -> Column:
    return F.crc32(expression)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: its host, path, the rule that decides, and the verdict.

    ``rules`` has (host, path, verdict). The longest fitting host wins, then
    the longest path, and between equal rules ``block``. Urls that no rule
    fits get ``default`` and a null rule; null urls and urls without ``://``
    have an empty host and path, which no rule fits. Rules with a null host,
    path or verdict are ignored. Repeated pages are judged alike; other
    columns are ignored.

    Columns: page_id, host, path, rule, verdict.
    """
    known = (rules.select("host", "path", "verdict").dropna()
             .withColumn("key", F.concat("host", _directory(F.col("path"))))
             .withColumn("prefix", _prefix(F.col("key")))
             .withColumn("digest", F.sha2("key", 256))
             .withColumnsRenamed({"host": "rule_host", "path": "rule_path"}).drop("key"))
    # Nothing deeper than the deepest rule can match, which bounds the expansion.
    labels, slashes = known.agg(
        F.coalesce(F.max(F.size(F.split("rule_host", r"\."))), F.lit(1)),
        F.coalesce(F.max(F.length(F.regexp_replace("rule_path", "[^/]", ""))), F.lit(0))).first()
    parts = pages.select(pages[id_column].alias("page_id"),
                         url_host(pages[url_column]).alias("host"),
                         url_path(pages[url_column]).alias("path"))
    hosts = F.expr(f"transform(sequence(1, least({labels}, size(split(host, '[.]')))), "
                   "n -> substring_index(host, '.', -n))")
    paths = F.expr(f"transform(sequence(0, least({slashes}, length(regexp_replace(path, '[^/]', '')))), "
                   "n -> if(n = 0, '', concat(substring_index(path, '/', n), '/')))")
    expressions = (parts.where("host <> ''").select("host", "path").distinct()
                   .withColumn("suffix", F.explode(hosts)).withColumn("directory", F.explode(paths))
                   .withColumn("key", F.concat("suffix", "directory"))
                   .select("host", "path", _prefix(F.col("key")).alias("prefix"),
                           F.sha2("key", 256).alias("digest")))
    verdicts = (expressions.join(known, "prefix")
                .where((expressions["digest"] == known["digest"])
                       & F.col("path").startswith(F.col("rule_path")))
                .groupBy("host", "path")
                .agg(F.max(F.struct(F.length("rule_host"), F.length("rule_path"), "verdict",
                                    F.concat("rule_host", "rule_path").alias("rule"))).alias("best")))
    return (parts.join(verdicts, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
