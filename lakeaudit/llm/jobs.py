"""Ready-to-run jobs over a folder that holds the tables as ``<name>.parquet``.

Each takes ``(spark, folder)`` and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.llm import (chat, decontaminate, language_model, licenses, mixture, near_duplicates,
                           neighbours, passages, personal, repair, runs, toxicity, urls)
from lakeaudit.llm.batches import held_out
from lakeaudit.session import cut_lineage
from lakeaudit.sources.tables import read_table

# Verdict, host and path of the URL rules applied to crawled pages.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the passages removed that stand elsewhere first."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return passages.remove_repeats(docs, removed="pieces_removed")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.learn(docs, read_table(spark, folder, "labels"), ~held_out("doc_id", 4))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", held_out("doc_id", 4).alias("held_out"), "score",
                    (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "offending"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint."""
    found = near_duplicates.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items."""
    return decontaminate.find_benchmark(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("items")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to train on, how often and in which order, so that no
    source dominates."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixture.mix(docs).select("doc.doc_id", "doc.source", "tokens", "epoch", "block", "place")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each crawled page, by its URL."""
    return urls.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a model of the others."""
    return language_model.score_documents(read_table(spark, folder, "documents"), ~held_out("doc_id", 7))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest others of every hundredth embedding."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.expr("vec_id % 100 = 0"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    docs = read_table(spark, folder, "documents")
    found = personal.find_personal_data(docs, personal.learn(docs))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str):
        return F.size(F.filter("rules", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal.RULE_KINDS), F.sha2(listed("rules"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def packed_conversations(conversations: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every conversation as it reads after packing into training sequences.
    ``tokenizer`` is the path of a byte-level tokenizer definition."""
    definition = chat.tokenizer_file(tokenizer)
    return chat.conversation_digests(chat.pack_conversations(conversations, definition), definition)


def conversation_repairs(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """How every conversation is repaired, with a digest of what it says then.
    ``ids`` may name further conversations, which have no turns."""
    plans = cut_lineage(repair.plan_repairs(conversations))
    repaired = repair.repaired_turns(conversations, plans)
    lines = repaired.select("conv_id", F.concat_ws(":", "role", "text").alias("line"))
    found = _with_ids(plans, runs.joined_sha256(lines, ["conv_id"], "line", "\n"))
    if ids is not None:
        found = _with_ids(ids.select("conv_id").distinct(), found)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (found.fillna(0, counts).fillna({"audit": "", "sha256": runs.NOTHING_SHA256})
            .withColumnRenamed("sha256", "repaired_sha256"))


def _with_ids(left: DataFrame, right: DataFrame) -> DataFrame:
    """All rows of ``left`` with what ``right`` knows about their conversation."""
    other = right.withColumnRenamed("conv_id", "_id")
    return left.join(other, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
