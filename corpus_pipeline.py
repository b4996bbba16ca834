"""Cleaning a document corpus for training, from raw documents to a mixture.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)``, where
the folder holds the side tables, and works on what the step before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.llm import decontaminate, mixture, near_duplicates, passages, toxicity
from lakeaudit.session import new_work_dir
from lakeaudit.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    model = toxicity.learn(docs, read_table(spark, folder, "labels"))
    return toxicity.drop_toxic(docs, model)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return near_duplicates.keep_one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take repeated passages out of the texts and bring their length up to date.
    A null text has no length."""
    cleaned = passages.remove_repeats(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(cleaned.schema["n_chars"].dataType))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that benchmark items contaminate."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def training_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and order the documents so that the sources have their weights.

    The columns that tell how a document is used replace any of the same name."""
    mixed = mixture.mix(docs)
    added = mixed.columns[1:]
    return mixed.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in added], *added)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark", without_benchmark),
    ("mixture", training_mixture),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
