"""The manifest: a headerless one-column file of project roots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.functions import paths as P


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Raw manifest lines as ``root`` strings (blank lines are skipped by the
    CSV reader; they name no root anyway)."""
    return spark.read.schema("root string").csv(path, header=False)


def manifest_roots(lines: DataFrame) -> DataFrame:
    """Clean, distinct roots labelled by project: each line trimmed, empty
    lines dropped, scheme, authority and one trailing slash removed."""
    root = P.clean_root(F.col("root"))
    return (lines.select(root.alias("root")).where(F.col("root").isNotNull()).distinct()
            .select("root", P.project_of(F.col("root")).alias("project")))


def project_from_path(lines: DataFrame) -> DataFrame:
    """Each manifest line as given, labelled with the project in its path."""
    return lines.select("root", P.project_of_root(F.col("root")).alias("project"))
