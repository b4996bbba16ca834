"""A learned personal-data column classifier.

Name rules only see keywords, and value rules need the rows.  The lake's
footers give every column's name, type and min/max statistics, so a model
over those can score every column of the lake without reading data:

1. Label the columns of tables whose rows are available: a column holds
   personal data when most of its non-blank values look like e-mail
   addresses, French phone numbers or SHA-256 hashes of them, when its
   name contains a personal-data keyword, or when it is a known personal field.
2. Describe each column by features a footer also provides: character
   trigrams of its name (hashed), its type, and the shape of its minimum and
   maximum text values.
3. Fit a logistic regression (Spark MLlib) and score every lake column.
   Many footers keep no text statistics and many names say nothing, so every
   column is also learned from by its name alone and by its values alone.
   The names of known personal fields are examples too.
   Both classes weigh the same, although few columns hold personal data.

All steps are distributed DataFrame jobs; the only driver-side work is
fitting a model on one row per labelled column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeaudit.functions.keywords import PERSONAL_FIELDS, contains_keyword
from lakeaudit.functions.types import type_name
from lakeaudit.operators.catalog import dataset_footers
from lakeaudit.operators.inventory import data_files
from lakeaudit.operators.sensitivity import EMAIL_PATTERN, PHONE_PATTERN
from lakeaudit.session import cut_lineage

HASH_PATTERN = r"^[0-9a-fA-F]{64}$"


def _trimmed(v: Column) -> Column:
    return F.regexp_replace(v, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def _phone(v: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(v, " ", ""), r"^(\+33|0033)", "0").rlike(PHONE_PATTERN)


def _shape(prefix: str, v: Column) -> list[Column]:
    t = _trimmed(v)
    return [
        F.coalesce(t.rlike(EMAIL_PATTERN), F.lit(False)).cast("double").alias(f"{prefix}_email"),
        F.coalesce(_phone(t), F.lit(False)).cast("double").alias(f"{prefix}_phone"),
        F.coalesce(t.rlike(HASH_PATTERN), F.lit(False)).cast("double").alias(f"{prefix}_hash"),
        F.coalesce(t.rlike(r"^[0-9.\-+ ]+$"), F.lit(False)).cast("double").alias(f"{prefix}_num"),
        F.coalesce(t.rlike(r"^[^0-9@]+$"), F.lit(False)).cast("double").alias(f"{prefix}_alpha"),
        F.log1p(F.coalesce(F.length(t), F.lit(0))).cast("double").alias(f"{prefix}_len"),
    ]


def _name_tokens(name: Column, dtype: Column) -> Column:
    n = F.concat(F.lit("^"), F.lower(name), F.lit("$"))
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.length(n) - 2, F.lit(1))),
                        lambda i: F.substring(n, i, 3))
    return F.concat(grams, F.array(F.concat(F.lit("type:"), dtype)))


def _features(df: DataFrame) -> DataFrame:
    """``(..., column_name, data_type, min_value, max_value)`` -> model inputs."""
    return df.select("*", _name_tokens(F.col("column_name"), F.col("data_type")).alias("tokens"),
                     *_shape("lo", F.col("min_value")), *_shape("hi", F.col("max_value")))


SHAPE_COLUMNS = [f"{p}_{k}" for p in ("lo", "hi")
                 for k in ("email", "phone", "hash", "num", "alpha", "len")]


def labelled_columns(tables: Mapping[str, DataFrame], threshold: float = 0.5) -> DataFrame:
    """One row per column of ``tables`` with its footer-like description and
    a value-based label: ``table_name, column_name, data_type, min_value,
    max_value, label``."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        pos = df.toDF(*[f"_c{i}" for i in range(len(fields))])
        long = (pos.select(*[F.col(f"_c{i}").cast("string").alias(f"_v{i}")
                             for i in range(len(fields))])
                .unpivot([], [f"_v{i}" for i in range(len(fields))], "_ref", "v"))
        t = _trimmed(F.col("v"))
        pii = t.rlike(EMAIL_PATTERN) | _phone(t) | t.rlike(HASH_PATTERN)
        # One row per column leaves each task, whatever the number of values.
        stats = long.groupBy("_ref").agg(
            F.count_if(t != "").alias("nonblank"), F.count_if((t != "") & pii).alias("pii"),
            F.min(F.when(t != "", F.col("v"))).alias("min_value"),
            F.max(F.when(t != "", F.col("v"))).alias("max_value"))
        meta = df.sparkSession.createDataFrame(
            [(f"_v{i}", f.name, type_name(f.dataType)) for i, f in enumerate(fields)],
            "_ref string, column_name string, data_type string")
        parts.append(meta.join(stats, "_ref").select(
            F.lit(name).alias("table_name"), "column_name", "data_type", "min_value", "max_value",
            ((F.col("pii") > threshold * F.col("nonblank"))
             | contains_keyword(F.col("column_name"))
             | F.lower("column_name").isin(*PERSONAL_FIELDS)).cast("double").alias("label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_pii_classifier(labelled: DataFrame, num_features: int = 4096):
    """A logistic-regression pipeline over name trigrams, type and value shapes."""
    nothing = F.lit(None).cast("string")
    known = labelled.sparkSession.createDataFrame(
        [(name, "StringType", 1.0) for name in PERSONAL_FIELDS], "column_name string, data_type string, label double")
    names = labelled.select(*known.columns).unionByName(known)
    whole = labelled.select(*names.columns, "min_value", "max_value")
    rows = (names.withColumns({"min_value": nothing, "max_value": nothing}).unionByName(whole)
            .unionByName(whole.withColumn("column_name", F.lit(""))))
    positive = rows.agg(F.avg("label")).first()[0]
    share = F.when(F.col("label") == 1, positive).otherwise(1 - positive)
    tf = HashingTF(inputCol="tokens", outputCol="name_vec", numFeatures=num_features, binary=True)
    va = VectorAssembler(inputCols=["name_vec", *SHAPE_COLUMNS], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.001,
                            standardization=False)
    return Pipeline(stages=[tf, va, lr]).fit(_features(rows).withColumn("weight", 0.5 / share).coalesce(1))


def lake_columns(lake_files: DataFrame, file_columns: DataFrame) -> DataFrame:
    """Every dataset column of the lake with its footer min/max over all files."""
    foot = dataset_footers(data_files(lake_files), file_columns)
    return (foot.groupBy("project", "dataset_path", "column_name", "data_type")
            .agg(F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value")))


def score_columns(model, columns: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (probability of personal data) and ``predicted``."""
    scored = model.transform(_features(columns))
    keep = [c for c in columns.columns]
    score = vector_to_array(F.col("probability"))[1]
    return scored.select(*keep, score.alias("score"), (score >= threshold).alias("predicted"))


def learned_pii_column_classifier(tables: Mapping[str, DataFrame], lake_files: DataFrame,
                                  file_columns: DataFrame) -> DataFrame:
    """Learn from the business tables' values and names, then score every
    column of the lake: ``project, dataset_path, column_name, data_type,
    score, predicted``."""
    # One row per labelled column: checkpointed once so the optimiser's
    # passes do not rescan the tables.
    model = fit_pii_classifier(cut_lineage(labelled_columns(tables)))
    cols = lake_columns(lake_files, file_columns)
    return score_columns(model, cols).select(
        "project", "dataset_path", "column_name", "data_type", "score", "predicted")
