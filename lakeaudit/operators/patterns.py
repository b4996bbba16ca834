"""Readable patterns of what text columns hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Runs of letters and digits, and single other characters.
_TOKEN = r"([\p{L}0-9]+|[^\p{L}0-9])"


def _kind(token):
    """9 for digits, A for letters, X for both; other characters stand for themselves."""
    return (F.when(token.rlike(r"\A[0-9]+\z"), "9").when(token.rlike(r"\A\p{L}+\z"), "A")
            .when(token.rlike(r"\A[\p{L}0-9]"), "X").otherwise(token))


def _tokens(value):
    return F.regexp_extract_all(value, F.lit(_TOKEN), F.lit(1))


def shape_of(value):
    """A value's tokens without their lengths, such as ``A.X@A.A``."""
    return F.array_join(F.transform(_tokens(value), _kind), "")


def value_patterns(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """The patterns of every text column: ``column_name, pattern, n, share``.

    Values with the same sequence of tokens share a pattern, in which each token has its
    shortest and longest length: ``A{4,9}.X{5,12}@A{4}``.  Patterns below ``min_share``
    of the column's values are counted together, with ``pattern`` null.  Nulls don't
    count.
    """
    names = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, pattern string, n bigint, share double")
    plain = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    pairs = [x for i, c in enumerate(df.columns) if c in names for x in (F.lit(c), F.col(f"_c{i}"))]
    # Each distinct value is taken apart once.
    values = (plain.select(F.stack(F.lit(len(names)), *pairs).alias("column_name", "value")).where("value is not null")
              .groupBy("column_name", "value").agg(F.count("*").alias("n")))
    tokens = values.select("column_name", "n", _tokens(F.col("value")).alias("tokens"))
    shapes = (tokens.select("column_name", "n", F.transform("tokens", _kind).alias("kinds"),
                            F.transform("tokens", F.length).alias("lengths"))
              .groupBy("column_name", "kinds", "lengths").agg(F.sum("n").alias("n")))
    # A row for each place of a pattern, and one (0) for the pattern itself.
    places = shapes.select("column_name", "kinds", "n", F.posexplode(F.concat(F.array(F.lit(0)), "lengths")).alias("at", "length"))
    ranges = places.groupBy("column_name", "kinds", "at").agg(
        F.sum("n").alias("n"), F.min("length").alias("low"), F.max("length").alias("high"))
    found = ranges.groupBy("column_name", "kinds").agg(
        F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("at", "low", "high"))).alias("ranges"))

    def written(kind, at):
        size = F.get(F.col("ranges"), at + 1)
        lengths = F.when(size["low"] == size["high"], size["low"].cast("string")).otherwise(F.concat_ws(",", size["low"], size["high"]))
        return F.when(kind.isin("9", "A", "X"), F.concat(kind, F.lit("{"), lengths, F.lit("}"))).otherwise(kind)

    share = F.col("n") / F.col("total")
    totals = found.groupBy("column_name").agg(F.sum("n").alias("total"))
    pattern = F.when(share >= min_share, F.array_join(F.transform("kinds", written), ""))
    return (found.join(F.broadcast(totals), "column_name").select("column_name", "n", "total", pattern.alias("pattern"))
            .groupBy("column_name", "total", "pattern").agg(F.sum("n").alias("n"))
            .select("column_name", "pattern", "n", share.alias("share")))
