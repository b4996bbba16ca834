"""Telling renamed columns from dropped and added ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.functions.text import is_blank, value_key
from lakeaudit.operators.patterns import shape_of

# What speaks for a renamed column: values of one shape, and either values that occur
# in both versions or names that hardly differ.
SAME_SHAPE = 0.5
SHARED_VALUES, SHARED_SHARE = 10, 0.05
SAME_NAME = 0.6


def column_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What became of the columns that only one version of a dataset has: ``old_name,
    new_name, change``, with change ``renamed``, ``removed`` or ``added``.

    A removed and an added column of one type are compared by the share of distinct
    values that both hold (of the column with fewer), by the shapes of their values and
    by the edit distance of their names.  The best pairs are renames; a column is in one
    pair at most.  A few common values, such as flags, are no evidence.
    """
    spark = old.sparkSession
    gone = [f for f in old.schema if f.name not in new.columns]
    came = [f for f in new.schema if f.name not in old.columns]
    pairs = _alike(old, new, gone, came) if gone and came else []
    renamed: dict[str, str] = {}
    for _, before, after in sorted(pairs, reverse=True):
        if before not in renamed and after not in renamed.values():
            renamed[before] = after
    rows = [(b, a, "renamed") for b, a in renamed.items()]
    rows += [(f.name, None, "removed") for f in gone if f.name not in renamed]
    rows += [(None, f.name, "added") for f in came if f.name not in renamed.values()]
    return spark.createDataFrame(rows, "old_name string, new_name string, change string")


def _values(df: DataFrame, fields, side: str) -> DataFrame:
    """``side, name, kind, value, n``: the distinct values of some columns."""
    plain = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    triples = [x for f in fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()),
                                           value_key(F.col(f"_c{df.columns.index(f.name)}"), f.dataType))]
    return (plain.select(F.stack(F.lit(len(fields)), *triples).alias("name", "kind", "value"))
            .where(~is_blank(F.col("value"))).groupBy("name", "kind", "value").agg(F.count("*").alias("n"))
            .withColumn("side", F.lit(side)))


def _alike(old: DataFrame, new: DataFrame, gone, came) -> list[tuple[float, str, str]]:
    """(score, old name, new name) of the pairs that may be renames."""
    values = _values(old, gone, "old").unionByName(_values(new, came, "new"))

    def met(weight: str, *keys: str) -> DataFrame:
        """For each pair of columns, what both hold of the same keys."""
        def holders(side):
            return F.collect_list(F.when(F.col("side") == side, F.struct("name", F.col(weight).alias("part"))))
        both = values_by[weight].groupBy("kind", *keys).agg(holders("old").alias("before"), holders("new").alias("after"))
        return (both.select(F.explode("before").alias("b"), "after").select("b", F.explode("after").alias("a"))
                .groupBy(F.col("b.name").alias("before"), F.col("a.name").alias("after"))
                .agg(F.sum(F.least("b.part", "a.part")).alias(weight)))

    totals = values.groupBy("side", "name", "kind").agg(F.count("*").alias("distinct"), F.sum("n").alias("rows"))
    shapes = (values.groupBy("side", "name", "kind", shape_of(F.col("value")).alias("shape")).agg(F.sum("n").alias("n"))
              .join(totals.select("side", "name", "rows"), ["side", "name"]).withColumn("same_shape", F.col("n") / F.col("rows")))
    values_by = {"shared": values.withColumn("shared", F.lit(1)), "same_shape": shapes}
    before = totals.where("side = 'old'").select(F.col("name").alias("before"), F.col("distinct").alias("distinct_before"))
    after = totals.where("side = 'new'").select(F.col("name").alias("after"), F.col("distinct").alias("distinct_after"))
    share = F.coalesce("shared", F.lit(0)) / F.least("distinct_before", "distinct_after")
    name = 1 - F.levenshtein("before", "after") / F.greatest(F.length("before"), F.length("after"))
    known = (F.col("shared") >= SHARED_VALUES) & (F.col("share") >= SHARED_SHARE)
    found = (met("same_shape", "shape").where(F.col("same_shape") >= SAME_SHAPE)
             .join(met("shared", "value"), ["before", "after"], "left").join(before, "before").join(after, "after")
             .withColumns({"share": share, "same_name": name})
             .where(F.coalesce(known, F.lit(False)) | (F.col("same_name") >= SAME_NAME)))
    # At most one row for each pair of columns.
    return [tuple(r) for r in found.select(F.expr("share + same_name / 4 + same_shape / 10"), "before", "after").collect()]
