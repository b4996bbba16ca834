"""Column profiles: completeness, distinct values, numeric content, text lengths.

One plan measures every column at once.  The table is unpivoted to
``(keys..., column, value)``, grouped to value frequencies (one shuffle; the
partial aggregate collapses hot values such as a placeholder e-mail hash
before anything leaves the map side), and the frequencies are folded into one
row per column (a second, tiny shuffle).  Regular expressions and length
computations run once per distinct value, never per row, and no Python runs
on data rows.

Profile columns:

=================  ======  =================================================
row_count          bigint  all rows, nulls and repeats included
distinct_count     bigint  distinct native values; null counts as one value
blank_count        bigint  non-null values that are empty after a JVM trim
null_count         bigint  null values
numeric_count      bigint  values that parse as a Java float literal
pct_filled         double  100 * (rows - nulls - blanks) / rows, one decimal
pct_numeric        double  100 * numeric / rows, one decimal
max_length         int     longest text form, UTF-16 units (null is 0)
min_length         int     shortest text form; any null makes it 0
=================  ======  =================================================
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeaudit.functions.text import (
    is_blank, is_float_type, is_numeric, key_text, percent, text_length, value_key)

MEASURES = ("row_count", "distinct_count", "blank_count", "null_count",
            "numeric_count", "pct_filled", "pct_numeric", "max_length", "min_length")

PROFILE_SCHEMA = T.StructType([
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("distinct_count", T.LongType()),
    T.StructField("blank_count", T.LongType()),
    T.StructField("null_count", T.LongType()),
    T.StructField("numeric_count", T.LongType()),
    T.StructField("pct_filled", T.DoubleType()),
    T.StructField("pct_numeric", T.DoubleType()),
    T.StructField("max_length", T.IntegerType()),
    T.StructField("min_length", T.IntegerType()),
])

# Report headers of the text profile, in column order.
REPORT_HEADERS = ("Column Name", "Number of Lines", "Single Values", "Empty String Values",
                  "Null Values", "Percentage of Filled", "Percentage of Numeric",
                  "Max Length", "Min Length")
REPORT_COLUMNS = ("column_name", "number_of_lines", "single_values", "empty_string_values",
                  "null_values", "percentage_of_filled", "percentage_of_numeric",
                  "max_length", "min_length")


class _Plan:
    """Positional renaming of a table so awkward column names are safe."""

    def __init__(self, df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None):
        fields = df.schema.fields
        names = [f.name for f in fields]
        missing = [k for k in keys if k not in names]
        if missing:
            raise ValueError(f"unknown key columns: {missing}")
        if columns is not None:
            unknown = [c for c in columns if c not in names]
            if unknown:
                raise ValueError(f"unknown columns: {unknown}")
        self.names = names
        self.key_idx = [names.index(k) for k in keys]
        self.keys = list(keys)
        self.measured = [i for i, f in enumerate(fields)
                         if i not in self.key_idx and (columns is None or f.name in columns)]
        self.types = {i: fields[i].dataType for i in range(len(fields))}
        self.positional = df.toDF(*[f"_c{i}" for i in range(len(fields))])

    def key_cols(self):
        return [F.col(f"_c{i}").alias(f"_k{j}") for j, i in enumerate(self.key_idx)]

    def key_names(self):
        return [f"_k{j}" for j in range(len(self.key_idx))]

    def long_values(self) -> DataFrame:
        """``(_k..., _ord, _key)``: one row per input row and measured column."""
        native = self.positional.select(
            *self.key_cols(), *[F.col(f"_c{i}") for i in self.measured])
        pairs = [x for i in self.measured
                 for x in (F.lit(i), value_key(F.col(f"_c{i}"), self.types[i]))]
        return native.select(*self.key_names(),
                             F.stack(F.lit(len(self.measured)), *pairs).alias("_ord", "_key"))

    def name_of(self, ordinal):
        return F.get(F.array(*[F.lit(n) for n in self.names]), ordinal)

    def restore_keys(self):
        return [F.col(f"_k{j}").alias(k) for j, k in enumerate(self.keys)]


def value_frequencies(df: DataFrame, keys: Sequence[str] = (),
                      columns: Sequence[str] | None = None) -> DataFrame:
    """How often each column holds each value: ``(keys..., ordinal, column_name, value, n)``.

    ``value`` is the Spark string form (null for null); the ``n`` of a column
    sum to the row count.
    """
    plan = _Plan(df, keys, columns)
    if not plan.measured:
        raise ValueError("no column to measure")
    freq = (plan.long_values()
            .groupBy(*plan.key_names(), "_ord", "_key")
            .agg(F.count(F.lit(1)).alias("n")))
    ordinal = F.col("_ord")
    text = _text_of(plan, F.col("_key"), ordinal)
    return freq.select(*plan.restore_keys(), ordinal.alias("ordinal"),
                       plan.name_of(ordinal).alias("column_name"),
                       text.alias("value"), F.col("n"))


def _text_of(plan: _Plan, key, ordinal):
    binary = [i for i in plan.measured if isinstance(plan.types[i], T.BinaryType)]
    if not binary:
        return key
    return F.when(ordinal.isin(binary), key_text(key, T.BinaryType())).otherwise(key)


def profile(df: DataFrame, keys: Sequence[str] = (),
            columns: Sequence[str] | None = None) -> DataFrame:
    """Profile every column of ``df`` (or only ``columns``), optionally per group.

    With ``keys``, the table is profiled separately for each distinct key
    combination and the key columns are not measured; ``ordinal`` stays the
    column's zero-based position in ``df``.  Without keys, every measured
    column gets a row even when the table is empty (zero counts, null
    percentages and lengths).
    """
    plan = _Plan(df, keys, columns)
    if not plan.measured:
        raise ValueError("no column to measure")
    return _fold(plan, frequency_table(df, keys, columns), df.sparkSession)


def measures(df: DataFrame, keys: Sequence[str] = (),
             columns: Sequence[str] | None = None) -> DataFrame:
    """The profile without ``distinct_count``.

    Nothing else needs the value frequencies, so each task sends one row per
    column instead of its distinct values."""
    plan = _Plan(df, keys, columns)
    if not plan.measured:
        raise ValueError("no column to measure")
    rows = plan.long_values().withColumn("_n", F.lit(1))
    return _fold(plan, rows, df.sparkSession).drop("distinct_count")


def frequency_table(df: DataFrame, keys: Sequence[str] = (),
                    columns: Sequence[str] | None = None) -> DataFrame:
    """The profile's intermediate state: ``(_k..., _ord, _key, _n)``, the
    number of rows holding each value key of each measured column.

    Frequency tables of disjoint row sets combine by summing ``_n`` per
    ``(_k..., _ord, _key)``, which is how a stream keeps an exact profile.
    """
    plan = _Plan(df, keys, columns)
    return (plan.long_values()
            .groupBy(*plan.key_names(), "_ord", "_key")
            .agg(F.count(F.lit(1)).alias("_n")))


def merge_frequencies(*tables: DataFrame) -> DataFrame:
    """Sum frequency tables of disjoint row sets."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    group = [c for c in out.columns if c != "_n"]
    return out.groupBy(*group).agg(F.sum("_n").cast("long").alias("_n"))


def profile_from_frequencies(freq: DataFrame, schema: T.StructType, keys: Sequence[str] = (),
                             columns: Sequence[str] | None = None) -> DataFrame:
    """The profile of a table with ``schema`` from its ``frequency_table``."""
    spark = freq.sparkSession
    empty = spark.createDataFrame([], schema)
    plan = _Plan(empty, keys, columns)
    return _fold(plan, freq, spark)


def _fold(plan: _Plan, freq: DataFrame, spark) -> DataFrame:
    if not plan.keys:
        # One zero-count row per column keeps every column in the result,
        # even for an empty table (zero counts, null lengths).
        seeds = spark.createDataFrame([(i, None, 0) for i in plan.measured],
                                      "_ord int, _key string, _n long")
        freq = freq.select("_ord", "_key", F.col("_n").cast("long")).unionByName(seeds)
    key = F.col("_key")
    n = F.col("_n")
    seen = n > 0
    text = _text_of(plan, key, F.col("_ord"))
    length = F.when(seen, text_length(text))

    floats = [i for i in plan.measured if is_float_type(plan.types[i])]
    distinct = F.count(F.when(seen, F.lit(1)))
    if floats:
        # -0.0 and 0.0 are one native value but two texts.
        both_zeros = (F.max(F.when(key == "-0.0", 1).otherwise(0))
                      * F.max(F.when(key == "0.0", 1).otherwise(0)))
        distinct = distinct - F.when(F.col("_ord").isin(floats), both_zeros).otherwise(0)

    stats = (freq.groupBy(*plan.key_names(), "_ord").agg(
        F.sum(n).cast("long").alias("row_count"),
        distinct.cast("long").alias("distinct_count"),
        F.sum(F.when(is_blank(text), n).otherwise(0)).cast("long").alias("blank_count"),
        F.sum(F.when(key.isNull(), n).otherwise(0)).cast("long").alias("null_count"),
        F.sum(F.when(is_numeric(text), n).otherwise(0)).cast("long").alias("numeric_count"),
        F.max(length).alias("max_length"),
        F.min(length).alias("min_length"),
    ))

    rows = F.col("row_count")
    return stats.select(
        *plan.restore_keys(),
        F.col("_ord").alias("ordinal"),
        plan.name_of(F.col("_ord")).alias("column_name"),
        "row_count", "distinct_count", "blank_count", "null_count", "numeric_count",
        percent(rows - F.col("null_count") - F.col("blank_count"), rows).alias("pct_filled"),
        percent(F.col("numeric_count"), rows).alias("pct_numeric"),
        F.col("max_length").cast("int").alias("max_length"),
        F.col("min_length").cast("int").alias("min_length"),
    )


def profile_column(df: DataFrame, column: str) -> DataFrame:
    """Profile one named column; its ordinal stays its position in ``df``."""
    return profile(df, columns=[column])


def display_table(profiled: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """A profile as nine text columns, as a report shows it (numeric_count
    is not shown).  Counts render as plain integers, percentages with one
    decimal such as ``100.0``.  ``keep`` names extra columns to carry along."""
    return profiled.select(
        *keep,
        F.col("column_name"),
        F.col("row_count").cast("string").alias("number_of_lines"),
        F.col("distinct_count").cast("string").alias("single_values"),
        F.col("blank_count").cast("string").alias("empty_string_values"),
        F.col("null_count").cast("string").alias("null_values"),
        F.col("pct_filled").cast("string").alias("percentage_of_filled"),
        F.col("pct_numeric").cast("string").alias("percentage_of_numeric"),
        F.col("max_length").cast("string").alias("max_length"),
        F.col("min_length").cast("string").alias("min_length"),
    )


def top_values(df: DataFrame, k: int = 3, columns: Sequence[str] | None = None) -> DataFrame:
    """The ``k`` most frequent values of every column: ``(ordinal, column_name, rank, value, n)``.

    Ties are broken by value in code-point order, null first.  The
    ``row_number() <= k`` filter lets Spark keep only ``k`` rows per column in
    each map task before the final shuffle, so a high-cardinality column is
    never sorted in one task.
    """
    freq = value_frequencies(df, columns=columns)
    w = Window.partitionBy("ordinal").orderBy(F.col("n").desc(), F.col("value").asc_nulls_first())
    return (freq.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("ordinal", "column_name", F.col("rank").cast("int").alias("rank"),
                    "value", "n"))


def approx_distinct_profile(df: DataFrame) -> DataFrame:
    """Exact row counts and approximate distinct counts of every column.

    One scan keeps one HyperLogLog sketch per column; small counts come out
    exact.  Null counts as one value.  Output: ``(ordinal, column_name,
    row_count, approx_distinct)``.
    """
    fields = df.schema.fields
    pos = df.toDF(*[f"_c{i}" for i in range(len(fields))])

    def norm(i):
        c, dt = F.col(f"_c{i}"), fields[i].dataType
        if is_float_type(dt):
            c = c + F.lit(0.0).cast(dt)   # -0.0 + 0.0 is 0.0
        return value_key(c, dt)

    values = (pos.select(*[norm(i).alias(f"_v{i}") for i in range(len(fields))])
              .unpivot([], [f"_v{i}" for i in range(len(fields))], "_ref", "_key"))
    # The sketch skips empty strings, so every value gets a first character.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), "_key"), F.lit(14))
    found = {int(r["_ref"][2:]): r for r in values.groupBy("_ref").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.hll_sketch_estimate(sketch) + F.max(F.col("_key").isNull().cast("int"))).alias("distinct"))
        .collect()}   # one row per column
    data = [(i, f.name, found[i]["rows"] if i in found else 0,
             float(found[i]["distinct"] if i in found else 0)) for i, f in enumerate(fields)]
    return df.sparkSession.createDataFrame(
        data, "ordinal int, column_name string, row_count bigint, approx_distinct double")


def mergeable_profile(df: DataFrame) -> DataFrame:
    """One row for each column, from which ``merge_profiles`` makes the profile of
    several row sets together: counts, lengths and a sketch of the distinct values."""
    plan = _Plan(df, (), None)
    rows = plan.long_values()
    key, ordinal = F.col("_key"), F.col("_ord")
    text = _text_of(plan, key, ordinal)
    floats = [i for i in plan.measured if is_float_type(plan.types[i])]
    native = F.when(ordinal.isin(floats) & (key == "-0.0"), "0.0").otherwise(key)
    length = text_length(text)
    return rows.groupBy("_ord").agg(
        F.count("*").alias("row_count"),
        F.count(F.when(is_blank(text), 1)).alias("blank_count"),
        F.count(F.when(key.isNull(), 1)).alias("null_count"),
        F.count(F.when(is_numeric(text), 1)).alias("numeric_count"),
        F.max(length).alias("max_length"), F.min(length).alias("min_length"),
        # The sketch skips empty strings, so every value gets a first character.
        F.hll_sketch_agg(F.concat(F.lit("="), native), F.lit(14)).alias("values")
    ).select(ordinal.alias("ordinal"), plan.name_of(ordinal).alias("column_name"), "row_count", "blank_count",
             "null_count", "numeric_count", "max_length", "min_length", "values")


def merge_profiles(parts: DataFrame) -> DataFrame:
    """The profile over all row sets of ``parts``, which are mergeable profiles.

    ``distinct_count`` is estimated, within 3% nearly always and exactly below 100; all
    other measures are exact.  A column that moved has its last position."""
    merged = parts.groupBy("column_name").agg(
        F.max("ordinal").alias("ordinal"),
        *[F.sum(c).alias(c) for c in ("row_count", "blank_count", "null_count", "numeric_count")],
        F.max("max_length").alias("max_length"), F.min("min_length").alias("min_length"),
        F.hll_sketch_estimate(F.hll_union_agg("values")).alias("distinct"))
    rows, nulls = F.col("row_count"), F.col("null_count")
    return merged.select(
        "ordinal", "column_name", "row_count",
        (F.col("distinct") + (nulls > 0).cast("int")).cast("double").alias("distinct_count"),
        "blank_count", "null_count", "numeric_count",
        percent(rows - nulls - F.col("blank_count"), rows).alias("pct_filled"),
        percent(F.col("numeric_count"), rows).alias("pct_numeric"), "max_length", "min_length")
