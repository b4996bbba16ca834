"""Copies of datasets elsewhere in a lake, whatever their name or order."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeaudit.functions.text import is_float_type, value_key


def day_digests(df: DataFrame, day: str) -> DataFrame:
    """``day, row_count, digest_0, digest_1``: sums of two hashes of each row, which don't
    depend on the order of rows and columns.  Rows without a day are left out."""
    fields = sorted(df.schema, key=lambda f: f.name)
    plain = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    place = {name: f"_c{i}" for i, name in enumerate(df.columns)}

    def value(field) -> list[Column]:
        column = F.col(place[field.name])
        # Hashes skip nulls, so that one is told by a flag.  -0.0 equals 0.0.
        given = column + F.lit(0.0).cast(field.dataType) if is_float_type(field.dataType) else value_key(column, field.dataType)
        return [column.isNull(), given]

    values = [v for f in fields for v in value(f)]
    rows = plain.select(F.col(place[day]).alias("day"), F.xxhash64(*values).alias("digest_0"),
                        F.xxhash64(F.lit(1), *values).alias("digest_1"))
    # As decimals, the sums of any number of rows fit.
    sums = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("digest_0", "digest_1")]
    return rows.where("day is not null").groupBy("day").agg(F.count("*").alias("row_count"), *sums)


def find_copies(datasets: Mapping[str, DataFrame], day: str) -> DataFrame:
    """Load days that two datasets hold alike: ``dataset, copy, <day>, row_count``.

    Alike means the same column names and types, in any order, and the same rows as
    often, in any order.  Each dataset is read once and sends one row a day and task;
    the name first in the alphabet comes first."""
    parts = []
    for name, df in datasets.items():
        columns = ",".join(sorted(f"{f.name!r} {f.dataType.simpleString()}" for f in df.schema))
        parts.append(day_digests(df, day).withColumns(
            {"day": F.col("day").cast("string"), "dataset": F.lit(name), "columns": F.md5(F.lit(columns))}))
    days = reduce(DataFrame.unionByName, parts)
    same = ["columns", "day", "row_count", "digest_0", "digest_1"]
    kind = next(iter(datasets.values())).schema[day].dataType
    holders = days.groupBy(*same).agg(F.sort_array(F.collect_list("dataset")).alias("names")).where(F.size("names") > 1)
    return (holders.select("day", "row_count", "names", F.posexplode("names").alias("at", "dataset"))
            .select("dataset", F.explode(F.slice(F.col("names"), F.col("at") + 2, F.size("names"))).alias("copy"),
                    F.col("day").cast(kind).alias(day), "row_count"))
