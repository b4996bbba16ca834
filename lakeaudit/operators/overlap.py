"""Personal data under other names: columns that share their values with known ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeaudit.functions.keywords import PERSONAL_DATA_KEYWORDS
from lakeaudit.functions.text import jvm_trim

# Distinct values by which a column is judged.  At a share of one half the error is
# then within 2% of it for 19 of 20 columns.
SAMPLED_VALUES = 10_000


def hidden_personal_columns(datasets: Mapping[str, DataFrame], keywords: Sequence[str] = PERSONAL_DATA_KEYWORDS,
                            min_share: float = 0.5, sample: int = SAMPLED_VALUES) -> DataFrame:
    """Text columns of which at least ``min_share`` of the distinct values also stand in
    a known personal column of another dataset: ``dataset, column_name, known_dataset,
    known_column, share``.

    A column is known if its name contains a keyword.  Case and outer white space of
    values don't count, nor do nulls and blanks.

    A column with more than ``sample`` distinct values is judged by those with the
    smallest hashes.  They are looked up among all values of the known columns, so a
    small column is found in a large one.  Columns are never compared two by two: all
    values are shuffled once, by their hash.
    """
    columns = [(name, c, any(k in c for k in keywords)) for name, df in datasets.items()
               for c, t in zip(df.columns, df.schema) if isinstance(t.dataType, StringType)]
    numbers = {(name, c): i for i, (name, c, _) in enumerate(columns)}
    spark = next(iter(datasets.values())).sparkSession
    catalog = spark.createDataFrame([(i, *c) for i, c in enumerate(columns)],
                                    "id int, dataset string, column_name string, known boolean")

    def values(name: str, df: DataFrame) -> DataFrame | None:
        own = [(i, f"_c{at}") for at, c in enumerate(df.columns) if (i := numbers.get((name, c))) is not None]
        if not own:
            return None
        pairs = [x for i, c in own for x in (F.lit(i), jvm_trim(F.lower(F.col(c))))]
        return (df.toDF(*[f"_c{at}" for at in range(len(df.columns))])
                .select(F.stack(F.lit(len(own)), *pairs).alias("id", "value")).where("value != ''")
                # From 0 to 2**63, so that hashes compare with a share of that range.
                .select("id", F.shiftrightunsigned(F.xxhash64("value"), 1).alias("hash")))

    parts = [v for name, df in datasets.items() if (v := values(name, df)) is not None]
    if not parts:
        return _named(spark.createDataFrame([], "id int, known_id int, share double"), catalog)
    every = reduce(DataFrame.unionByName, parts)
    limit = F.least(F.lit(1.0), F.lit(float(sample)) / F.col("distinct")) * float(2 ** 63)
    # One row for each column.
    limits = (every.groupBy("id").agg(F.approx_count_distinct("hash").alias("distinct"))
              .join(catalog, "id").select("id", "known", limit.alias("limit")))
    holders = (every.join(F.broadcast(limits), "id").where(F.col("known") | (F.col("hash") < F.col("limit")))
               .groupBy("hash").agg(F.collect_set(F.when(~F.col("known"), F.col("id"))).alias("ids"),
                                    F.collect_set(F.when(F.col("known"), F.col("id"))).alias("known_ids")))
    # Each sampled value counts for its column (-1) and for every known column that has it.
    counts = (holders.where(F.size("ids") > 0)
              .select(F.explode("ids").alias("id"), F.concat(F.array(F.lit(-1)), "known_ids").alias("known_ids"))
              .select("id", F.explode("known_ids").alias("known_id")).groupBy("id", "known_id").agg(F.count("*").alias("n")))
    total = counts.where("known_id = -1").select("id", F.col("n").alias("total"))
    shares = (counts.where("known_id >= 0").join(total, "id")
              .select("id", "known_id", (F.col("n") / F.col("total")).alias("share")).where(F.col("share") >= min_share))
    return _named(shares, catalog)


def _named(shares: DataFrame, catalog: DataFrame) -> DataFrame:
    known = catalog.select(F.col("id").alias("known_id"), F.col("dataset").alias("known_dataset"),
                           F.col("column_name").alias("known_column"))
    return (shares.join(catalog, "id").join(known, "known_id").where("dataset != known_dataset")
            .select("dataset", "column_name", "known_dataset", "known_column", "share"))
