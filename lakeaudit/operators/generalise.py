"""Anonymising readable columns: ranges in place of values, so that no combination fits
fewer than k people.

Mondrian partitioning: a group of rows is cut in two between two values of one column,
as long as both sides keep at least k people.  All groups are cut at once, round by
round.  A group that is small enough is finished by one task; a large one never is.

Where a group can be cut follows from each person's least and greatest value: below a
cut stand the people whose least value lies there, above it those whose greatest does.
So the k-th smallest of the least values and the k-th largest of the greatest ones
bound the possible cuts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeaudit.session import cut_lineage

# Groups of at most this many distinct rows are finished by one task.
SMALL_GROUP = 100_000


def cut_group(people: np.ndarray, ranks: np.ndarray, k: int) -> np.ndarray:
    """A group number for each row, by cutting at the median of the column that spreads
    over the largest part of its range, until nothing can be cut.

    ``ranks`` has a column of ordered numbers for each column of the table."""
    groups = np.zeros(len(people), np.int64)
    width = np.maximum(np.ptp(ranks, axis=0), 1) if len(ranks) else None
    todo, made = [np.arange(len(people))], 1
    while todo:
        rows = todo.pop()
        own, values = people[rows], ranks[rows]
        _, place = np.unique(own, return_inverse=True)
        spread = np.ptp(values, axis=0) / width
        for c in np.argsort(-spread, kind="stable"):
            cut = best_cut(place, values[:, c], k)
            if cut is not None:
                above = values[:, c] > cut
                groups[rows[above]] = made
                made += 1
                todo += [rows[above], rows[~above]]
                break
    return groups


def best_cut(place: np.ndarray, values: np.ndarray, k: int):
    """The value after which to cut, nearest to the median; None if there is none.
    ``place`` numbers each row's person from 0."""
    n = place.max() + 1
    if n < k or values.min() == values.max():
        return None
    least, greatest = np.full(n, values.max()), np.full(n, values.min())
    np.minimum.at(least, place, values)
    np.maximum.at(greatest, place, values)
    first, last = np.partition(least, k - 1)[k - 1], np.partition(greatest, n - k)[n - k]
    if first >= last:
        return None
    middle = np.partition(values, len(values) // 2)[len(values) // 2]
    return max(first, min(middle, values[values < last].max()))


def _ordered(column: str):
    """A value that sorts nulls first, also as the least or greatest of many."""
    return F.struct(F.col(column).isNotNull().alias("given"), F.col(column).alias("value"))


def _cut_large(groups: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """The large groups that can be cut, each in two."""
    n = range(len(columns))
    rows = groups.withColumns({f"_{i}": _ordered(c) for i, c in enumerate(columns)})
    persons = rows.groupBy("group", "person").agg(
        *[F.min(f"_{i}").alias(f"least_{i}") for i in n], *[F.max(f"_{i}").alias(f"greatest_{i}") for i in n])

    def kth(order, value):
        # Each task keeps k rows of a group before they are shuffled.
        ranked = persons.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(order)))
        return ranked.where(F.col("rank") <= k).where(F.col("rank") == k).select("group", value)

    bounds = rows.groupBy("group").agg(F.count("*").alias("size"))
    for i in n:
        bounds = (bounds.join(kth(F.col(f"least_{i}"), F.col(f"least_{i}").alias(f"first_{i}")), "group")
                  .join(kth(F.desc(f"greatest_{i}"), F.col(f"greatest_{i}").alias(f"last_{i}")), "group"))
    bounds = cut_lineage(bounds.where(reduce(Column.__or__, [F.col(f"first_{i}") < F.col(f"last_{i}") for i in n])))
    # The median of about a thousand values, kept within the bounds.
    sampled = F.pmod(F.xxhash64("person", *columns), F.col("size")) < 1000
    inside = rows.join(bounds, "group")
    found = inside.groupBy("group").agg(
        *[F.any_value(f"{end}_{i}").alias(f"{end}_{i}") for i in n for end in ("first", "last")],
        *[F.sort_array(F.collect_list(F.when(sampled, F.col(f"_{i}")))).alias(f"some_{i}") for i in n],
        *[F.max(F.when(F.col(f"_{i}") < F.col(f"last_{i}"), F.col(f"_{i}"))).alias(f"highest_{i}") for i in n])

    def cut(i):
        some = F.col(f"some_{i}")
        middle = F.coalesce(F.get(some, (F.size(some) / 2).cast("int")), F.col(f"first_{i}"))
        return F.greatest(F.col(f"first_{i}"), F.least(middle, F.col(f"highest_{i}")))

    # Of the columns that can be cut, the one with most values in the sample.
    spread = [F.when(F.col(f"first_{i}") < F.col(f"last_{i}"), F.size(F.array_distinct(f"some_{i}"))).otherwise(-1) for i in n]
    best = F.array_position(F.array(*spread), F.array_max(F.array(*spread))) - 1
    cuts = cut_lineage(found.select("group", best.alias("best"), *[cut(i).alias(f"cut_{i}") for i in n]))
    above = reduce(Column.__or__, [(F.col("best") == i) & (F.col(f"_{i}") > F.col(f"cut_{i}")) for i in n])
    return (rows.join(cuts, "group").withColumn("group", F.concat("group", F.when(above, "1").otherwise("0")))
            .select(*groups.columns))


def _cut_small(groups: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Small groups cut as far as they go, each by one task."""
    def cut(group: pd.DataFrame) -> pd.DataFrame:
        # Nulls become 0, other values their place among the group's.
        ranks = np.stack([pd.factorize(group[c], sort=True)[0] + 1 for c in columns], 1)
        parts = cut_group(pd.factorize(group["person"])[0], ranks, k)
        return group.assign(group=[f"{g}.{p}" for g, p in zip(group["group"], parts)])

    return groups.groupBy("group").applyInPandas(cut, groups.schema)


def group_people(df: DataFrame, person: str, columns: Sequence[str], k: int = 5, small: int = SMALL_GROUP) -> DataFrame:
    """The distinct rows of ``df`` that name a person, each with its ``group``:
    ``person``, ``columns``, ``copies`` and ``group``.

    Each group has at least ``k`` people, no two groups overlap in the ranges of all
    columns, and none could be cut between two values of a column with ``k`` people on
    each side.  Nulls come before all values.  With fewer than ``k`` people in all
    there are no rows.
    """
    rows = cut_lineage(df.where(F.col(person).isNotNull()).groupBy(F.col(person).alias("person"), *columns)
                       .agg(F.count("*").alias("copies")).withColumn("group", F.lit("")))
    if rows.select("person").distinct().limit(k).count() < k:
        return rows.limit(0)
    done = []
    while True:
        sizes = rows.groupBy("group").agg(F.count("*").alias("size"))
        done.append(cut_lineage(_cut_small(rows.join(sizes.where(F.col("size") <= small), "group", "left_semi"), columns, k)))
        large = cut_lineage(rows.join(sizes.where(F.col("size") > small), "group", "left_semi"))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, done)
        rows = cut_lineage(_cut_large(large, columns, k))
        before = F.expr("substring(group, 1, length(group) - 1)")
        done.append(large.join(rows.select(before.alias("group")).distinct(), "group", "left_anti"))


def ranges(groups: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row for each group: ``<column>_from`` and ``<column>_to`` of all columns,
    ``row_count`` and ``person_count``."""
    ends = [end(_ordered(c))["value"].alias(f"{c}_{name}") for c in columns for end, name in ((F.min, "from"), (F.max, "to"))]
    return groups.groupBy("group").agg(*ends, F.sum("copies").alias("row_count"),
                                       F.count_distinct("person").alias("person_count"))


def generalised_rows(groups: DataFrame, found: DataFrame) -> DataFrame:
    """Every row with its group's ranges from ``found`` for values, and without its person."""
    # In two steps, so that no array is long however many copies a row has.
    hundreds = F.explode(F.sequence(F.lit(0), ((F.col("copies") - 1) / 10_000).cast("int")))
    rest = F.least(F.col("copies") - F.col("part") * 10_000, F.lit(10_000))
    return (groups.select("group", "copies", hundreds.alias("part"))
            .select("group", F.explode(F.sequence(F.lit(1), rest.cast("int"))).alias("copy"))
            .join(found.drop("row_count", "person_count"), "group").drop("group", "copy"))
