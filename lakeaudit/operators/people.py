"""Finding all rows about a person, whichever of their identifiers a row has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeaudit.functions.text import jvm_trim
from lakeaudit.operators.components import connected_components


def address_key(email: Column) -> Column:
    """An e-mail address without case and outer white space; null for anything else."""
    address = F.lower(jvm_trim(email))
    return F.when(address.contains("@"), F.concat(F.lit("email:"), address))


def phone_key(phone: Column) -> Column:
    """A French phone number as ten digits; null for anything else."""
    digits = F.regexp_replace(F.replace(phone, F.lit(" "), F.lit("")), r"\A(\+33|0033)", "0")
    return F.when(digits.rlike(r"\A[0-9]{10}\z"), F.concat(F.lit("phone:"), digits))


def client_key(code: Column) -> Column:
    """A client's code as written; null for blanks and the placeholder ``n/a``."""
    return F.when(~F.lower(jvm_trim(code)).isin("", "n/a"), F.concat(F.lit("client:"), code))


IDENTIFIERS = {"code_client": client_key, "email": address_key, "telephone": phone_key}


def person_keys(df: DataFrame) -> Column:
    """The identifiers that a row has, from those columns that ``df`` has."""
    keys = [key(F.col(name)) for name, key in IDENTIFIERS.items() if name in df.columns]
    return F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>")


def keys_of_people(tables: Sequence[DataFrame], wanted: DataFrame) -> DataFrame:
    """``key``: every identifier of the people who have one of the ``wanted`` keys.

    Rows belong together if they share an identifier, directly or through any chain of
    other rows of any table.  Only identifiers are shuffled, each pair once."""
    links = None
    for df in tables:
        keys = df.select(person_keys(df).alias("keys")).where(F.size("keys") > 1)
        pairs = keys.select(F.col("keys")[0].alias("a"), F.explode(F.slice("keys", 2, len(IDENTIFIERS))).alias("b"))
        links = pairs if links is None else links.unionAll(pairs)
    groups = connected_components(links.distinct())
    wanted = wanted.select("key").where("key is not null").distinct()
    # A group's smallest key has no row of its own there.
    first = (wanted.join(groups, F.col("key") == F.col("node"), "left")
             .select(F.coalesce("component", "key").alias("component")).distinct())
    return groups.join(first, "component", "left_semi").select(F.col("node").alias("key")).unionAll(first).distinct()


def split_by_people(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` about people with these ``keys``, and all others.

    All identifiers of a row are one person's, so its first one decides."""
    marked = df.select(F.struct("*").alias("row"), F.get(person_keys(df), F.lit(0)).alias("key"))
    known = marked.where("key is not null")
    # Rows without any identifier would all meet in one task of the join.
    others = known.join(keys, "key", "left_anti").select("row.*").unionAll(marked.where("key is null").select("row.*"))
    return known.join(keys, "key", "left_semi").select("row.*"), others
