"""Anonymising and deleting personal data, and testing what is left of it."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from lakeaudit.functions import paths as P
from lakeaudit.functions.keywords import PERSONAL_DATA_KEYWORDS, PERSONAL_FIELDS, equals_keyword
from lakeaudit.functions.text import is_blank, jvm_trim, quoted, value_key
from lakeaudit.operators.audit import HASHED_EMAIL_PATTERN
from lakeaudit.operators.catalog import DATE_COLUMN
from lakeaudit.operators.inventory import listing_entries


def hashed(value: Column) -> Column:
    """SHA-256 of a value without outer white space and case, so that one person's
    values still match; nulls, blanks and values that are hashes already stay."""
    keep = value.isNull() | is_blank(value) | value.rlike(HASHED_EMAIL_PATTERN)
    return F.when(keep, value).otherwise(F.sha2(F.lower(jvm_trim(value)), 256))


def personal_fields(schema: StructType, names: Sequence[str] = PERSONAL_FIELDS) -> list[str]:
    """The paths of all columns and fields with text, at any depth, that have one of
    the ``names``, such as ``contact.email``; lists and maps are no step of a path."""
    found = []
    for field in schema:
        inner = field.dataType
        while isinstance(inner, (ArrayType, MapType)):
            inner = inner.elementType if isinstance(inner, ArrayType) else inner.valueType
        if isinstance(inner, StructType):
            found += [f"{field.name}.{path}" for path in personal_fields(inner, names)]
        elif isinstance(inner, StringType) and field.name in names:
            found.append(field.name)
    return found


def _hashed_within(value: Column, kind: DataType, names: Sequence[str], personal: bool) -> Column:
    """A value with its personal texts hashed; nulls stay at every level."""
    if isinstance(kind, StringType):
        return hashed(value) if personal else value
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda v: _hashed_within(v, kind.elementType, names, personal))
    if isinstance(kind, MapType):
        return F.transform_values(value, lambda _, v: _hashed_within(v, kind.valueType, names, personal))
    if isinstance(kind, StructType):
        return F.when(value.isNotNull(), F.struct(*[
            _hashed_within(value.getField(f.name), f.dataType, names, f.name in names).alias(f.name) for f in kind]))
    return value


def anonymise(df: DataFrame, names: Sequence[str] = PERSONAL_FIELDS) -> DataFrame:
    """``df`` with every text hashed that stands in a column or field, at any depth,
    with one of the ``names``; and every row flagged, where ``df`` has these columns.

    ``ldm_anonymized_at`` becomes the time of the run, except on flagged rows with
    a time that had nothing left to hash.  Doing it again changes nothing.
    """
    changed, same = {}, F.lit(True)
    for field in df.schema:
        if personal_fields(StructType([field]), names):
            old = F.col(quoted(field.name))
            new = changed[field.name] = _hashed_within(old, field.dataType, names, field.name in names)
            same &= value_key(old, field.dataType).eqNullSafe(value_key(new, field.dataType))
    if "ldm_anonymized_at" in df.columns:
        done = same & F.coalesce("ldm_anonymized", F.lit(False)) if "ldm_anonymized" in df.columns else same
        changed["ldm_anonymized_at"] = F.coalesce(F.when(done, F.col("ldm_anonymized_at")), F.current_timestamp())
    if "ldm_anonymized" in df.columns:
        changed["ldm_anonymized"] = F.lit(True)
    return df.withColumns(changed)


def years_before(as_of: str, years: int) -> Column:
    return F.add_months(F.to_date(F.lit(as_of)), -12 * years)


def without_expired_people(events: DataFrame, as_of: str, years: int = 3) -> DataFrame:
    """The events of people heard of within ``years`` before ``as_of``, old ones
    included.

    A person is an e-mail value without case and outer white space; an event
    without one stands alone.  An event counts from ``event_date``, or from its
    load date if that is null; people without any date are kept.
    """
    email = jvm_trim(F.lower("email"))
    rows = events.select(F.struct("*").alias("row"), F.when(email != "", email).alias("person"),
                         F.coalesce("event_date", DATE_COLUMN).alias("day"))
    cutoff = years_before(as_of, years)
    recent = F.coalesce(F.col("day") >= cutoff, F.lit(False))
    expired = (rows.where("person is not null").groupBy("person").agg(F.max("day").alias("last"))
               .where(F.col("last") < cutoff).select("person"))
    # Recent events stay in any case, so only old ones are shuffled.
    old = rows.where(~recent & F.col("person").isNotNull()).join(expired, "person", "left_anti")
    sure = rows.where(recent | (F.col("person").isNull() & F.col("day").isNull()))
    return sure.select("row.*").unionAll(old.select("row.*"))


def lake_deletion_list(lake_files: DataFrame, file_columns: DataFrame, as_of: str, years: int = 3,
                       keywords: Sequence[str] = PERSONAL_DATA_KEYWORDS, zone: str | None = "clean") -> DataFrame:
    """Every file of datasets with personal data that was loaded more than
    ``years`` before ``as_of``: ``file_path, project, dataset_path, load_date,
    size_bytes``.

    A dataset is personal if a data file of it has a column named as a keyword.
    Leftovers of tasks, side files and unreadable files go with the deepest
    dataset above them.
    """
    files = listing_entries(lake_files, zone)
    named = (file_columns.where(equals_keyword(F.col("column_name"), keywords))
             .select("file_path", F.lit(True).alias("named")).distinct())
    datasets = (files.where("is_data and dataset_path is not null").join(named, "file_path", "left")
                .groupBy("project", "dataset_path").agg(F.bool_or(F.col("named").isNotNull()).alias("personal")))
    day = F.call_function("try_to_date", P.partition_value(F.col("rel_path"), DATE_COLUMN), F.lit("yyyy-MM-dd"))
    folders = F.split(P.directory_of(F.col("rel_path")), "/")
    above = F.transform(F.sequence(F.lit(1), F.size(folders)),
                        lambda n: F.array_join(F.slice(folders, 1, n), "/"))
    old = (files.withColumn("load_date", F.coalesce(day, F.to_date("modified_at")))
           .where(F.col("load_date") < years_before(as_of, years))
           .select("file_path", "project", "load_date", "size_bytes", F.posexplode(above).alias("depth", "dataset_path")))
    return (old.join(datasets, ["project", "dataset_path"])
            .groupBy("file_path", "project", "load_date", "size_bytes")
            .agg(F.max(F.struct("depth", "dataset_path", "personal")).alias("home")).where("home.personal")
            .select("file_path", "project", "home.dataset_path", "load_date", "size_bytes"))


def singling_out_risk(df: DataFrame, person: str, columns: Sequence[str]) -> DataFrame:
    """How far each subset of ``columns`` singles people out: ``column_set,
    combinations, unique_combinations, exposed_clients``.

    A combination of values is unique if only one person has it, on however many
    rows; nulls are values too.  Rows without a person are left out.
    """
    names = sorted(columns)
    rows = df.where(F.col(person).isNotNull()).select(F.col(person).alias("_person"), *names)
    sets = [[F.col(c) for c in s] for n in range(1, len(names) + 1) for s in combinations(names, n)]
    # Smallest and largest person tell whether there is one, without gathering them.
    found = (rows.groupingSets(sets, *names)
             .agg(F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in names]).alias("column_set"),
                  F.min("_person").alias("one"), F.max("_person").alias("other")))
    alone = F.col("one") == F.col("other")
    per_person = (found.groupBy("column_set", F.when(alone, F.col("one")).alias("client"))
                  .agg(F.count("*").alias("n")))
    unique = F.col("client").isNotNull()
    risks = per_person.groupBy("column_set").agg(
        F.sum("n").alias("combinations"),
        F.sum(F.when(unique, F.col("n")).otherwise(0)).alias("unique_combinations"),
        F.count("client").alias("exposed_clients"))
    # Every subset has its row, also without people.
    subsets = [(",".join(s),) for n in range(1, len(names) + 1) for s in combinations(names, n)]
    return df.sparkSession.createDataFrame(subsets, "column_set string").join(risks, "column_set", "left").fillna(0)
