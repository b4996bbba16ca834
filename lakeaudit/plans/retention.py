"""Finding data in storage that may not be kept any longer, and writing lakes without it.

Stored datasets are never changed or deleted here: what may stay is written to a new
place, which the owner of the lake puts in use before deleting the old one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeaudit.functions import paths as P
from lakeaudit.functions.keywords import PERSONAL_DATA_KEYWORDS, PERSONAL_FIELDS
from lakeaudit.operators.inventory import footer_files
from lakeaudit.operators.people import address_key, keys_of_people, split_by_people
from lakeaudit.operators.privacy import anonymise, lake_deletion_list, personal_fields
from lakeaudit.session import cut_lineage
from lakeaudit.sources.lake_source import list_every_file
from lakeaudit.sources.listing import list_files, read_footers
from lakeaudit.sources.scans import literal_path


def storage_deletion_list(spark: SparkSession, roots: Sequence[str], as_of: str, years: int = 3,
                          keywords: Sequence[str] = PERSONAL_DATA_KEYWORDS, zone: str | None = "clean") -> DataFrame:
    """The directories below ``roots`` with files that are due for deletion: ``project,
    dataset_path, directory, load_date, files, size_bytes, row_count``.

    Those are all files of datasets with personal data that were loaded more than
    ``years`` before ``as_of``, leftovers of broken writes included.  ``row_count``
    counts the rows of readable data files, repeats included.  Nothing is deleted.
    """
    listing = cut_lineage(list_every_file(spark, roots))
    footers = cut_lineage(read_footers(listing))
    due = lake_deletion_list(listing, footers, as_of, years, keywords, zone)
    directory = P.directory_of(P.below_zone(F.col("file_path"), zone))
    return (due.join(footer_files(footers), "file_path", "left")
            .groupBy("project", "dataset_path", directory.alias("directory"), "load_date")
            .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("size_bytes"),
                 F.coalesce(F.sum("num_values"), F.lit(0)).alias("row_count")))


def anonymise_lake(spark: SparkSession, root: str, target: str,
                   names: Sequence[str] = PERSONAL_FIELDS) -> dict[str, list[str]]:
    """Write every dataset below ``root`` that has personal columns to the same place
    below ``target``, with hashes in them; returns the paths of these columns.

    A column is found if any file of the dataset has it, nested ones too.  Load-date
    folders keep their names.  Files of one dataset that disagree on a column's type
    are an error.  Other datasets are not written.
    """
    folder = P.strip_partitions(P.below_directory(P.directory_of(F.col("file_path")), root))
    partitions = F.transform(P.partition_values(P.below_directory(F.col("file_path"), root)), lambda p: p["key"])
    datasets = (list_files(spark, [root]).where(F.col("file_path").endswith(".parquet"))
                .groupBy(folder.alias("folder")).agg(F.max(partitions).alias("partitions")).orderBy("folder"))
    found = {}
    for name, keys in datasets.collect():
        path = literal_path(f"{root}/{name}")
        stored = spark.read.option("mergeSchema", True).parquet(path).schema
        # As text, the values of folders such as 007 stay as they are.
        schema = StructType([StructField(f.name, StringType()) if f.name in keys else f for f in stored])
        if columns := personal_fields(schema, names):
            anonymise(spark.read.schema(schema).parquet(path), names).write.partitionBy(*keys).parquet(f"{target}/{name}")
            found[name] = columns
    return found


def erase_people(datasets: Mapping[str, DataFrame], requests: DataFrame, id_column: str, target: str) -> DataFrame:
    """Write the ``datasets`` below ``target`` without any row about the people whose
    ``email`` is in ``requests``; returns ``dataset``, the ``id_column`` and
    ``erased_rows`` of what is gone.

    A row is about a person if it shares a client code, an address or a phone number
    with another row about them, in any dataset.  With the same requests, a second
    run finds nothing in what the first one wrote."""
    keys = cut_lineage(keys_of_people(list(datasets.values()), requests.select(address_key(F.col("email")).alias("key"))))
    erased = []
    for name, df in datasets.items():
        gone, kept = split_by_people(df, keys)
        kept.write.parquet(f"{target}/{name}")
        erased.append(gone.groupBy(F.lit(name).alias("dataset"), id_column).agg(F.count("*").alias("erased_rows")))
    return reduce(DataFrame.unionAll, erased)
