"""File inventory of a lake: which listed files are Parquet data, and where
the dataset boundaries lie.

Input is a listing table ``(file_path, size_bytes, modified_at)``, one row per
file found below the project roots (see ``lakeaudit.sources.listing`` to build
it from a real file system), and, where readability matters, the footer table
``(file_path, ordinal, column_name, data_type, ..., num_values, ...)``.

A *data file* is a listed file whose name ends in ``.parquet``
(case-sensitive), whose size is positive, and none of whose directories below
the project root starts with ``_`` or ``.`` (``_temporary`` task output,
staging folders), the same files Spark's own listing would read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeaudit.functions import paths as P
from lakeaudit.session import cut_lineage


def listing_entries(lake_files: DataFrame, zone: str = "clean") -> DataFrame:
    """Distinct listed files with their parsed path columns.

    Repeated listing rows of one path are copies and are kept once.  Columns:
    ``file_path, size_bytes, modified_at, project, rel_path`` (below the zone,
    null outside it), ``hidden, is_parquet, is_data, dataset_path``.
    """
    fp = F.col("file_path")
    rel = P.below_zone(fp, zone)
    rel_any = P.below_zone(fp, None)
    # Repeated listing rows are copies; one row per path is kept.  The path
    # fields are computed inside that aggregation: once per file, and opaque
    # to constraint inference, so joins on file_path do not copy these
    # regular expressions onto the (much larger) footer table.
    listed = (lake_files.groupBy("file_path").agg(
        F.max("size_bytes").alias("size_bytes"),
        F.max("modified_at").alias("modified_at"),
        F.max(P.project_of(fp)).alias("project"),
        F.max(rel).alias("rel_path"),
        F.max(F.coalesce(P.has_hidden_dir(rel_any), F.lit(False))).alias("hidden"),
        F.max(fp.endswith(".parquet")).alias("is_parquet")))
    return (listed
            .withColumn("is_data", F.col("rel_path").isNotNull() & F.col("is_parquet")
                        & (F.col("size_bytes") > 0) & ~F.col("hidden"))
            .withColumn("dataset_path", P.dataset_of(F.col("rel_path"))))


def of_project(files: DataFrame, project: str) -> DataFrame:
    """The rows of a listing or footer table that belong to one project."""
    return files.where(P.project_of(F.col("file_path")) == project)


def data_files(lake_files: DataFrame, zone: str = "clean") -> DataFrame:
    """Parquet data files with ``project`` and ``dataset_path`` (null for
    files directly in the zone) and layout flags."""
    rel = F.col("rel_path")
    return (listing_entries(lake_files, zone).where("is_data")
            .select("file_path", "project", "dataset_path", "rel_path", "size_bytes",
                    "modified_at",
                    P.is_wrapped(rel).alias("wrapped"),
                    P.is_partitioned(rel).alias("partitioned")))


def footer_files(file_columns: DataFrame) -> DataFrame:
    """One row per file having footer rows: ``file_path, num_values, column_count``."""
    return (file_columns.groupBy("file_path")
            .agg(F.max("num_values").alias("num_values"),
                 F.count(F.lit(1)).alias("column_count")))


def with_readability(files: DataFrame, file_columns: DataFrame) -> DataFrame:
    """Add ``readable`` (the file has footer rows) and ``num_values``."""
    foot = footer_files(file_columns).select("file_path", "num_values",
                                             F.lit(True).alias("_has_footer"))
    return (files.join(foot, "file_path", "left")
            .withColumn("readable", F.coalesce(F.col("_has_footer"), F.lit(False)))
            .drop("_has_footer"))


def list_parquet_files(lake_files: DataFrame) -> DataFrame:
    """Every data file with its project, dataset and size."""
    return data_files(lake_files).select("file_path", "project", "dataset_path", "size_bytes")


def list_datasets(lake_files: DataFrame) -> DataFrame:
    """Datasets of every project with their number of data files and bytes."""
    return (data_files(lake_files).where(F.col("dataset_path").isNotNull())
            .groupBy("project", "dataset_path")
            .agg(F.count(F.lit(1)).alias("file_count"),
                 F.sum("size_bytes").cast("long").alias("total_bytes")))


def discover_datasets(lake_files: DataFrame, file_columns: DataFrame) -> DataFrame:
    """Every dataset, nested ones included, with its layout and readability.

    ``wrapped``: files lie under ``<dataset>/data/``; ``partitioned``: some file
    lies under a ``key=value`` directory; ``readable_files`` and
    ``unreadable_files``: data files with and without footer rows.
    """
    files = with_readability(data_files(lake_files), file_columns)
    return (files.where(F.col("dataset_path").isNotNull())
            .groupBy("project", "dataset_path")
            .agg(F.bool_or("wrapped").alias("wrapped"),
                 F.bool_or("partitioned").alias("partitioned"),
                 F.sum(F.col("readable").cast("long")).alias("readable_files"),
                 F.sum((~F.col("readable")).cast("long")).alias("unreadable_files")))


def sorted_file_inventory(lake_files: DataFrame, project: str) -> DataFrame:
    """One project's data files in ascending path order with a 1-based position.

    The files are range-partitioned and sorted in parallel; each file's
    position is its rank inside its partition plus the number of files in
    earlier partitions (a table with one row per partition), so no single task
    ever sees all paths.
    """
    files = data_files(of_project(lake_files, project)).select("file_path")
    ranked = (files.repartitionByRange("file_path")
              .sortWithinPartitions("file_path")
              .withColumn("_pid", F.spark_partition_id()))
    w = Window.partitionBy("_pid").orderBy("file_path")
    ranked = ranked.withColumn("_local", F.row_number().over(w))
    ranked = cut_lineage(ranked)
    sizes = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    # One row per partition: bounded by the partition count.
    return (ranked.join(F.broadcast(offsets), "_pid")
            .select((F.col("_offset") + F.col("_local")).cast("long").alias("position"),
                    "file_path"))


def junk_file_report(lake_files: DataFrame, file_columns: DataFrame) -> DataFrame:
    """Listed files the catalog ignores or cannot read, with the first reason
    that applies: ``hidden_dir``, ``not_parquet``, ``empty`` or ``unreadable``."""
    entries = listing_entries(lake_files)
    readable = footer_files(file_columns).select("file_path", F.lit(True).alias("_r"))
    e = entries.join(readable, "file_path", "left")
    reason = (F.when(F.col("hidden"), "hidden_dir")
              .when(~F.col("is_parquet"), "not_parquet")
              .when(F.col("size_bytes") <= 0, "empty")
              .when(F.col("_r").isNull(), "unreadable"))
    return (e.select("file_path", reason.alias("reason"), "size_bytes")
            .where(F.col("reason").isNotNull()))


def nested_dataset_discovery(lake_files: DataFrame, file_columns: DataFrame) -> DataFrame:
    """Datasets found by walking each project's directories from the root.

    A directory is a dataset when it directly holds readable data files, or
    when its ``data`` subdirectory holds them directly or under ``key=value``
    directories.  The walk starts at the root's children and descends only
    into directories that are not datasets, so a dataset is reported when no
    directory above it is one.  ``depth`` counts levels below the root.
    """
    files = with_readability(data_files(lake_files), file_columns).where("readable")
    d = P.directory_of(F.col("rel_path"))
    stripped = P.strip_partitions(d)
    direct = files.select("project", d.alias("dir"))
    via_data = files.select(
        "project",
        F.when(stripped.rlike(r"(^|/)data$"),
               F.regexp_replace(stripped, r"(^|/)data$", "")).alias("dir"))
    cands = (direct.unionByName(via_data)
             .where(F.col("dir").isNotNull() & (F.col("dir") != ""))
             .distinct())
    # Small, one row per directory with data, and used three times below.
    cands = cut_lineage(cands)
    # A candidate is shadowed when a directory above it is a candidate too.  All
    # datasets of a project may lie below one directory; its candidate is a
    # single row, so Spark can split or broadcast this join.
    segs = F.split(F.col("dir"), "/")
    above = F.transform(F.sequence(F.lit(1), F.size(segs)),
                        lambda k: F.array_join(F.slice(segs, 1, k - 1), "/"))
    pairs = cands.select("project", "dir", F.explode(above).alias("anc"))
    shadowed = (pairs.join(cands.select("project", F.col("dir").alias("anc")), ["project", "anc"], "left_semi")
                .select("project", "dir").distinct())
    return (cands.join(shadowed, ["project", "dir"], "left_anti")
            .select("project", F.col("dir").alias("dataset_path"),
                    F.size(F.split(F.col("dir"), "/")).cast("int").alias("depth")))
