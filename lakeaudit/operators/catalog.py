"""Lake catalog: each dataset's columns and types, with its latest load date.

The catalog is computed from the footer table rather than by reading every
dataset: one row per distinct ``(project, dataset_path, column_name,
data_type)`` across all of a dataset's data files, so a column that only later
files carry is listed too.  Partition columns, which footers do not hold, are
added from the ``key=value`` directories with their inferred type and an
ordinal after the dataset's last footer column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeaudit.functions import paths as P
from lakeaudit.operators.inventory import data_files, footer_files, listing_entries

DATE_COLUMN = "ldm_process_date"

CATALOG_KEYS = ("project", "dataset_path", "column_name", "data_type")


def _to_date(text: Column) -> Column:
    return F.call_function("try_to_date", text, F.lit("yyyy-MM-dd"))


def dataset_footers(files: DataFrame, file_columns: DataFrame) -> DataFrame:
    """Footer rows of data files that belong to a dataset, with project,
    dataset and the file's path below the zone."""
    return (file_columns
            .join(files.where(F.col("dataset_path").isNotNull())
                  .select("file_path", "project", "dataset_path", "rel_path"), "file_path"))


def dataset_columns(files: DataFrame, file_columns: DataFrame) -> DataFrame:
    """The columns that the footers of some data files hold, once for each dataset and type."""
    return dataset_footers(files, file_columns).groupBy(*CATALOG_KEYS).agg(F.min("ordinal").alias("ordinal"))


def _footer_dates(date_column: str) -> tuple[Column, Column]:
    """Per footer row: the footer maximum of the load-date column, as a date or as text."""
    is_date_col = F.col("column_name") == date_column
    return (F.when(is_date_col & (F.col("data_type") == "DateType"), _to_date(F.col("max_value"))),
            F.when(is_date_col & (F.col("data_type") != "DateType"), F.col("max_value")))


def _directory_date(has_rows: Column, date_column: str) -> Column:
    """The load date in a file's directory, which counts when the file holds rows."""
    return F.when(has_rows, _to_date(P.partition_value(F.col("rel_path"), date_column)))


def _load_dates(foot: DataFrame, date_column: str):
    """Per footer row: the load date it evidences as a date (``_d``) or as
    text (``_t``)."""
    from_stats, as_text = _footer_dates(date_column)
    return F.greatest(_directory_date(F.col("num_values") > 0, date_column), from_stats).alias("_d"), as_text.alias("_t")


def _as_text(d, t):
    """Greatest of a date and a text load date, as text."""
    return F.greatest(d.cast("string"), t)


def _partition_type(values: Column) -> Column:
    """Aggregate: the type Spark's partition discovery infers for a key."""
    v = F.when(values != "__HIVE_DEFAULT_PARTITION__", values)
    all_int = F.bool_and(F.coalesce(v.rlike(r"^-?[0-9]{1,9}$"), F.lit(True)))
    all_long = F.bool_and(F.coalesce(v.rlike(r"^-?[0-9]{1,18}$"), F.lit(True)))
    all_num = F.bool_and(F.coalesce(
        v.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), F.lit(True)))
    all_date = F.bool_and(F.coalesce(
        v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & _to_date(v).isNotNull(), F.lit(True)))
    any_value = F.max(v.isNotNull())
    return (F.when(~any_value, "StringType")
            .when(all_int, "IntegerType")
            .when(all_long, "LongType")
            .when(all_num, "DoubleType")
            .when(all_date, "DateType")
            .otherwise("StringType"))


def partition_columns(files: DataFrame) -> DataFrame:
    """``(project, dataset_path, column_name, data_type, pos)`` for every
    ``key=value`` directory level of a dataset's files."""
    parts = (files.where(F.col("dataset_path").isNotNull())
             .select("project", "dataset_path",
                     F.explode(P.partition_values(F.col("rel_path"))).alias("p")))
    return (parts.groupBy("project", "dataset_path", F.col("p.key").alias("column_name"))
            .agg(_partition_type(F.col("p.value")).alias("data_type"),
                 F.min("p.pos").alias("pos"))
            # Load dates are dates, even where the only one is missing.
            .withColumn("data_type", F.when(F.col("column_name") == DATE_COLUMN, "DateType")
                        .otherwise(F.col("data_type"))))


def _catalog(lake_files: DataFrame, file_columns: DataFrame, date_column: str, zone: str) -> DataFrame:
    """Catalog rows with ordinals and each dataset's latest load date.

    One join of footers to data files feeds one aggregation by catalog key;
    partition columns are added from the data files' directories.  A window
    over each dataset's catalog rows (one per column, so small) then places
    partition columns after the last footer column and spreads the
    dataset's latest load date over its rows.
    """
    files = data_files(lake_files, zone)
    foot = dataset_footers(files, file_columns)
    d, t = _load_dates(foot, date_column)
    rows = foot.select(*CATALOG_KEYS, "ordinal", F.lit(None).cast("int").alias("_pos"), d, t)
    parts = partition_columns(files).select(
        *CATALOG_KEYS, F.lit(None).cast("int").alias("ordinal"), F.col("pos").alias("_pos"),
        F.lit(None).cast("date").alias("_d"), F.lit(None).cast("string").alias("_t"))
    agg = (rows.unionByName(parts).groupBy(*CATALOG_KEYS)
           .agg(F.min("ordinal").alias("ordinal"), F.max("ordinal").alias("_high"),
                F.min("_pos").alias("_pos"), F.max("_d").alias("_d"), F.max("_t").alias("_t")))
    w = Window.partitionBy("project", "dataset_path")
    placed = agg.select(*CATALOG_KEYS, "ordinal", "_pos",
                        F.max("_high").over(w).alias("_last"),
                        F.max("_d").over(w).alias("_dd"), F.max("_t").over(w).alias("_dt"))
    # Datasets without footer rows have no catalog, partition directories or not.
    return (placed.where(F.col("_last").isNotNull())
            .select(*CATALOG_KEYS,
                    F.coalesce(F.col("ordinal"), F.col("_last") + 1 + F.col("_pos"))
                    .cast("int").alias("ordinal"),
                    _as_text(F.col("_dd"), F.col("_dt")).alias("last_process_date")))


def schema_catalog(lake_files: DataFrame, file_columns: DataFrame,
                   with_partitions: bool = True, zone: str = "clean") -> DataFrame:
    """One row per column of every dataset, Spark type names in Scala spelling.

    Columns: ``project, dataset_path, column_name, data_type, ordinal`` where
    ordinal is the smallest footer position of that column and type;
    partition columns (with their inferred type) follow the last footer
    column.  Datasets without readable files have no rows; files directly in
    a zone belong to no dataset and are not catalogued.
    """
    if not with_partitions:
        return dataset_columns(data_files(lake_files, zone), file_columns)
    return _catalog(lake_files, file_columns, DATE_COLUMN, zone).drop("last_process_date")


def latest_process_date(lake_files: DataFrame, file_columns: DataFrame,
                        date_column: str = DATE_COLUMN, zone: str = "clean") -> DataFrame:
    """Latest load date of every dataset, as text (null when undated).

    Sources: the ``<date_column>=`` directory of data files that hold rows
    (an empty file is not a load), and the footer maximum of columns named
    ``date_column``.  Dates are compared as dates; a string load-date column
    is compared as text, the way the column itself sorts.
    """
    files = data_files(lake_files, zone).where("dataset_path is not null")
    from_stats, as_text = _footer_dates(date_column)
    # A file's footer rows become one or two before they meet the listing.  Texts are
    # keys until few rows are left, as Spark sorts all rows to find the greatest text.
    told = (file_columns.groupBy("file_path", as_text.alias("_t"))
            .agg(F.bool_or(F.col("num_values") > 0).alias("has_rows"), F.max(from_stats).alias("_d")))
    from_dir = _directory_date(F.col("has_rows"), date_column)
    return (files.select("file_path", "project", "dataset_path", "rel_path").join(told, "file_path", "left")
            .groupBy("project", "dataset_path", "_t").agg(F.max(F.greatest(from_dir, "_d")).alias("_d"))
            .groupBy("project", "dataset_path")
            .agg(_as_text(F.max("_d"), F.max("_t")).alias("last_process_date")))


def catalog_with_freshness(lake_files: DataFrame, file_columns: DataFrame,
                           date_column: str = DATE_COLUMN, zone: str = "clean") -> DataFrame:
    """The schema catalog with each dataset's latest load date on every row."""
    return _catalog(lake_files, file_columns, date_column, zone)


def manifest_projects(roots: DataFrame, zone: str = "clean", distinct: bool = True) -> DataFrame:
    """Manifest lines naming a ``/projects/<p>/data/<zone>`` root: ``(root, project)``."""
    r = P.clean_root(F.col("root"))
    out = (roots.select(r.alias("root"))
           .where(F.col("root").rlike(rf"^/projects/[^/]+/data/\Q{zone}\E$"))
           .select("root", P.project_of(F.col("root")).alias("project")))
    return out.distinct() if distinct else out


def combine_catalogs(roots: DataFrame, lake_files: DataFrame,
                     file_columns: DataFrame) -> DataFrame:
    """Per-project catalogs for every manifest line, concatenated (UNION ALL):
    a project listed twice contributes its rows twice."""
    cat = schema_catalog(lake_files, file_columns, with_partitions=False)
    lines = manifest_projects(roots, distinct=False).select("project")
    return lines.join(cat, "project").select(*CATALOG_KEYS)


def lake_catalog_errors(roots: DataFrame, lake_files: DataFrame,
                        file_columns: DataFrame, zone: str = "clean") -> DataFrame:
    """What the lake catalog cannot read: ``missing_root`` rows for manifest
    roots with no listed file below them, ``unreadable_file`` rows for data
    files without footer rows."""
    listed_roots = (listing_entries(lake_files)
                    .select(F.regexp_extract(P.strip_authority(F.col("file_path")),
                                             r"^(/projects/[^/]+/data/[^/]+)/", 1).alias("root"))
                    .distinct())
    missing = (manifest_projects(roots, zone)
               .join(listed_roots, "root", "left_anti")
               .select(F.lit("missing_root").alias("kind"), "project",
                       F.lit(None).cast("string").alias("file_path")))
    readable = footer_files(file_columns).select("file_path")
    unreadable = (data_files(lake_files, zone).join(readable, "file_path", "left_anti")
                  .select(F.lit("unreadable_file").alias("kind"), "project", "file_path"))
    return missing.unionByName(unreadable)


def schema_drift_report(lake_files: DataFrame, file_columns: DataFrame) -> DataFrame:
    """Dataset columns missing from some readable files or with several types.

    Columns: ``project, dataset_path, column_name, files_with_column,
    readable_files, types`` (distinct types, sorted).
    """
    foot = dataset_footers(data_files(lake_files), file_columns)
    per_file = (foot.groupBy("project", "dataset_path", "column_name", "file_path")
                .agg(F.collect_set("data_type").alias("_t")))
    per_col = (per_file.groupBy("project", "dataset_path", "column_name")
               .agg(F.count(F.lit(1)).alias("files_with_column"),
                    F.array_sort(F.array_distinct(F.flatten(F.collect_list("_t")))).alias("types")))
    readable = (foot.select("project", "dataset_path", "file_path").distinct()
                .groupBy("project", "dataset_path")
                .agg(F.count(F.lit(1)).alias("readable_files")))
    return (per_col.join(readable, ["project", "dataset_path"])
            .where((F.col("files_with_column") < F.col("readable_files"))
                   | (F.size("types") > 1))
            .select("project", "dataset_path", "column_name", "files_with_column",
                    "readable_files", "types"))


def catalog_changes_since(lake_files: DataFrame, file_columns: DataFrame,
                          cutoff: str) -> DataFrame:
    """Columns added or removed by files written after ``cutoff`` (UTC).

    For datasets with readable files on both sides of the cutoff, a
    ``(column_name, data_type)`` pair only in later files is ``added``, only
    in earlier files ``removed``.
    """
    files = data_files(lake_files).withColumn(
        "_after", F.col("modified_at") > F.to_timestamp(F.lit(cutoff)))
    foot = (file_columns.join(files.where(F.col("dataset_path").isNotNull())
                              .select("file_path", "project", "dataset_path", "_after"),
                              "file_path"))
    pairs = (foot.groupBy(*CATALOG_KEYS)
             .agg(F.bool_or(~F.col("_after")).alias("_before"),
                  F.bool_or("_after").alias("_later")))
    sides = (foot.groupBy("project", "dataset_path")
             .agg(F.bool_or(~F.col("_after")).alias("_b"), F.bool_or("_after").alias("_a"))
             .where(F.col("_b") & F.col("_a")).select("project", "dataset_path"))
    change = (F.when(F.col("_later") & ~F.col("_before"), "added")
              .when(F.col("_before") & ~F.col("_later"), "removed"))
    return (pairs.join(sides, ["project", "dataset_path"])
            .select(*CATALOG_KEYS, change.alias("change"))
            .where(F.col("change").isNotNull()))


def dataset_row_counts(lake_files: DataFrame, file_columns: DataFrame) -> DataFrame:
    """Rows held by every dataset, from footer row counts (no data is read).

    Columns: ``project, dataset_path, readable_files, row_count`` where each
    readable data file contributes its footer row count once.
    """
    per_file = (dataset_footers(data_files(lake_files), file_columns)
                .groupBy("project", "dataset_path", "file_path")
                .agg(F.max("num_values").alias("n")))
    return (per_file.groupBy("project", "dataset_path")
            .agg(F.count(F.lit(1)).alias("readable_files"),
                 F.sum("n").cast("long").alias("row_count")))


def footer_null_rates(lake_files: DataFrame, file_columns: DataFrame) -> DataFrame:
    """Completeness of every dataset column from footer null counts.

    Columns: ``project, dataset_path, column_name, data_type, files,
    files_without_stats, row_count, null_count, pct_null``.  Files whose
    footer kept no null count (binary and nested columns) are counted in
    ``files_without_stats`` and left out of the rates.
    """
    from lakeaudit.functions.text import percent
    foot = dataset_footers(data_files(lake_files), file_columns)
    has = F.col("null_count").isNotNull()
    out = (foot.groupBy(*CATALOG_KEYS).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum((~has).cast("long")).alias("files_without_stats"),
        F.sum(F.when(has, F.col("num_values"))).cast("long").alias("row_count"),
        F.sum(F.when(has, F.col("null_count"))).cast("long").alias("null_count")))
    return out.withColumn("pct_null", percent(F.col("null_count"), F.col("row_count")))
