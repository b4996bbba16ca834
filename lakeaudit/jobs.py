"""Ready-to-run jobs over a folder of tables.

Each job takes a session and the folder holding the lake's metadata tables
(``lake_files``, ``file_columns``, ``project_roots``) and business tables as
``<name>.parquet``, and returns a DataFrame.  Jobs that write reports or
stored tables put them in a fresh folder below the session's shared
``spark.checkpoint.dir`` and return what they wrote, read back.  Text forms
of timestamps are rendered in UTC.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType
from pyspark.sql import functions as F

from lakeaudit.functions import paths as P
from lakeaudit.functions.keywords import PERSONAL_DATA_KEYWORDS
from lakeaudit.operators import audit, catalog, inventory, privacy, profile as prof, sensitivity
from lakeaudit.plans import catalogs as plans
from lakeaudit.plans import profiles as profile_plans
from lakeaudit.session import cut_lineage, new_work_dir, use_utc
from lakeaudit.sources.manifest import manifest_roots
from lakeaudit.sources.manifest import project_from_path as _project_from_path
from lakeaudit.sources.tables import BUSINESS_TABLES, read_table, read_tables

PROFILE_COLUMNS = ("ordinal", "column_name", "row_count", "distinct_count", "blank_count",
                   "null_count", "numeric_count", "pct_filled", "pct_numeric",
                   "max_length", "min_length")


def _lake(spark: SparkSession, d: str):
    use_utc(spark)
    return read_table(spark, d, "lake_files"), read_table(spark, d, "file_columns")


def _roots(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "project_roots")


def _business(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return read_tables(spark, d, BUSINESS_TABLES)


def _table(spark: SparkSession, d: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, d, name)


def _per_table_measures(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        p = prof.measures(df).select(F.lit(name).alias("table_name"), "*")
        out = p if out is None else out.unionByName(p)
    return out


# ---- catalog ---------------------------------------------------------------

def schema_catalog(spark: SparkSession, d: str) -> DataFrame:
    """One row per column of every dataset, in schema order, with Spark type names."""
    lf, fc = _lake(spark, d)
    return catalog.schema_catalog(lf, fc).select(
        "project", "dataset_path", "column_name", "data_type", "ordinal")


def catalog_with_freshness(spark: SparkSession, d: str) -> DataFrame:
    """The catalog with each dataset's latest load date on every row."""
    lf, fc = _lake(spark, d)
    return catalog.catalog_with_freshness(lf, fc).select(
        "project", "dataset_path", "column_name", "data_type", "last_process_date")


def latest_process_date(spark: SparkSession, d: str) -> DataFrame:
    """Latest load date of every dataset from partition directories and footers."""
    lf, fc = _lake(spark, d)
    return catalog.latest_process_date(lf, fc)


def combine_catalogs(spark: SparkSession, d: str) -> DataFrame:
    """Per-project catalogs of every manifest line, concatenated with repeats."""
    lf, fc = _lake(spark, d)
    return catalog.combine_catalogs(_roots(spark, d), lf, fc)


def lake_catalog_errors(spark: SparkSession, d: str) -> DataFrame:
    """Manifest roots without files and unreadable Parquet files."""
    lf, fc = _lake(spark, d)
    return catalog.lake_catalog_errors(_roots(spark, d), lf, fc)


def schema_drift_report(spark: SparkSession, d: str) -> DataFrame:
    """Dataset columns missing from some files or changing type between files."""
    lf, fc = _lake(spark, d)
    return catalog.schema_drift_report(lf, fc)


def catalog_changes_since(spark: SparkSession, d: str, cutoff: str = "2022-01-01 00:00:00"
                          ) -> DataFrame:
    """Columns added or dropped by files written after the cutoff."""
    lf, fc = _lake(spark, d)
    return catalog.catalog_changes_since(lf, fc, cutoff)


def dataset_row_counts(spark: SparkSession, d: str) -> DataFrame:
    """Rows of every dataset from footer row counts, without reading data."""
    lf, fc = _lake(spark, d)
    return catalog.dataset_row_counts(lf, fc)


def footer_null_rates(spark: SparkSession, d: str) -> DataFrame:
    """Null share of every dataset column from footer statistics."""
    lf, fc = _lake(spark, d)
    return catalog.footer_null_rates(lf, fc)


# ---- inventory -------------------------------------------------------------

def project_from_uri(spark: SparkSession, d: str) -> DataFrame:
    """Each listed file with its project taken from the full URI."""
    lf, _ = _lake(spark, d)
    return (lf.select("file_path").distinct()
            .select("file_path", P.project_of(F.col("file_path")).alias("project")))


def project_from_path(spark: SparkSession, d: str) -> DataFrame:
    """Each manifest line, as given, with the project in its path."""
    return _project_from_path(_roots(spark, d))


def zone_dataset_tag(spark: SparkSession, d: str) -> DataFrame:
    """Each listed file tagged ``<zone>/<top dataset directory>``."""
    lf, _ = _lake(spark, d)
    return (lf.select("file_path").distinct()
            .select("file_path", P.path_tag(F.col("file_path")).alias("path_tag")))


def list_parquet_files(spark: SparkSession, d: str) -> DataFrame:
    """Every Parquet data file with its project, dataset and size."""
    lf, _ = _lake(spark, d)
    return inventory.list_parquet_files(lf)


def list_datasets(spark: SparkSession, d: str) -> DataFrame:
    """Datasets of every project with their data files and bytes."""
    lf, _ = _lake(spark, d)
    return inventory.list_datasets(lf)


def discover_datasets(spark: SparkSession, d: str) -> DataFrame:
    """Every dataset with its layout and readable and unreadable files."""
    lf, fc = _lake(spark, d)
    return inventory.discover_datasets(lf, fc)


def sorted_file_inventory(spark: SparkSession, d: str, project: str = "alpha") -> DataFrame:
    """One project's data files in path order with their position."""
    lf, _ = _lake(spark, d)
    return inventory.sorted_file_inventory(lf, project)


def nested_dataset_discovery(spark: SparkSession, d: str) -> DataFrame:
    """Datasets found by walking directories to any depth."""
    lf, fc = _lake(spark, d)
    return inventory.nested_dataset_discovery(lf, fc)


def junk_file_report(spark: SparkSession, d: str) -> DataFrame:
    """Listed files the catalog ignores or cannot read, with the reason."""
    lf, fc = _lake(spark, d)
    return inventory.junk_file_report(lf, fc)


def project_audit_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per project: datasets, files, bytes, flagged datasets, unreadable files."""
    lf, fc = _lake(spark, d)
    return audit.project_audit_summary(lf, fc)


def stale_datasets(spark: SparkSession, d: str, as_of: str = "2023-03-01",
                   max_age_days: int = 90) -> DataFrame:
    """Datasets not loaded within 90 days of the reference date, or never dated."""
    lf, fc = _lake(spark, d)
    return audit.stale_datasets(lf, fc, as_of, max_age_days)


def read_manifest_roots(spark: SparkSession, d: str) -> DataFrame:
    """Clean, distinct manifest roots labelled by project."""
    return manifest_roots(_roots(spark, d))


# ---- sensitivity -----------------------------------------------------------

def flag_sensitive_exact(spark: SparkSession, d: str) -> DataFrame:
    """Datasets with a column named exactly as a personal-data keyword."""
    lf, fc = _lake(spark, d)
    return sensitivity.flag_sensitive_exact(lf, fc)


def match_sensitive_substring(spark: SparkSession, d: str) -> DataFrame:
    """Footer columns whose name contains a personal-data keyword."""
    _, fc = _lake(spark, d)
    return sensitivity.match_sensitive_substring(fc)


def sensitive_files(spark: SparkSession, d: str) -> DataFrame:
    """Data files having a column whose name contains a keyword."""
    lf, fc = _lake(spark, d)
    return sensitivity.sensitive_files(lf, fc)


def sensitivity_catalog(spark: SparkSession, d: str) -> DataFrame:
    """The catalog with the anonymise flag on every row of a flagged dataset."""
    lf, fc = _lake(spark, d)
    return sensitivity.sensitivity_catalog(lf, fc)


def sensitive_row_exposure(spark: SparkSession, d: str) -> DataFrame:
    """Rows of personal data per project, from footer row counts and flags."""
    lf, fc = _lake(spark, d)
    return sensitivity.sensitive_row_exposure(lf, fc)


def value_based_pii_detection(spark: SparkSession, d: str) -> DataFrame:
    """String columns whose values look like e-mail addresses or phone numbers."""
    return sensitivity.value_based_pii_detection(_business(spark, d))


# ---- profiles --------------------------------------------------------------

def row_counts(spark: SparkSession, d: str) -> DataFrame:
    """Rows of each business table."""
    return audit.row_counts(_business(spark, d))


def distinct_counts(spark: SparkSession, d: str) -> DataFrame:
    """Distinct values of every contact_events column, null as one value."""
    return prof.profile(_table(spark, d, "contact_events")).select("column_name", "distinct_count")


def blank_counts(spark: SparkSession, d: str) -> DataFrame:
    """Blank values in every gift_receipts column."""
    return prof.measures(_table(spark, d, "gift_receipts")).select("column_name", "blank_count")


def numeric_counts(spark: SparkSession, d: str) -> DataFrame:
    """Values that read as Java float literals in every gift_receipts column."""
    return prof.measures(_table(spark, d, "gift_receipts")).select("column_name", "numeric_count")


def length_range(spark: SparkSession, d: str) -> DataFrame:
    """Longest and shortest text of every contact_events column."""
    return prof.measures(_table(spark, d, "contact_events")).select(
        "column_name", "max_length", "min_length")


def null_counts(spark: SparkSession, d: str) -> DataFrame:
    """Nulls in every column of every business table."""
    return _per_table_measures(_business(spark, d)).select("table_name", "column_name",
                                                           "null_count")


def fill_rates(spark: SparkSession, d: str) -> DataFrame:
    """Share of filled values in every column of every business table."""
    return _per_table_measures(_business(spark, d)).select("table_name", "column_name",
                                                           "pct_filled")


def numeric_rates(spark: SparkSession, d: str) -> DataFrame:
    """Share of numeric values in every column of every business table."""
    return _per_table_measures(_business(spark, d)).select("table_name", "column_name",
                                                           "pct_numeric")


def data_freshness(spark: SparkSession, d: str) -> DataFrame:
    """Latest load date of each business table."""
    return audit.data_freshness(_business(spark, d))


def _profile_of(name: str):
    def job(spark: SparkSession, d: str) -> DataFrame:
        return prof.profile(_table(spark, d, name)).select(*PROFILE_COLUMNS)
    job.__name__ = f"profile_{name}"
    job.__doc__ = f"Profile every column of {name}."
    return job


profile_contact_events = _profile_of("contact_events")
profile_gift_receipts = _profile_of("gift_receipts")
profile_postal_returns = _profile_of("postal_returns")
profile_exchange_rates = _profile_of("exchange_rates")
profile_customer = _profile_of("customer")
profile_lineitem = _profile_of("lineitem")


def profile_column_email(spark: SparkSession, d: str) -> DataFrame:
    """Profile of the raw e-mail column of gift_receipts."""
    return prof.profile_column(_table(spark, d, "gift_receipts"), "email").select(*PROFILE_COLUMNS)


def profile_by_load_date(spark: SparkSession, d: str) -> DataFrame:
    """Profile of contact_events per load day."""
    return prof.profile(_table(spark, d, "contact_events"), keys=["ldm_process_date"]).select(
        "ldm_process_date", *PROFILE_COLUMNS)


def profile_by_source_file(spark: SparkSession, d: str) -> DataFrame:
    """Profile of contact_events per loaded source file."""
    return (prof.profile(_table(spark, d, "contact_events"), keys=["ldm_filename"])
            .select(F.col("ldm_filename").alias("path_tag"), *PROFILE_COLUMNS))


def column_value_frequencies(spark: SparkSession, d: str) -> DataFrame:
    """How often each gift_receipts column holds each value."""
    return prof.value_frequencies(_table(spark, d, "gift_receipts")).select(
        "column_name", "value", "n")


def top_values(spark: SparkSession, d: str) -> DataFrame:
    """Three most frequent values of every contact_events column."""
    return prof.top_values(_table(spark, d, "contact_events"), 3).select(
        "column_name", "rank", "value", "n")


def approx_distinct_profile(spark: SparkSession, d: str) -> DataFrame:
    """Approximate distinct counts of every contact_events column."""
    return prof.approx_distinct_profile(_table(spark, d, "contact_events")).select(
        "column_name", "row_count", "approx_distinct")


def profile_display_table(spark: SparkSession, d: str) -> DataFrame:
    """The postal_returns profile as nine text columns."""
    return prof.display_table(prof.profile(_table(spark, d, "postal_returns")))


def profile_nested_columns(spark: SparkSession, d: str) -> DataFrame:
    """Profile of the array, map and struct columns of member_accounts, as JSON."""
    df = _table(spark, d, "member_accounts")
    nested = [f.name for f in df.schema if isinstance(f.dataType, (ArrayType, MapType, StructType))]
    return prof.profile(df, columns=nested).select(*PROFILE_COLUMNS)


def profile_sensitive_columns(spark: SparkSession, d: str) -> DataFrame:
    """Profiles of keyword-named columns across the business tables."""
    out = None
    for name, df in _business(spark, d).items():
        cols = [c for c in df.columns if any(k in c for k in PERSONAL_DATA_KEYWORDS)]
        if not cols:
            continue
        p = prof.profile(df, columns=cols).select(F.lit(name).alias("table_name"), *PROFILE_COLUMNS)
        out = p if out is None else out.unionByName(p)
    return out


def profile_sensitive_files(spark: SparkSession, d: str) -> DataFrame:
    """Profiles of every column of each table with a keyword-named column."""
    return profile_plans.profile_sensitive_tables(_business(spark, d)).select(
        "file_path", *PROFILE_COLUMNS)


def profile_report_export(spark: SparkSession, d: str) -> DataFrame:
    """The contact_events profile written as a CSV report and read back."""
    from lakeaudit.sinks.reports import read_profile_report, write_profile_report
    path = new_work_dir(spark, "profile_report") + "/contact_events_profile.csv"
    write_profile_report(prof.profile(_table(spark, d, "contact_events")), path)
    return read_profile_report(spark, path)


def profile_history_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Daily contact_events profiles stored in two overlapping batches."""
    df = _table(spark, d, "contact_events")
    path = new_work_dir(spark, "profile_history")
    profile_plans.profile_history_upsert(spark, df, path, "ldm_process_date",
                                         days_before="2021-01-01")
    out = profile_plans.profile_history_upsert(spark, df, path, "ldm_process_date",
                                               days_from="2020-07-01")
    return out.select("ldm_process_date", *PROFILE_COLUMNS)


def value_patterns(spark: SparkSession, d: str) -> DataFrame:
    """Readable patterns of every text column of three business tables."""
    from lakeaudit.operators.patterns import value_patterns as patterns
    return reduce(DataFrame.unionByName, [
        patterns(_table(spark, d, name)).select(F.lit(name).alias("table_name"), "*")
        for name in ("contact_events", "postal_returns", "gift_receipts")])


# ---- audits ----------------------------------------------------------------

def anonymisation_audit(spark: SparkSession, d: str) -> DataFrame:
    """Anonymisation flags of the tables that carry them."""
    t = _business(spark, d)
    return audit.anonymisation_audit({n: t[n] for n in ("contact_events", "gift_receipts")})


def unhashed_email_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """contact_events rows whose e-mail is not a proper hash, after routing
    clean and quarantined rows to separate tables."""
    df = _table(spark, d, "contact_events")
    out = new_work_dir(spark, "email_quarantine")
    audit.split_unhashed_emails(df, out)
    # Without a bad row there is no quarantine folder, so the root is read.
    routed = spark.read.schema(StructType([*df.schema, StructField("route", StringType())])).parquet(out)
    return routed.where("route = 'quarantine'").select(*df.columns)


# ---- personal data ---------------------------------------------------------

def anonymise_gift_receipts(spark: SparkSession, d: str) -> DataFrame:
    """gift_receipts stored with names, e-mail addresses and phone numbers hashed."""
    path = new_work_dir(spark, "anonymised_receipts")
    privacy.anonymise(_table(spark, d, "gift_receipts"),
                      ["name", "firstname", "email", "telephone"]).write.parquet(path)
    return spark.read.parquet(path)


def lake_deletion_list(spark: SparkSession, d: str, as_of: str = "2023-03-01") -> DataFrame:
    """Files of datasets with personal data loaded over three years ago."""
    lf, fc = _lake(spark, d)
    return privacy.lake_deletion_list(lf, fc, as_of)


def singling_out_risk(spark: SparkSession, d: str) -> DataFrame:
    """How many clients the readable columns of gift_receipts single out."""
    return privacy.singling_out_risk(_table(spark, d, "gift_receipts"), "code_client",
                                     ["civilite", "code_magasin", "date_ticket", "montant_ticket"])


def generalise_receipts(spark: SparkSession, d: str) -> DataFrame:
    """gift_receipts stored with ranges in place of dates, stores, titles and amounts, each
    of which fits at least five clients; returns the ranges."""
    from lakeaudit.operators import generalise
    digits = F.replace(F.replace("montant_ticket", F.lit(" ")), F.lit(","), F.lit("."))
    receipts = _table(spark, d, "gift_receipts").select(
        "code_client", F.col("date_ticket").alias("date"), F.col("code_magasin").alias("store"),
        F.col("civilite").alias("title"),
        F.when(digits.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), digits).cast("double").alias("amount"))
    columns = ["date", "store", "title", "amount"]
    groups = generalise.group_people(receipts, "code_client", columns)
    found = cut_lineage(generalise.ranges(groups, columns))
    generalise.generalised_rows(groups, found).write.parquet(new_work_dir(spark, "generalised_receipts"))
    return found.drop("group").withColumnRenamed("person_count", "client_count")


# ---- report jobs -----------------------------------------------------------

def project_catalog(spark: SparkSession, d: str, project: str = "alpha") -> DataFrame:
    """One project's catalog with freshness as a ``;`` CSV report."""
    lf, fc = _lake(spark, d)
    return plans.project_catalog(spark, lf, fc, project, new_work_dir(spark, "project_catalog"))


def manifest_catalog(spark: SparkSession, d: str) -> DataFrame:
    """Per-project text reports of dataset columns and types, from the manifest table."""
    lf, fc = _lake(spark, d)
    return plans.manifest_catalog(spark, _roots(spark, d), lf, fc,
                                  new_work_dir(spark, "manifest_reports"))


def sensitivity_report_by_project(spark: SparkSession, d: str) -> DataFrame:
    """Per-project text reports of columns with the anonymise flag."""
    lf, fc = _lake(spark, d)
    return plans.sensitivity_report_by_project(
        spark, _roots(spark, d), lf, fc, new_work_dir(spark, "sensitivity_reports"))


def catalog_csv_export(spark: SparkSession, d: str) -> DataFrame:
    """The whole lake's freshness catalog as one ``;`` CSV file."""
    lf, fc = _lake(spark, d)
    return plans.catalog_csv_export(spark, lf, fc,
                                    new_work_dir(spark, "catalog_csv") + "/parquet_file_structure.csv")


def catalog_text_export(spark: SparkSession, d: str) -> DataFrame:
    """The flagged whole-lake catalog as text lines."""
    lf, fc = _lake(spark, d)
    return plans.catalog_text_export(spark, lf, fc, new_work_dir(spark, "catalog_text") + "/file.txt")


def lake_catalog(spark: SparkSession, d: str) -> DataFrame:
    """The weekly lake catalog, one ``;`` CSV folder per project, read back."""
    lf, fc = _lake(spark, d)
    out = new_work_dir(spark, "lake_catalog")
    return plans.run_lake_catalog(spark, _roots(spark, d), lf, fc, out, run_id="weekly")


def resume_lake_catalog(spark: SparkSession, d: str) -> DataFrame:
    """The weekly lake catalog stopped after its first batch, then restarted."""
    lf, fc = _lake(spark, d)
    roots = _roots(spark, d)
    out = new_work_dir(spark, "lake_catalog_resume")
    plans.run_lake_catalog(spark, roots, lf, fc, out, run_id="weekly",
                           projects_per_batch=4, stop_after_batches=1)
    return plans.run_lake_catalog(spark, roots, lf, fc, out, run_id="weekly",
                                  projects_per_batch=4).drop("error")


def incremental_catalog_refresh(spark: SparkSession, d: str,
                                cutoff: str = "2022-07-01 00:00:00") -> DataFrame:
    """A stored catalog refreshed with the datasets changed after the cutoff."""
    lf, fc = _lake(spark, d)
    return plans.incremental_catalog_refresh(spark, lf, fc, new_work_dir(spark, "catalog_table"),
                                             cutoff)


# ---- streaming -------------------------------------------------------------

def _stream_table(spark: SparkSession, d: str, name: str, bytes_per_batch: int | None = None):
    """A table as a stream.  Batches are bounded by size: with a number of files, small
    files would make many batches, each too little work for a cluster.  By default a
    batch has 128 MB for each core, as a large file may be a single task."""
    static = read_table(spark, d, name)
    if bytes_per_batch is None:
        bytes_per_batch = spark.sparkContext.defaultParallelism * (128 << 20)
    return (spark.readStream.schema(static.schema)
            .option("maxBytesPerTrigger", bytes_per_batch)
            # A stream takes a pattern where it would refuse a single file.
            .parquet(f"{d.rstrip('/')}/{name}.parque[t]"))


def streaming_catalog(spark: SparkSession, d: str) -> DataFrame:
    """The flagged catalog kept current from listing and footer streams."""
    from lakeaudit.streaming import lake as S
    use_utc(spark)
    work = new_work_dir(spark, "streaming_catalog")
    q = S.maintain_lake_tables(_stream_table(spark, d, "lake_files"),
                               _stream_table(spark, d, "file_columns"),
                               f"{work}/state", f"{work}/checkpoint", S.CATALOG)
    q.awaitTermination()
    return S.read_state(spark, f"{work}/state", "catalog")


def streaming_freshness(spark: SparkSession, d: str) -> DataFrame:
    """Each dataset's latest load date kept current from the streams."""
    from lakeaudit.streaming import lake as S
    use_utc(spark)
    work = new_work_dir(spark, "streaming_freshness")
    q = S.maintain_lake_tables(_stream_table(spark, d, "lake_files"),
                               _stream_table(spark, d, "file_columns"),
                               f"{work}/state", f"{work}/checkpoint", S.FRESHNESS)
    q.awaitTermination()
    return S.read_state(spark, f"{work}/state", "freshness")


def streaming_sensitive_file_alerts(spark: SparkSession, d: str) -> DataFrame:
    """One alert per file with a keyword-named column, from the footer stream."""
    from lakeaudit.streaming import lake as S
    use_utc(spark)
    work = new_work_dir(spark, "sensitive_alerts")
    q = S.sensitive_file_alerts(_stream_table(spark, d, "file_columns"),
                                f"{work}/state", f"{work}/checkpoint")
    q.awaitTermination()
    return S.read_alerts(spark, f"{work}/state").select("file_path", "columns")


def streaming_profile_contact_events(spark: SparkSession, d: str) -> DataFrame:
    """The contact_events profile kept exact as its rows stream in."""
    from lakeaudit.streaming import profile as S
    use_utc(spark)
    work = new_work_dir(spark, "streaming_profile")
    stream = _stream_table(spark, d, "contact_events")
    q = S.stream_profile(stream, f"{work}/state", f"{work}/checkpoint")
    q.awaitTermination()
    return S.read_stream_profile(spark, f"{work}/state", stream.schema).select(*PROFILE_COLUMNS)


# ---- learned detection -----------------------------------------------------

def learned_pii_column_classifier(spark: SparkSession, d: str) -> DataFrame:
    """Score every lake column with a model learned from the business tables."""
    from lakeaudit.operators.classifier import learned_pii_column_classifier as learn
    lf, fc = _lake(spark, d)
    return learn(_business(spark, d), lf, fc)
