"""DuckDB SQL stating what a query returns, for the queries SQL can describe.

The statements live beside the operators (``operators/catalog_sql.py``,
``operators/profile_sql.py``) and read the tables registered as views under
their names.  Tests compare each query with its statement.
"""

from __future__ import annotations

from lakeaudit.operators import catalog_sql as C
from lakeaudit.operators import profile_sql as P


def all_reference_sql() -> dict[str, str]:
    return {
        "schema_catalog": C.SCHEMA_CATALOG,
        "flag_sensitive_exact": C.FLAG_SENSITIVE_EXACT,
        "match_sensitive_substring": C.MATCH_SENSITIVE_SUBSTRING,
        "sensitive_files": C.SENSITIVE_FILES,
        "catalog_with_freshness": C.CATALOG_WITH_FRESHNESS,
        "latest_process_date": C.LATEST_PROCESS_DATE,
        "combine_catalogs": C.COMBINE_CATALOGS,
        "project_from_uri": C.PROJECT_FROM_URI,
        "zone_dataset_tag": C.ZONE_DATASET_TAG,
        "read_manifest": C.READ_MANIFEST,
        "list_parquet_files": C.LIST_PARQUET_FILES,
        "list_datasets": C.LIST_DATASETS,
        "discover_datasets": C.DISCOVER_DATASETS,
        "sorted_file_inventory": C.SORTED_FILE_INVENTORY,
        "sensitivity_catalog": C.SENSITIVITY_CATALOG,
        "junk_file_report": C.JUNK_FILE_REPORT,
        "lake_catalog_errors": C.LAKE_CATALOG_ERRORS,
        "project_audit_summary": C.PROJECT_AUDIT_SUMMARY,
        "stale_datasets": C.STALE_DATASETS,
        "schema_drift_report": C.SCHEMA_DRIFT_REPORT,
        "catalog_changes_since": C.CATALOG_CHANGES_SINCE,
        "streaming_catalog": C.STREAMING_CATALOG,
        "streaming_freshness": C.STREAMING_FRESHNESS,
        "streaming_sensitive_file_alerts": C.STREAMING_SENSITIVE_FILE_ALERTS,
        "incremental_catalog_refresh": C.INCREMENTAL_CATALOG_REFRESH,
        "project_catalog": C.PROJECT_CATALOG,
        "catalog_csv_export": C.CATALOG_CSV_EXPORT,
        "catalog_text_export": C.CATALOG_TEXT_EXPORT,
        "sensitivity_report_by_project": C.SENSITIVITY_REPORT_BY_PROJECT,
        "manifest_catalog": C.MANIFEST_CATALOG,
        "resume_lake_catalog": C.RESUME_LAKE_CATALOG,
        "nested_dataset_discovery": C.NESTED_DATASET_DISCOVERY,
        "dataset_row_counts": C.DATASET_ROW_COUNTS,
        "footer_null_rates": C.FOOTER_NULL_RATES,
        "sensitive_row_exposure": C.SENSITIVE_ROW_EXPOSURE,
        "project_from_path": C.PROJECT_FROM_PATH,
        "lake_deletion_list": C.LAKE_DELETION_LIST,
        "singling_out_risk": P.SINGLING_OUT_RISK,
        "profile_history_upsert": P.PROFILE_HISTORY_UPSERT,
        "profile_display_table": P.PROFILE_DISPLAY_TABLE,
        "profile_report_export": P.PROFILE_REPORT_EXPORT,
        "row_counts": P.ROW_COUNTS,
        "distinct_counts": P.DISTINCT_COUNTS,
        "blank_counts": P.BLANK_COUNTS,
        "null_counts": P.NULL_COUNTS,
        "numeric_counts": P.NUMERIC_COUNTS,
        "length_range": P.LENGTH_RANGE,
        "fill_rates": P.FILL_RATES,
        "numeric_rates": P.NUMERIC_RATES,
        "data_freshness": P.DATA_FRESHNESS,
        "profile_contact_events": P.PROFILE_CONTACT_EVENTS,
        "profile_gift_receipts": P.PROFILE_GIFT_RECEIPTS,
        "profile_postal_returns": P.PROFILE_POSTAL_RETURNS,
        "profile_exchange_rates": P.PROFILE_EXCHANGE_RATES,
        "profile_customer": P.PROFILE_CUSTOMER,
        "profile_lineitem": P.PROFILE_LINEITEM,
        "profile_column_email": P.PROFILE_COLUMN_EMAIL,
        "profile_by_load_date": P.PROFILE_BY_LOAD_DATE,
        "profile_by_source_file": P.PROFILE_BY_SOURCE_FILE,
        "profile_sensitive_files": P.PROFILE_SENSITIVE_FILES,
        "profile_sensitive_columns": P.PROFILE_SENSITIVE_COLUMNS,
        "streaming_profile_contact_events": P.STREAMING_PROFILE_CONTACT_EVENTS,
        "column_value_frequencies": P.COLUMN_VALUE_FREQUENCIES,
        "top_values": P.TOP_VALUES,
        "anonymisation_audit": P.ANONYMISATION_AUDIT,
        "unhashed_email_quarantine": P.UNHASHED_EMAIL_QUARANTINE,
        "value_based_pii_detection": P.VALUE_BASED_PII_DETECTION,
    }


def reference_sql(name: str) -> str:
    return all_reference_sql()[name]
