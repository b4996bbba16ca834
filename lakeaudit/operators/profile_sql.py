"""DuckDB statements of the column profiles of the business tables.

Spark text forms are restated in DuckDB terms: timestamps in UTC, doubles
with ``NaN`` and ``Infinity`` spelled as the JVM does.  Lengths count UTF-16
units (a supplementary character counts 2).
"""

from __future__ import annotations

from itertools import combinations

BLANK_RE = r"^[\x00-\x20]*$"
NUMERIC_RE = (r"^[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
              r"|0[xX]([0-9a-fA-F]+(\.[0-9a-fA-F]*)?|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)"
              r"[\x00-\x20]*$")

# Column names and DuckDB types of the tables, in schema order.
TABLE_COLUMNS = {
    "contact_events": [
        ("provider", "s"), ("channel", "s"), ("source_donnee_id", "n"), ("event", "s"),
        ("event_date", "n"), ("email", "s"), ("mobile_number", "s"), ("ldm_filename", "s"),
        ("ldm_anonymized", "n"), ("ldm_anonymized_at", "tz"), ("ldm_process_date", "n")],
    "postal_returns": [
        ("source_donnee_id", "n"), ("individu_id", "n"), ("adresse_postale_id", "n"),
        ("npai_date", "s"), ("ldm_filename", "s"), ("ldm_process_date", "n")],
    "gift_receipts": [
        ("numero_ticket", "s"), ("code_magasin", "s"), ("code_caisse", "s"), ("id_ticket", "s"),
        ("code_client", "s"), ("civilite", "s"), ("name", "s"), ("firstname", "s"),
        ("email", "s"), ("telephone", "s"), ("date_ticket", "n"), ("montant_ticket", "s"),
        ("ldm_process_date", "s"), ("ldm_filename", "s"), ("ldm_processed_at", "tz"),
        ("ldm_anonymized", "n"), ("ldm_anonymized_at", "tz")],
    "exchange_rates": [
        ("date", "n"), ("EURtoCYP", "d"), ("EURtoEEK", "d"), ("EURtoLTL", "d"),
        ("EURtoLVL", "d"), ("EURtoMTL", "d"), ("EURtoSIT", "d"), ("EURtoSKK", "d"),
        ("ldm_filename", "s"), ("ldm_processed_at", "tz"), ("ldm_process_date", "n")],
    "customer": [
        ("c_custkey", "n"), ("c_name", "s"), ("c_nationkey", "n"), ("c_acctbal", "d"),
        ("c_mktsegment", "s")],
    "lineitem": [
        ("l_orderkey", "n"), ("l_partkey", "n"), ("l_suppkey", "n"), ("l_linenumber", "n"),
        ("l_quantity", "d"), ("l_extendedprice", "d"), ("l_discount", "d"), ("l_tax", "d"),
        ("l_returnflag", "s"), ("l_linestatus", "s"), ("l_shipdate", "n")],
}


def _text(col: str, kind: str) -> str:
    c = f'"{col}"'
    if kind == "s":
        return c
    if kind == "tz":
        return f"timezone('UTC', {c})::VARCHAR"
    if kind == "d":
        return (f"CASE WHEN isnan({c}) THEN 'NaN' WHEN isinf({c}) AND {c} > 0 THEN 'Infinity' "
                f"WHEN isinf({c}) THEN '-Infinity' ELSE {c}::VARCHAR END")
    return f"{c}::VARCHAR"


def _length(t: str) -> str:
    return (f"coalesce(length({t}) + length(regexp_replace({t}, '[^\\x{{10000}}-\\x{{10FFFF}}]', "
            f"'', 'g')), 0)")


def _percent(a: str, b: str) -> str:
    return f"CASE WHEN {b} = 0 THEN NULL ELSE printf('%.1f', 100.0 * ({a} / {b}::DOUBLE))::DOUBLE END"


def _column_profile(table: str, i: int, col: str, kind: str, where: str = "") -> str:
    t = _text(col, kind)
    c = f'"{col}"'
    rows = "count(*)"
    nulls = f"count(*) - count({c})"
    blanks = f"count(*) FILTER (WHERE regexp_full_match({t}, '{BLANK_RE}'))"
    numeric = f"count(*) FILTER (WHERE regexp_full_match({t}, '{NUMERIC_RE}'))"
    return f"""
SELECT {i}::INTEGER AS ordinal, '{col}' AS column_name, {rows}::BIGINT AS row_count,
       (count(DISTINCT {c}) + (count({c}) < count(*))::INTEGER)::BIGINT AS distinct_count,
       ({blanks})::BIGINT AS blank_count, ({nulls})::BIGINT AS null_count,
       ({numeric})::BIGINT AS numeric_count,
       {_percent(f"({rows} - ({nulls}) - ({blanks}))", rows)} AS pct_filled,
       {_percent(f"({numeric})", rows)} AS pct_numeric,
       max({_length(t)})::INTEGER AS max_length, min({_length(t)})::INTEGER AS min_length
FROM {table}{where}"""


def table_profile_sql(table: str, only: list[str] | None = None) -> str:
    parts = [_column_profile(table, i, c, k) for i, (c, k) in enumerate(TABLE_COLUMNS[table])
             if only is None or c in only]
    return "\nUNION ALL\n".join(parts)


PROFILE_CONTACT_EVENTS = table_profile_sql("contact_events")
PROFILE_GIFT_RECEIPTS = table_profile_sql("gift_receipts")
PROFILE_POSTAL_RETURNS = table_profile_sql("postal_returns")
PROFILE_EXCHANGE_RATES = table_profile_sql("exchange_rates")
PROFILE_CUSTOMER = table_profile_sql("customer")
PROFILE_LINEITEM = table_profile_sql("lineitem")
PROFILE_COLUMN_EMAIL = table_profile_sql("gift_receipts", ["email"])

_BUSINESS = ("contact_events", "postal_returns", "gift_receipts", "exchange_rates")
BUSINESS_PROFILES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, * FROM ({table_profile_sql(t)})" for t in _BUSINESS)

DISTINCT_COUNTS = f"SELECT column_name, distinct_count FROM ({PROFILE_CONTACT_EVENTS})"
BLANK_COUNTS = f"SELECT column_name, blank_count FROM ({PROFILE_GIFT_RECEIPTS})"
NUMERIC_COUNTS = f"SELECT column_name, numeric_count FROM ({PROFILE_GIFT_RECEIPTS})"
LENGTH_RANGE = f"SELECT column_name, max_length, min_length FROM ({PROFILE_CONTACT_EVENTS})"
NULL_COUNTS = f"SELECT table_name, column_name, null_count FROM ({BUSINESS_PROFILES})"
FILL_RATES = f"SELECT table_name, column_name, pct_filled FROM ({BUSINESS_PROFILES})"
NUMERIC_RATES = f"SELECT table_name, column_name, pct_numeric FROM ({BUSINESS_PROFILES})"
PROFILE_SENSITIVE_FILES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS file_path, * FROM ({table_profile_sql(t)})"
    for t in ("contact_events", "gift_receipts"))
PROFILE_SENSITIVE_COLUMNS = "\nUNION ALL\n".join([
    f"SELECT 'contact_events' AS table_name, * FROM "
    f"({table_profile_sql('contact_events', ['email', 'mobile_number'])})",
    f"SELECT 'gift_receipts' AS table_name, * FROM ({table_profile_sql('gift_receipts', ['email'])})",
])
STREAMING_PROFILE_CONTACT_EVENTS = PROFILE_CONTACT_EVENTS

ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}" for t in _BUSINESS)

DATA_FRESHNESS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, max(ldm_process_date)::VARCHAR AS last_process_date FROM {t}"
    for t in _BUSINESS)

ANONYMISATION_AUDIT = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE ldm_anonymized)::BIGINT AS flagged,
       count(*) FILTER (WHERE NOT ldm_anonymized)::BIGINT AS unflagged,
       count(*) FILTER (WHERE ldm_anonymized IS NULL)::BIGINT AS flag_null,
       count(*) FILTER (WHERE ldm_anonymized AND ldm_anonymized_at IS NULL)::BIGINT
         AS flagged_without_time,
       count(*) FILTER (WHERE ldm_anonymized_at IS NOT NULL AND ldm_anonymized IS NOT TRUE)::BIGINT
         AS time_without_flag
FROM {t}""" for t in ("contact_events", "gift_receipts"))

UNHASHED_EMAIL_QUARANTINE = """
SELECT * REPLACE (timezone('UTC', ldm_anonymized_at) AS ldm_anonymized_at) FROM contact_events
WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[0-9a-f]{64}')"""

COLUMN_VALUE_FREQUENCIES = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_text(c, k)} AS value, count(*)::BIGINT AS n "
    f"FROM gift_receipts GROUP BY 2" for c, k in TABLE_COLUMNS["gift_receipts"])

TOP_VALUES = "\nUNION ALL\n".join(f"""
SELECT column_name, rank::INTEGER AS rank, value, n FROM (
  SELECT '{c}' AS column_name, value, n,
         row_number() OVER (ORDER BY n DESC, value COLLATE "C" ASC NULLS FIRST) AS rank
  FROM (SELECT {_text(c, k)} AS value, count(*)::BIGINT AS n FROM contact_events GROUP BY 1))
WHERE rank <= 3""" for c, k in TABLE_COLUMNS["contact_events"])

PROFILE_BY_LOAD_DATE = "\nUNION ALL\n".join(
    _column_profile("contact_events", i, c, k).replace(
        "SELECT ", "SELECT ldm_process_date, ", 1) + " GROUP BY ldm_process_date"
    for i, (c, k) in enumerate(TABLE_COLUMNS["contact_events"]) if c != "ldm_process_date")

PROFILE_BY_SOURCE_FILE = "\nUNION ALL\n".join(
    _column_profile("contact_events", i, c, k).replace(
        "SELECT ", "SELECT ldm_filename AS path_tag, ", 1) + " GROUP BY ldm_filename"
    for i, (c, k) in enumerate(TABLE_COLUMNS["contact_events"]) if c != "ldm_filename")

_TRIMMED = r"regexp_replace(regexp_replace(v, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '')"
VALUE_BASED_PII_DETECTION = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, '{c}' AS column_name,
       count(*) FILTER (WHERE tv IS NOT NULL AND tv <> '')::BIGINT AS nonblank,
       count(*) FILTER (WHERE regexp_full_match(tv, '[^@ ]+@[^@ ]+\\.[^@ ]+'))::BIGINT AS email_like,
       count(*) FILTER (WHERE regexp_full_match(
           regexp_replace(replace(tv, ' ', ''), '^(\\+33|0033)', '0'), '0[1-9][0-9]{{8}}'))::BIGINT
         AS phone_like,
       (count(*) FILTER (WHERE regexp_full_match(tv, '[^@ ]+@[^@ ]+\\.[^@ ]+'))
        + count(*) FILTER (WHERE regexp_full_match(
           regexp_replace(replace(tv, ' ', ''), '^(\\+33|0033)', '0'), '0[1-9][0-9]{{8}}'))) > 0
         AS suspected
FROM (SELECT {_TRIMMED} AS tv
      FROM (SELECT "{c}" AS v FROM {t}))""" for t in _BUSINESS
    for c, k in TABLE_COLUMNS[t] if k == "s")

PROFILE_HISTORY_UPSERT = PROFILE_BY_LOAD_DATE


def _display(profile_sql: str) -> str:
    return f"""
SELECT column_name, row_count::VARCHAR AS number_of_lines,
       distinct_count::VARCHAR AS single_values, blank_count::VARCHAR AS empty_string_values,
       null_count::VARCHAR AS null_values, printf('%.1f', pct_filled) AS percentage_of_filled,
       printf('%.1f', pct_numeric) AS percentage_of_numeric,
       max_length::VARCHAR AS max_length, min_length::VARCHAR AS min_length
FROM ({profile_sql})"""


PROFILE_DISPLAY_TABLE = _display(PROFILE_POSTAL_RETURNS)
PROFILE_REPORT_EXPORT = _display(PROFILE_CONTACT_EVENTS)

_READABLE = ("civilite", "code_magasin", "date_ticket", "montant_ticket")
SINGLING_OUT_RISK = "\nUNION ALL\n".join(f"""
SELECT '{",".join(s)}' AS column_set, count(*)::BIGINT AS combinations,
       (count(*) FILTER (WHERE clients = 1))::BIGINT AS unique_combinations,
       count(DISTINCT CASE WHEN clients = 1 THEN client END)::BIGINT AS exposed_clients
FROM (SELECT count(DISTINCT code_client) AS clients, any_value(code_client) AS client
      FROM gift_receipts WHERE code_client IS NOT NULL GROUP BY {",".join(s)})"""
    for n in range(1, 5) for s in combinations(_READABLE, n))
