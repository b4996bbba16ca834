"""DuckDB statements of what the lake inventory, catalog and sensitivity
queries return, over the listing (``lake_files``), footer (``file_columns``)
and manifest (``project_roots``) tables registered as views.  Tests compare
the Spark operators with them."""

# Distinct listed files with project, path below the clean zone, and the
# dataset directory; ``data_files`` keeps the Parquet data files.
DATA_FILES_CTE = r"""
lf AS (SELECT file_path, any_value(size_bytes) AS size_bytes,
              any_value(modified_at) AS modified_at
       FROM lake_files GROUP BY file_path),
p AS (SELECT *, regexp_replace(file_path, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', '') AS np FROM lf),
q AS (SELECT *, nullif(regexp_extract(np, '^/projects/([^/]+)', 1), '') AS project,
             nullif(regexp_extract(np, '^/projects/[^/]+/data/clean/(.+)$', 1), '') AS rel,
             nullif(regexp_extract(np, '^/projects/[^/]+/data/[^/]+/(.+)$', 1), '') AS rel_any
      FROM p),
entries AS (SELECT *, regexp_extract(rel, '^(.*)/[^/]*$', 1) AS dir,
                  coalesce(regexp_matches(rel_any, '(^|/)[_.][^/]*/'), false) AS hidden,
                  file_path LIKE '%.parquet' AS is_parquet
            FROM q),
data_files AS (
  SELECT file_path, project, rel, dir, size_bytes, modified_at,
         nullif(regexp_replace(regexp_replace(dir, '(^|/)[^/]*=[^/]*(/[^/]*=[^/]*)*$', ''),
                               '/data$', ''), '') AS dataset_path
  FROM entries
  WHERE rel IS NOT NULL AND is_parquet AND size_bytes > 0 AND NOT hidden),
readable AS (SELECT file_path, max(num_values) AS num_values FROM file_columns GROUP BY file_path),
ds_footers AS (
  SELECT d.project, d.dataset_path, c.*
  FROM file_columns c JOIN data_files d USING (file_path)
  WHERE d.dataset_path IS NOT NULL),
footer_catalog AS (
  SELECT project, dataset_path, column_name, data_type, min(ordinal) AS ordinal
  FROM ds_footers GROUP BY ALL),
partition_catalog AS (
  SELECT f.project, f.dataset_path, 'ldm_process_date' AS column_name, 'DateType' AS data_type,
         (max(f.ordinal) + 1)::INTEGER AS ordinal
  FROM ds_footers f
  WHERE EXISTS (SELECT 1 FROM data_files d WHERE d.project = f.project
                AND d.dataset_path = f.dataset_path AND d.dir LIKE '%ldm_process_date=%')
  GROUP BY ALL),
catalog AS (
  SELECT project, dataset_path, column_name, data_type, min(ordinal)::INTEGER AS ordinal
  FROM (SELECT * FROM footer_catalog UNION ALL SELECT * FROM partition_catalog) GROUP BY ALL),
fresh_parts AS (
  SELECT d.project, d.dataset_path,
         try_strptime(regexp_extract(d.dir, '(^|/)ldm_process_date=([^/]*)', 2), '%Y-%m-%d')::DATE AS d,
         NULL::VARCHAR AS t
  FROM data_files d JOIN readable r USING (file_path)
  WHERE r.num_values > 0 AND d.dataset_path IS NOT NULL),
fresh_stats AS (
  SELECT project, dataset_path,
         CASE WHEN data_type = 'DateType' THEN try_strptime(max_value, '%Y-%m-%d')::DATE END AS d,
         CASE WHEN data_type <> 'DateType' THEN max_value END AS t
  FROM ds_footers WHERE column_name = 'ldm_process_date'),
freshness AS (
  SELECT ds.project, ds.dataset_path,
         CASE WHEN max(f.d) IS NULL THEN max(f.t)
              WHEN max(f.t) IS NULL THEN max(f.d)::VARCHAR
              ELSE greatest(max(f.d)::VARCHAR, max(f.t)) END AS last_process_date
  FROM (SELECT DISTINCT project, dataset_path FROM data_files WHERE dataset_path IS NOT NULL) ds
  LEFT JOIN (SELECT * FROM fresh_parts UNION ALL SELECT * FROM fresh_stats) f
    USING (project, dataset_path)
  GROUP BY ALL),
manifest AS (
  SELECT nullif(regexp_replace(regexp_replace(trim(root), '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', ''),
                               '/$', ''), '') AS root
  FROM project_roots),
manifest_projects AS (
  SELECT root, regexp_extract(root, '^/projects/([^/]+)', 1) AS project
  FROM manifest WHERE regexp_matches(root, '^/projects/[^/]+/data/clean$'))
"""

SCHEMA_CATALOG = "WITH" + DATA_FILES_CTE + """
SELECT project, dataset_path, column_name, data_type, ordinal FROM catalog"""

LATEST_PROCESS_DATE = "WITH" + DATA_FILES_CTE + """
SELECT project, dataset_path, last_process_date FROM freshness"""

CATALOG_WITH_FRESHNESS = "WITH" + DATA_FILES_CTE + """
SELECT c.project, c.dataset_path, c.column_name, c.data_type, f.last_process_date
FROM catalog c LEFT JOIN freshness f USING (project, dataset_path)"""

FLAG_SENSITIVE_EXACT = "WITH" + DATA_FILES_CTE + """
SELECT project, dataset_path,
       bool_or(column_name IN ('mobile_', 'email', 'nom')) AS is_sensitive,
       coalesce(list_sort(list_distinct(list(column_name) FILTER (
           WHERE column_name IN ('mobile_', 'email', 'nom')))), []::VARCHAR[]) AS matched
FROM ds_footers GROUP BY ALL"""

MATCH_SENSITIVE_SUBSTRING = """
SELECT file_path, ordinal, column_name,
       CASE WHEN contains(column_name, 'mobile_') THEN 'mobile_'
            WHEN contains(column_name, 'email') THEN 'email'
            ELSE 'nom' END AS keyword
FROM file_columns
WHERE contains(column_name, 'mobile_') OR contains(column_name, 'email')
   OR contains(column_name, 'nom')"""

SENSITIVE_FILES = "WITH" + DATA_FILES_CTE + """
SELECT d.file_path, d.project, d.dataset_path, count(*)::INTEGER AS matching_columns
FROM data_files d JOIN file_columns c USING (file_path)
WHERE contains(c.column_name, 'mobile_') OR contains(c.column_name, 'email')
   OR contains(c.column_name, 'nom')
GROUP BY ALL"""

SENSITIVITY_CATALOG = "WITH" + DATA_FILES_CTE + """
SELECT c.project, c.dataset_path, c.ordinal, c.column_name, c.data_type,
       bool_or(c.column_name IN ('mobile_', 'email', 'nom'))
         OVER (PARTITION BY c.project, c.dataset_path) AS is_sensitive
FROM catalog c"""

LIST_PARQUET_FILES = "WITH" + DATA_FILES_CTE + """
SELECT file_path, project, dataset_path, size_bytes FROM data_files"""

LIST_DATASETS = "WITH" + DATA_FILES_CTE + """
SELECT project, dataset_path, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes
FROM data_files WHERE dataset_path IS NOT NULL GROUP BY ALL"""

DISCOVER_DATASETS = "WITH" + DATA_FILES_CTE + """
SELECT project, dataset_path,
       bool_or(regexp_matches(regexp_replace(dir, '(^|/)[^/]*=[^/]*(/[^/]*=[^/]*)*$', ''), '/data$'))
         AS wrapped,
       bool_or(contains(dir, '=')) AS partitioned,
       count(r.file_path) AS readable_files,
       count(*) - count(r.file_path) AS unreadable_files
FROM data_files d LEFT JOIN readable r USING (file_path)
WHERE dataset_path IS NOT NULL GROUP BY ALL"""

PROJECT_FROM_URI = r"""
SELECT DISTINCT file_path,
       nullif(regexp_extract(regexp_replace(file_path, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', ''),
                             '^/projects/([^/]+)', 1), '') AS project
FROM lake_files"""

ZONE_DATASET_TAG = r"""
SELECT DISTINCT file_path,
       CASE WHEN regexp_matches(np, '^/projects/[^/]+/data/[^/]+/[^/]+')
            THEN regexp_extract(np, '^/projects/[^/]+/data/([^/]+)/([^/]+)', 1) || '/' ||
                 regexp_extract(np, '^/projects/[^/]+/data/([^/]+)/([^/]+)', 2) END AS path_tag
FROM (SELECT file_path,
             regexp_replace(file_path, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', '') AS np
      FROM lake_files)"""

READ_MANIFEST = "WITH" + DATA_FILES_CTE + """
SELECT DISTINCT root, nullif(regexp_extract(root, '^/projects/([^/]+)', 1), '') AS project
FROM manifest WHERE root IS NOT NULL"""

COMBINE_CATALOGS = "WITH" + DATA_FILES_CTE + """
SELECT m.project, f.dataset_path, f.column_name, f.data_type
FROM (SELECT project FROM manifest_projects) m JOIN footer_catalog f USING (project)"""

JUNK_FILE_REPORT = "WITH" + DATA_FILES_CTE + """
SELECT file_path,
       CASE WHEN hidden THEN 'hidden_dir' WHEN NOT is_parquet THEN 'not_parquet'
            WHEN size_bytes <= 0 THEN 'empty' ELSE 'unreadable' END AS reason,
       size_bytes
FROM entries e
WHERE hidden OR NOT is_parquet OR size_bytes <= 0
   OR NOT EXISTS (SELECT 1 FROM readable r WHERE r.file_path = e.file_path)"""

LAKE_CATALOG_ERRORS = "WITH" + DATA_FILES_CTE + """
SELECT 'missing_root' AS kind, project, NULL::VARCHAR AS file_path
FROM (SELECT DISTINCT root, project FROM manifest_projects) m
WHERE NOT EXISTS (SELECT 1 FROM q WHERE starts_with(q.np, m.root || '/'))
UNION ALL
SELECT 'unreadable_file', project, file_path
FROM data_files d WHERE NOT EXISTS (SELECT 1 FROM readable r WHERE r.file_path = d.file_path)"""

PROJECT_AUDIT_SUMMARY = "WITH" + DATA_FILES_CTE + """,
ds AS (
  SELECT project, dataset_path,
         bool_or(column_name IN ('mobile_', 'email', 'nom')) AS e,
         bool_or(contains(column_name, 'mobile_') OR contains(column_name, 'email')
                 OR contains(column_name, 'nom')) AS s
  FROM ds_footers GROUP BY ALL)
SELECT d.project, count(DISTINCT d.dataset_path) AS dataset_count, count(*) AS file_count,
       sum(d.size_bytes)::BIGINT AS total_bytes,
       (SELECT count(*) FROM ds WHERE ds.project = d.project AND e) AS sensitive_datasets,
       (SELECT count(*) FROM ds WHERE ds.project = d.project AND NOT e AND s)
         AS substring_only_datasets,
       count(*) FILTER (WHERE r.file_path IS NULL) AS unreadable_files
FROM data_files d LEFT JOIN readable r USING (file_path)
GROUP BY d.project"""

STALE_DATASETS = "WITH" + DATA_FILES_CTE + """,
dated AS (
  SELECT *, coalesce(try_strptime(last_process_date, '%Y-%m-%d'),
                     try_strptime(last_process_date, '%Y%m%d'))::DATE AS d
  FROM freshness)
SELECT project, dataset_path, last_process_date,
       (DATE '2023-03-01' - d)::INTEGER AS days_stale
FROM dated WHERE d IS NULL OR d < DATE '2023-03-01' - INTERVAL 90 DAY"""

SCHEMA_DRIFT_REPORT = "WITH" + DATA_FILES_CTE + """,
rf AS (SELECT project, dataset_path, count(DISTINCT file_path) AS readable_files
       FROM ds_footers GROUP BY ALL),
pc AS (SELECT project, dataset_path, column_name, count(DISTINCT file_path) AS files_with_column,
              list_sort(list_distinct(list(data_type))) AS types
       FROM ds_footers GROUP BY ALL)
SELECT pc.project, pc.dataset_path, pc.column_name, files_with_column, readable_files, types
FROM pc JOIN rf USING (project, dataset_path)
WHERE files_with_column < readable_files OR len(types) > 1"""

SORTED_FILE_INVENTORY = "WITH" + DATA_FILES_CTE + """
SELECT row_number() OVER (ORDER BY file_path COLLATE "C")::BIGINT AS position, file_path
FROM data_files WHERE project = 'alpha'"""

CATALOG_CHANGES_SINCE = "WITH" + DATA_FILES_CTE + """,
t AS (SELECT f.project, f.dataset_path, f.column_name, f.data_type,
             d.modified_at > TIMESTAMPTZ '2022-01-01 00:00:00+00' AS after
      FROM ds_footers f JOIN data_files d USING (file_path)),
sides AS (SELECT project, dataset_path FROM t GROUP BY ALL
          HAVING bool_or(after) AND bool_or(NOT after)),
pairs AS (SELECT project, dataset_path, column_name, data_type,
                 bool_or(NOT after) AS b, bool_or(after) AS a FROM t GROUP BY ALL)
SELECT project, dataset_path, column_name, data_type,
       CASE WHEN a THEN 'added' ELSE 'removed' END AS change
FROM pairs JOIN sides USING (project, dataset_path)
WHERE a <> b"""

_FLAGGED = """
flagged AS (
  SELECT c.*, bool_or(c.column_name IN ('mobile_', 'email', 'nom'))
                OVER (PARTITION BY c.project, c.dataset_path) AS is_sensitive
  FROM catalog c),
with_dates AS (
  SELECT c.*, f.last_process_date FROM catalog c LEFT JOIN freshness f USING (project, dataset_path))
"""

STREAMING_CATALOG = "WITH" + DATA_FILES_CTE + """
SELECT project, dataset_path, column_name, data_type,
       bool_or(column_name IN ('mobile_', 'email', 'nom'))
         OVER (PARTITION BY project, dataset_path) AS is_sensitive
FROM footer_catalog"""

STREAMING_FRESHNESS = LATEST_PROCESS_DATE

STREAMING_SENSITIVE_FILE_ALERTS = r"""
SELECT file_path, list_sort(list_distinct(list(column_name))) AS columns
FROM file_columns
WHERE (contains(column_name, 'mobile_') OR contains(column_name, 'email')
       OR contains(column_name, 'nom'))
  AND NOT coalesce(regexp_matches(
        regexp_extract(regexp_replace(file_path, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', ''),
                       '^/projects/[^/]+/data/[^/]+/(.+)$', 1), '(^|/)[_.][^/]*/'), false)
GROUP BY file_path"""

INCREMENTAL_CATALOG_REFRESH = "WITH" + DATA_FILES_CTE + """
SELECT project, dataset_path, column_name, data_type FROM footer_catalog"""

PROJECT_CATALOG = "WITH" + DATA_FILES_CTE + "," + _FLAGGED + """
SELECT project, dataset_path, ordinal, column_name, data_type, last_process_date
FROM with_dates WHERE project = 'alpha'"""

CATALOG_CSV_EXPORT = "WITH" + DATA_FILES_CTE + "," + _FLAGGED + """
SELECT project || '/' || dataset_path AS files_path, column_name, data_type,
       last_process_date AS ldm_process_date
FROM with_dates"""

CATALOG_TEXT_EXPORT = "WITH" + DATA_FILES_CTE + "," + _FLAGGED + """
SELECT '(' || project || '/' || dataset_path || ',' || column_name || ',' || data_type || ','
       || CASE WHEN is_sensitive THEN 'true' ELSE 'false' END || ')' AS line
FROM flagged"""

SENSITIVITY_REPORT_BY_PROJECT = "WITH" + DATA_FILES_CTE + "," + _FLAGGED + """
SELECT project, '(' || dataset_path || ',' || column_name || ',' || data_type || ','
       || CASE WHEN is_sensitive THEN 'true' ELSE 'false' END || ')' AS line
FROM flagged WHERE project IN (SELECT project FROM manifest_projects)"""

MANIFEST_CATALOG = "WITH" + DATA_FILES_CTE + """
SELECT project, '(' || dataset_path || ',' || column_name || ',' || data_type || ')' AS line
FROM catalog WHERE project IN (SELECT project FROM manifest_projects)"""

RESUME_LAKE_CATALOG = "WITH" + DATA_FILES_CTE + "," + _FLAGGED + """
SELECT project, dataset_path, ordinal, column_name, data_type, last_process_date,
       false AS is_error
FROM with_dates WHERE project IN (SELECT project FROM manifest_projects)
UNION ALL
SELECT DISTINCT m.project, NULL, NULL::INTEGER, NULL, NULL, NULL, true
FROM manifest_projects m
WHERE NOT EXISTS (SELECT 1 FROM q WHERE starts_with(q.np, m.root || '/'))
UNION ALL
SELECT DISTINCT d.project, d.dataset_path, NULL::INTEGER, NULL, NULL, NULL, true
FROM data_files d
WHERE d.dataset_path IS NOT NULL
  AND d.project IN (SELECT project FROM manifest_projects)
  AND NOT EXISTS (SELECT 1 FROM readable r WHERE r.file_path = d.file_path)"""

NESTED_DATASET_DISCOVERY = "WITH" + DATA_FILES_CTE + r""",
rf AS (SELECT d.project, d.dir,
              regexp_replace(d.dir, '(^|/)[^/]*=[^/]*(/[^/]*=[^/]*)*$', '') AS stripped
       FROM data_files d JOIN readable r USING (file_path)),
cands AS (
  SELECT DISTINCT project, dir AS ds FROM rf WHERE dir <> ''
  UNION
  SELECT DISTINCT project, regexp_replace(stripped, '(^|/)data$', '') FROM rf
  WHERE regexp_matches(stripped, '(^|/)data$'))
SELECT project, ds AS dataset_path, len(string_split(ds, '/'))::INTEGER AS depth
FROM cands c
WHERE ds <> '' AND NOT EXISTS (
  SELECT 1 FROM cands a WHERE a.project = c.project AND a.ds <> ''
    AND starts_with(c.ds, a.ds || '/'))"""

PROJECT_FROM_PATH = r"""
SELECT root, CASE WHEN starts_with(p, '/projects/') THEN nullif(split_part(p, '/', 3), '') END
         AS project
FROM (SELECT root, regexp_replace(trim(root), '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', '') AS p
      FROM project_roots)"""

DATASET_ROW_COUNTS = "WITH" + DATA_FILES_CTE + """
SELECT project, dataset_path, count(*) AS readable_files, sum(n)::BIGINT AS row_count
FROM (SELECT project, dataset_path, file_path, max(num_values) AS n FROM ds_footers GROUP BY ALL)
GROUP BY ALL"""

FOOTER_NULL_RATES = "WITH" + DATA_FILES_CTE + """
SELECT project, dataset_path, column_name, data_type, count(*) AS files,
       count(*) FILTER (WHERE null_count IS NULL) AS files_without_stats,
       sum(num_values) FILTER (WHERE null_count IS NOT NULL)::BIGINT AS row_count,
       sum(null_count)::BIGINT AS null_count,
       CASE WHEN coalesce(sum(num_values) FILTER (WHERE null_count IS NOT NULL), 0) = 0 THEN NULL
            ELSE printf('%.1f', 100.0 * (sum(null_count)
                 / (sum(num_values) FILTER (WHERE null_count IS NOT NULL))::DOUBLE))::DOUBLE
       END AS pct_null
FROM ds_footers GROUP BY ALL"""

SENSITIVE_ROW_EXPOSURE = "WITH" + DATA_FILES_CTE + """,
per_file AS (SELECT project, dataset_path, file_path, max(num_values) AS n
             FROM ds_footers GROUP BY ALL),
per_ds AS (SELECT f.project, f.dataset_path, sum(f.n) AS n,
                  bool_or(c.column_name IN ('mobile_', 'email', 'nom')) AS s
           FROM per_file f JOIN ds_footers c USING (project, dataset_path, file_path)
           GROUP BY ALL),
fixed AS (SELECT project, dataset_path, bool_or(s) AS s FROM per_ds GROUP BY ALL),
sized AS (SELECT project, dataset_path, sum(n) AS n FROM per_file GROUP BY ALL)
SELECT project, count(*) AS datasets, count(*) FILTER (WHERE s) AS sensitive_datasets,
       sum(n)::BIGINT AS row_count, coalesce(sum(n) FILTER (WHERE s), 0)::BIGINT AS sensitive_rows,
       CASE WHEN sum(n) = 0 THEN NULL ELSE
         printf('%.1f', 100.0 * (coalesce(sum(n) FILTER (WHERE s), 0) / sum(n)::DOUBLE))::DOUBLE
       END AS pct_sensitive_rows
FROM fixed JOIN sized USING (project, dataset_path)
GROUP BY project"""

LAKE_DELETION_LIST = "WITH" + DATA_FILES_CTE + """,
datasets AS (
  SELECT d.project, d.dataset_path, bool_or(coalesce(c.column_name IN ('mobile_', 'email', 'nom'), false)) AS personal
  FROM data_files d LEFT JOIN file_columns c USING (file_path)
  WHERE d.dataset_path IS NOT NULL GROUP BY ALL),
owned AS (
  SELECT e.file_path, e.project, s.dataset_path, s.personal, e.size_bytes,
         coalesce(try_strptime(regexp_extract(e.dir, '(^|/)ldm_process_date=([^/]*)', 2), '%Y-%m-%d')::DATE,
                  timezone('UTC', e.modified_at)::DATE) AS load_date,
         row_number() OVER (PARTITION BY e.file_path ORDER BY length(s.dataset_path) DESC) AS nearest
  FROM entries e JOIN datasets s ON e.project = s.project AND starts_with(e.rel, s.dataset_path || '/'))
SELECT file_path, project, dataset_path, load_date, size_bytes
FROM owned WHERE nearest = 1 AND personal AND load_date < DATE '2020-03-01'"""
