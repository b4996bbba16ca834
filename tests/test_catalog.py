from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeaudit.operators import catalog, inventory
from tests.lake_fixture import A, lake


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_data_files_and_datasets(spark):
    lf, fc = lake(spark)
    files = inventory.list_parquet_files(lf)
    assert files.count() == 9   # repeats once; junk, hidden, upper-case and empty files out
    ds = rows(inventory.list_datasets(lf), "project", "dataset_path", "file_count")
    assert ds == [("alpha", "contacts", 3), ("alpha", "daily exports", 1),
                  ("alpha", "receipts", 1), ("beta", "archive/vendors", 1),
                  ("beta", "broken", 1), ("beta", "stock", 1)]


def test_discover_datasets(spark):
    lf, fc = lake(spark)
    got = {r["dataset_path"]: r for r in inventory.discover_datasets(lf, fc).collect()}
    assert got["contacts"]["wrapped"] and got["contacts"]["partitioned"]
    assert got["receipts"]["wrapped"] and not got["receipts"]["partitioned"]
    assert not got["stock"]["wrapped"]
    assert (got["broken"]["readable_files"], got["broken"]["unreadable_files"]) == (0, 1)


def test_schema_catalog_adds_partition_column_and_later_columns(spark):
    lf, fc = lake(spark)
    cat = catalog.schema_catalog(lf, fc).where(F.col("dataset_path") == "contacts")
    assert rows(cat, "column_name", "data_type", "ordinal") == [
        ("Email", "StringType", 2), ("email", "StringType", 0),
        ("ldm_process_date", "DateType", 3), ("mobile_number", "StringType", 1)]
    assert catalog.schema_catalog(lf, fc).where(F.col("dataset_path").isNull()).count() == 0


def test_freshness_rules(spark):
    lf, fc = lake(spark)
    fresh = dict(rows(catalog.latest_process_date(lf, fc), "dataset_path", "last_process_date"))
    # The 2021-01-05 file is empty, so it is not a load.
    assert fresh["contacts"] == "2021-01-03"
    assert fresh["receipts"] == "20210105"
    assert fresh["archive/vendors"] == "2022-12-31"
    assert fresh["stock"] is None and fresh["broken"] is None


def test_drift_and_changes(spark):
    lf, fc = lake(spark)
    drift = rows(catalog.schema_drift_report(lf, fc), "dataset_path", "column_name",
                 "files_with_column", "readable_files")
    assert drift == [("contacts", "Email", 1, 3)]
    changes = rows(catalog.catalog_changes_since(lf, fc, "2022-01-01 00:00:00"),
                   "dataset_path", "column_name", "change")
    assert changes == [("contacts", "Email", "added")]


def test_errors_and_junk(spark):
    lf, fc = lake(spark)
    roots = spark.createDataFrame([("/projects/alpha/data/clean",), ("/projects/zeta/data/clean",)],
                                  "root string")
    errs = rows(catalog.lake_catalog_errors(roots, lf, fc), "kind", "project")
    assert errs == [("missing_root", "zeta"), ("unreadable_file", "beta")]
    junk = dict(rows(inventory.junk_file_report(lf, fc), "file_path", "reason"))
    assert junk[f"{A}/contacts/data/_temporary/0/part-9.parquet"] == "hidden_dir"
    assert junk[f"{A}/receipts/data/part-1.PARQUET"] == "not_parquet"
    assert junk[f"{A}/daily exports/part-1.parquet"] == "empty"
    assert junk[f"{A}/notes.txt"] == "not_parquet"


def test_nested_walk(spark):
    lf, fc = lake(spark)
    got = rows(inventory.nested_dataset_discovery(lf, fc), "project", "dataset_path", "depth")
    assert ("beta", "archive/vendors", 2) in got
    assert ("alpha", "contacts", 1) in got
    assert not any(d.startswith("contacts/") for _, d, _ in got)


def test_sorted_inventory_positions(spark):
    lf, _ = lake(spark)
    got = [(r["position"], r["file_path"]) for r in
           inventory.sorted_file_inventory(lf, "alpha").orderBy("position").collect()]
    assert [p for p, _ in got] == list(range(1, len(got) + 1))
    assert [f for _, f in got] == sorted(f for _, f in got)


def test_footer_row_counts_and_null_rates(spark):
    lf, fc = lake(spark)
    counts = {r["dataset_path"]: (r["readable_files"], r["row_count"])
              for r in catalog.dataset_row_counts(lf, fc).collect()}
    assert counts["contacts"] == (3, 20)          # 10 + 10 + an empty file
    assert "broken" not in counts
    rates = {(r["dataset_path"], r["column_name"]): r
             for r in catalog.footer_null_rates(lf, fc).collect()}
    email = rates[("contacts", "email")]
    assert (email["files"], email["row_count"], email["null_count"], email["pct_null"]) == \
        (3, 20, 0, 0.0)


def test_catalog_plan_reads_metadata_few_times(spark):
    from tests.conftest import data_dir
    folder = data_dir("sf0.001")
    lf = spark.read.parquet(f"{folder}/lake_files.parquet")
    fc = spark.read.parquet(f"{folder}/file_columns.parquet")
    plan = catalog.catalog_with_freshness(lf, fc)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") <= 3
    # Path parsing stays on the listing side: no regex filter over footer rows.
    lines = plan.splitlines()
    at = [i for i, line in enumerate(lines) if "FileScan" in line and "file_columns" in line]
    assert at
    for i in at:
        assert "regexp" not in lines[i] and "regexp" not in lines[i - 1]


_segment = st.text(alphabet="abcXYZ09 _.-éß=", min_size=1, max_size=6).filter(
    lambda s: not s.startswith(("_", ".")) and "=" not in s[:1])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(_segment, _segment), min_size=1, max_size=40, unique=True))
def test_sorted_inventory_matches_python_sort(spark, parts):
    # Made-up listing of one project with arbitrary directory and file names.
    rows = [(f"/projects/p/data/clean/{d}/{f}.parquet", 1, None) for d, f in parts]
    lf = spark.createDataFrame(rows, "file_path string, size_bytes bigint, modified_at timestamp")
    got = [(r["position"], r["file_path"]) for r in
           inventory.sorted_file_inventory(lf, "p").collect()]
    want = sorted({p for p, _, _ in rows})
    assert sorted(got) == list(enumerate(want, start=1))


def _walk(files):
    """Brute force: walk directories from the root as the catalog describes."""
    dirs = {tuple(f.split("/")[:-1]) for f in files}
    def is_dataset(d):
        direct = d in dirs
        data = [x for x in dirs if x[:len(d) + 1] == d + ("data",)
                and all("=" in s for s in x[len(d) + 1:])]
        return direct or bool(data)
    children = {x[:k] for x in dirs for k in range(1, len(x) + 1)}
    out, stack = set(), [c for c in children if len(c) == 1]
    while stack:
        d = stack.pop()
        if is_dataset(d):
            out.add(("/".join(d), len(d)))
        else:
            stack.extend(c for c in children if len(c) == len(d) + 1 and c[:len(d)] == d)
    return out


_dir = st.sampled_from(["a", "b", "data", "k=1", "k=2", "x"])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(_dir, min_size=0, max_size=4), min_size=1, max_size=12))
def test_nested_walk_matches_brute_force(spark, trees):
    files = sorted({"/".join(t + ["f.parquet"]) for t in trees})
    rows = [(f"/projects/p/data/clean/{f}", 1, None) for f in files]
    lf = spark.createDataFrame(rows, "file_path string, size_bytes bigint, modified_at timestamp")
    fc = spark.createDataFrame([(p, 0, "c", "StringType", True, 1, 0, None, None)
                                for p, _, _ in rows],
                               "file_path string, ordinal int, column_name string, data_type string, "
                               "nullable boolean, num_values bigint, null_count bigint, "
                               "min_value string, max_value string")
    got = {(r["dataset_path"], r["depth"])
           for r in inventory.nested_dataset_discovery(lf, fc).collect()}
    assert got == _walk(files)
