"""Cases that are easily missed: numeric project names, missing days, line breaks,
close times, empty tables and stores that Spark doesn't know."""

import datetime

import pytest

from lakeaudit.operators.catalog import schema_catalog
from lakeaudit.operators.privacy import singling_out_risk
from lakeaudit.operators.profile import profile

LISTING = "file_path string, size_bytes bigint, modified_at timestamp"
FOOTERS = ("file_path string, ordinal int, column_name string, data_type string, nullable boolean, num_values bigint, "
           "null_count bigint, min_value string, max_value string")
NOW = datetime.datetime(2022, 1, 1)


def path(project, rest):
    return f"hdfs://nn:8020/projects/{project}/data/clean/{rest}"


def tables(spark, *files):
    """Listing and footers of files given as (path, column names)."""
    return (spark.createDataFrame([(p, 10, NOW) for p, _ in files], LISTING),
            spark.createDataFrame([(p, i, c, "StringType", True, 5, 0, None, None)
                                   for p, columns in files for i, c in enumerate(columns)], FOOTERS))


def test_a_missing_load_date_is_a_date(spark):
    found = schema_catalog(*tables(spark, (path("a", "d/data/ldm_process_date=__HIVE_DEFAULT_PARTITION__/1.parquet"), ["x"])))
    assert {(r.column_name, r.data_type) for r in found.collect()} == {("x", "StringType"), ("ldm_process_date", "DateType")}


def test_nested_times_differ_by_a_microsecond(spark):
    times = [datetime.datetime(2020, 1, 1, 0, 0, 0, n) for n in (1, 2)]
    table = spark.createDataFrame([((t,),) for t in times], "s struct<t:timestamp>")
    assert profile(table).first().distinct_count == 2


def test_every_set_of_columns_has_a_risk(spark):
    table = spark.createDataFrame([], "who string, a int, b int")
    assert {tuple(r) for r in singling_out_risk(table, "who", ["b", "a"]).collect()} == {
        ("a", 0, 0, 0), ("b", 0, 0, 0), ("a,b", 0, 0, 0)}
