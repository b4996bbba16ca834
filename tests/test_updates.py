"""Stored and streamed results against values written by hand."""

import datetime

from lakeaudit import jobs
from lakeaudit.operators.catalog import schema_catalog

BASE = "hdfs://nn/projects/{}/data/clean/"


def lake(spark, project, files):
    """``files``: path, day of change in January 2022, column names."""
    root = BASE.format(project)
    listing = spark.createDataFrame(
        [(root + p, 10, datetime.datetime(2022, 1, day)) for p, day, _ in files],
        "file_path string, size_bytes bigint, modified_at timestamp")
    footers = spark.createDataFrame(
        [(root + p, i, c, "StringType", True, 1, 0, None, None)
         for p, _, columns in files for i, c in enumerate(columns)],
        "file_path string, ordinal int, column_name string, data_type string, nullable boolean, "
        "num_values bigint, null_count bigint, min_value string, max_value string")
    return listing, footers


def test_partition_column_follows_the_largest_ordinal(spark):
    day = "d/data/ldm_process_date=2022-01-0{}/p.parquet"
    listing, footers = lake(spark, "a", [(day.format(1), 1, ["x", "y"]), (day.format(2), 2, ["x", "z", "y"])])
    found = {r.column_name: r.ordinal for r in schema_catalog(listing, footers).collect()}
    assert found == {"x": 0, "y": 1, "z": 1, "ldm_process_date": 3}


def test_streams_and_quarantine_read_tables_of_many_files(spark, tmp_out):
    columns = ("provider string, channel string, source_donnee_id int, event string, event_date date, "
               "email string, ldm_process_date date")
    day = datetime.date(2022, 1, 1)
    rows = [("v", "email", i, "open", day, "a" * 64, day) for i in range(9)]
    spark.createDataFrame(rows, columns).repartition(3).write.parquet(tmp_out + "/contact_events.parquet")
    streamed = jobs.streaming_profile_contact_events(spark, tmp_out).collect()
    assert {r.row_count for r in streamed} == {9}
    assert jobs.unhashed_email_quarantine(spark, tmp_out).count() == 0
