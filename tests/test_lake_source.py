"""Listing every file of a lake from storage, and what of it is due for deletion."""

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeaudit.plans.retention import storage_deletion_list
from lakeaudit.sources.lake_source import LakeFilesReader


def put(path, text="x"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


@pytest.mark.parametrize("tasks", [1, 3, 200])
def test_lists_what_lies_on_disk(tmp_path, tasks):
    names = {"a.txt", "_SUCCESS", "d é/.hidden/_x/1+1.parquet", "d é/2.parquet", "e/f/g/h/3", "e/f/.3.crc"}
    for name in names:
        put(tmp_path / name, name)
    (tmp_path / "empty").mkdir()
    reader = LakeFilesReader([str(tmp_path), str(tmp_path)], tasks)
    rows = [r for part in reader.partitions() for batch in reader.read(part) for r in batch.to_pylist()]
    assert sorted(r["file_path"] for r in rows) == sorted(f"file:{tmp_path}/{n}" for n in names)
    assert all(r["size_bytes"] == len(r["file_path"].split(f"{tmp_path}/")[1].encode()) for r in rows)


def test_leftovers_are_due_for_deletion(spark, tmp_path):
    """Made-up addresses in a dataset with a leftover of a broken write."""
    clean = tmp_path / "projects/crm/data/clean"

    def write(name, column):
        (clean / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table({column: ["a@b", "c@d"]}), clean / name)

    write("events/data/ldm_process_date=2019-01-01/1.parquet", "email")
    write("events/data/ldm_process_date=2020-03-01/1.parquet", "email")
    write("events/data/_temporary/0/ldm_process_date=2019-01-02/2.parquet", "email")
    put(clean / "events/data/ldm_process_date=2019-01-03/.3.parquet.crc")
    write("sales/data/ldm_process_date=2019-01-01/1.parquet", "amount")
    found = storage_deletion_list(spark, [str(clean)], "2023-03-01").collect()
    day = datetime.date
    assert {(r.directory, r.load_date, r.files, r.row_count) for r in found} == {
        ("events/data/ldm_process_date=2019-01-01", day(2019, 1, 1), 1, 2),
        ("events/data/_temporary/0/ldm_process_date=2019-01-02", day(2019, 1, 2), 1, 2),
        ("events/data/ldm_process_date=2019-01-03", day(2019, 1, 3), 1, 0)}
