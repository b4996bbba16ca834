import datetime
import hashlib
import json

from lakeaudit import jobs
from lakeaudit.operators.privacy import (anonymise, lake_deletion_list, singling_out_risk,
                                         )
from tests.conftest import data_dir
from tests.lake_fixture import lake

DAY = datetime.date


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_anonymised_values_match_and_a_second_run_changes_nothing(spark):
    before = datetime.datetime(2021, 1, 1)
    # Made-up addresses.
    df = spark.createDataFrame(
        [(1, " Zoé@Mail.test\t", True, before), (2, "zoé@mail.test", None, None), (3, None, True, before),
         (4, " \t", True, None), (5, "a" * 64, False, before), (6, "A" * 64, True, before)],
        "id int, email string, ldm_anonymized boolean, ldm_anonymized_at timestamp")
    once = spark.createDataFrame(anonymise(df, ["email"]).collect(), df.schema)
    rows = {r["id"]: r for r in once.collect()}
    assert rows[1]["email"] == rows[2]["email"] == sha("zoé@mail.test")
    assert [rows[i]["email"] for i in (3, 4, 5, 6)] == [None, " \t", "a" * 64, sha("a" * 64)]
    assert all(r["ldm_anonymized"] and r["ldm_anonymized_at"] for r in rows.values())
    assert [i for i, r in rows.items() if r["ldm_anonymized_at"] == before] == [3]
    assert anonymise(once, ["email"]).collect() == once.collect()


def test_deletion_list_takes_side_files_of_personal_datasets(spark):
    found = {(r["file_path"].split("/clean/")[1], r["dataset_path"], r["load_date"])
             for r in lake_deletion_list(*lake(spark), as_of="2024-01-04").collect()}
    root = "contacts/data/"
    assert found == {
        (f"{root}ldm_process_date=2021-01-01/part-0.parquet", "contacts", DAY(2021, 1, 1)),
        (f"{root}ldm_process_date=2021-01-01/.part-0.parquet.crc", "contacts", DAY(2021, 1, 1)),
        (f"{root}ldm_process_date=2021-01-03/part-0.parquet", "contacts", DAY(2021, 1, 3))}


def test_singling_out_counts_clients_not_rows(spark):
    df = spark.createDataFrame([("c1", "x", None), ("c1", "x", None), ("c2", "x", ""), ("c3", "y", ""),
                                (None, "z", "q")], "client string, b string, a string")
    got = {r[0]: tuple(r)[1:] for r in singling_out_risk(df, "client", ["b", "a"]).collect()}
    assert got == {"a": (2, 1, 1), "b": (2, 1, 1), "a,b": (3, 3, 3)}


def as_json(value):
    """The value as plain data, without the null fields of structs."""
    if hasattr(value, "asDict"):
        return {k: as_json(v) for k, v in value.asDict().items() if v is not None}
    if isinstance(value, dict):
        return {k: as_json(v) for k, v in value.items()}
    return [as_json(v) for v in value] if isinstance(value, list) else value


def test_nested_columns_are_profiled_as_json(spark):
    for scale in ("odd", "sf0.01"):
        rows = spark.read.parquet(f"{data_dir(scale)}/member_accounts.parquet").collect()
        got = {r["column_name"]: r for r in jobs.profile_nested_columns(spark, data_dir(scale)).collect()}
        assert list(got) and set(got) == {"contact", "address", "tags", "preferences", "basket"}
        for name, r in got.items():
            values = [as_json(row[name]) for row in rows]
            write = lambda v, s=False: json.dumps(v, ensure_ascii=False, separators=(",", ":"), sort_keys=s)
            sizes = [0 if v is None else len(write(v).encode("utf-16-le")) // 2 for v in values]
            assert (r["row_count"], r["null_count"]) == (len(values), values.count(None))
            assert r["distinct_count"] == len({write(v, True) for v in values})
            assert (r["max_length"], r["min_length"]) == (max(sizes), min(sizes))
            assert (r["blank_count"], r["numeric_count"], r["pct_numeric"]) == (0, 0, 0.0)
            assert r["ordinal"] == rows[0].__fields__.index(name)
