"""Hashes in nested columns of a whole lake, and forgetting people under all their names."""

import hashlib
from collections import Counter

import pytest

from lakeaudit.operators.privacy import anonymise, personal_fields
from lakeaudit.plans.retention import anonymise_lake, erase_people


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Made-up people.
NESTED = ("id int, contact struct<email:string,`na.me`:string>, others array<struct<nom:string,age:int>>, "
          "by_role map<string,struct<email:string>>, email array<string>, emails string")
PEOPLE = [(1, ("Ann@x.test", "Ann"), [("Roe", 4), None], {"email": ("b@x.test",)}, ["c@x.test", None], "d@x.test"),
          (2, (None, None), None, None, None, None), (3, None, [], {}, [], "")]


def test_texts_are_hashed_at_any_depth(spark):
    df = spark.createDataFrame(PEOPLE, NESTED)
    assert personal_fields(df.schema) == ["contact.email", "others.nom", "by_role.email", "email"]
    once = anonymise(df)
    rows = {r["id"]: r for r in once.collect()}
    assert rows[1] == (1, (sha("ann@x.test"), "Ann"), [(sha("roe"), 4), None], {"email": (sha("b@x.test"),)},
                       [sha("c@x.test"), None], "d@x.test")
    # A null struct stays one, other than a struct of nulls.
    assert rows[2] == PEOPLE[1] and rows[3] == PEOPLE[2]
    assert anonymise(once).collect() == once.collect()


def test_a_lake_is_written_anew_with_hashes(spark, tmp_out):
    """Also columns that only some files have; folders keep their names, and the old
    lake and datasets without personal columns stay as they are."""
    lake, target = f"{tmp_out}/old", f"{tmp_out}/new"
    spark.createDataFrame([(1, "007", "x")], "id int, shop string, colour string").write.partitionBy("shop").parquet(f"{lake}/a/data")
    (spark.createDataFrame([(2, "007", "Bo"), (3, None, "Cy")], "id int, shop string, nom string")
     .write.mode("append").partitionBy("shop").parquet(f"{lake}/a/data"))
    spark.range(3).write.parquet(f"{lake}/deep/plain")
    spark.createDataFrame(PEOPLE, NESTED).write.parquet(f"{lake}/deep/people")
    assert anonymise_lake(spark, lake, target) == {
        "a/data": ["nom"], "deep/people": ["contact.email", "others.nom", "by_role.email", "email"]}
    new = spark.read.schema("id int, colour string, nom string, shop string").parquet(f"{target}/a/data")
    assert sorted(new.collect()) == [(1, "x", None, "007"), (2, None, sha("bo"), "007"), (3, None, sha("cy"), None)]
    assert spark.read.parquet(f"{lake}/deep/people").count() == spark.read.parquet(f"{target}/deep/people").count() == 3
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{target}/deep/plain")


def test_people_are_forgotten_in_every_dataset(spark, tmp_out):
    sales = spark.createDataFrame(
        [("s1", "C1", " Ann@x.test", None), ("s2", "C1", "n/a", "+33 6 00 00 00 01"), ("s2", "C1", None, None),
         ("s3", "C2", "bob@x.test", "06"), ("s4", " ", "n/a", ""), ("s5", " ", "eve@x.test", "06"), ("s6", None, None, None)],
        "id string, code_client string, email string, telephone string")
    calls = spark.createDataFrame([("c1", "0600000001"), ("c1", "0033600000001"), ("c2", "0600000002"), ("c3", None)],
                                  "id string, telephone string")
    # Nobody knows the last three; eve is known by her address alone.
    requests = spark.createDataFrame([("ANN@x.test",), ("eve@x.test",), ("new@x.test",), ("n/a",), (None,)], "email string")
    gone = erase_people({"sales": sales, "calls": calls}, requests, "id", f"{tmp_out}/left")
    assert sorted(gone.collect()) == [("calls", "c1", 2), ("sales", "s1", 1), ("sales", "s2", 2), ("sales", "s5", 1)]
    left = {name: spark.read.parquet(f"{tmp_out}/left/{name}") for name in ("sales", "calls")}
    assert Counter(r["id"] for r in left["sales"].collect()) == Counter(["s3", "s4", "s6"])
    assert sorted(r["id"] for r in left["calls"].collect()) == ["c2", "c3"]
    assert left["sales"].columns == sales.columns
    assert erase_people(left, requests, "id", f"{tmp_out}/again").count() == 0
