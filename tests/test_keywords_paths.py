import pytest
from pyspark.sql import functions as F

from lakeaudit.functions import paths as P
from lakeaudit.functions.keywords import contains_keyword, equals_keyword, first_keyword

TRUTH = {
    "email": (True, True), "nom": (True, True), "mobile_": (True, True),
    "mobile_number": (False, True), "email_hash": (False, True), "prenom": (False, True),
    "nombre_unites": (False, True),
    "Email": (False, False), "mobile": (False, False), "name": (False, False),
    "telephone": (False, False), "ldm_anonymized": (False, False),
}


def test_keyword_truth_table(spark):
    df = spark.createDataFrame([(k,) for k in TRUTH], "c string")
    rows = df.select("c", equals_keyword(F.col("c")).alias("e"),
                     contains_keyword(F.col("c")).alias("s"),
                     first_keyword(F.col("c")).alias("k")).collect()
    for r in rows:
        assert (r["e"], r["s"]) == TRUTH[r["c"]], r["c"]
        if r["e"]:
            assert r["s"]
    assert {r["c"]: r["k"] for r in rows}["mobile_number"] == "mobile_"


CASES = [
    # path, project, dataset_path, path_tag, hidden
    ("hdfs://nn.test:8020/projects/alpha/data/clean/contact_events/data/ldm_process_date=2020-01-01/part-0.parquet",
     "alpha", "contact_events", "clean/contact_events", False),
    ("/projects/beta/data/clean/stock/part-1.parquet", "beta", "stock", "clean/stock", False),
    ("/projects/beta/data/clean/archive/old/data/part-1.parquet", "beta", "archive/old",
     "clean/archive", False),
    ("/projects/beta/data/clean/daily exports/part-1.parquet", "beta", "daily exports",
     "clean/daily exports", False),
    ("/projects/beta/data/clean/loose.parquet", "beta", None, "clean/loose.parquet", False),
    ("/projects/beta/data/clean/x/_temporary/0/part-1.parquet", "beta", "x/_temporary/0",
     "clean/x", True),
    ("/projects/beta/data/clean/mydata/part-1.parquet", "beta", "mydata", "clean/mydata", False),
    ("/other/place/file.parquet", None, None, None, False),
]


@pytest.mark.parametrize("path,project,dataset,tag,hidden", CASES)
def test_path_parsing(spark, path, project, dataset, tag, hidden):
    df = spark.createDataFrame([(path,)], "p string")
    rel = P.below_zone(F.col("p"))
    r = df.select(P.project_of(F.col("p")).alias("project"),
                  P.dataset_of(rel).alias("dataset"),
                  P.path_tag(F.col("p")).alias("tag"),
                  F.coalesce(P.has_hidden_dir(rel), F.lit(False)).alias("hidden")).first()
    assert (r["project"], r["tag"], r["hidden"]) == (project, tag, hidden)
    if not hidden:
        assert r["dataset"] == dataset


def test_manifest_roots(spark):
    # Made-up manifest lines, including the dirty forms a hand-kept file has.
    from lakeaudit.sources.manifest import manifest_roots, project_from_path
    lines = spark.createDataFrame([(x,) for x in [
        "hdfs://nn:8020/projects/delta/data/clean", " /projects/gamma/data/clean",
        "/projects/gamma/data/clean", "/projects/alpha/data/clean/", "", None,
        "/projects/alpha/data/raw"]], "root string")
    got = {(r["root"], r["project"]) for r in manifest_roots(lines).collect()}
    assert got == {("/projects/delta/data/clean", "delta"), ("/projects/gamma/data/clean", "gamma"),
                   ("/projects/alpha/data/clean", "alpha"), ("/projects/alpha/data/raw", "alpha")}
    labelled = [r["project"] for r in project_from_path(lines).collect()]
    assert labelled == ["delta", "gamma", "gamma", "alpha", None, None, "alpha"]
