"""Renamed, removed and added columns between two versions of a dataset."""

from lakeaudit.operators.renames import column_changes


def test_renames_are_told_from_other_changes(spark):
    """Made-up addresses, of which half occur in both versions."""
    def version(first, last, *names):
        return spark.createDataFrame([(f"p{i}@shop.example", i * 37, "MR"[i % 2], f"0{600000000 + i}", i % 3, i)
                                      for i in range(first, last)], list(names))

    old = version(0, 200, "email", "total", "title", "phone_nr", "flag", "same")
    new = version(100, 300, "login.name", "sum", "shop", "phone_no", "state", "same")
    found = {tuple(r) for r in column_changes(old, new).collect()}
    assert found == {("email", "login.name", "renamed"), ("total", "sum", "renamed"), ("phone_nr", "phone_no", "renamed"),
                     ("title", None, "removed"), ("flag", None, "removed"), (None, "shop", "added"), (None, "state", "added")}
    assert column_changes(old, old).count() == 0
    assert {r.change for r in column_changes(old.limit(0), new.limit(0)).collect()} == {"removed", "added"}
    assert [tuple(r) for r in column_changes(old, old.drop("flag")).collect()] == [("flag", None, "removed")]
