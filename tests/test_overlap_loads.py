"""Personal data under other names, and profiles kept up to date load by load."""

import math

import pytest

from lakeaudit.operators.overlap import hidden_personal_columns
from lakeaudit.operators.profile import profile


def test_renamed_addresses_are_found(spark):
    """Made-up addresses: four distinct ones, three of which are also elsewhere."""
    known = spark.createDataFrame([("A@b ", 1, "x"), ("c@d", 2, "x"), ("e@f", 3, None), ("e@f", 3, "y")],
                                  "email string, n int, `odd.name` string")
    other = spark.createDataFrame([("a@b", " "), ("\tc@d", None), ("E@F", ""), ("g@h", "\t"), ("g@h", "")],
                                  "ref string, `odd.name` string")
    found = hidden_personal_columns({"known": known, "other": other, "numbers": known.select("n")})
    assert [tuple(r) for r in found.collect()] == [("other", "ref", "known", "email", 0.75)]
    assert hidden_personal_columns({"known": known}).count() == 0
    assert hidden_personal_columns({"numbers": known.select("n")}).count() == 0
    assert hidden_personal_columns({"known": known.limit(0), "other": other}).count() == 0


@pytest.mark.parametrize("share", [0.55, 0.9])
def test_sampled_share_is_close_to_the_exact_one(spark, share):
    n = 40_000
    known = spark.range(200_000).selectExpr("sha2(cast(id as string), 256) as email")
    other = spark.range(n).selectExpr(f"sha2(cast(if(id < {int(n * share)}, id, -id) as string), 256) as ref")
    (row,) = hidden_personal_columns({"known": known, "other": other}, sample=5_000).collect()
    assert math.isclose(row.share, share, rel_tol=0.05)
