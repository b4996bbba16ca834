"""Copies of load days in other datasets, and patterns of text columns."""

import datetime
import math

from pyspark.sql import functions as F

from lakeaudit.operators.copies import find_copies
from lakeaudit.operators.patterns import value_patterns

DAY = [datetime.date(2020, 1, d) for d in range(1, 6)]


def test_copies_match_as_multisets(spark):
    def table(*rows, schema="a string, `b.c` double, tags map<string,int>, day date"):
        return spark.createDataFrame(rows, schema)

    rows = [("x", 0.0, {"k": 1, "l": 2}, DAY[0]), ("x", 0.0, {"k": 1, "l": 2}, DAY[0]), (None, math.nan, None, DAY[1]),
            ("y", None, None, DAY[2]), ("z", 1.0, {}, DAY[3]), ("z", 1.0, {}, None)]
    one = table(*rows)
    copy = table(("x", -0.0, {"l": 2, "k": 1}, DAY[0]), rows[0], rows[2], (None, 1.0, None, DAY[2]), rows[4], rows[4], rows[5])
    turned = copy.select("day", "tags", "`b.c`", "a")
    found = find_copies({"one": one, "two": turned, "another": table(rows[2]), "typed": one.withColumn("a", one.a.cast("binary"))}, "day")
    assert found.columns == ["dataset", "copy", "day", "row_count"]
    assert {tuple(r) for r in found.collect()} == {
        ("one", "two", DAY[0], 2), ("one", "two", DAY[1], 1), ("another", "one", DAY[1], 1), ("another", "two", DAY[1], 1)}
    assert find_copies({"one": one.limit(0), "two": one}, "day").count() == 0


def test_patterns(spark):
    """Made-up addresses, numbers and texts."""
    rows = [("jo.do12@abc.fr", "06 12", "x"), ("al.x9@example.fr", "07 1", None), (None, "", None), ("Éa.b1@c.de", "a\nb", None)]
    table = spark.createDataFrame(rows * 20 + [("?", " ", None)], "`e.mail` string, t string, u string").withColumn("n", F.lit(1))
    found = {(r.column_name, r.pattern): (r.n, round(r.share, 4)) for r in value_patterns(table, 0.02).collect()}
    assert found == {("e.mail", "A{2}.X{2,4}@A{1,7}.A{2}"): (60, 0.9836), ("e.mail", None): (1, 0.0164),
                     ("t", "9{2} 9{1,2}"): (40, 0.4938), ("t", ""): (20, 0.2469), ("t", "A{1}\nA{1}"): (20, 0.2469),
                     ("t", None): (1, 0.0123), ("u", "A{1}"): (20, 1.0)}
    assert value_patterns(table.select("n")).count() == 0 and value_patterns(table.limit(0)).count() == 0
