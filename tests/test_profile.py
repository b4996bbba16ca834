import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeaudit.operators.profile import (
    approx_distinct_profile, display_table, measures, profile, top_values, value_frequencies)
from tests.conftest import data_dir

GOLDEN_SQL = """select 'vendor1' provider, 'email' channel, 42 source_donnee_id,
 if(id%2=0, 'hardbounce', 'unsubscribe') event,
 if(id=0, null, date_add(date'2018-01-01', int(id%1498))) event_date,
 sha2(string(id%51443), 256) email, cast(null as string) mobile_number,
 if(id%2=0, 'file01.csv', 'file000002.csv') ldm_filename, true ldm_anonymized,
 timestamp'2022-01-01 12:00:00.123' ldm_anonymized_at from range(53443)"""

# (distinct, null, pct_filled, pct_numeric, max_length, min_length) per column.
GOLDEN = {
    "provider": (1, 0, 100.0, 0.0, 7, 7),
    "channel": (1, 0, 100.0, 0.0, 5, 5),
    "source_donnee_id": (1, 0, 100.0, 100.0, 2, 2),
    "event": (2, 0, 100.0, 0.0, 11, 10),
    "event_date": (1499, 1, 100.0, 0.0, 10, 0),
    "email": (51443, 0, 100.0, 0.0, 64, 64),
    "mobile_number": (1, 53443, 0.0, 0.0, 0, 0),
    "ldm_filename": (2, 0, 100.0, 0.0, 14, 10),
    "ldm_anonymized": (1, 0, 100.0, 0.0, 4, 4),
    "ldm_anonymized_at": (1, 0, 100.0, 0.0, 23, 23),
}


def by_name(df):
    return {r["column_name"]: r for r in df.collect()}


def test_golden_profile(spark):
    rows = by_name(profile(spark.sql(GOLDEN_SQL)))
    assert set(rows) == set(GOLDEN)
    for name, (d, n, filled, num, mx, mn) in GOLDEN.items():
        r = rows[name]
        assert r["row_count"] == 53443 and r["blank_count"] == 0
        assert (r["distinct_count"], r["null_count"], r["pct_filled"], r["pct_numeric"],
                r["max_length"], r["min_length"]) == (d, n, filled, num, mx, mn), name


def test_edge_column(spark):
    # Made-up values that exercise blank, numeric and length rules.
    values = [None, None, "", " ", "\t", "\N{NO-BREAK SPACE}", "12", " 12 ", "1e3", "1f",
              "NaN", "nan", "inf", "1,5", "\N{GRINNING FACE}" * 3, "12"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    r = profile(df).first()
    assert (r["row_count"], r["distinct_count"], r["blank_count"], r["null_count"],
            r["numeric_count"], r["pct_filled"], r["pct_numeric"], r["max_length"],
            r["min_length"]) == (16, 14, 3, 2, 6, 68.8, 37.5, 6, 0)


@pytest.mark.parametrize("part,whole,expected", [
    (1, 16, 6.2), (1, 2000, 0.1), (3, 2000, 0.1), (53442, 53443, 100.0), (0, 5, 0.0)])
def test_rounding(spark, part, whole, expected):
    df = spark.range(whole).select(F.when(F.col("id") < part, "1").alias("v"))
    r = profile(df).first()
    assert r["pct_numeric"] == expected


def test_java_float_literals(spark):
    numeric = ["1e3", "1f", "2D", "NaN", "Infinity", "-Infinity", "0x1p3", "+33612345678",
               " 12 ", ".5", "5.", "-5.00", "0612345678", "1E-2d", "0X1.8P1"]
    other = ["1,5", "nan", "inf", "1_000", "0x10", "1e", "e3", "", " ", "+", "1.2.3", "12 34"]
    df = spark.createDataFrame([(v,) for v in numeric + other], "v string")
    assert profile(df).first()["numeric_count"] == len(numeric)


def test_doubles_zero_and_nan(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (float("nan"),), (None,),
                                (1.5,), (1e7,)], "x double")
    r = profile(df).first()
    assert r["distinct_count"] == 5          # 0, NaN, null, 1.5, 1.0E7
    assert r["numeric_count"] == 6
    assert r["max_length"] == 5 and r["min_length"] == 0


def test_empty_table(spark):
    df = spark.createDataFrame([], "a string, b int")
    rows = profile(df).orderBy("ordinal").collect()
    assert [r["column_name"] for r in rows] == ["a", "b"]
    for r in rows:
        assert r["row_count"] == 0 and r["distinct_count"] == 0 and r["null_count"] == 0
        assert r["pct_filled"] is None and r["max_length"] is None


def test_awkward_names_and_types(spark):
    df = spark.sql("""select 1 as `a.b`, 'x' as `with space`, 'v' as `value`, 2 as `tick``s`,
                      array(1, 2) as arr, map('k', 'v') as m, named_struct('s', 1) as st,
                      cast(1.50 as decimal(4,2)) as dec, cast('ab' as binary) as bin""")
    rows = by_name(profile(df))
    assert list(rows) == df.columns or set(rows) == set(df.columns)
    assert rows["dec"]["max_length"] == 4
    assert rows["bin"]["max_length"] == 2
    assert rows["arr"]["max_length"] == len("[1,2]")
    assert all(r["row_count"] == 1 and r["distinct_count"] == 1 for r in rows.values())


def test_nested_distinct_does_not_collide(spark):
    df = spark.createDataFrame([(["a, b"],), (["a", "b"],)], "v array<string>")
    assert profile(df).first()["distinct_count"] == 2


def test_grouped_profile_row_counts_sum(spark):
    df = spark.read.parquet(f"{data_dir('sf0.001')}/orders.parquet")
    key = df.columns[1]
    per = profile(df, keys=[key])
    totals = per.groupBy("column_name").agg(F.sum("row_count").alias("n")).collect()
    assert {r["n"] for r in totals} == {df.count()}
    assert key not in {r["column_name"] for r in totals}


def test_frequencies_sum_to_rows(spark):
    df = spark.read.parquet(f"{data_dir('sf0.001')}/customer.parquet")
    sums = value_frequencies(df).groupBy("column_name").agg(F.sum("n").alias("n")).collect()
    assert {r["n"] for r in sums} == {150}


def test_top_values_ties_and_nulls(spark):
    # Made-up column: two values tie with null at the top.
    df = spark.createDataFrame([(v,) for v in ["b", "a", None, "b", "a", None, "c"]], "v string")
    rows = top_values(df, 3).orderBy("rank").collect()
    assert [(r["value"], r["n"]) for r in rows] == [(None, 2), ("a", 2), ("b", 2)]


def test_approx_distinct_within_bounds(spark):
    df = spark.range(20000).select(
        F.col("id").alias("unique"), (F.col("id") % 37).alias("small"),
        F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id") % 50).alias("with_null"))
    rows = {r["column_name"]: r for r in approx_distinct_profile(df).collect()}
    assert abs(rows["unique"]["approx_distinct"] - 20000) <= 0.05 * 20000
    assert rows["small"]["approx_distinct"] == 37
    assert rows["with_null"]["approx_distinct"] == 41


def test_display_table_strings(spark):
    shown = display_table(profile(spark.sql(GOLDEN_SQL))).where("column_name = 'event_date'").first()
    assert shown["single_values"] == "1499"
    assert shown["percentage_of_filled"] == "100.0"
    assert shown["min_length"] == "0"


def test_plan_has_no_python_and_one_scan(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/lineitem.parquet")
    plan = profile(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert plan.count("FileScan") == 1


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from(["", " ", "1", "x", "1e3", "é", "😀"]),
                          st.text(max_size=5)), min_size=0, max_size=30),
       st.integers(min_value=1, max_value=5))
def test_profile_invariant_to_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    a = profile(df).first().asDict()
    b = profile(df.repartition(parts)).first().asDict()
    assert a == b
    n = len(values)
    assert a["row_count"] == n
    assert a["null_count"] + a["blank_count"] + a["numeric_count"] <= n
    assert a["distinct_count"] == len(set(values))
    if n:
        assert a["pct_filled"] is not None and not math.isnan(a["pct_filled"])


def test_approx_distinct_against_exact_on_contact_events(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/contact_events.parquet")
    exact = {r["column_name"]: r["distinct_count"] for r in profile(df).collect()}
    approx = {r["column_name"]: r for r in approx_distinct_profile(df).collect()}
    for name, n in exact.items():
        got = approx[name]["approx_distinct"]
        assert approx[name]["row_count"] == df.count()
        if n < 100:
            assert got == n, name
        else:
            assert abs(got - n) <= 0.05 * n, name


def test_measures_equal_the_profile_but_shuffle_no_values(spark):
    df = spark.range(1000).selectExpr("id", "cast(id % 7 as string) s", "nullif(id % 3, 0) n")
    found = measures(df)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(_ord") == plan.count("Exchange") == 1
    assert sorted(found.collect()) == sorted(profile(df).drop("distinct_count").collect())
