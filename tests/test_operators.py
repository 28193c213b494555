"""Generic operators and column functions on small made-up rows, including failing checks."""

import datetime as dt

from pyspark.sql import functions as F

from carelake.functions import normalize_code, npi_is_valid, parse_packed_date
from carelake.operators import quality
from carelake.operators.relational import (
    filter_required,
    group_collapse,
    latest_per_key,
    project_rename,
    stack_aggregates,
    union_periods,
)
from carelake.sources.snapshots import snapshot_frame


def test_checks_fail_on_dirty_rows(spark):
    # Made-up rows with a NULL key, a repeated key, a value outside the list and a negative gap.
    df = spark.createDataFrame(
        [("a", 1, "M", 3), ("a", 1, "X", -1), (None, 2, None, None), ("b", None, "F", 0)],
        "id string, yr int, sex string, gap int")
    assert quality.check_not_null(df, "id").count() == 1
    assert quality.check_unique(df, "id").collect()[0]["count"] == 2
    assert quality.check_unique_combination(df, ["id", "yr"]).count() == 1
    assert [r.sex for r in quality.check_accepted_values(df, "sex", ["M", "F"]).collect()] == ["X"]
    assert quality.check_accepted_range(df, "gap", lo=0).count() == 1
    checks = [quality.Check("t", "not_null", ("id",)), quality.Check("t", "unique", ("id",)),
              quality.Check("t", "unique_combination", ("id", "yr")),
              quality.Check("t", "accepted_values", ("sex",), values=("M", "F")),
              quality.Check("t", "accepted_range", ("gap",), lo=0)]
    got = [(r.check, r.failures, r.passed) for r in quality.evaluate_checks({"t": df}, checks).collect()]
    assert got == [("not_null", 1, False), ("unique", 1, False), ("unique_combination", 1, False),
                   ("accepted_values", 1, False), ("accepted_range", 1, False)]
    clean = df.where("id = 'b'")
    assert all(r.passed for r in quality.evaluate_checks({"t": clean}, checks[1:2]).collect())


def test_relational_operators(spark):
    a = spark.createDataFrame([("x", 5), ("y", 6)], "ID string, V int")
    b = spark.createDataFrame([("x", 7)], "ID string, V int")
    stacked = union_periods({2008: a, 2009: b})
    assert stacked.columns == ["ID", "calendar_year", "V"]
    assert sorted(map(tuple, stacked.collect())) == [("x", 2008, 5), ("x", 2009, 7), ("y", 2008, 6)]
    renamed = project_rename(stacked, [("ID", "member"), ("V", "value")])
    assert renamed.columns == ["member", "value"]
    assert filter_required(renamed.union(spark.createDataFrame([(None, 1)], renamed.schema)),
                           ["member"]).count() == 3
    latest = latest_per_key(stacked, ["ID"], [F.col("calendar_year").desc()])
    assert sorted((r.ID, r.V) for r in latest.collect()) == [("x", 7), ("y", 6)]
    collapsed = group_collapse(stacked, ["ID"], [("lo", "min", "V"), ("hi", "max", "V"),
                                                 ("tot", "sum", "V"), ("n", "count", "*")])
    assert sorted(map(tuple, collapsed.collect())) == [("x", 5, 7, 12, 2), ("y", 6, 6, 6, 1)]
    wide = spark.createDataFrame([(1, 2, 3, 4)], "a1 int, r1 int, a2 int, r2 int")
    long = stack_aggregates(wide, "label", [("one", ("a1", "r1")), ("two", ("a2", "r2"))], ("n", "k"))
    assert [tuple(r) for r in long.collect()] == [("one", 1, 2), ("two", 3, 4)]


def test_column_functions(spark):
    df = spark.createDataFrame(
        [(20080229,), (20090229,), (2008011,), (20081301,), (20080100,), (-2008010,), (None,), (20101231,)],
        "d int")
    got = [r.x for r in df.select(parse_packed_date("d").alias("x")).collect()]
    assert got == [dt.date(2008, 2, 29), None, None, None, None, None, None, dt.date(2010, 12, 31)]
    codes = spark.createDataFrame([("428.0",), (" v5789 ",), (" . ",), (None,)], "c string")
    assert [r.x for r in codes.select(normalize_code("c").alias("x")).collect()] == ["4280", "V5789", None, None]
    # Made-up physician numbers: the first passes the check digit rule, the others do not.
    npis = spark.createDataFrame([("1234567893",), ("1234567890",), ("123456789",), (" 234567893",), (None,)],
                                 "n string")
    assert [r.x for r in npis.select(npi_is_valid("n").alias("x")).collect()] == [True, False, False, False,
                                                                                  False]


def test_snapshot_formatting(spark):
    df = spark.createDataFrame([(66705.0, 9.934216049, None, dt.date(2008, 1, 1), "a")],
                               "total double, rate double, missing double, month date, label string")
    row = snapshot_frame(df).first()
    assert list(row.asDict()) == ["TOTAL", "RATE", "MISSING", "MONTH", "LABEL"]
    assert (row.TOTAL, row.RATE, row.MISSING, row.MONTH) == ("66705.0", "9.934216", None, "2008-01-01")
