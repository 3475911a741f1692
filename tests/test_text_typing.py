"""Text typing: the Column form and the SQL-text form agree, and the stated examples hold."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trackline.functions.text import MISSING_TOKENS, is_violation, parse_birthday, typed_column, typed_value

samples = st.lists(
    st.one_of(
        st.sampled_from(list(MISSING_TOKENS) + ["180", "180.0", "180.7", "tall", "70,5", "-3", "+4.5e2", ".5", "7.", " 8", "a'b", "c\\d"]),
        st.text(alphabet="0123456789.-+eE ,'\\a", max_size=8),
    ),
    min_size=1,
    max_size=20,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=samples)
def test_column_and_sql_forms_agree(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    for rule in ("text", "bigint", "decimal", "number"):
        rows = df.select(typed_value(F.col("x"), rule).alias("a"), typed_column("x", rule).alias("b")).collect()
        for r in rows:
            assert r.a == r.b or (r.a != r.a and r.b != r.b), (rule, r)


def test_stated_examples(spark):
    # Made-up sheet values for the test.
    df = spark.createDataFrame([("180",), ("180.0",), ("180.7",), ("tall",), ("NA",), ("",)], "x string")
    got = [(r.b, r.v) for r in df.select(typed_column("x", "bigint").alias("b"), is_violation(F.col("x"), "bigint").alias("v")).collect()]
    assert got == [(180, False), (180, False), (None, True), (None, True), (None, False), (None, False)]
    days = spark.createDataFrame([("1994-08-09",), ("07/03/1993",), (" 3 august 1994",), ("31/02/1990",), ("soon",)], "x string")
    parsed = [str(r[0]) for r in days.select(parse_birthday("x")).collect()]
    assert parsed == ["1994-08-09", "1993-03-07", "1994-08-03", "None", "None"]
