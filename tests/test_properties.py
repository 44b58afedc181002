"""Properties of cleaning and summaries over generated register rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from registerkit.operators import register, summaries
from tests.edge_rows import edge_frame

number_text = st.one_of(
    st.none(),
    st.sampled_from(["", " ", "—", "NaN", "0", "-5", "1 970", "1969.9", "2 661,10", "1,234.56", "9999", "1e3"]),
    st.integers(min_value=1700, max_value=2100).map(str),
    st.floats(min_value=-1e6, max_value=1e7, allow_nan=False).map(lambda x: f"{x:.2f}"),
)
text = st.one_of(st.none(), st.sampled_from(["", "  ", "Север", " Юг ", "ЮГ", "Бор", "Мирный "]))
row = st.tuples(
    st.one_of(st.none(), st.integers(min_value=1, max_value=40).map(str), st.just("abc")),
    number_text, number_text, number_text, number_text, number_text,
    text, text, text, text, number_text, text,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(row, min_size=1, max_size=40))
def test_cleaning_keeps_rows_and_histogram_sums(spark, rows):
    raw = edge_frame(spark, rows)
    clean = register.clean_distinct(raw)
    assert clean.count() == len(rows)
    valid_years = clean.where(F.col("maintenance_year").isNotNull()).count()
    hist = summaries.histogram(clean).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    assert hist == valid_years
    assert clean.where(~F.col("maintenance_year").between(1800, 2025)).count() == 0


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(row, min_size=1, max_size=40), st.integers(min_value=1, max_value=7))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    raw = edge_frame(spark, rows)
    a = summaries.group_extremes(register.clean_distinct(raw))
    b = summaries.group_extremes(register.clean_distinct(raw.repartition(parts)))

    def norm(df):
        return sorted(str(tuple("nan" if x != x else x for x in r)) for r in df.collect())

    assert norm(a) == norm(b)
