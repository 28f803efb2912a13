"""Property checks of the calendar and decimal helpers against plain Python."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripstar.functions.calendar import week_of_year_mode1
from tripstar.functions.numeric import rounded_mean


def week_mode1(d: date) -> int:
    """Monday-first weeks, week 1 the first with four days in the year, 0 before, 53 after."""
    iso_year, iso_week, _ = d.isocalendar()
    if iso_year < d.year:
        return 0
    if iso_year > d.year:
        return 53
    return iso_week


def test_week_number_every_day_1990_to_2040(spark):
    start, days = date(1990, 1, 1), (date(2040, 12, 31) - date(1990, 1, 1)).days + 1
    got = {
        r["d"]: r["w"]
        for r in spark.range(days)
        .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
        .select("d", week_of_year_mode1(F.col("d")).alias("w"))
        .collect()
    }
    for i in range(days):
        d = start + timedelta(days=i)
        assert got[d] == week_mode1(d), d


@settings(max_examples=25, deadline=None)
@given(
    cents=st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=40),
    scale=st.sampled_from([2, 4, 6]),
)
def test_rounded_mean_is_exact(spark, cents, scale):
    total = Decimal(sum(cents)) / 100
    n = len(cents)
    expected = (total / n).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    row = spark.createDataFrame([(total, n)], "s decimal(38,2), n long").select(
        rounded_mean("s", "n", scale).alias("m")
    ).first()
    assert row["m"] == expected
