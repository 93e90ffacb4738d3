"""Calendar helpers, shaping steps and file sources."""

import datetime as dt
import os

import pytest

from capcast.operators import calendar, shaping
from capcast.operators.features import fill_calendar

D = dt.date


def test_future_days_and_months(spark):
    df = spark.createDataFrame([(1, D(2024, 2, 28)), (2, D(2024, 12, 15))], "k long, date date")
    days = {(r.k, r.step): r.date for r in calendar.future_days(df, ["k"], 2).collect()}
    assert days[(1, 1)] == D(2024, 2, 29) and days[(1, 2)] == D(2024, 3, 1)
    months = {(r.k, r.step): r.date for r in calendar.future_months(df, ["k"], 2).collect()}
    assert months[(2, 1)] == D(2025, 1, 1) and months[(2, 2)] == D(2025, 2, 1)
    with pytest.raises(ValueError):
        calendar.future_days(df, ["k"], 0)


def test_calendar_parts_and_month_start(spark):
    df = spark.createDataFrame([(D(2024, 7, 19),)], "date date")
    r = calendar.month_start(calendar.calendar_parts(df)).first()
    assert (r.year, r.month, r.month_start) == (2024, 7, D(2024, 7, 1))


def test_fill_modes(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 1), 5.0), (1, D(2024, 1, 3), 7.0)], "k long, usage_date date, y double")
    for fill, mid in (("last", 5.0), ("zero", 0.0), ("null", None)):
        rows = sorted(fill_calendar(df, ["k"], "y", fill=fill).collect(), key=lambda r: r.usage_date)
        assert [r.y for r in rows] == [5.0, mid, 7.0]


def test_shaping_steps(spark):
    gold = spark.createDataFrame([("East", " compute ", D(2024, 1, 1), 10.0), ("West", "Storage", D(2024, 1, 1), 3.0)],
                                 "region string, service string, usage_date date, demand_actual double")
    s = shaping.select_series(shaping.filter_series(gold, service="compute"), ["region"], "usage_date", "demand_actual")
    assert [tuple(r) for r in s.collect()] == [("East", D(2024, 1, 1), 10.0)]
    pred = spark.createDataFrame([("East", "MA_7", D(2024, 1, 1), 12.0)], "region string, model string, date date, yhat double")
    pair = shaping.actual_vs_predicted(s, pred, ["region"]).first()
    assert (pair.y, pair.yhat) == (10.0, 12.0)
    wide = spark.createDataFrame([("East", 1.0, None)], "region string, ARIMA double, Prophet double")
    long = sorted((r.model, r.mape) for r in shaping.comparison_long(wide, ["region"]).collect())
    assert long == [("ARIMA", 1.0), ("Prophet", None)]
    assert shaping.row_counts(gold, ["region"]).count() == 2
    assert [r.region for r in shaping.preview(gold, ["region"], 1).collect()] == ["East"]
