"""Forecasts of daily orders. The small headers are made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from dropmart import entrypoints
from dropmart.operators import demand

FIELDS = "order_id long, store_id long, created_at timestamp_ntz"
START = datetime(2025, 3, 3, 9)


def headers(days: int, stores: dict[int, int]) -> list[tuple]:
    """Each store gets its number of orders a day, and three times as many on Saturdays."""
    rows = []
    for at in range(days):
        moment = START + timedelta(at)
        for store, orders in stores.items():
            for _ in range(orders * (3 if moment.weekday() == 5 else 1)):
                rows.append((len(rows), store, moment))
    return rows


def forecasts(spark, rows):
    found = demand.store_demand_forecast(spark.createDataFrame(rows, FIELDS)).collect()
    assert len({(row.store_id, row.day) for row in found}) == len(found)
    return {(row.store_id, row.day): (row.orders, row.forecast) for row in found}


def test_weekly_pattern_is_forecast_for_days_past_and_to_come(spark):
    rows = headers(84, {1: 70, 2: 7})
    odd = [(None, 1, None), (5, None, START), *rows[:50]]
    found = forecasts(spark, rows + odd)
    last = (START + timedelta(83)).date()
    assert {day for _, day in found} == {last + timedelta(at) for at in range(-13, 15)}
    for (store, day), (orders, forecast) in found.items():
        want = {1: 70, 2: 7}[store] * (3 if day.weekday() == 5 else 1)
        assert orders == (want if day <= last else None)
        assert forecast == pytest.approx(want, rel=0.05)


def test_later_orders_leave_forecasts_of_past_days_alone(spark):
    rows = headers(60, {1: 3, 2: 1})
    begin = START + timedelta(60 - demand.HORIZON)
    changed = [row for row in rows if row[2] < begin or row[0] % 3 or row[2] == rows[-1][2]]
    before, after = forecasts(spark, rows), forecasts(spark, changed)
    last = rows[-1][2].date()
    assert all(before[key][1] == after[key][1] for key in before if key[1] <= last)
    assert any(before[key][1] != after[key][1] for key in before if key[1] > last)


def test_new_stores_and_short_histories(spark):
    found = forecasts(spark, [(1, 1, START), (1, 1, START), (2, 1, START), (3, 2, START - timedelta(20))])
    assert len(found) == 2 * 2 * demand.HORIZON
    assert found[1, START.date()] == (2, 0.0)
    assert found[2, START.date()][0] == 0 and found[2, START.date()][1] > 0
    assert all(forecast >= 0 for _, forecast in found.values())
    assert forecasts(spark, []) == {}


def test_forecasts_are_no_worse_than_the_mean_of_four_weeks(spark, data_dir):
    found = entrypoints.store_demand_forecast(spark, f"{data_dir}/sf0.01").collect()
    last = max(row.day for row in found if row.orders is not None)
    begin = last - timedelta(13)
    tables = f"{data_dir}/sf0.01"
    orders = demand.daily_demand(entrypoints.merge_export_orders(spark, tables)).collect()
    means: dict[int, float] = defaultdict(float)
    for row in orders:
        if begin - timedelta(28) <= row.day < begin:
            means[row.store_id] += row.orders / 28
    past = [row for row in found if row.day <= last]
    error = sum((row.forecast - row.orders) ** 2 for row in past)
    assert isinstance(last, date) and error <= 1.05 * sum((means[row.store_id] - row.orders) ** 2 for row in past)
