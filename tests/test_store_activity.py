"""Active customers from stored sketches and peaks of deliveries, against counting one by one. All rows are made up."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from dropmart.operators import activity, deliveries

START = datetime(2025, 3, 1)
FIELDS = "order_id long, store_id long, user_id long, driver_id long, created_at timestamp_ntz, delivery_started_at timestamp_ntz, delivered_at timestamp_ntz, canceled_at timestamp_ntz"


@pytest.fixture(scope="module")
def headers():
    rng, rows = random.Random(11), []
    for order in range(4_000):
        created = START + timedelta(minutes=rng.randrange(40 * 1440))
        begun = created + timedelta(minutes=rng.randrange(0, 60, 5))
        ended = begun + timedelta(minutes=rng.choice([0, 5, 30, 45, 300, 2000]))
        ends = rng.choice([(ended, None), (None, ended), (ended, begun), (None, None)])
        row = (order, rng.choice([1, 1, 1, 2, None]), rng.randrange(900), rng.choice([None, *range(40)]), created, begun, *ends)
        rows.append(row)
        if order % 7 == 0:  # a second courier took over
            rows.append((*row[:3], 77, created, begun + timedelta(minutes=20), *ends))
    return rows


def test_trailing_estimates_stay_close_to_exact_counts(spark, headers, scratch):
    activity.daily_summaries(spark.createDataFrame(headers, FIELDS)).write.parquet(scratch + "/summaries")
    summaries = spark.read.schema(activity.SUMMARY_SCHEMA).parquet(scratch + "/summaries")
    known = [(row[1], row[4].date(), row[2:4]) for row in headers if row[1] is not None]
    got = {(row.store_id, row.day): row for row in activity.trailing_active(summaries).collect()}
    assert got.keys() == {key[:2] for key in known}

    def check(estimates, store, first, last):
        for position, estimate in enumerate(estimates):
            exact = len({who[position] for s, day, who in known if s == store and first <= day <= last} - {None})
            assert abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)

    for (store, day), row in got.items():
        for span in (7, 28):
            check((row[f"customers_{span}"], row[f"couriers_{span}"]), store, day - timedelta(span - 1), day)
    for row in activity.active_in_period(summaries, "2025-03-05", "2025-03-22").collect():
        check(row[1:], row.store_id, date(2025, 3, 5), date(2025, 3, 22))


def test_peaks_equal_counting_at_every_start(spark, headers):
    times = [(s, order, begun, done or off) for order, s, _, _, _, begun, done, off in headers]
    times = [row for row in times if row[0] is not None and row[3] is not None and row[3] > row[2]]
    want = {}
    for store, day in {(row[0], row[2].date()) for row in times}:
        midnight = datetime.combine(day, datetime.min.time())
        mine = [row for row in times if row[0] == store and row[2] < midnight + timedelta(1) and row[3] > midnight]
        moments = {midnight, *(row[2] for row in mine if row[2] > midnight)}
        counts = {moment: len({order for _, order, begun, end in mine if begun <= moment < end}) for moment in moments}
        peak = max(counts.values())
        want[store, day] = peak, min(moment for moment, n in counts.items() if n == peak)
    got = deliveries.store_peak_deliveries(spark.createDataFrame(headers, FIELDS)).collect()
    assert {(row.store_id, row.day): (row.peak_deliveries, row.peak_at) for row in got} == want
