"""Percentiles from stored monthly summaries stay within their bound and follow new months without old observations."""

import datetime as dt
import math
import random

import pytest
from support import tables_dir

from gavel import schemas
from gavel.operators import price_levels
from gavel.plans import runs


def _month(day, back=0):
    index = day.year * 12 + day.month - 1 - back
    return dt.date(index // 12, index % 12 + 1, 1)


def _check(found, rows, months=12):
    """rows: (make, price, time). Every value is a price of the span, within 1 % of the ranks of the exact one."""
    by_month = {}
    for make, price, time in rows:
        by_month.setdefault((make, _month(time)), []).append(price)
    got = {(row["make"], row["month"]): row for row in found}
    assert got.keys() == by_month.keys() and len(found) == len(got)
    for (make, month), row in got.items():
        span = sorted(p for back in range(months) for p in by_month.get((make, _month(month, back)), []))
        assert row["n"] == len(span)
        for name, tenths in (("p10", 1), ("p50", 5), ("p90", 9)):
            exact, value = math.ceil(len(span) * tenths / 10), row[name]
            first, last = span.index(value) + 1, len(span) - span[::-1].index(value)
            assert first - len(span) / 100 <= exact <= last + len(span) / 100


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentiles_of_the_stored_observations(spark, scale):
    rows = [tuple(row) for row in spark.read.parquet(f"{tables_dir(scale)}/car_prices.parquet").select("make", "price", "last_updated").collect()]
    _check(runs.rolling_price_percentiles(spark, tables_dir(scale)).collect(), rows)


def test_a_new_month_needs_only_its_own_observations(spark, scratch):
    draw = random.Random(1)
    # The gap between March and August leaves months without observations inside a span.
    days = [dt.datetime(2024, month, day, 23, 59) for month in (1, 2, 3, 8) for day in (1, 28)]
    rows = [("A", "m", "2015", draw.randrange(10**6), i, draw.choice(days)) for i in range(400)] + [("B", "m", "2015", 5, 5, days[0])]
    folder, august = f"{scratch}/summaries", dt.date(2024, 8, 1)
    old, new = [r for r in rows if r[5].month != 8], [r for r in rows if r[5].month == 8]
    price_levels.store_summaries(spark.createDataFrame(old, schemas.CAR_PRICES), folder)
    for _ in range(2):  # adding a month again replaces it
        only_new = spark.createDataFrame(new + [("A", "m", "2015", 1, 1, dt.datetime(2024, 9, 1))], schemas.CAR_PRICES)
        price_levels.store_summaries(only_new, folder, [august])
    found = price_levels.rolling_percentiles(price_levels.read_summaries(spark, folder), 6)
    _check(found.collect(), [(r[0], r[3], r[5]) for r in rows], 6)
