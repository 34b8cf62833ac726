"""Reports against rows worked out by hand, on made-up inputs spread over several partitions."""

import datetime as dt

import pytest

from gavel import schemas
from gavel.operators import auctions, observations, pricing

D = dt.date


def _staging(spark, rows):
    full = [(1, 2015, None, "P", "NY", vin, holder, day, "bronx", 1, url) for vin, holder, day, url in rows]
    return spark.createDataFrame(full, schemas.AUCTION_LIST_STAGING).repartition(5)


def _decoded(spark, vins):
    rest = ["x"] * (len(schemas.DECODED_ATTRIBUTES) - 3)
    return spark.createDataFrame([(v, make, "m", "2015", *rest) for v, make in vins.items()], schemas.AUCTION_LIST_DECODED)


def _prices(spark, rows):
    return spark.createDataFrame([(m, "m", "2015", p, mi, at) for m, p, mi, at in rows], schemas.CAR_PRICES).repartition(7)


def test_lienholders_whose_vehicles_return(spark):
    staging = _staging(spark, [
        ("V1", " bank  one", D(2024, 1, 1), "a"), ("V1", "BANK ONE", D(2024, 1, 1), "b"), ("V1", None, D(2024, 2, 1), "c"),
        ("V1", "Two", D(2024, 3, 1), "d"), ("V2", "Bank One", D(2024, 1, 1), "a"), ("V2", "Bank One", D(2024, 5, 1), "e"),
        ("V3", "Bank One", D(2024, 1, 1), "a"), ("V4", " ", D(2024, 1, 1), "a"), ("V4", "", D(2024, 2, 1), "c"),
    ])
    assert [tuple(r) for r in auctions.lienholder_vin_overlap(staging).collect()] == [("BANK ONE", 3, 2, 1, 3)]


def test_intervals_between_auctions(spark):
    rows = [("V", None, D(2024, 1, 1), "a"), ("V", None, D(2024, 1, 1), "a"), ("V", None, D(2024, 1, 1), "b"), ("V", None, D(2024, 1, 31), "c")]
    got = sorted((r["url"], r["prev_auction_date"], r["gap_days"]) for r in auctions.relist_intervals(_staging(spark, rows)).collect())
    assert got == [("a", None, None), ("b", None, None), ("c", D(2024, 1, 1), 30)]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_price_in_the_months_before_an_auction(spark, broadcast_rows):
    staging = _staging(spark, [("V1", None, D(2026, 2, 1), "a"), ("V2", None, D(2026, 2, 1), "a"), ("V1", None, D(2025, 12, 1), "b")])
    at = dt.datetime
    prices = _prices(spark, [
        ("A", 100, 1, at(2025, 7, 31, 23, 59)), ("A", 200, 1, at(2025, 8, 1)), ("A", 200, 2, at(2025, 8, 1)),
        ("A", 300, 1, at(2026, 1, 31, 23, 59)), ("A", 500, 3, at(2025, 9, 1)), ("A", 900, 1, at(2026, 2, 1)),
    ])
    report = auctions.price_at_auction(staging, _decoded(spark, {"V1": "A", "V2": "B"}), prices, "2026-01-01", broadcast_rows=broadcast_rows)
    assert sorted((r["vin"], r["n"], r["median_price"]) for r in report.collect()) == [("V1", 4, 250.0), ("V2", 0, None)]


def test_value_of_an_auction(spark):
    staging = _staging(spark, [("V1", None, D(2026, 1, 1), "a"), ("V2", None, D(2026, 1, 1), "a"), ("V1", None, D(2025, 12, 31), "b")])
    stored = [("A", "m", "2015", 9, 1, 5.5, None, None, None, None)]
    report = auctions.auction_value_estimate(
        staging, _decoded(spark, {"V1": "A", "V2": "B"}), spark.createDataFrame(stored, schemas.CAR_AGGREGATES), "2026-01-01"
    )
    assert [(r["lots"], r["priced_lots"], r["est_value"]) for r in report.collect()] == [(2, 1, 5.5)]


def test_price_by_mileage(spark):
    at = dt.datetime(2025, 1, 1)
    line = [("A", 20_000 - 2 * miles, miles, at) for miles in range(100, 1100, 100)]
    flat = [("B", 7_777, miles, at) for miles in range(100, 1100, 100)]
    got = {r["make"]: r for r in observations.mileage_price_slope(_prices(spark, line + flat)).collect()}
    slope = next(c for c in got["A"].asDict() if "slope" in c)
    assert got["A"][slope] == pytest.approx(-2) and got["A"]["r2"] == pytest.approx(1)
    assert got["B"][slope] == pytest.approx(0, abs=1e-9) and got["B"]["r2"] is None


def _page(*prices):
    return "".join(f'<div class="badge__label label--price">{p}</div>' for p in prices)


def test_latest_page_and_history(spark):
    t = [dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 9), dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2)]
    rows = [("A", "m", "1", t[0], _page("$1")), ("A", "m", "1", t[0], _page("$1")), ("A", "m", "1", t[1], _page("$3", "$5")),
            ("A", "m", "1", t[2], _page("$7")), ("A", "m", "1", t[2], _page("$8")), ("A", "m", "1", t[3], _page("Call"))]
    pages = spark.createDataFrame(rows, schemas.LISTING_PAGES).repartition(6)
    history = pricing.price_history(pages).orderBy("valid_from").collect()
    assert [(r["valid_from"], r["valid_to"], r["median_price"]) for r in history] == [(t[0], t[1], 1.0), (t[1], t[2], 4.0), (t[2], None, 7.0)]
    assert [r["html"] for r in pricing.latest_pages(pages).collect()] == [_page("Call")]
    before = pricing.latest_pages(pages.filter(pages["scraped_at"] < t[3]))
    assert [r["html"] for r in before.collect()] == [_page("$7")]
