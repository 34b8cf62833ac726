"""Stale selection, listing statistics and pairing, upserts, and the price job."""

import datetime as dt
import os
import statistics

from support import tables_dir

from gavel import schemas
from gavel.functions.time import freshness_cutoff
from gavel.operators import pricing
from gavel.plans import jobs, reports
from gavel.sources.markup import find_listing_texts
from gavel.sources.tables import TableStore

UTC = dt.timezone.utc


def test_cutoff_is_calendar_months_at_midnight_utc():
    assert freshness_cutoff("2024-08-31", 6) == dt.datetime(2024, 2, 29, tzinfo=UTC)
    assert freshness_cutoff("2026-01-01", 6) == dt.datetime(2025, 7, 1, tzinfo=UTC)


def test_stale_boundary(spark):
    staging = spark.createDataFrame(
        [(1, 2015, None, "P", "NY", v, None, dt.date(2024, 9, 1), "bronx", 1, "u") for v in "ABCD"],
        schemas.AUCTION_LIST_STAGING,
    )
    width = len(schemas.DECODED_ATTRIBUTES)
    decoded = spark.createDataFrame(
        [(v, *([f"M{v}"] + ["x"] * (width - 1))) for v in "ABCD"], schemas.AUCTION_LIST_DECODED
    )
    aggs = spark.createDataFrame(
        [
            ("MA", "x", "x", 1, 1, 1.0, None, None, None, dt.datetime(2024, 2, 28, 23, 59, tzinfo=UTC)),
            ("MB", "x", "x", 1, 1, 1.0, None, None, None, dt.datetime(2024, 2, 29, 0, 0, tzinfo=UTC)),
            ("MC", "x", "x", 1, 1, 1.0, None, None, None, None),
        ],
        schemas.CAR_AGGREGATES,
    )
    stale = {r["make"] for r in pricing.stale_vehicles(staging, decoded, aggs, "2024-08-31").collect()}
    assert stale == {"MA", "MC", "MD"}


def _samples(spark, prices, mileages):
    return spark.createDataFrame(
        [("K", "M", "2020", dt.datetime(2024, 1, 1), prices, mileages)],
        "make string, model string, year string, scraped_at timestamp, price_texts array<string>, mileage_texts array<string>",
    )


def test_stats_and_pairs(spark):
    fields = _samples(spark, ["$10,000", "Call", "$14,000", "$12,000", "$12,000"], ["50,000 mi.", "60,000 mi.", "40,000 mi.", "45,000 mi."])
    samples = pricing.parsed_samples(fields)
    stats = pricing.sample_stats(samples).collect()[0]
    assert (stats["min_price"], stats["max_price"], stats["median_price"]) == (10000, 14000, 12000.0)
    assert (stats["min_mileage"], stats["max_mileage"], stats["median_mileage"]) == (40000, 60000, 47500.0)
    pairs = [(r["pos"], r["price"], r["mileage"]) for r in pricing.pair_observations(samples).orderBy("pos").collect()]
    assert pairs == [(0, 10000, 50000), (2, 14000, 40000), (3, 12000, 45000)]


def test_no_price_or_no_mileage(spark):
    only_mileage = pricing.sample_stats(pricing.parsed_samples(_samples(spark, ["Call"], ["1 mi."])))
    assert pricing.priced(only_mileage).count() == 0
    only_price = pricing.parsed_samples(_samples(spark, ["$5"], ["5K mi."]))
    row = pricing.sample_stats(only_price).collect()[0]
    assert row["max_price"] == 5 and row["median_mileage"] is None and row["max_mileage"] is None
    assert pricing.pair_observations(only_price).count() == 0


def test_upserts(spark):
    old = dt.datetime(2020, 1, 1, tzinfo=UTC)
    run = "2026-01-01T00:00:00+00:00"
    target = spark.createDataFrame(
        [("A", "a", "1", 1, 1, 1.0, 1, 1, 1.0, old), ("C", "c", "3", 3, 3, 3.0, 3, 3, 3.0, old)], schemas.CAR_AGGREGATES
    )
    stats = spark.createDataFrame(
        [("A", "a", "1", 9, 9, 9.0, None, None, None), ("B", "b", "2", 2, 2, 2.0, 2, 2, 2.0)],
        "make string, model string, year string, max_price bigint, min_price bigint, median_price double, max_mileage bigint, min_mileage bigint, median_mileage double",
    )
    got = {r["make"]: r for r in pricing.upsert_price_aggregates(target, stats, run).collect()}
    assert got["A"]["max_price"] == 9 and got["A"]["max_mileage"] is None
    assert got["A"]["last_updated"] == dt.datetime(2026, 1, 1)
    assert got["B"]["max_price"] == 2 and got["C"]["last_updated"] == dt.datetime(2020, 1, 1)
    stored = spark.createDataFrame([("A", "a", "1", 5, 6, old), ("A", "a", "1", 7, 8, old)], schemas.CAR_PRICES)
    pairs = spark.createDataFrame([("A", "a", "1", 0, 5, 6), ("A", "a", "1", 1, 5, 6), ("A", "a", "1", 2, 1, 2)], "make string, model string, year string, pos int, price bigint, mileage bigint")
    rows = sorted((r["price"], r["mileage"], r["last_updated"]) for r in pricing.upsert_price_observations(stored, pairs, run).collect())
    assert rows == [(1, 2, dt.datetime(2026, 1, 1)), (5, 6, dt.datetime(2026, 1, 1)), (7, 8, dt.datetime(2020, 1, 1))]


def _parse(text, strip):
    cleaned = text.strip(strip).replace(",", "")
    return int(cleaned) if cleaned and cleaned.isascii() and cleaned.isdigit() else None


def test_listing_stats_match_python(spark):
    folder = tables_dir("odd")
    pages = spark.read.parquet(f"{folder}/listing_pages.parquet").collect()
    latest = {}
    for p in pages:
        key = (p["make"], p["model"], p["year"])
        rank = (-p["scraped_at"].timestamp(), p["html"])
        if key not in latest or rank < latest[key][0]:
            latest[key] = (rank, p["html"])
    expected = {}
    for key, (_, html) in latest.items():
        prices, mileages = find_listing_texts(html)
        ps = [v for v in (_parse(t, "$") for t in prices) if v is not None]
        ms = [v for v in (_parse(t, " mi.") for t in mileages) if v is not None]
        expected[key] = (
            max(ps) if ps else None, min(ps) if ps else None, float(statistics.median(ps)) if ps else None,
            max(ms) if ms else None, min(ms) if ms else None, float(statistics.median(ms)) if ms else None,
        )
    got = {
        (r["make"], r["model"], r["year"]): (r["max_price"], r["min_price"], r["median_price"], r["max_mileage"], r["min_mileage"], r["median_mileage"])
        for r in reports.listing_stats(spark, folder).collect()
    }
    assert got == expected


def test_price_job_rerun_converges(spark, scratch):
    folder = tables_dir("sf0.01")
    store = TableStore(spark, scratch, seed_dir=folder)
    first = jobs.refresh_prices(spark, folder, store)
    aggs = {tuple(r[:3]): r for r in first.aggregates.collect()}
    assert len(aggs) == first.aggregates.count()
    prices = first.observations
    assert prices.count() == prices.dropDuplicates(schemas.OBSERVATION_KEY).count()
    again = jobs.refresh_prices(spark, folder, store)
    assert again.batch.stats.count() == 0
    assert sorted(map(tuple, again.aggregates.collect())) == sorted(map(tuple, first.aggregates.collect()))


def test_price_text_audit_matches_python(spark):
    folder = tables_dir("sf0.001")
    pages = spark.read.parquet(f"{folder}/listing_pages.parquet").collect()
    texts, page_sets, totals = {}, {}, {}
    for i, page in enumerate(pages):
        prices, mileages = find_listing_texts(page["html"])
        for field, items, strip in (("price", prices, "$"), ("mileage", mileages, " mi.")):
            for t in items:
                if _parse(t, strip) is not None:
                    kind = "numeric"
                elif any(a == "." and b.isdigit() for a, b in zip(t, t[1:])):
                    kind = "decimal"
                else:
                    kind = "other"
                texts[(field, kind)] = texts.get((field, kind), 0) + 1
                page_sets.setdefault((field, kind), set()).add(i)
                totals[field] = totals.get(field, 0) + 1
    got = {(r["field"], r["kind"]): (r["texts"], r["pages"], r["share"]) for r in reports.price_text_audit(spark, folder).collect()}
    assert got == {k: (n, len(page_sets[k]), n / totals[k[0]]) for k, n in texts.items()}


def test_partitioned_upsert_equals_whole_table_upsert(spark, scratch):
    folder = tables_dir("sf0.01")
    store = TableStore(spark, scratch, seed_dir=folder)
    result = jobs.refresh_prices(spark, folder, store)
    stored = spark.read.parquet(f"{folder}/car_prices.parquet")
    whole = pricing.upsert_price_observations(stored, result.batch.pairs, "2026-01-01T00:00:00+00:00")
    assert sorted(map(tuple, result.observations.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    assert any(name.startswith("key_hash=") for name in os.listdir(f"{scratch}/car_prices"))


def test_filtering_on_statistics_parses_each_page_once(spark, capsys):
    pages = spark.createDataFrame([], schemas.LISTING_PAGES)
    pricing.priced(pricing.sample_stats(pricing.parsed_samples(pricing.extract_listing_fields(pages)))).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
