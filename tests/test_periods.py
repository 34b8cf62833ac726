"""Lookups by time, overlapping periods, name variants and best offers against plain versions that compare all rows."""

import datetime as dt
import random

import pytest
from support import assert_same_rows, duckdb_rows, rows_of, tables_dir

from gavel import schemas
from gavel.operators import names, observations
from gavel.operators.periods import latest_before, overlapping
from gavel.plans import reports

START = dt.datetime(2023, 1, 1)


def _times(draw, count, days=700):
    return [START + dt.timedelta(hours=draw.randrange(days * 24)) for _ in range(count)]


def test_latest_fact_equals_a_search_through_all(spark):
    draw = random.Random(1)
    # "hot" holds most rows; "old" has only facts long before its events; "none" has none.
    facts = [("hot", t, i) for i, t in enumerate(_times(draw, 400))] + [("old", START, -1), (None, START, -2), ("hot", START, 1000), ("hot", START, 999)]
    events = [("hot", t, i) for i, t in enumerate(_times(draw, 600))] + [("old", START + dt.timedelta(600), 0), ("none", START, 0), (None, START, 0)]
    events += [("hot", facts[5][1], 700), ("hot", START, 701)]
    found = latest_before(
        spark.createDataFrame(events, "k string, at timestamp, event int").repartition(5),
        spark.createDataFrame(facts, "k string, since timestamp, fact int").repartition(5),
        ["k"], "at", "since",
    )
    got = {(r["k"], r["event"]): r["latest"] and (r["latest"]["since"], r["latest"]["fact"]) for r in found.collect()}
    assert got == {(k, e): max(((s, f) for key, s, f in facts if key is not None and key == k and s <= at), default=None) for k, at, e in events}


def test_overlaps_equal_all_pairs_and_need_no_nested_loop(spark):
    draw = random.Random(2)

    def periods(count, running):
        out = []
        for i in range(count):
            a, b = sorted(_times(draw, 2))
            out.append((draw.choice("xyz"), a, None if running and i % 9 == 0 else b, i))
        return out

    left, right = periods(150, False), periods(150, True)
    right += [(k, b, b + dt.timedelta(1), 1000 + i) for i, (k, _, b, _) in enumerate(left[:20])]  # touch only at an end
    found = overlapping(
        spark.createDataFrame(left, "k string, a timestamp, b timestamp, l int"),
        spark.createDataFrame(right, "k string, c timestamp, d timestamp, r int"),
        ["k"], ("a", "b"), ("c", "d"),
    )
    expected = [(l, r) for k, a, b, l in left for key, c, d, r in right if k == key and a < b and c < b and (d is None or d > a) and c != d]
    assert sorted((r["l"], r["r"]) for r in found.collect()) == sorted(expected)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


AT_AUCTION = """
    SELECT l.vin, auction_date, c.make, c.model, c.year, valid_from, min_price, median_price, max_price, median_mileage
    FROM lots l JOIN cars c USING (vin) LEFT JOIN history h
    ON c.make = h.make AND c.model = h.model AND c.year = h.year AND valid_from <= auction_date AND (valid_to IS NULL OR valid_to > auction_date)"""
BETWEEN_AUCTIONS = """
    WITH i AS (SELECT vin, auction_date AS from_date, lead(auction_date) OVER (PARTITION BY vin ORDER BY auction_date) AS to_date FROM lots)
    SELECT i.vin, from_date, to_date, c.make, c.model, c.year, valid_from, valid_to, median_price FROM i JOIN cars c USING (vin) JOIN history h
    ON c.make = h.make AND c.model = h.model AND c.year = h.year AND valid_from < to_date AND (valid_to IS NULL OR valid_to > from_date)"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_values_at_and_between_auctions_equal_sql(spark, scratch, scale):
    folder = tables_dir(scale)
    reports.price_history(spark, folder).write.parquet(f"{scratch}/history")
    views = f"""
        WITH history AS (SELECT * REPLACE (valid_from::TIMESTAMP AS valid_from, valid_to::TIMESTAMP AS valid_to) FROM read_parquet('{scratch}/history/*.parquet')),
        lots AS (SELECT DISTINCT vin, auction_date FROM auction_list_staging),
        cars AS (SELECT DISTINCT vin, make, model, model_year AS year FROM auction_list_decoded)
        SELECT * FROM """
    for report, statement in ((reports.lot_value_at_auction, AT_AUCTION), (reports.value_between_auctions, BETWEEN_AUCTIONS)):
        got = report(spark, folder)
        rows = rows_of(got.toPandas(), got.columns)
        assert len(rows) > 10
        assert_same_rows(rows, rows_of(duckdb_rows(folder, f"{views} ({statement})"), got.columns))


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("block", [3, 1000])
def test_misspellings_equal_all_pairs(spark, monkeypatch, block):
    # Small blocks split common endings such as " BANK" over several tasks.
    monkeypatch.setattr(names, "NAMES_PER_BLOCK", block)
    draw = random.Random(3)
    spelled = {"ABCD", "ABCE", "ABCDE", "ABXDE", "A", "É BANK", "E BANK", "🚗 BANK"}
    for _ in range(40):
        name = "".join(draw.choices("ABE", k=draw.randrange(2, 25))) + draw.choice([" BANK", " LLC", ""])
        for _ in range(4):
            spelled.add(name)
            at = draw.randrange(len(name) + 1)
            name = name[:at] + draw.choice(["", "A", "BE"]) + name[at + draw.randrange(2) :]
    lots = {name: draw.randrange(1, 4) for name in spelled if name}
    expected = set()
    for a in lots:
        for b in lots:
            if (-lots[a], a) < (-lots[b], b) and (distance := _distance(a, b)) * 5 <= max(len(a), len(b)):
                expected.add((a, b, distance, lots[a], lots[b]))
    found = names.misspellings(spark.createDataFrame(list(lots.items()), "name string, lots long")).collect()
    assert len(expected) > 100 and len(found) == len(expected)
    assert {tuple(row) for row in found} == expected


def test_best_offers_equal_a_comparison_of_all(spark):
    draw, day = random.Random(4), dt.datetime(2024, 1, 1)
    rows = {("M", "m", draw.choice(["2015", "2016"]), draw.randrange(20) * 150, draw.randrange(40)) for _ in range(400)}
    stay = [r for r in rows if not any(o[:3] == r[:3] and o != r and o[3] <= r[3] and o[4] <= r[4] for o in rows)]
    found = observations.best_offers(spark.createDataFrame([(*r, day) for r in rows], schemas.CAR_PRICES).repartition(4))
    assert sorted(tuple(r)[:5] for r in found.collect()) == sorted(stay)
