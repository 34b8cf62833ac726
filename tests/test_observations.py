"""Observation analytics: exact distributions under skew, and approximate reports within their error bounds."""

import collections
import math
import statistics
from fractions import Fraction

import pandas as pd
from support import tables_dir

from gavel.functions.stats import exact_distribution
from gavel.plans import reports


def test_exact_distribution_with_a_hot_key(spark):
    rows = [("hot", i % 97) for i in range(5000)] + [("cold", v) for v in (5, 1, 3, None, 2)] + [(None, 7)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r["k"]: r for r in exact_distribution(df, ["k"], ["v"], quantiles=(0.25, 0.5)).collect()}
    hot = [v for k, v in rows if k == "hot"]
    assert got["hot"]["v_q1"] == statistics.median(hot)
    assert got["hot"]["v_q0"] == pd.Series(hot).quantile(0.25)
    assert got["hot"]["v_rows"] == 5000 and got["hot"]["v_n"] == 5000
    assert got["cold"]["v_q1"] == 2.5 and got["cold"]["v_rows"] == 5 and got["cold"]["v_n"] == 4
    assert got[None]["v_max"] == 7


def _prices_by_key(spark, folder):
    by_key = collections.defaultdict(list)
    for r in spark.read.parquet(f"{folder}/car_prices.parquet").select("make", "model", "year", "price").collect():
        by_key[(r[0], r[1], r[2])].append(r[3])
    return by_key


def test_nearest_rank_uses_exact_arithmetic(spark):
    from gavel.functions.stats import nearest_rank_quantiles

    rows = [("k", v) for v in range(1, 31)] + [("j", v) for v in range(1, 11)]
    got = {r["k"]: r for r in nearest_rank_quantiles(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", (0.1, 0.9)).collect()}
    assert (got["k"]["q0"], got["k"]["q1"]) == (3, 27)
    assert (got["j"]["q0"], got["j"]["q1"]) == (1, 9)


def test_approx_quantiles_within_rank_bounds(spark):
    folder = tables_dir("sf0.01")
    by_key = _prices_by_key(spark, folder)
    got = reports.approx_price_quantiles(spark, folder).collect()
    assert len(got) == len(by_key)
    for r in got:
        values = sorted(by_key[(r["make"], r["model"], r["year"])])
        n = len(values)
        assert r["n"] == n
        for p, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact_rank = max(1, math.ceil(Fraction(str(p)) * n))
            exact = values[exact_rank - 1]
            v = r[col]
            if n <= 100:
                assert v == exact
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (r, col)
            slack = max(1, 0.01 * n)
            assert min(abs(pos - exact_rank) for pos in positions) <= slack
            assert abs(v - exact) <= 0.05 * abs(exact) or v == exact


def test_approx_top_vehicles_rules(spark):
    folder = tables_dir("sf0.01")
    counts = {k: len(v) for k, v in _prices_by_key(spark, folder).items()}
    total = sum(counts.values())
    got = {(r["make"], r["model"], r["year"]): r for r in reports.approx_top_vehicles(spark, folder).collect()}
    assert len(got) <= 20
    heavy = {k for k, n in counts.items() if n / total >= 0.01}
    assert heavy <= set(got) or len(got) == 20
    for k, r in got.items():
        assert counts[k] / total >= 0.005
        assert abs(r["approx_n"] - counts[k]) <= 0.001 * total
        assert math.isclose(r["share"], r["approx_n"] / total)


def test_approx_distinct_vins_within_bounds(spark):
    folder = tables_dir("odd")
    staging = spark.read.parquet(f"{folder}/auction_list_staging.parquet").toPandas()
    staging["month"] = pd.to_datetime(staging["auction_date"]).dt.to_period("M").dt.start_time.dt.date
    exact = staging.groupby(["month", "borough"], dropna=False).agg(lots=("vin", "size"), vins=("vin", "nunique"))
    got = {(r["month"], r["borough"]): r for r in reports.approx_distinct_vins_by_month(spark, folder).collect()}
    assert len(got) == len(exact)
    for (month, borough), row in exact.iterrows():
        key = (month, None if pd.isna(borough) else borough)
        r = got[key]
        assert r["lots"] == row["lots"]
        if row["vins"] <= 100:
            assert abs(r["approx_vins"] - row["vins"]) <= 1
        assert abs(r["approx_vins"] - row["vins"]) <= 0.05 * row["vins"]


def test_exact_distribution_matches_pandas_on_random_skewed_data(spark):
    import random

    rng = random.Random(11)
    rows = []
    for _ in range(6000):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randint(0, 40)}"
        value = None if rng.random() < 0.05 else rng.randint(-50, 500)
        rows.append((key, value))
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r["k"]: r for r in exact_distribution(df, ["k"], ["v"], quantiles=(0.1, 0.5, 0.9)).collect()}
    frame = pd.DataFrame(rows, columns=["k", "v"])
    for key, group in frame.groupby("k"):
        values = group["v"].dropna()
        r = got[key]
        assert r["v_rows"] == len(group) and r["v_n"] == len(values)
        assert r["v_min"] == values.min() and r["v_max"] == values.max()
        for i, p in enumerate((0.1, 0.5, 0.9)):
            assert math.isclose(r[f"v_q{i}"], values.quantile(p), rel_tol=1e-12, abs_tol=1e-9)
