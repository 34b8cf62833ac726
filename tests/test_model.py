"""The price model beats the per-vehicle median baseline on held-out rows and predicts every upcoming lot."""

import json

from support import tables_dir

from gavel.operators import model
from gavel.plans import runs
from gavel.sources.tables import read_input
from pyspark.sql import functions as F
from gavel.operators.model import train_price_model
from gavel.operators.observations import mileage_price_slope


def test_model_beats_baseline_and_round_trips(spark, scratch):
    folder = tables_dir("sf0.01")
    prices = read_input(spark, folder, "car_prices")
    trained = model.train_price_model(prices)
    errors = model.held_out_errors(trained, prices)
    assert errors["held_out_rows"] > 0
    assert errors["model_mae"] <= errors["baseline_mae"]
    trained.save(f"{scratch}/model")
    loaded = model.load_price_model(spark, f"{scratch}/model")
    assert loaded.coefficients.count() == trained.coefficients.count()


def test_predictions_cover_upcoming_lots(spark, scratch):
    folder = tables_dir("sf0.01")
    predicted = runs.price_model(spark, folder, folder=f"{scratch}/model")
    errors = json.loads(spark.read.text(f"{scratch}/model/held_out").first()[0])
    assert errors["held_out_rows"] > 0 and errors["model_mae"] < errors["baseline_mae"]
    rows = predicted.collect()
    assert rows and all(r["predicted_price"] > 0 for r in rows)
    assert len({(r["vin"], r["auction_date"]) for r in rows}) == len(rows)


def test_nearly_equal_mileages_give_finite_positive_prices(spark):
    # Made-up listings: two of nearly the same mileage, many of exactly the same, and an ordinary vehicle.
    rows = [("A", "close", "2015", 9_000, 50_000), ("A", "close", "2015", 14_000, 50_010)]
    rows += [("A", "same", "2015", 8_000 + 13 * i, 61_234) for i in range(60)]
    rows += [("A", "usual", "2015", 20_000 - 100 * i, 10_000 + 1_000 * i) for i in range(60)]
    prices = spark.createDataFrame(rows, "make string, model string, year string, price long, mileage long")
    prices = prices.withColumn("last_updated", F.lit("2024-01-01").cast("timestamp")).repartition(7)
    vehicles = prices.select("make", "model", "year").distinct()
    for mileage in (0, 60_000, 300_000):
        got = train_price_model(prices).predict(vehicles, mileage).collect()
        assert len(got) == 3 and all(100 < r["predicted_price"] < 1_000_000 for r in got)


def test_fit_quality_is_null_when_all_prices_are_equal(spark):
    rows = [("A", "m", "2015", 7_777, 1_000 * i + i * i % 7) for i in range(200)]
    prices = spark.createDataFrame(rows, "make string, model string, year string, price long, mileage long").repartition(9)
    assert mileage_price_slope(prices).first()["r2"] is None
