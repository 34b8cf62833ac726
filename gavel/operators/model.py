"""Market price model for vehicles the price job has not priced yet.

Per vehicle (make, model, year) the model is log(price) = a + b * mileage:
`b` is the least-squares slope of log price on mileage over the vehicle's
training rows (0 when its mileages do not vary) and `a` is the median of
log(price) - b * mileage (rounded to 1e-4), which makes the fit robust to
outlying listings.
Vehicles absent from training fall back to the row-weighted mean slope and
row-weighted median intercept of all vehicles, computed from the small
coefficient table. All coefficients come from combinable aggregates, so a
vehicle holding a large share of the rows
is reduced map-side and its medians are computed over counted distinct values.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.stats import exact_distribution
from gavel.functions.time import as_utc_timestamp
from gavel.schemas import VEHICLE_KEY
from gavel.sources.tables import materialise

# Medians are exact over values rounded to these decimals, so that counting rows
# per value bounds the work of any one vehicle: residuals of log price to 1e-4
# (0.01% of a price) and absolute errors to whole currency units.
RESIDUAL_DECIMALS = 4
ERROR_DECIMALS = 0
# Vehicles whose slopes are broadcast back to the training rows; above this the join shuffles.
COEFFICIENT_BROADCAST_ROWS = 1_000_000
# Squared miles of spread at which a vehicle's own slope weighs as much as the
# pooled one: five observations 20,000 miles from their mean.
POOLED_WEIGHT = 5 * 20_000.0**2


@dataclass
class PriceModel:
    """Per-vehicle coefficients of log price on mileage, with a fallback for unseen vehicles."""

    coefficients: DataFrame  # make, model, year, a, b, n
    fallback_a: float
    fallback_b: float

    def predict(self, vehicles: DataFrame, mileage: F.Column | str | int) -> DataFrame:
        """Adds `predicted_price` to rows holding make, model, year."""
        m = F.lit(mileage) if isinstance(mileage, int) else (F.col(mileage) if isinstance(mileage, str) else mileage)
        joined = vehicles.join(self.coefficients.select(*VEHICLE_KEY, "a", "b"), VEHICLE_KEY, "left")
        a = F.coalesce(F.col("a"), F.lit(self.fallback_a))
        b = F.coalesce(F.col("b"), F.lit(self.fallback_b))
        return joined.withColumn("predicted_price", F.exp(a + b * m.cast("double"))).drop("a", "b")

    def save(self, path: str) -> None:
        """Coefficients as Parquet plus the fallback as JSON metadata, in a new folder."""
        spark = self.coefficients.sparkSession
        self.coefficients.write.mode("errorifexists").parquet(f"{path}/coefficients")
        meta = json.dumps({"fallback_a": self.fallback_a, "fallback_b": self.fallback_b})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("errorifexists").text(f"{path}/meta")


def load_price_model(spark, path: str) -> PriceModel:
    """Read a model written by `PriceModel.save`."""
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    return PriceModel(spark.read.parquet(f"{path}/coefficients"), meta["fallback_a"], meta["fallback_b"])


def _slope_and_intercept(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: n, slope b of log price on mileage, and intercept a (median residual).

    A slope is pulled towards the slope within all vehicles, the more so the
    less a vehicle's mileages spread, so predictions stay finite and positive.

    The slopes table has one row per vehicle; it is written once and,
    when its size is within the broadcast bound, broadcast back to the rows, so
    the training rows are never shuffled by a hot vehicle key.
    """
    logged = rows.select(*keys, F.col("mileage").cast("double").alias("x"), F.ln(F.col("price").cast("double")).alias("y"))
    n = F.count(F.lit(1))
    moments = logged.groupBy(*keys).agg(
        n.alias("n"), (n * F.covar_pop("x", "y")).alias("sxy"), (n * F.var_pop("x")).alias("sxx")
    )
    moments = materialise(moments, "model-moments")
    sums = moments.agg(F.sum("sxy").alias("sxy"), F.sum("sxx").alias("sxx")).first()
    pooled = sums["sxy"] / sums["sxx"] if sums["sxx"] and sums["sxx"] > 1 else 0.0
    own = (F.col("sxy") + POOLED_WEIGHT * pooled) / (F.col("sxx") + POOLED_WEIGHT)
    slopes = moments.select(*keys, "n", own.alias("b"))
    side = F.broadcast(slopes) if slopes.count() <= COEFFICIENT_BROADCAST_ROWS else slopes
    residuals = logged.join(side, keys, "inner").select(
        *keys, F.round(F.col("y") - F.col("b") * F.col("x"), RESIDUAL_DECIMALS).alias("r")
    )
    intercepts = exact_distribution(residuals, keys, ["r"], value_type="double").select(
        *keys, F.col("r_q0").alias("a")
    )
    return slopes.join(intercepts, keys, "inner").select(*keys, "a", "b", "n")


def training_rows(prices: DataFrame, train_before: str | dt.datetime) -> DataFrame:
    """Rows usable for training: before the cut, with a positive price and a mileage."""
    cut = F.lit(as_utc_timestamp(train_before))
    return prices.filter((F.col("last_updated") < cut) & (F.col("price") > 0) & F.col("mileage").isNotNull())


def train_price_model(prices: DataFrame, train_before: str | dt.datetime = "2025-01-01") -> PriceModel:
    """Fit per-vehicle coefficients and the all-rows fallback; coefficients are written once."""
    rows = training_rows(prices, train_before)
    coefficients = materialise(_slope_and_intercept(rows, VEHICLE_KEY), "model-coefficients")
    fallback = coefficients.agg(
        F.percentile(F.col("a"), F.lit(0.5), F.col("n")).alias("a"),
        (F.sum(F.col("b") * F.col("n")) / F.sum("n")).alias("b"),
    ).first()
    a = float(fallback["a"]) if fallback and fallback["a"] is not None else 0.0
    b = float(fallback["b"]) if fallback and fallback["b"] is not None else 0.0
    return PriceModel(coefficients, a, b)


def held_out_errors(model: PriceModel, prices: DataFrame, train_before: str | dt.datetime = "2025-01-01") -> dict:
    """Median absolute error on rows from `train_before` on, for the model and for the
    per-vehicle median training price (global median for unseen vehicles)."""
    cut = F.lit(as_utc_timestamp(train_before))
    train = prices.filter(F.col("last_updated") < cut)
    test = prices.filter(F.col("last_updated") >= cut).select(*VEHICLE_KEY, "price", "mileage")
    key_median = exact_distribution(train, VEHICLE_KEY, ["price"]).select(*VEHICLE_KEY, F.col("price_q0").alias("_kmed"))
    global_median = exact_distribution(train.withColumn("_all", F.lit(1)), ["_all"], ["price"]).first()
    global_median = global_median["price_q0"] if global_median else None
    scored = model.predict(test, "mileage").join(key_median, VEHICLE_KEY, "left")
    baseline = F.coalesce(F.col("_kmed").cast("double"), F.lit(float(global_median or 0)))
    errors = scored.select(
        F.lit(1).alias("_all"),
        F.round(F.abs(F.col("price") - F.col("predicted_price")), ERROR_DECIMALS).alias("model_err"),
        F.round(F.abs(F.col("price") - baseline), ERROR_DECIMALS).alias("baseline_err"),
    )
    medians = exact_distribution(errors, ["_all"], ["model_err", "baseline_err"], value_type="double").first()
    if medians is None:
        return {"model_mae": None, "baseline_mae": None, "held_out_rows": 0}
    return {
        "model_mae": medians["model_err_q0"],
        "baseline_mae": medians["baseline_err_q0"],
        "held_out_rows": medians["model_err_rows"],
    }
