"""What auctioned vehicles were worth, by the market statistics of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.operators.periods import latest_before, midnight_of, overlapping
from gavel.operators.pricing import price_history, scraped_stats
from gavel.schemas import VEHICLE_KEY
from gavel.sources.tables import materialise


def _vehicles(decoded: DataFrame) -> DataFrame:
    return decoded.select("vin", "make", "model", F.col("model_year").alias("year")).distinct()


def lot_value_at_auction(staging: DataFrame, decoded: DataFrame, pages: DataFrame) -> DataFrame:
    """Every decoded vehicle and auction day with the market statistics valid at 00:00 UTC of that day.

    Statistics are valid from the scrape of their page until the next page with
    a price, however old they are. Vehicles without any have nulls. The lookup
    runs once for each (make, model, year) and day, not for each vehicle.
    """
    lots = materialise(staging.select("vin", "auction_date").distinct().join(_vehicles(decoded), "vin"), "auctioned-vehicles")
    days = lots.select(*VEHICLE_KEY, "auction_date").distinct().withColumn("_midnight", midnight_of("auction_date"))
    stats = scraped_stats(pages).withColumnRenamed("scraped_at", "valid_from")
    valued = latest_before(days, stats, VEHICLE_KEY, "_midnight", "valid_from").select(
        *VEHICLE_KEY,
        "auction_date",
        *[f"latest.{c}" for c in ("valid_from", "min_price", "median_price", "max_price", "median_mileage")],
    )
    return lots.join(valued, [*VEHICLE_KEY, "auction_date"], "left").select("vin", "auction_date", *VEHICLE_KEY, *valued.columns[4:])


def value_between_auctions(staging: DataFrame, decoded: DataFrame, pages: DataFrame) -> DataFrame:
    """For vehicles that come back: the median prices valid between one auction and the next.

    One row for each pair of neighbouring auction days of a VIN and each period
    of its market statistics that overlaps the time between them.
    """
    by_vin = Window.partitionBy("vin").orderBy("auction_date")
    days = staging.select("vin", "auction_date").distinct()
    between = days.select("vin", F.col("auction_date").alias("from_date"), F.lead("auction_date").over(by_vin).alias("to_date"))
    between = between.filter(F.col("to_date").isNotNull()).join(_vehicles(decoded), "vin")
    between = materialise(between.withColumns({"_from": midnight_of("from_date"), "_to": midnight_of("to_date")}), "between-auctions")
    history = price_history(pages).select(*VEHICLE_KEY, "valid_from", "valid_to", "median_price")
    pairs = overlapping(between, history, VEHICLE_KEY, ("_from", "_to"), ("valid_from", "valid_to"))
    return pairs.select("vin", "from_date", "to_date", *VEHICLE_KEY, "valid_from", "valid_to", "median_price")
