"""Price operators: which vehicles need fresh market statistics, and the statistics themselves.

A vehicle is a (make, model, year) text key, compared exactly; the sentinel
'Not Applicable' is an ordinary value. Listing pages are parsed once, and both
the per-vehicle statistics and the (price, mileage) observations come from the
same parsed lists.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions import prices as price_rules
from gavel.functions.stats import array_median
from gavel.functions.time import as_utc_timestamp, freshness_cutoff
from gavel.operators.catalog import upcoming_lots
from gavel.schemas import CAR_AGGREGATES, CAR_PRICES, OBSERVATION_KEY, VEHICLE_KEY
from gavel.sources.markup import listing_texts_column
from gavel.sources.tables import materialise

STATISTICS = [c for c in CAR_AGGREGATES.fieldNames() if c not in (*VEHICLE_KEY, "last_updated")]


def upcoming_vehicles(staging: DataFrame, decoded: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Distinct decoded (make, model, year) of VINs with a lot on or after `as_of`."""
    vins = upcoming_lots(staging, as_of).select("vin")
    return (
        decoded.join(vins, "vin", "left_semi")
        .select("make", "model", F.col("model_year").alias("year"))
        .distinct()
    )


def fresh_aggregates(aggregates: DataFrame, as_of: str | dt.date, months: int = 6) -> DataFrame:
    """Aggregate keys updated at or after the cut-off (as_of minus `months`, 00:00 UTC)."""
    cutoff = freshness_cutoff(as_of, months)
    return aggregates.filter(F.col("last_updated") >= F.lit(cutoff)).select(*VEHICLE_KEY)


def stale_vehicles(
    staging: DataFrame, decoded: DataFrame, aggregates: DataFrame, as_of: str | dt.date, months: int = 6
) -> DataFrame:
    """Upcoming vehicles with no aggregate, an undated one, or one older than the cut-off.

    Because the aggregate key is unique, "no fresh row" is the same as "missing,
    undated or stale", which makes this one anti-join.
    """
    return upcoming_vehicles(staging, decoded, as_of).join(
        fresh_aggregates(aggregates, as_of, months), VEHICLE_KEY, "left_anti"
    )


def listing_search_urls(vehicles: DataFrame, base: str = "https://www.listings.example") -> DataFrame:
    """The market search address of each vehicle."""
    return vehicles.select(*VEHICLE_KEY, price_rules.listing_search_url("make", "model", "year", base).alias("url"))


def latest_times(pages: DataFrame) -> DataFrame:
    """Per vehicle, the greatest scraped_at of its pages."""
    return pages.groupBy(*VEHICLE_KEY).agg(F.max("scraped_at").alias("scraped_at"))


def latest_pages(pages: DataFrame, times: DataFrame | None = None) -> DataFrame:
    """Per vehicle, the page with the greatest scraped_at, ties to the smallest html.

    The latest time is found on the narrow columns (`times`, when the caller
    has it already); HTML is compared only among pages of that time.
    """
    times = latest_times(pages) if times is None else times
    newest = times.select(*[F.col(c).alias(f"_{c}") for c in [*VEHICLE_KEY, "scraped_at"]])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*VEHICLE_KEY, "scraped_at"]]
    latest = pages.join(newest, reduce(and_, same), "left_semi")
    # An explicit number of partitions keeps the few remaining pages spread for
    # parsing, where adaptive execution would put them all in one task.
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        latest.repartition(partitions, *VEHICLE_KEY)
        .groupBy(*VEHICLE_KEY, "scraped_at")
        .agg(F.min("html").alias("html"))
    )


def extract_listing_fields(pages: DataFrame) -> DataFrame:
    """Raw price and mileage texts of every listing card of every page row."""
    return pages.select(*VEHICLE_KEY, "scraped_at", listing_texts_column("html").alias("_t")).select(
        *VEHICLE_KEY, "scraped_at", "_t.price_texts", "_t.mileage_texts"
    )


def parsed_samples(fields: DataFrame) -> DataFrame:
    """Per page: `prices` and `mileages` as bigint arrays, null where a text is not numeric."""
    return fields.select(
        *VEHICLE_KEY,
        "scraped_at",
        F.transform("price_texts", price_rules.parse_price).alias("prices"),
        F.transform("mileage_texts", price_rules.parse_mileage).alias("mileages"),
    )


def sample_stats(samples: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Max, min and exact median of numeric prices and, independently, of numeric mileages.

    A page's lists are small, so this runs on each row's arrays with no shuffle.
    Columns named in `keep` are carried along.
    """
    def present(c):
        return F.filter(c, lambda x: x.isNotNull())

    return samples.select(
        *VEHICLE_KEY,
        *keep,
        F.array_max(present(F.col("prices"))).alias("max_price"),
        F.array_min(present(F.col("prices"))).alias("min_price"),
        array_median(F.col("prices")).alias("median_price"),
        F.array_max(present(F.col("mileages"))).alias("max_mileage"),
        F.array_min(present(F.col("mileages"))).alias("min_mileage"),
        array_median(F.col("mileages")).alias("median_mileage"),
    )


def scraped_stats(pages: DataFrame) -> DataFrame:
    """Market statistics of every page with a numeric price, by vehicle and scrape time; parsed once and stored."""
    distinct = pages.groupBy(*VEHICLE_KEY, "scraped_at").agg(F.min("html").alias("html"))
    stats = priced(sample_stats(parsed_samples(extract_listing_fields(distinct)), ["scraped_at"]))
    return materialise(stats, "scraped-stats")


def price_history(pages: DataFrame) -> DataFrame:
    """Every vehicle's market statistics over time, one row per page with a numeric price.

    A row is valid from its page's scrape time until the vehicle's next row. The
    next time is looked up within the month first and else taken from the
    vehicle's next month with rows, so no task orders a vehicle's whole history.
    """
    stats = scraped_stats(pages).withColumn("_month", F.date_trunc("month", "scraped_at"))
    months = stats.groupBy(*VEHICLE_KEY, "_month").agg(F.min("scraped_at").alias("_first"))
    by_month = Window.partitionBy(*VEHICLE_KEY).orderBy("_month")
    months = months.select(*VEHICLE_KEY, "_month", F.lead("_first").over(by_month).alias("_next_month"))
    within = Window.partitionBy(*VEHICLE_KEY, "_month").orderBy("scraped_at")
    return (
        stats.withColumn("_next", F.lead("scraped_at").over(within))
        .join(months, [*VEHICLE_KEY, "_month"], "left")
        .select(
            *VEHICLE_KEY,
            F.col("scraped_at").alias("valid_from"),
            F.coalesce("_next", "_next_month").alias("valid_to"),
            *STATISTICS,
        )
    )


def pair_observations(samples: DataFrame) -> DataFrame:
    """The i-th price with the i-th mileage for i below the shorter list's length,
    then pairs with a non-numeric side dropped."""
    shorter = F.least(F.size("prices"), F.size("mileages"))
    zipped = F.slice(F.arrays_zip(F.col("prices").alias("price"), F.col("mileages").alias("mileage")), 1, shorter)
    return (
        samples.select(*VEHICLE_KEY, F.posexplode(zipped).alias("pos", "_pair"))
        .select(*VEHICLE_KEY, F.col("pos").cast("int").alias("pos"), "_pair.price", "_pair.mileage")
        .filter(F.col("price").isNotNull() & F.col("mileage").isNotNull())
    )


def priced(stats: DataFrame) -> DataFrame:
    """Vehicles with at least one numeric price; the rest write nothing and stay stale."""
    return stats.filter(F.col("max_price").isNotNull())


def upsert_price_aggregates(target: DataFrame, stats: DataFrame, run_ts: str | dt.datetime) -> DataFrame:
    """Insert or replace all six statistics on (make, model, year); other rows stay as they are."""
    ts = F.lit(as_utc_timestamp(run_ts))
    incoming = stats.select(*[c for c in CAR_AGGREGATES.fieldNames() if c != "last_updated"], ts.alias("last_updated"))
    kept = target.join(incoming.select(*VEHICLE_KEY), VEHICLE_KEY, "left_anti")
    return kept.unionByName(incoming).select(*CAR_AGGREGATES.fieldNames())


def upsert_price_observations(target: DataFrame, pairs: DataFrame, run_ts: str | dt.datetime) -> DataFrame:
    """Insert new (make, model, year, price, mileage) rows or refresh last_updated of stored ones.

    Repeats within the batch collapse to one row; nothing is deleted.
    """
    incoming = pairs.select(*OBSERVATION_KEY).dropDuplicates(OBSERVATION_KEY)
    incoming = incoming.withColumn("last_updated", F.lit(as_utc_timestamp(run_ts)))
    kept = target.join(incoming.select(*OBSERVATION_KEY), OBSERVATION_KEY, "left_anti")
    return kept.unionByName(incoming).select(*CAR_PRICES.fieldNames())
