"""Reports over staged lots: auction volume, relisting, lienholders, registration and vehicle age,
and how upcoming auctions relate to market prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.stats import exact_distribution
from gavel.functions.time import freshness_cutoff, month_start, utc_date
from gavel.operators.catalog import upcoming_lots
from gavel.operators.decode import SENTINEL
from gavel.operators.pricing import fresh_aggregates
from gavel.schemas import VEHICLE_KEY
from gavel.sources.tables import materialise

# Upper bound on distinct upcoming (vehicle, auction date) pairs for which the
# time-range join broadcasts the pairs instead of shuffling the observations.
RANGE_JOIN_BROADCAST_ROWS = 1_000_000


def auction_volume_by_month(staging: DataFrame) -> DataFrame:
    """Lots, distinct VINs and distinct auctions (URLs) per month and borough."""
    return staging.groupBy(month_start("auction_date").alias("month"), "borough").agg(
        F.count(F.lit(1)).alias("lots"),
        F.countDistinct("vin").alias("vins"),
        F.countDistinct("url").alias("auctions"),
    )


def lot_counts_rollup(staging: DataFrame) -> DataFrame:
    """Lot counts by borough, year and month with subtotals and a grand total.

    `level` counts the rolled-up columns; a null borough at levels 0-2 is a
    real group of lots without a borough.
    """
    return (
        staging.select(
            "borough",
            F.year("auction_date").alias("auction_year"),
            F.month("auction_date").alias("auction_month"),
        )
        .rollup("borough", "auction_year", "auction_month")
        .agg(F.count(F.lit(1)).alias("lots"), F.grouping_id().alias("_gid"))
        .select(
            F.bit_count("_gid").cast("int").alias("level"),
            "borough",
            "auction_year",
            "auction_month",
            "lots",
        )
    )


def relisted_vehicles(staging: DataFrame) -> DataFrame:
    """VINs offered in at least two distinct auctions, with counts and date span."""
    return (
        staging.groupBy("vin")
        .agg(
            F.countDistinct("url").alias("auctions"),
            F.count(F.lit(1)).alias("lots"),
            F.min("auction_date").alias("first_date"),
            F.max("auction_date").alias("last_date"),
        )
        .filter(F.col("auctions") >= 2)
    )


def relist_intervals(staging: DataFrame) -> DataFrame:
    """Each (vin, url, auction_date) with the VIN's previous auction date and the gap in days.

    The window runs over distinct (vin, date) pairs, so even a VIN present in a
    huge number of rows sorts at most one row per auction date.
    """
    appearances = staging.select("vin", "url", "auction_date").distinct()
    dates = appearances.select("vin", "auction_date").distinct()
    w = Window.partitionBy("vin").orderBy("auction_date")
    previous = dates.withColumn("prev_auction_date", F.lag("auction_date").over(w))
    return appearances.join(previous, ["vin", "auction_date"], "left").select(
        "vin",
        "url",
        "auction_date",
        "prev_auction_date",
        F.datediff("auction_date", "prev_auction_date").alias("gap_days"),
    )


def lienholder_share_by_borough(staging: DataFrame) -> DataFrame:
    """Share of lots per borough whose lienholder holds a non-blank character."""
    liened = F.coalesce(F.col("lienholder_name").rlike(r"(?U)\S"), F.lit(False))
    return (
        staging.groupBy("borough")
        .agg(F.count(F.lit(1)).alias("lots"), F.count_if(liened).alias("liened"))
        .withColumn("share", F.col("liened") / F.col("lots"))
    )


def normalise_lienholder(name):
    """Whitespace runs to one space, trimmed, upper-cased; empty becomes null."""
    cleaned = F.upper(F.btrim(F.regexp_replace(name, r"(?U)\s+", " ")))
    return F.nullif(cleaned, F.lit(""))


def top_lienholders(staging: DataFrame, top: int = 10) -> DataFrame:
    """The lienholders with the most lots, ties to the alphabetically smaller name."""
    counted = (
        staging.select(normalise_lienholder(F.col("lienholder_name")).alias("lienholder"), "vin")
        .filter(F.col("lienholder").isNotNull())
        .groupBy("lienholder")
        .agg(F.count(F.lit(1)).alias("lots"), F.countDistinct("vin").alias("vins"))
    )
    ranked = counted.orderBy(F.desc("lots"), F.asc("lienholder")).limit(top)
    # A per-partition top-k then a merge of `top` rows; the numbering window
    # below only ever sees those `top` rows.
    w = Window.orderBy(F.desc("lots"), F.asc("lienholder"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "lienholder", "lots", "vins")


def lienholder_vin_overlap(staging: DataFrame) -> DataFrame:
    """Lienholders whose vehicles come back at later auctions, to spot repeat repossessions.

    A vehicle returns to a lienholder's account when it is staged, under any
    lienholder or none, on a later date than its first under that lienholder.
    """
    rows = staging.select(normalise_lienholder(F.col("lienholder_name")).alias("lienholder"), "vin", "auction_date")
    dates = rows.select("vin", F.col("auction_date").alias("_date")).distinct()
    held = rows.filter(F.col("lienholder").isNotNull()).groupBy("lienholder", "vin").agg(
        F.min("auction_date").alias("_first"), F.max("auction_date").alias("_last")
    )
    later = (held["vin"] == dates["vin"]) & (dates["_date"] > held["_first"])
    per_vin = held.join(dates, later, "left").groupBy("lienholder", held["vin"]).agg(
        F.count("_date").alias("_later"), F.max(F.col("_last") > F.col("_first")).alias("_same")
    )
    return (
        per_vin.groupBy("lienholder")
        .agg(
            F.count(F.lit(1)).alias("vins"),
            F.count_if(F.col("_later") > 0).alias("returned_vins"),
            F.count_if("_same").alias("same_lienholder_vins"),
            F.sum("_later").alias("reappearances"),
        )
        .filter(F.col("returned_vins") > 0)
    )


def registration_state_mix(staging: DataFrame) -> DataFrame:
    """Lots per registration state (null its own group) and their share of all lots."""
    total = staging.select(F.count(F.lit(1))).scalar()
    return (
        staging.groupBy("state")
        .agg(F.count(F.lit(1)).alias("lots"))
        .withColumn("share", F.col("lots") / total)
    )


def vehicle_age_at_auction(staging: DataFrame) -> DataFrame:
    """Per auction year: lots with a model year, mean and exact median age."""
    ages = staging.filter(F.col("model_year").isNotNull()).select(
        F.year("auction_date").alias("auction_year"),
        (F.year("auction_date") - F.col("model_year")).alias("age"),
    )
    dist = exact_distribution(ages, ["auction_year"], ["age"])
    return dist.select(
        F.col("auction_year").cast("int"),
        F.col("age_rows").alias("lots"),
        (F.col("age_sum") / F.col("age_n")).alias("mean_age"),
        F.col("age_q0").alias("median_age"),
    )


def body_class_by_borough(staging: DataFrame, decoded: DataFrame) -> DataFrame:
    """Lot counts by borough and decoded body class; undecoded lots are left out."""
    # Rows of one VIN are copies, so de-duplicating the two needed columns equals
    # de-duplicating whole rows, with far less data shuffled.
    classes = decoded.select("vin", "body_class").distinct().select(
        "vin", F.nullif("body_class", F.lit(SENTINEL)).alias("body_class")
    )
    return (
        staging.select("vin", "borough")
        .join(classes, "vin", "inner")
        .groupBy("borough", "body_class")
        .agg(F.count(F.lit(1)).alias("lots"))
    )


def _upcoming_decoded(staging: DataFrame, decoded: DataFrame, as_of) -> DataFrame:
    keys = decoded.select("vin", "make", "model", F.col("model_year").alias("year")).distinct()
    lots = upcoming_lots(staging, as_of).select("vin", "auction_date", "borough", "location_order")
    return lots.join(keys, "vin", "inner")


def _stale_keys(lots: DataFrame, aggregates: DataFrame, as_of, months: int) -> DataFrame:
    """Vehicle keys of upcoming decoded lots without fresh statistics, flagged `_stale`.

    The same set as the stale-vehicle selection, derived from lots already
    joined to their decoded keys, so staging and decoded rows are read once.
    """
    keys = lots.select(*VEHICLE_KEY).distinct()
    return keys.join(fresh_aggregates(aggregates, as_of, months), VEHICLE_KEY, "left_anti").withColumn(
        "_stale", F.lit(True)
    )


def auction_value_estimate(
    staging: DataFrame, decoded: DataFrame, aggregates: DataFrame, as_of: str | dt.date
) -> DataFrame:
    """Per upcoming auction: lots, lots with stored market statistics, and the sum of their medians."""
    medians = aggregates.select(*VEHICLE_KEY, F.col("median_price").alias("_median"), F.lit(True).alias("_priced"))
    lots = _upcoming_decoded(staging, decoded, as_of).join(medians, VEHICLE_KEY, "left")
    return lots.groupBy("auction_date", "borough", "location_order").agg(
        F.count(F.lit(1)).alias("lots"),
        F.count("_priced").alias("priced_lots"),
        F.sum(F.when(F.col("_priced"), F.col("_median"))).alias("est_value"),
    )


def price_coverage_upcoming(
    staging: DataFrame, decoded: DataFrame, aggregates: DataFrame, as_of: str | dt.date, months: int = 6
) -> DataFrame:
    """Per upcoming auction month: distinct vehicles and how many already have fresh statistics."""
    lots = _upcoming_decoded(staging, decoded, as_of)
    month_keys = lots.select(month_start("auction_date").alias("month"), *VEHICLE_KEY).distinct()
    stale = _stale_keys(lots, aggregates, as_of, months)
    flagged = month_keys.join(stale, VEHICLE_KEY, "left")
    return flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count_if(F.col("_stale").isNull()).alias("fresh"),
    ).withColumn("share", F.col("fresh") / F.col("vehicles"))


def price_at_auction(
    staging: DataFrame,
    decoded: DataFrame,
    prices: DataFrame,
    as_of: str | dt.date,
    months: int = 6,
    broadcast_rows: int = RANGE_JOIN_BROADCAST_ROWS,
) -> DataFrame:
    """Market price of each upcoming lot's vehicle from observations stored in the
    `months` calendar months before its auction: a time-range join.

    The distinct (vehicle, auction date) pairs are few next to the observations;
    when their count is within `broadcast_rows` they are broadcast, so the
    observations are never shuffled by a hot vehicle key alone. No observation
    older than `months` before `as_of` can match, so older ones are not read.
    The rest are counted per vehicle, day and price before the join, which keeps
    it and the median bounded by distinct days and prices.
    """
    lots = (
        _upcoming_decoded(staging, decoded, as_of)
        .select("vin", "auction_date", *VEHICLE_KEY)
        .distinct()
    )
    targets = lots.select(*VEHICLE_KEY, "auction_date").distinct()
    targets = targets.select(
        *VEHICLE_KEY,
        "auction_date",
        F.add_months("auction_date", -months).alias("_from"),
    )
    targets = materialise(targets, "range-join-targets")
    if targets.count() <= broadcast_rows:
        targets = F.broadcast(targets)
    recent = prices.filter(F.col("last_updated") >= F.lit(freshness_cutoff(as_of, months)))
    obs = recent.groupBy(*VEHICLE_KEY, "price", utc_date("last_updated").alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    cond = [obs[k] == targets[k] for k in VEHICLE_KEY] + [obs["_day"] >= targets["_from"], obs["_day"] < targets["auction_date"]]
    matched = obs.join(targets, cond, "inner").select(
        *[targets[k] for k in VEHICLE_KEY], targets["auction_date"], obs["price"], obs["_n"]
    )
    counted = matched.groupBy(*VEHICLE_KEY, "auction_date", "price").agg(F.sum("_n").alias("_n"))
    stats = counted.groupBy(*VEHICLE_KEY, "auction_date").agg(
        F.sum("_n").alias("n"), F.percentile("price", F.lit(0.5), F.col("_n")).alias("median_price")
    )
    return lots.join(stats, [*VEHICLE_KEY, "auction_date"], "left").select(
        "vin",
        "auction_date",
        "make",
        "model",
        "year",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "median_price",
    )


def approx_distinct_vins_by_month(staging: DataFrame, lg_config_k: int = 14, salts: int = 64) -> DataFrame:
    """Lots and an HLL estimate of distinct VINs per month and borough.

    HLL sketches are small, mergeable and can be kept per month for
    incremental roll-ups; at small cardinalities they hold the hashed values
    themselves, so small groups come out exact. Sketches are first built per
    (group, VIN hash salt): every VIN falls in one salt, so a hot month is
    sketched by many reducers and its final union merges only `salts` sketches.
    """
    salt = F.pmod(F.xxhash64("vin"), F.lit(salts))
    partial = staging.groupBy(month_start("auction_date").alias("month"), "borough", salt.alias("_salt")).agg(
        F.count(F.lit(1)).alias("_lots"), F.hll_sketch_agg("vin", lg_config_k).alias("_sketch")
    )
    return partial.groupBy("month", "borough").agg(
        F.sum("_lots").alias("lots"),
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias("approx_vins"),
    )


def stale_backlog_by_auction(
    staging: DataFrame,
    decoded: DataFrame,
    aggregates: DataFrame,
    pages: DataFrame,
    as_of: str | dt.date,
    months: int = 6,
) -> DataFrame:
    """Per upcoming auction: decoded lots, lots whose vehicle needs fresh prices, the distinct
    stale vehicles, and how many of those already have a listing page to read.

    Orders the price job's scraping work by auction date.
    """
    lots = _upcoming_decoded(staging, decoded, as_of)
    stale = _stale_keys(lots, aggregates, as_of, months)
    with_page = pages.select(*VEHICLE_KEY).distinct().withColumn("_page", F.lit(True))
    flagged = lots.join(stale, VEHICLE_KEY, "left").join(with_page, VEHICLE_KEY, "left")
    stale_key = F.when(F.col("_stale"), F.struct(*VEHICLE_KEY))
    return flagged.groupBy("auction_date", "borough", "location_order").agg(
        F.count(F.lit(1)).alias("lots"),
        F.count_if(F.col("_stale").isNotNull()).alias("stale_lots"),
        F.count_distinct(stale_key).alias("stale_vehicles"),
        F.count_distinct(F.when(F.col("_page"), stale_key)).alias("stale_with_page"),
    )


def vin_history(staging: DataFrame) -> DataFrame:
    """Each appearance (vin, url, auction_date) of a vehicle, numbered in date order, with its
    lot rows and the distinct plates and normalised lienholders staged there.

    The window numbers distinct appearances per VIN, which are bounded by the
    number of auctions, not by the number of rows.
    """
    per_appearance = staging.groupBy("vin", "url", "auction_date").agg(
        F.count(F.lit(1)).alias("lots"),
        F.array_sort(F.collect_set("license_plate")).alias("plates"),
        F.array_sort(F.collect_set(normalise_lienholder(F.col("lienholder_name")))).alias("lienholders"),
    )
    w = Window.partitionBy("vin").orderBy("auction_date", "url")
    return per_appearance.select(
        "vin",
        F.row_number().over(w).cast("int").alias("appearance"),
        "auction_date",
        "url",
        "lots",
        "plates",
        "lienholders",
    )
