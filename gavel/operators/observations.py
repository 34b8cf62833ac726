"""Analytics over stored (price, mileage) observations.

The observation table is the largest one and is heavily skewed: one vehicle
can hold a large share of all rows. Exact medians and percentiles therefore go
through `exact_distribution` (count per value first), linear statistics use
Spark's combinable moment aggregates, and approximate results use mergeable
sketches, so that no vehicle's rows ever have to meet in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions import prices as price_rules
from gavel.functions.stats import exact_distribution, nearest_rank_quantiles
from gavel.functions.time import freshness_cutoff
from gavel.schemas import VEHICLE_KEY
from gavel.sources.tables import materialise

# Upper bound on vehicles whose per-vehicle quartiles are broadcast back to the
# observations (a few tens of MB at most); above it the join shuffles and
# adaptive execution splits skew.
STATS_BROADCAST_ROWS = 1_000_000


def observation_stats(prices: DataFrame) -> DataFrame:
    """Per vehicle: rows, max/min/exact median of price and of mileage, latest update."""
    dist = exact_distribution(prices, VEHICLE_KEY, ["price", "mileage"], max_of=["last_updated"])
    return dist.select(
        *VEHICLE_KEY,
        F.col("price_rows").alias("n"),
        F.col("price_max").alias("max_price"),
        F.col("price_min").alias("min_price"),
        F.col("price_q0").alias("median_price"),
        F.col("mileage_max").alias("max_mileage"),
        F.col("mileage_min").alias("min_mileage"),
        F.col("mileage_q0").alias("median_mileage"),
        F.col("last_updated").alias("last_seen"),
    )


def aggregate_drift(aggregates: DataFrame, prices: DataFrame) -> DataFrame:
    """Stored median next to the exact median of stored observations of the same vehicle."""
    dist = exact_distribution(prices, VEHICLE_KEY, ["price"]).select(
        *VEHICLE_KEY, F.col("price_q0").alias("obs_median"), F.col("price_rows").alias("n")
    )
    joined = aggregates.select(*VEHICLE_KEY, F.col("median_price").alias("agg_median")).join(dist, VEHICLE_KEY, "inner")
    return joined.select(
        *VEHICLE_KEY,
        "agg_median",
        "obs_median",
        "n",
        F.when(F.col("agg_median") != 0, (F.col("obs_median") - F.col("agg_median")) / F.col("agg_median")).alias(
            "rel_diff"
        ),
    )


def depreciation_curve(prices: DataFrame, ref_year: int = 2026) -> DataFrame:
    """Per make, model and age (ref_year minus a four-digit year): rows, mean and median price."""
    aged = prices.filter(F.col("year").rlike(r"^[0-9]{4}\z")).select(
        "make", "model", (F.lit(ref_year) - F.col("year").cast("int")).alias("age"), "price"
    )
    dist = exact_distribution(aged, ["make", "model", "age"], ["price"])
    return dist.select(
        "make",
        "model",
        F.col("age").cast("int"),
        F.col("price_rows").alias("n"),
        (F.col("price_sum") / F.col("price_n")).alias("mean_price"),
        F.col("price_q0").alias("median_price"),
    )


def mileage_price_slope(prices: DataFrame) -> DataFrame:
    """Least-squares price-on-mileage fit per vehicle with at least 3 rows and 2 mileages.

    Moments come from Spark's numerically stable, combinable covariance and
    variance aggregates.
    """
    fit = prices.groupBy(*VEHICLE_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("mileage").alias("_min_m"),
        F.max("mileage").alias("_max_m"),
        F.covar_pop("mileage", "price").alias("_cov"),
        F.var_pop("mileage").alias("_var_m"),
        F.var_pop("price").alias("_var_p"),
        (F.min("price") < F.max("price")).alias("_prices_differ"),
        F.avg("mileage").alias("_avg_m"),
        F.avg("price").alias("_avg_p"),
    )
    slope = F.col("_cov") / F.col("_var_m")
    r2 = F.when(F.col("_prices_differ"), F.pow(F.col("_cov"), 2) / (F.col("_var_m") * F.col("_var_p")))
    return fit.filter((F.col("n") >= 3) & (F.col("_min_m") < F.col("_max_m"))).select(
        *VEHICLE_KEY,
        "n",
        slope.alias("slope"),
        (F.col("_avg_p") - slope * F.col("_avg_m")).alias("intercept"),
        r2.alias("r2"),
    )


def price_outliers(prices: DataFrame, min_rows: int = 4, fence: float = 1.5, broadcast_rows: int = STATS_BROADCAST_ROWS) -> DataFrame:
    """Observations outside [q1 - 1.5 IQR, q3 + 1.5 IQR] of their vehicle's prices."""
    dist = exact_distribution(prices, VEHICLE_KEY, ["price"], quantiles=(0.25, 0.75))
    quartiles = dist.filter(F.col("price_rows") >= min_rows).select(
        *VEHICLE_KEY, F.col("price_q0").alias("q1"), F.col("price_q1").alias("q3")
    )
    quartiles = materialise(quartiles, "quartiles")
    if quartiles.count() <= broadcast_rows:
        quartiles = F.broadcast(quartiles)
    iqr = F.col("q3") - F.col("q1")
    return (
        prices.select(*VEHICLE_KEY, "price", "mileage")
        .join(quartiles, VEHICLE_KEY, "inner")
        .filter((F.col("price") < F.col("q1") - fence * iqr) | (F.col("price") > F.col("q3") + fence * iqr))
    )


def best_offers(prices: DataFrame, band: int = 1000) -> DataFrame:
    """Offers for which no other of the same vehicle is at least as good in price and mileage and better in one.

    Only the lowest mileage at each price can stay, and only if it is below that
    of every lower price. That running minimum is taken within bands of prices
    and carried from band to band, so a very common vehicle is spread over its
    bands. Of equal offers, the one updated first stands for all.
    """
    at_price = prices.groupBy(*VEHICLE_KEY, "price").agg(F.min(F.struct("mileage", "last_updated")).alias("_best"))
    at_price = at_price.select(*VEHICLE_KEY, "price", "_best.*", F.floor(F.col("price") / band).alias("_band"))
    at_price = materialise(at_price, "offers-by-price")
    cheaper = Window.partitionBy(*VEHICLE_KEY).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    bands = at_price.groupBy(*VEHICLE_KEY, "_band").agg(F.min("mileage").alias("_lowest"))
    bands = bands.select(*VEHICLE_KEY, "_band", F.min("_lowest").over(cheaper).alias("_before"))
    within = Window.partitionBy(*VEHICLE_KEY, "_band").orderBy("price").rowsBetween(Window.unboundedPreceding, -1)
    ranked = at_price.withColumn("_within", F.min("mileage").over(within)).join(bands, [*VEHICLE_KEY, "_band"])
    beaten = F.col("mileage") >= F.least("_within", "_before")
    return ranked.filter(~F.coalesce(beaten, F.lit(False))).select(*prices.columns)


def make_price_leaders(prices: DataFrame, top: int = 3) -> DataFrame:
    """The `top` models of each make by exact median price over all years, ties by model."""
    dist = exact_distribution(prices, ["make", "model"], ["price"]).select(
        "make", "model", F.col("price_q0").alias("median_price"), F.col("price_rows").alias("n")
    )
    w = Window.partitionBy("make").orderBy(F.desc("median_price"), F.asc("model"))
    return (
        dist.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select("make", "rank", "model", "median_price", "n")
    )


def observation_freshness(prices: DataFrame, as_of: str | dt.date = "2026-01-01", months: int = 6) -> DataFrame:
    """Per vehicle: rows, rows updated since the cut-off, latest update."""
    cutoff = F.lit(freshness_cutoff(as_of, months))
    return prices.groupBy(*VEHICLE_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("last_updated") >= cutoff).alias("recent"),
        F.max("last_updated").alias("latest"),
    )


def observation_key_skew(prices: DataFrame, top: int = 20) -> DataFrame:
    """The vehicles with the most observations and their share of all rows."""
    total = prices.select(F.count(F.lit(1))).scalar()
    order = [F.desc("n"), F.asc("make"), F.asc("model"), F.asc("year")]
    counted = prices.groupBy(*VEHICLE_KEY).agg(F.count(F.lit(1)).alias("n"))
    leaders = counted.orderBy(*order).limit(top)
    # The numbering window only ever sees the `top` rows kept above.
    return leaders.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *VEHICLE_KEY,
        "n",
        (F.col("n") / total).alias("share"),
    )


def price_band_histogram(prices: DataFrame, width: int = 5000) -> DataFrame:
    """Rows per make and price band; a band starts at the largest multiple of `width` not above the price."""
    band = (F.col("price") - F.pmod(F.col("price"), F.lit(width))).cast("long")
    return prices.groupBy("make", band.alias("band_start")).agg(F.count(F.lit(1)).alias("n"))


def approx_price_quantiles(prices: DataFrame) -> DataFrame:
    """10th, 50th and 90th nearest-rank price percentiles per vehicle.

    Rows are counted per (vehicle, price) first, so a vehicle holding a large
    share of all rows is spread over the whole cluster, and the percentiles are
    then read off each vehicle's distinct prices. The result is exact, which
    meets any approximation bound; a quantile sketch per vehicle would instead
    merge one sketch per map task in a single reducer for the hot vehicle.
    """
    q = nearest_rank_quantiles(prices, VEHICLE_KEY, "price", (0.1, 0.5, 0.9))
    return q.select(
        *VEHICLE_KEY,
        "n",
        F.col("q0").cast("double").alias("p10"),
        F.col("q1").cast("double").alias("p50"),
        F.col("q2").cast("double").alias("p90"),
    )


def approx_top_vehicles(prices: DataFrame, top: int = 20, support: float = 0.005) -> DataFrame:
    """Vehicles holding at least `support` of all rows, found without a full grouping.

    A frequent-items pass keeps a bounded set of counters per partition and
    returns at most 1/support candidates (every vehicle above the support is
    among them). A second pass counts only those candidates, through a
    broadcast semi-join whose size is bounded by 1/support.
    """
    keyed = prices.select(F.to_json(F.struct(*VEHICLE_KEY)).alias("_key"))
    total = prices.select(F.count(F.lit(1))).scalar()
    found = keyed.stat.freqItems(["_key"], support).collect()[0][0]
    spark = prices.sparkSession
    candidates = spark.createDataFrame([(k,) for k in found], "_key string")
    counted = (
        prices.select(*VEHICLE_KEY, F.to_json(F.struct(*VEHICLE_KEY)).alias("_key"))
        .join(F.broadcast(candidates), "_key", "left_semi")
        .groupBy(*VEHICLE_KEY)
        .agg(F.count(F.lit(1)).cast("double").alias("approx_n"))
    )
    share = F.col("approx_n") / total
    return (
        counted.withColumn("share", share)
        .filter(F.col("share") >= support)
        .orderBy(F.desc("approx_n"), *VEHICLE_KEY)
        .limit(top)
    )


def _text_kinds(texts: str, field: str, parser):
    return F.transform(
        texts,
        lambda t: F.struct(F.lit(field).alias("field"), price_rules.price_text_kind(t, parser).alias("kind")),
    )


def price_text_audit(fields: DataFrame) -> DataFrame:
    """Per field ('price', 'mileage') and kind ('numeric', 'decimal', 'other'):
    texts, pages holding at least one such text, and the share of that field's texts.

    Each page row contributes each (field, kind) it holds once, with the
    number of such texts, so pages and texts come from one aggregation.
    """
    kinds = F.concat(
        _text_kinds("price_texts", "price", price_rules.parse_price),
        _text_kinds("mileage_texts", "mileage", price_rules.parse_mileage),
    )
    per_page = fields.select(kinds.alias("_kinds")).select(
        "_kinds", F.explode(F.array_distinct("_kinds")).alias("_k")
    )
    per_page = per_page.select(
        "_k.field", "_k.kind", F.size(F.filter("_kinds", lambda x: x == F.col("_k"))).alias("_n")
    )
    counted = per_page.groupBy("field", "kind").agg(F.sum("_n").alias("texts"), F.count(F.lit(1)).alias("pages"))
    field_total = F.sum("texts").over(Window.partitionBy("field"))
    return counted.select("field", "kind", "texts", "pages", (F.col("texts") / field_total).alias("share"))
