"""Price levels over long spans, from one stored summary per make and month.

A summary is a quantile sketch with a count. Sketches merge, so any span of
months is answered from its summaries, and a new month only reads its own
observations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.time import add_months, midnight_utc, month_start, utc_date

# Keeps ranks within 0.3 % of the observations with 99 % confidence, and is exact up to as many of them.
SKETCH_SIZE = 1024
SUMMARIES = "make string, n long, sketch binary, month date"


def month_summaries(prices: DataFrame) -> DataFrame:
    """Count and price sketch per make and UTC month of `last_updated`."""
    return prices.groupBy("make", month_start(utc_date("last_updated")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("price", SKETCH_SIZE).alias("sketch")
    )


def store_summaries(prices: DataFrame, folder: str, months: Iterable[dt.date] | None = None) -> None:
    """Write the summaries of some months, or of all, to `folder`, a Parquet table partitioned by month.

    Months that are there already are replaced, all others stay as they are.
    Only the observations of the given months are read.
    """
    if months is not None:
        wanted = F.lit(False)
        for month in sorted(set(months)):
            start, end = midnight_utc(month.replace(day=1)), midnight_utc(add_months(month.replace(day=1), 1))
            wanted = wanted | ((F.col("last_updated") >= F.lit(start)) & (F.col("last_updated") < F.lit(end)))
        prices = prices.filter(wanted)
    writer = month_summaries(prices).write.partitionBy("month").mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(folder)


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summaries (make, n, sketch, month)."""
    return spark.read.schema(SUMMARIES).parquet(folder)


def rolling_percentiles(summaries: DataFrame, months: int = 12) -> DataFrame:
    """10th, 50th and 90th price percentile of each make over the `months` months up to each month with observations."""
    present = summaries.select("make", "month")
    spans = summaries.withColumn("_later", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
    spans = spans.withColumn("month", F.add_months("month", F.col("_later"))).join(present, ["make", "month"])
    merged = spans.groupBy("make", "month").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("_sketch"))
    percentiles = [
        F.kll_sketch_get_quantile_bigint("_sketch", F.lit(share)).cast("double").alias(name)
        for name, share in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))
    ]
    return merged.select("make", "month", "n", *percentiles)
