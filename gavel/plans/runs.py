"""Job runs over a folder of auction tables, each on a fresh working copy.

The given folder is treated as read-only: every run creates a new table store
under the shared checkpoint folder, seeded from the given tables, so appended
and rewritten tables never touch the originals. Each function returns what
its job wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators import model as price_model_ops
from gavel.operators import price_levels
from gavel.operators.catalog import upcoming_lots
from gavel.operators.quality import table_changes
from gavel.plans import jobs
from gavel.session import new_work_dir
from gavel.sources.tables import TableStore, read_input


def working_store(spark: SparkSession, tables_dir: str, purpose: str) -> TableStore:
    """A new, empty store under the checkpoint folder that reads `tables_dir` as its seed."""
    return TableStore(spark, new_work_dir(spark, purpose), seed_dir=tables_dir)


def ingest_auctions(spark: SparkSession, tables_dir: str, run_ts: str | dt.datetime = jobs.DEFAULT_RUN_TS) -> DataFrame:
    """Lots appended by one ingest run."""
    store = working_store(spark, tables_dir, "ingest")
    return jobs.ingest_auctions(spark, tables_dir, store, run_ts).lots


def retry_failed_documents(
    spark: SparkSession, tables_dir: str, run_ts: str | dt.datetime = jobs.DEFAULT_RUN_TS
) -> DataFrame:
    """Lots loaded by one retry of documents that failed earlier but are readable now."""
    store = working_store(spark, tables_dir, "retry")
    return jobs.retry_failed_documents(spark, tables_dir, store, run_ts).lots


def rebuild_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging after all loaded documents were read again."""
    store = working_store(spark, tables_dir, "rebuild")
    return jobs.rebuild_staging(spark, tables_dir, store)


def rebuild_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lots that a rebuild would add, remove or multiply."""
    return table_changes(read_input(spark, tables_dir, "auction_list_staging"), rebuild_staging(spark, tables_dir))


def rolling_price_percentiles(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """Each make's price percentiles over the past twelve months, from monthly summaries stored in a new folder."""
    folder = new_work_dir(spark, "price-summaries")
    price_levels.store_summaries(read_input(spark, tables_dir, "car_prices"), folder)
    return price_levels.rolling_percentiles(price_levels.read_summaries(spark, folder), months)


def decode_vins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded rows appended by one decode run."""
    store = working_store(spark, tables_dir, "decode")
    return jobs.decode_vins(spark, tables_dir, store).decoded


def redecode_all_vins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded rows rebuilt for every VIN with decoder rows, written as a separate copy."""
    store = working_store(spark, tables_dir, "redecode")
    return jobs.redecode_all_vins(spark, tables_dir, store)


def compact_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rewritten without exact repeats, partitioned by auction year and month."""
    store = working_store(spark, tables_dir, "compact")
    return jobs.compact_staging(store)


def refresh_prices(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = jobs.DEFAULT_AS_OF,
    run_ts: str | dt.datetime = jobs.DEFAULT_RUN_TS,
) -> DataFrame:
    """car_aggregates after one price refresh."""
    store = working_store(spark, tables_dir, "prices")
    return jobs.refresh_prices(spark, tables_dir, store, as_of, run_ts).aggregates


def refresh_price_observations(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = jobs.DEFAULT_AS_OF,
    run_ts: str | dt.datetime = jobs.DEFAULT_RUN_TS,
) -> DataFrame:
    """car_prices after one price refresh."""
    store = working_store(spark, tables_dir, "prices")
    return jobs.refresh_prices(spark, tables_dir, store, as_of, run_ts).observations


def nightly_refresh(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = jobs.DEFAULT_AS_OF,
    run_ts: str | dt.datetime = jobs.DEFAULT_RUN_TS,
) -> DataFrame:
    """Rows written per step by the chained ingest, decode, export and price refresh."""
    store = working_store(spark, tables_dir, "nightly")
    return jobs.nightly_refresh(spark, tables_dir, store, f"{store.root}/exports", as_of, run_ts)


def price_model(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = jobs.DEFAULT_AS_OF,
    train_before: str = "2025-01-01",
    mileage: int = 60_000,
    folder: str | None = None,
) -> DataFrame:
    """Predicted market price at `mileage` miles for every upcoming decoded lot with a
    four-digit model year. The model and its held-out errors are saved in `folder`, which
    must not exist yet and defaults to a new working folder; both are logged."""
    prices = read_input(spark, tables_dir, "car_prices")
    model = price_model_ops.train_price_model(prices, train_before)
    folder = folder or new_work_dir(spark, "price-model")
    model.save(folder)
    errors = price_model_ops.held_out_errors(model, prices, train_before)
    logging.getLogger(__name__).info("price model saved in %s, held-out errors %s", folder, errors)
    spark.createDataFrame([(json.dumps(errors),)], "metrics string").coalesce(1).write.text(f"{folder}/held_out")
    staging = read_input(spark, tables_dir, "auction_list_staging")
    decoded = read_input(spark, tables_dir, "auction_list_decoded")
    lots = (
        upcoming_lots(staging, as_of)
        .select("vin", "auction_date")
        .distinct()
        .join(
            decoded.filter(F.col("model_year").rlike(r"^[0-9]{4}\z"))
            .select("vin", "make", "model", F.col("model_year").alias("year"))
            .dropDuplicates(["vin"]),
            "vin",
        )
    )
    return model.predict(lots, mileage).select("vin", "auction_date", "predicted_price")
