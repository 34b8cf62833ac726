"""The auction jobs: ingest, decode, export, price refresh, and their nightly chain.

Each job reads its inputs from a folder of Parquet files and its stored
tables from a `TableStore`, computes its whole batch and checkpoints it before
the first write, and writes in an order that leaves the marker of finished
work last:

* ingest appends lots before ledger rows and skips URLs whose lots are
  already staged, so a stop between the two writes is repaired by rerunning;
* decode appends decoded rows for VINs that still have none, so a rerun never
  decodes a VIN twice;
* price refresh changes observations before aggregates; both are upserts,
  so a rerun converges to the same tables.

A failed write raises.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.time import as_date
from gavel.operators import catalog as cat
from gavel.operators import decode as dec
from gavel.operators import ingest as ing
from gavel.operators import pricing as pr
from gavel.operators.ledger import retry_candidates
from gavel.operators.quality import distinct_rows
from gavel.plans.catalog import export_catalog
from gavel.schemas import VEHICLE_KEY
from gavel.sources.tables import TableStore, list_dirs, materialise, read_input

DEFAULT_RUN_TS = "2026-01-01T00:00:00+00:00"
DEFAULT_AS_OF = "2026-01-01"

# Incoming upsert batches up to this many rows are broadcast to the anti-join,
# so the stored table is filtered map-side and never shuffled.
UPSERT_BROADCAST_ROWS = 1_000_000


def _materialise(df: DataFrame) -> DataFrame:
    """The batch written once to the shared checkpoint folder and read back; cuts lineage before writes."""
    return materialise(df, "batch")


@dataclass
class IngestResult:
    """Lots and ledger rows of one ingest run."""

    lots: DataFrame
    ledger: DataFrame


def ingest_batch(
    spark: SparkSession,
    inputs_dir: str,
    store: TableStore,
    run_ts: str | dt.datetime = DEFAULT_RUN_TS,
    prefix: str = ing.DEFAULT_PREFIX,
    page_sep: str = "\n",
) -> IngestResult:
    """The lots and ledger rows one ingest run would write, materialised, without writing."""
    index_pages = read_input(spark, inputs_dir, "index_pages")
    fetches = read_input(spark, inputs_dir, "fetches")
    cells = read_input(spark, inputs_dir, "document_cells")
    pages = read_input(spark, inputs_dir, "document_pages")
    candidates = _materialise(ing.new_urls(ing.extract_links(index_pages, prefix), store.read("url_list")))
    staged_urls = store.read("auction_list_staging").select("url").distinct()
    to_load = candidates.join(staged_urls, "url", "left_anti")
    lots = ing.lots_for_candidates(to_load, fetches, cells, pages, page_sep)
    ledger = ing.build_ledger(candidates, fetches, cells, pages, run_ts)
    return IngestResult(_materialise(lots), _materialise(ledger))


def ingest_auctions(
    spark: SparkSession,
    inputs_dir: str,
    store: TableStore,
    run_ts: str | dt.datetime = DEFAULT_RUN_TS,
    prefix: str = ing.DEFAULT_PREFIX,
    page_sep: str = "\n",
) -> IngestResult:
    """Run ingest: append new lots to staging, then the run's ledger rows. Returns what was written."""
    batch = ingest_batch(spark, inputs_dir, store, run_ts, prefix, page_sep)
    if batch.ledger.isEmpty():
        return batch
    written_lots = store.append("auction_list_staging", batch.lots)
    written_ledger = store.append("url_list", batch.ledger)
    return IngestResult(written_lots, written_ledger)


def retry_failed_documents(
    spark: SparkSession,
    inputs_dir: str,
    store: TableStore,
    run_ts: str | dt.datetime = DEFAULT_RUN_TS,
    page_sep: str = "\n",
) -> IngestResult:
    """Load documents that failed in earlier runs but are readable now, and record each attempt.

    Lots are appended before ledger rows, and documents with staged lots add
    none, so a rerun after a stop between the two writes loads nothing twice.
    """
    fetches, cells, pages = (
        read_input(spark, inputs_dir, name) for name in ("fetches", "document_cells", "document_pages")
    )
    attempted = _materialise(retry_candidates(store.read("url_list"), fetches).select("url"))
    staged = store.read("auction_list_staging").select("url")
    lots = ing.lots_for_candidates(attempted.join(staged, "url", "left_anti"), fetches, cells, pages, page_sep)
    lots, ledger = _materialise(lots), _materialise(ing.build_ledger(attempted, fetches, cells, pages, run_ts))
    if ledger.isEmpty():
        return IngestResult(lots, ledger)
    return IngestResult(store.append("auction_list_staging", lots), store.append("url_list", ledger))


@dataclass
class DecodeResult:
    """Decoded rows and drift report rows of one decode run."""

    decoded: DataFrame
    drift: DataFrame


def decode_batch(spark: SparkSession, inputs_dir: str, store: TableStore) -> DecodeResult:
    """Decoded rows and drift rows for every pending VIN, materialised, without writing."""
    attributes = read_input(spark, inputs_dir, "vin_attributes")
    pending = _materialise(dec.pending_vins(store.read("auction_list_staging"), store.read("auction_list_decoded")))
    wide = _materialise(dec.attributes_wide(pending, attributes))
    return DecodeResult(dec.decoded_rows(wide), _materialise(dec.drift_rows(pending, attributes)))


def decode_vins(spark: SparkSession, inputs_dir: str, store: TableStore) -> DecodeResult:
    """Run decode: append drift report rows of pending VINs, then their decoded rows.

    A decoded row marks its VIN as finished, so it comes last; after a stop
    between the two writes, the next run skips VINs whose drift is stored.
    """
    batch = decode_batch(spark, inputs_dir, store)
    if batch.decoded.isEmpty():
        return batch
    drift = batch.drift
    if store.has_table("schema_drift_report"):
        drift = drift.join(store.read("schema_drift_report", drift.schema).select("vin").distinct(), "vin", "left_anti")
    drift = store.append("schema_drift_report", drift)
    written = store.append("auction_list_decoded", batch.decoded)
    return DecodeResult(written, drift)


def redecode_all_vins(spark: SparkSession, inputs_dir: str, store: TableStore) -> DataFrame:
    """Rebuild decoded rows for every VIN with decoder rows into a separate copy of the table.

    Give it a store that doesn't hold such a copy yet.
    """
    return store.append("auction_list_decoded_rebuild", _materialise(dec.redecode_all(read_input(spark, inputs_dir, "vin_attributes"))))


def compact_staging(store: TableStore) -> DataFrame:
    """Rewrite staging without exact repeated rows, laid out by auction year and month.

    The new copy replaces the stored rows only once it is completely written.
    """
    return store.rewrite("auction_list_staging", distinct_rows)


def rebuild_staging(spark: SparkSession, inputs_dir: str, store: TableStore, page_sep: str = "\n") -> DataFrame:
    """Read all loaded documents again and put their lots in place of the stored ones.

    For use after the reading rules change: it also restores lots that a failed
    write lost and drops second loads. A document that now gives no lot keeps
    its stored rows. The ledger is not changed.
    """
    loaded = store.read("url_list").filter(F.col("status") == ing.LOADED).select("url").distinct()
    fetches, cells, pages = (
        read_input(spark, inputs_dir, name) for name in ("fetches", "document_cells", "document_pages")
    )
    lots = _materialise(ing.lots_for_candidates(_materialise(loaded), fetches, cells, pages, page_sep))
    reread = lots.select("url").distinct()
    return store.rewrite(
        "auction_list_staging", lambda stored: stored.join(reread, "url", "left_anti").unionByName(lots)
    )


def export_upcoming(store: TableStore, export_dir: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Export the upcoming catalog as nested JSON Lines.

    Each run writes a new version folder `<export_dir>/catalog-<as_of>/v<N>`;
    a version is complete once its `_SUCCESS` marker exists, so a rerun after
    a stop simply writes the next version and never touches earlier ones.
    """
    staging = store.read("auction_list_staging", from_day=as_of)
    catalog = cat.upcoming_catalog(staging, store.read("auction_list_decoded"), as_of)
    base = f"{export_dir.rstrip('/')}/catalog-{as_date(as_of).isoformat()}"
    versions = [int(name[1:]) for name in list_dirs(store.spark, base) if name.startswith("v") and name[1:].isdigit()]
    return export_catalog(catalog, f"{base}/v{max(versions, default=0) + 1:08d}")


@dataclass
class PriceBatch:
    """Stale vehicles, their listing statistics and observation pairs, before any write."""

    stale: DataFrame
    stats: DataFrame
    pairs: DataFrame


@dataclass
class PriceResult:
    """The aggregate and observation tables after a price run, and the batch that was written."""

    aggregates: DataFrame
    observations: DataFrame
    batch: PriceBatch


def price_batch(
    spark: SparkSession, inputs_dir: str, store: TableStore, as_of: str | dt.date = DEFAULT_AS_OF, months: int = 6
) -> PriceBatch:
    """Stale vehicles, statistics of their latest listing page and its pairs, materialised."""
    stale = _materialise(
        pr.stale_vehicles(
            store.read("auction_list_staging", from_day=as_of),
            store.read("auction_list_decoded"),
            store.read("car_aggregates"),
            as_of,
            months,
        )
    )
    listing = read_input(spark, inputs_dir, "listing_pages").join(stale, VEHICLE_KEY, "left_semi")
    latest = pr.latest_pages(listing, _bounded(_materialise(pr.latest_times(listing))))
    samples = _materialise(pr.parsed_samples(pr.extract_listing_fields(latest)))
    stats = _materialise(pr.priced(pr.sample_stats(samples)))
    pairs = _materialise(pr.pair_observations(samples.join(stats.select(*VEHICLE_KEY), VEHICLE_KEY, "left_semi")))
    return PriceBatch(stale, stats, pairs)


def _bounded(df: DataFrame, rows: int = UPSERT_BROADCAST_ROWS) -> DataFrame:
    return F.broadcast(df) if df.count() <= rows else df


def upsert_observations(store: TableStore, pairs: DataFrame, run_ts: str | dt.datetime) -> None:
    """Upsert (price, mileage) pairs into the stored observations, rewriting only the partitions they fall in."""
    store.upsert("car_prices", pairs, lambda stored, new: pr.upsert_price_observations(stored, _bounded(new), run_ts))


def refresh_prices(
    spark: SparkSession,
    inputs_dir: str,
    store: TableStore,
    as_of: str | dt.date = DEFAULT_AS_OF,
    run_ts: str | dt.datetime = DEFAULT_RUN_TS,
    months: int = 6,
) -> PriceResult:
    """Run the price job: upsert observations first, then aggregates. Returns both tables after."""
    batch = price_batch(spark, inputs_dir, store, as_of, months)
    upsert_observations(store, batch.pairs, run_ts)
    store.upsert("car_aggregates", batch.stats, lambda stored, new: pr.upsert_price_aggregates(stored, _bounded(new), run_ts))
    return PriceResult(store.read("car_aggregates"), store.read("car_prices"), batch)


def nightly_refresh(
    spark: SparkSession,
    inputs_dir: str,
    store: TableStore,
    export_dir: str,
    as_of: str | dt.date = DEFAULT_AS_OF,
    run_ts: str | dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Ingest, decode, export and price refresh for one date, in that order.

    Each step picks up exactly the work that is still missing, so after a stop
    at any point the whole chain can simply be started again.
    """
    ingested = ingest_auctions(spark, inputs_dir, store, run_ts)
    decoded = decode_vins(spark, inputs_dir, store)
    exported = export_upcoming(store, export_dir, as_of)
    priced = refresh_prices(spark, inputs_dir, store, as_of, run_ts)
    steps = [
        ("ingest", "auction_list_staging", ingested.lots.count()),
        ("ingest", "url_list", ingested.ledger.count()),
        ("decode", "auction_list_decoded", decoded.decoded.count()),
        ("decode", "schema_drift_report", decoded.drift.count()),
        ("export", "catalog", exported.count()),
        ("price", "car_prices", priced.batch.pairs.count()),
        ("price", "car_aggregates", priced.batch.stats.count()),
    ]
    return spark.createDataFrame(steps, "step string, target string, rows bigint")

