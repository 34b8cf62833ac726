"""Continuous versions of the auction jobs, on Structured Streaming.

Sources are Parquet folders read as file streams with the declared schemas.
Progress and aggregation state live in a checkpoint folder on shared storage,
so a restarted query resumes where it stopped. No watermark is set: late rows
are never dropped, which is what the results require, at the price of state
that grows with the number of distinct keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel import schemas
from gavel.operators import ingest as ing
from gavel.operators import pricing as pr
from gavel.operators.ledger import latest_status_agg
from gavel.operators.ingest import LOADED
from gavel.session import new_work_dir
from gavel.sources.tables import TableStore, materialise, read_input
from gavel.streaming.sinks import log_writer, upsert_writer


def read_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """`<folder>/<table>*.parquet` as a file stream with the table's declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[table]).option("pathGlobFilter", f"{table}*.parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def run_available(query_builder, checkpoint: str, state_store: str | None = None) -> None:
    """Process what has arrived since the last run, and wait for it. `state_store` names another state store than the session's."""
    conf = SparkSession.active().conf
    usual = conf.get(STATE_STORE)
    conf.set(STATE_STORE, state_store or usual)
    try:
        query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(STATE_STORE, usual)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


AUCTION_COUNTS = T.StructType(
    [
        T.StructField("auction_date", T.DateType()),
        T.StructField("borough", T.StringType()),
        T.StructField("vin", T.StringType()),
        T.StructField("lots", T.LongType()),
    ]
)


def _merge_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("auction_date", "borough", "vin").agg(F.max("lots").alias("lots"))


def auction_counts(spark: SparkSession, source_dir: str, store: TableStore, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lots and distinct VINs per auction date and borough, from staged lots arriving as a stream.

    The state keeps a count per (date, borough, vin); distinct VINs are the
    keys present, so late rows of any age still count.
    """
    lots = read_stream(spark, source_dir, "auction_list_staging", files_per_trigger)
    counts = lots.groupBy("auction_date", "borough", "vin").agg(F.count(F.lit(1)).alias("lots"))
    writer = log_writer(store, "auction_counts_log", AUCTION_COUNTS)
    run_available(counts.writeStream.outputMode("update").foreachBatch(writer), checkpoint)
    latest = _merge_counts(store.read("auction_counts_log", AUCTION_COUNTS))
    return latest.groupBy("auction_date", "borough").agg(
        F.sum("lots").alias("lots"), F.count("vin").alias("vins")
    )


LEDGER_LATEST = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("process_time", T.TimestampType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("ever_loaded", T.BooleanType()),
    ]
)


def _merge_ledger(rows: DataFrame) -> DataFrame:
    return rows.groupBy("url").agg(
        latest_status_agg().alias("_latest"),
        F.max("attempts").alias("attempts"),
        F.max("ever_loaded").alias("ever_loaded"),
    ).select("url", "_latest.status", "_latest.process_time", "attempts", "ever_loaded")


def ledger_latest(spark: SparkSession, source_dir: str, store: TableStore, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Latest status per URL from ledger rows arriving in any order.

    An older row arriving late never replaces a newer status; attempts are
    counted in checkpointed state, so a restart does not count twice.
    """
    rows = read_stream(spark, source_dir, "url_list", files_per_trigger)
    state = rows.groupBy("url").agg(
        latest_status_agg().alias("_latest"),
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("status") == LOADED).alias("ever_loaded"),
    ).select("url", "_latest.status", "_latest.process_time", "attempts", "ever_loaded")
    writer = log_writer(store, "ledger_latest_log", LEDGER_LATEST)
    run_available(state.writeStream.outputMode("update").foreachBatch(writer), checkpoint)
    return _merge_ledger(store.read("ledger_latest_log", LEDGER_LATEST))


def _merge_observations(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*schemas.OBSERVATION_KEY).agg(F.max("pages").alias("pages"), F.max("last_seen").alias("last_seen"))


def price_observations(spark: SparkSession, source_dir: str, store: TableStore, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Observations from every scraped listing page arriving as a stream.

    Each page contributes each of its distinct pairs once; state keeps the
    page count and latest scrape time per (vehicle, price, mileage).
    """
    pages = read_stream(spark, source_dir, "listing_pages", files_per_trigger)
    # Parsing HTML is the costly step: spread each micro-batch over the cluster.
    pages = pages.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    samples = pr.parsed_samples(pr.extract_listing_fields(pages))
    per_page = samples.select(
        *schemas.VEHICLE_KEY,
        "scraped_at",
        F.array_distinct(_pairs_array()).alias("_pairs"),
    ).select(*schemas.VEHICLE_KEY, "scraped_at", F.explode("_pairs").alias("_p"))
    counted = per_page.groupBy(*schemas.VEHICLE_KEY, F.col("_p.price").alias("price"), F.col("_p.mileage").alias("mileage")).agg(
        F.count(F.lit(1)).alias("pages"), F.max("scraped_at").alias("last_seen")
    )
    writer = upsert_writer(store, "page_observations", _merge_observations)
    run_available(counted.writeStream.outputMode("update").foreachBatch(writer), checkpoint)
    return store.read("page_observations")


def _pairs_array():
    """Positional (price, mileage) pairs of one page, both sides numeric."""
    shorter = F.least(F.size("prices"), F.size("mileages"))
    zipped = F.slice(F.arrays_zip(F.col("prices").alias("price"), F.col("mileages").alias("mileage")), 1, shorter)
    return F.filter(zipped, lambda p: p["price"].isNotNull() & p["mileage"].isNotNull())


def ingest_lots(
    spark: SparkSession,
    source_dir: str,
    inputs_dir: str,
    store: TableStore,
    checkpoint: str,
    run_ts: str | dt.datetime = "2026-01-01T00:00:00+00:00",
    prefix: str = ing.DEFAULT_PREFIX,
    page_sep: str = "\n",
    files_per_trigger: int | None = None,
    close_unfetched: bool = False,
) -> DataFrame:
    """Ingest driven by fetch records arriving as a stream.

    A URL is handled when its first fetch record arrives (later records for it
    are dropped by the stream's de-duplication state). Each micro-batch runs
    the ingest rules for its URLs against the static inputs and the store:
    lots are appended before ledger rows, and URLs already ledgered or staged
    are skipped, so a replayed micro-batch appends nothing twice. Candidates
    without a fetch record stay open for later runs. Set `close_unfetched` only
    when the stream has ended for good: it records them as unreadable, as a
    batch run would.
    """
    index_pages = read_input(spark, inputs_dir, "index_pages")
    cells = read_input(spark, inputs_dir, "document_cells")
    pages = read_input(spark, inputs_dir, "document_pages")
    fetches = read_stream(spark, source_dir, "fetches", files_per_trigger).dropDuplicates(["url"])
    links = materialise(ing.extract_links(index_pages, prefix).select("url").distinct(), "stream-links")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = materialise(batch, "stream-fetches")
        candidates = ing.new_urls(links, store.read("url_list")).join(batch.select("url"), "url", "left_semi")
        candidates = materialise(candidates, "stream-candidates")
        if candidates.isEmpty():
            return
        staged = store.read("auction_list_staging").select("url").distinct()
        lots = ing.lots_for_candidates(candidates.join(staged, "url", "left_anti"), batch, cells, pages, page_sep)
        ledger = materialise(ing.build_ledger(candidates, batch, cells, pages, run_ts), "stream-ledger")
        store.append("auction_list_staging", lots)
        store.append("url_list", ledger)

    run_available(fetches.writeStream.foreachBatch(handle), checkpoint)
    if close_unfetched:
        unfetched = materialise(ing.new_urls(links, store.read("url_list")), "stream-unfetched")
        if not unfetched.isEmpty():
            no_fetches = spark.createDataFrame([], schemas.FETCHES)
            store.append("url_list", ing.build_ledger(unfetched, no_fetches, cells, pages, run_ts))
    return store.read_appends("auction_list_staging")


# Entry functions over a folder of tables, each with a fresh store and checkpoint.

def _fresh(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[TableStore, str]:
    root = new_work_dir(spark, purpose)
    return TableStore(spark, root, seed_dir=tables_dir), f"{root}/_checkpoint"


def stream_auction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots and distinct VINs per auction date and borough, counted as a stream."""
    store, checkpoint = _fresh(spark, tables_dir, "stream-auction-counts")
    return auction_counts(spark, tables_dir, store, checkpoint)


def stream_ledger_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest status per document URL, maintained from a stream of ledger rows."""
    store, checkpoint = _fresh(spark, tables_dir, "stream-ledger")
    return ledger_latest(spark, tables_dir, store, checkpoint)


def stream_price_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation pairs of every listing page, maintained from a stream of pages."""
    store, checkpoint = _fresh(spark, tables_dir, "stream-observations")
    return price_observations(spark, tables_dir, store, checkpoint)


def stream_ingest_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots appended by ingest driven from a stream of fetch records."""
    store, checkpoint = _fresh(spark, tables_dir, "stream-ingest")
    return ingest_lots(spark, tables_dir, tables_dir, store, checkpoint)
