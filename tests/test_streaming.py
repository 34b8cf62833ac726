"""Streaming jobs give the batch results, with rows split over several files arriving out of
order, repeated rows included, and a rerun on the same checkpoint adds nothing."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from support import assert_same_rows, rows_of, tables_dir

from gavel import schemas
from gavel.plans import reports, runs
from gavel.sources.tables import TableStore
from gavel.sources.markup import find_listing_texts
from gavel.streaming import jobs as streams


def _parse(text, strip):
    cleaned = text.strip(strip).replace(",", "")
    return int(cleaned) if cleaned and cleaned.isascii() and cleaned.isdigit() else None


def _split(spark, folder, table, target, parts=3, repeat_first=True):
    """Write `table` as several files whose rows interleave in time, the first file repeated."""
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    chunks = [df.filter(bucket == i) for i in range(parts)]
    if repeat_first:
        chunks.append(chunks[0])
    os.makedirs(target, exist_ok=True)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(f"{target}/_{table}_{i}")
        part = [f for f in os.listdir(f"{target}/_{table}_{i}") if f.endswith(".parquet")][0]
        os.replace(f"{target}/_{table}_{i}/{part}", f"{target}/{table}_{i:03d}.parquet")


def test_ledger_latest_stream_equals_batch(spark, scratch):
    folder = tables_dir("odd")
    source = f"{scratch}/source"
    _split(spark, folder, "url_list", source, repeat_first=False)
    store = TableStore(spark, f"{scratch}/store")
    got = streams.ledger_latest(spark, source, store, f"{scratch}/ckpt", files_per_trigger=1)
    expected = reports.ledger_latest_status(spark, folder)
    assert_same_rows(rows_of(got.toPandas(), expected.columns), rows_of(expected.toPandas(), expected.columns))
    again = streams.ledger_latest(spark, source, store, f"{scratch}/ckpt", files_per_trigger=1)
    assert_same_rows(rows_of(again.toPandas(), expected.columns), rows_of(expected.toPandas(), expected.columns))


def test_new_checkpoint_never_brings_back_an_older_status(spark, scratch):
    source, store = f"{scratch}/source", TableStore(spark, f"{scratch}/store")
    os.makedirs(source)

    def arrive(day, status):
        rows = spark.createDataFrame([("u", status, dt.datetime(2024, 1, day))], schemas.URL_LIST)
        pq.write_table(rows.toArrow(), f"{source}/url_list_{day}.parquet")

    arrive(2, "HTTPError")
    streams.ledger_latest(spark, source, store, f"{scratch}/first", files_per_trigger=1)
    arrive(3, "loaded_url")
    streams.ledger_latest(spark, source, store, f"{scratch}/first", files_per_trigger=1)
    again = streams.ledger_latest(spark, source, store, f"{scratch}/second", files_per_trigger=1)
    assert [(r["status"], r["attempts"], r["ever_loaded"]) for r in again.collect()] == [("loaded_url", 2, True)]


def test_auction_counts_stream_counts_repeats_and_late_rows(spark, scratch):
    folder = tables_dir("odd")
    source = f"{scratch}/source"
    _split(spark, folder, "auction_list_staging", source)
    store = TableStore(spark, f"{scratch}/store")
    got = streams.auction_counts(spark, source, store, f"{scratch}/ckpt", files_per_trigger=1)
    staged = spark.read.parquet(*[f"{source}/{f}" for f in sorted(os.listdir(source)) if f.endswith(".parquet")]).toPandas()
    exact = staged.groupby(["auction_date", "borough"], dropna=False).agg(lots=("vin", "size"), vins=("vin", "nunique")).reset_index()
    assert_same_rows(rows_of(got.toPandas(), ["auction_date", "borough", "lots", "vins"]), rows_of(exact, ["auction_date", "borough", "lots", "vins"]))


def test_ingest_stream_equals_batch_ingest(spark, scratch):
    folder = tables_dir("sf0.01")
    source = f"{scratch}/source"
    _split(spark, folder, "fetches", source)
    store = TableStore(spark, f"{scratch}/store", seed_dir=folder)
    got = streams.ingest_lots(spark, source, folder, store, f"{scratch}/ckpt", files_per_trigger=1, close_unfetched=True)
    expected = runs.ingest_auctions(spark, folder)
    assert_same_rows(rows_of(got.toPandas(), expected.columns), rows_of(expected.toPandas(), expected.columns))
    rerun = streams.ingest_lots(spark, source, folder, store, f"{scratch}/ckpt", files_per_trigger=1)
    assert rerun.count() == got.count()
    ledger = sorted((r["url"], r["status"]) for r in store.read_appends("url_list").collect())
    batch_ledger = sorted((r["url"], r["status"]) for r in reports.build_ledger(spark, folder).collect())
    assert ledger == batch_ledger


def test_fetches_that_arrive_later_are_still_loaded(spark, scratch):
    folder = tables_dir("sf0.001")
    fetches = spark.read.parquet(f"{folder}/fetches.parquet")
    early = F.pmod(F.xxhash64("url"), F.lit(2)) == 0
    source, store = f"{scratch}/source", TableStore(spark, f"{scratch}/store", seed_dir=folder)
    os.makedirs(source)
    pq.write_table(fetches.filter(early).toArrow(), f"{source}/fetches_1.parquet")
    streams.ingest_lots(spark, source, folder, store, f"{scratch}/ckpt")
    pq.write_table(fetches.filter(~early).toArrow(), f"{source}/fetches_2.parquet")
    got = streams.ingest_lots(spark, source, folder, store, f"{scratch}/ckpt", close_unfetched=True)
    expected = runs.ingest_auctions(spark, folder)
    assert_same_rows(rows_of(got.toPandas(), expected.columns), rows_of(expected.toPandas(), expected.columns))
    ledger = sorted((r["url"], r["status"]) for r in store.read_appends("url_list").collect())
    assert ledger == sorted((r["url"], r["status"]) for r in reports.build_ledger(spark, folder).collect())


def test_price_observation_stream(spark, scratch):
    folder = tables_dir("sf0.001")
    source = f"{scratch}/source"
    _split(spark, folder, "listing_pages", source)
    store = TableStore(spark, f"{scratch}/store")
    got = streams.price_observations(spark, source, store, f"{scratch}/ckpt", files_per_trigger=2)
    pages = spark.read.parquet(*[f"{source}/{f}" for f in sorted(os.listdir(source)) if f.endswith(".parquet")]).collect()
    expected = {}
    for page in pages:
        prices, mileages = find_listing_texts(page["html"])
        pairs = set()
        for price, mileage in zip(prices, mileages):
            p, m = _parse(price, "$"), _parse(mileage, " mi.")
            if p is not None and m is not None:
                pairs.add((p, m))
        for p, m in pairs:
            key = (page["make"], page["model"], page["year"], p, m)
            count, seen = expected.get(key, (0, None))
            expected[key] = (count + 1, page["scraped_at"] if seen is None else max(seen, page["scraped_at"]))
    got_rows = {tuple(r[:5]): (r["pages"], r["last_seen"]) for r in got.collect()}
    assert got_rows == expected


def test_stream_results_match_sql(spark):
    from support import duckdb_rows

    from gavel.streaming.sql import STREAM_SQL

    folder = tables_dir("odd")
    for name, statement in STREAM_SQL.items():
        df = getattr(streams, name)(spark, folder)
        got = rows_of(df.toPandas(), df.columns)
        assert_same_rows(got, rows_of(duckdb_rows(folder, statement), df.columns))
