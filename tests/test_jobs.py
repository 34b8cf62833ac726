"""Whole jobs on a working copy: the nightly chain reruns safely, compaction keeps each distinct row once."""

import os

from support import tables_dir

from gavel.plans import jobs
from gavel.sources.tables import TableStore


def test_nightly_chain_reruns_without_new_work(spark, scratch):
    folder = tables_dir("sf0.01")
    store = TableStore(spark, f"{scratch}/store", seed_dir=folder)
    first = {(r["step"], r["target"]): r["rows"] for r in jobs.nightly_refresh(spark, folder, store, f"{scratch}/exports").collect()}
    assert first[("ingest", "auction_list_staging")] > 0
    assert first[("decode", "auction_list_decoded")] > 0
    second = {
        (r["step"], r["target"]): r["rows"]
        for r in jobs.nightly_refresh(spark, folder, store, f"{scratch}/exports").collect()
    }
    for target in ("auction_list_staging", "url_list", "auction_list_decoded", "schema_drift_report", "car_aggregates"):
        step = {"auction_list_staging": "ingest", "url_list": "ingest", "auction_list_decoded": "decode",
                "schema_drift_report": "decode", "car_aggregates": "price"}[target]
        assert second[(step, target)] == 0, target
    staged_vins = {r["vin"] for r in store.read("auction_list_staging").select("vin").distinct().collect()}
    decoded_vins = {r["vin"] for r in store.read("auction_list_decoded").select("vin").distinct().collect()}
    assert staged_vins <= decoded_vins
    assert second[("export", "catalog")] == first[("export", "catalog")]
    assert sorted(os.listdir(f"{scratch}/exports/catalog-2026-01-01")) == ["v00000001", "v00000002"]


def test_compaction_keeps_each_distinct_row_once(spark, scratch):
    folder = tables_dir("odd")
    store = TableStore(spark, f"{scratch}/store", seed_dir=folder)
    before = store.read("auction_list_staging")
    expected = sorted(map(tuple, before.distinct().collect()), key=repr)
    compacted = jobs.compact_staging(store)
    assert sorted(map(tuple, compacted.collect()), key=repr) == expected
    assert sorted(map(tuple, store.read("auction_list_staging").collect()), key=repr) == expected
    table = f"{scratch}/store/auction_list_staging"
    years = [name for name in os.listdir(table) if name.startswith("auction_year=")]
    assert years and all(name.startswith("auction_month=") for name in os.listdir(f"{table}/{years[0]}"))
