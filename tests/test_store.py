"""Stored tables: strict schema reads, appends, upserts and rewrites of partitions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gavel import schemas
from gavel.sources.tables import SchemaMismatch, TableStore, read_table


def test_strict_read_rejects_missing_or_retyped_columns(spark, scratch):
    spark.createDataFrame([("u", "s")], "url string, status string").write.parquet(f"{scratch}/missing")
    with pytest.raises(SchemaMismatch, match="process_time"):
        read_table(spark, f"{scratch}/missing", schemas.URL_LIST)
    spark.createDataFrame([("u", 1, "x")], "url string, page_no long, text string").write.parquet(f"{scratch}/retyped")
    with pytest.raises(SchemaMismatch, match="page_no"):
        read_table(spark, f"{scratch}/retyped", schemas.DOCUMENT_PAGES)


def _ledger(spark, *urls):
    return spark.createDataFrame([(url, "loaded_url", None) for url in urls], schemas.URL_LIST)


def _lots(spark, *lots):
    rows = [(i, 2015, None, "P", "NY", vin, None, day, "bronx", 1, "u") for i, (vin, day) in enumerate(lots)]
    return spark.createDataFrame(rows, schemas.AUCTION_LIST_STAGING)


def test_appends_never_touch_the_table_a_store_starts_from(spark, scratch):
    _ledger(spark, "old").write.parquet(f"{scratch}/in/url_list.parquet")
    store = TableStore(spark, f"{scratch}/store", seed_dir=f"{scratch}/in")
    assert not store.has_table("schema_drift_report")
    store.append("url_list", _ledger(spark, "a", "a"))
    store.append("url_list", _ledger(spark, "b").select("process_time", "url", "status"))
    assert sorted(r["url"] for r in store.read("url_list").collect()) == ["a", "a", "b", "old"]
    assert sorted(r["url"] for r in store.read_appends("url_list").collect()) == ["a", "a", "b"]
    assert spark.read.parquet(f"{scratch}/in/url_list.parquet").count() == 1
    empty = TableStore(spark, f"{scratch}/new")
    assert empty.read("url_list").count() == 0 and not empty.has_table("url_list")
    empty.append("url_list", _ledger(spark, "first"))
    assert empty.has_table("url_list") and empty.read("url_list").count() == 1


def test_a_failed_append_adds_nothing(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.append("url_list", _ledger(spark, "a"))
    broken = _ledger(spark, "b", "c").withColumn("status", F.when(F.col("url") == "b", "x").otherwise(F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        store.append("url_list", broken)
    assert [r["url"] for r in store.read("url_list").collect()] == ["a"]


@pytest.mark.parametrize("seeded", [True, False])
def test_upserts_rewrite_only_touched_partitions(spark, scratch, seeded):
    day = dt.datetime(2020, 1, 1)
    rows = spark.createDataFrame([(f"M{i}", "m", "2020", i, i, day) for i in range(200)], schemas.CAR_PRICES)
    rows.write.parquet(f"{scratch}/in/car_prices.parquet")
    store = TableStore(spark, f"{scratch}/store", seed_dir=f"{scratch}/in" if seeded else None)
    merge = lambda stored, new: stored.join(new.select("make"), "make", "left_anti").select(*new.columns).unionByName(new)
    store.upsert("car_prices", rows.limit(0), merge)
    if not seeded:
        store.upsert("car_prices", rows, merge)
    for mileage in (1000, 2000):
        folder = f"{scratch}/store/car_prices"
        before = {path: os.listdir(f"{folder}/{path}") for path in os.listdir(folder) if "=" in path} if os.path.exists(folder) else {}
        store.upsert("car_prices", spark.createDataFrame([("M7", "m", "2020", 7, mileage, day), (f"N{mileage}", "m", "2020", 7, 1, day)], schemas.CAR_PRICES), merge)
        unchanged = [path for path, files in before.items() if os.listdir(f"{folder}/{path}") == files]
        assert not before or len(before) - 2 <= len(unchanged) < len(before)
    after = {r["make"]: r["mileage"] for r in store.read("car_prices").collect()}
    assert after == {f"M{i}": i for i in range(200)} | {"M7": 2000, "N1000": 1, "N2000": 1}


def test_dated_reads_skip_month_folders(spark, scratch):
    days = [dt.date(2025, 11, 30), dt.date(2025, 12, 31), dt.date(2026, 1, 1), dt.date(2026, 2, 3), None]
    store = TableStore(spark, f"{scratch}/store")
    store.append("auction_list_staging", _lots(spark, *[(f"V{i}", day) for i, day in enumerate(days)]))
    for _ in range(2):
        recent = store.read("auction_list_staging", from_day="2025-12-31")
        assert sorted(r["vin"] for r in recent.collect()) == ["V1", "V2", "V3"]
        assert "PartitionFilters: [isnotnull(auction_year" in recent._jdf.queryExecution().executedPlan().toString()
        assert store.rewrite("auction_list_staging", lambda rows: rows).count() == 5


def test_a_rewrite_leaves_nothing_behind_in_months_without_rows(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.append("auction_list_staging", _lots(spark, ("A", dt.date(2025, 1, 1)), ("B", dt.date(2025, 2, 1)), ("C", None)))
    moved = lambda rows: rows.withColumn("auction_date", F.lit(dt.date(2025, 2, 2)))
    for _ in range(2):
        assert sorted((r["vin"], r["auction_date"].day) for r in store.rewrite("auction_list_staging", moved).collect()) == [("A", 2), ("B", 2), ("C", 2)]
    store.append("auction_list_staging", _lots(spark, ("D", dt.date(2025, 1, 1))))
    assert store.read("auction_list_staging").count() == 4


def test_catalog_table_read_is_checked(spark):
    spark.createDataFrame([("u", "loaded_url", None)], schemas.URL_LIST).createOrReplaceTempView("ledger_view")
    from gavel.sources.tables import read_catalog_table

    assert read_catalog_table(spark, "ledger_view", schemas.URL_LIST).count() == 1
    spark.createDataFrame([("u", 1)], "url string, status int").createOrReplaceTempView("bad_ledger_view")
    with pytest.raises(SchemaMismatch, match="status"):
        read_catalog_table(spark, "bad_ledger_view", schemas.URL_LIST)
