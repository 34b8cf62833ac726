"""Loading documents again: retries of failed ones, rebuilding staging, and text against table cells.

All documents here are made up for the tests.
"""

import datetime as dt

from gavel import schemas
from gavel.operators import ingest
from gavel.plans import jobs
from gavel.sources.tables import TableStore

HEADERS = ["#", "YEAR", "MAKE", "PLATE#", "ST", "VEHICLE ID", "LIENHOLDER"]
VIN_A, VIN_B, VIN_C = "1HGCM82633A004352", "1HGCM82633A004353", "1HGCM82633A004354"
OLD = dt.datetime(2024, 1, 1)


def _url(name):
    return f"https://h.example/auction-050324-{name}.pdf"


def _write(spark, folder, pages, ledger, staged, cells=()):
    urls = sorted({p[0] for p in pages} | {c[0] for c in cells})
    tables = {
        "fetches": [(u, 200, "application/pdf", None, OLD) for u in urls],
        "document_pages": pages,
        "document_cells": list(cells),
        "url_list": ledger,
        "auction_list_staging": staged,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")


def _lot(url, vin, number=9):
    return (number, 2001, None, None, "NY", vin, None, dt.date(2024, 5, 3), None, 0, url)


def test_retry_loads_failed_documents_once(spark, scratch):
    failed, loaded, staged, empty = _url("failed"), _url("loaded"), _url("staged"), _url("empty")
    _write(
        spark,
        f"{scratch}/in",
        [(failed, 1, f"1 2003 KIA NY {VIN_A}"), (loaded, 1, f"1 2003 KIA NY {VIN_B}"), (staged, 1, f"1 2003 KIA NY {VIN_C}"), (empty, 1, "none")],
        [(failed, "HTTPError", OLD), (loaded, "loaded_url", OLD), (loaded, "HTTPError", dt.datetime(2024, 2, 1)),
         (staged, "HTTPError", OLD), (empty, "HTTPError", OLD)],
        [_lot(staged, VIN_C)],
    )
    store = TableStore(spark, f"{scratch}/store", seed_dir=f"{scratch}/in")
    first = jobs.retry_failed_documents(spark, f"{scratch}/in", store)
    assert [(r["url"], r["vin"], r["lot_number"]) for r in first.lots.collect()] == [(failed, VIN_A, 1)]
    assert sorted(r["url"] for r in first.ledger.collect()) == sorted([failed, staged, empty])
    assert store.read("url_list").count() == 8
    second = jobs.retry_failed_documents(spark, f"{scratch}/in", store)
    assert second.lots.count() == 0 and second.ledger.count() == 0


def test_rebuild_replaces_only_documents_that_give_lots(spark, scratch):
    twice, lost, silent, other = _url("twice"), _url("lost"), _url("silent"), _url("other")
    _write(
        spark,
        f"{scratch}/in",
        [(twice, 1, f"1 2003 KIA NY {VIN_A}\n1 2003 KIA NY {VIN_A}"), (lost, 1, f"2 2003 KIA NY {VIN_B}"), (silent, 1, "none"), (other, 1, f"3 2003 KIA NY {VIN_C}")],
        [(twice, "loaded_url", OLD), (lost, "loaded_url", OLD), (silent, "loaded_url", OLD), (other, "HTTPError", OLD)],
        [_lot(twice, VIN_A)] * 4 + [_lot(silent, VIN_C)] * 2 + [_lot(other, VIN_C)],
    )
    store = TableStore(spark, f"{scratch}/store", seed_dir=f"{scratch}/in")
    expected = sorted([(twice, 1)] * 2 + [(lost, 2)] + [(silent, 9)] * 2 + [(other, 9)])
    for _ in range(2):
        jobs.rebuild_staging(spark, f"{scratch}/in", store)
        assert sorted((r["url"], r["lot_number"]) for r in store.read("auction_list_staging").collect()) == expected
    assert store.read_appends("url_list").count() == 0


def test_agreement_of_text_and_cells(spark):
    u = _url("both")
    cells = [
        (u, 0, 0, HEADERS),
        (u, 0, 1, ["1", "2003", "KIA", None, "NY", VIN_A, None]),
        (u, 0, 2, ["7", "2004", "KIA", None, "NY", VIN_B, "BANK\n ONE"]),
    ]
    pages = [(u, 1, f"1 2003 KIA NY {VIN_A}\n2 2004 KIA NY {VIN_B} BANK ONE\n3 2004 KIA NY {VIN_C}")]
    fetches = spark.createDataFrame([(u, 200, "application/pdf", None, OLD)], schemas.FETCHES)
    cells = spark.createDataFrame(cells, schemas.DOCUMENT_CELLS)
    got = ingest.extraction_agreement(fetches, cells, spark.createDataFrame(pages, schemas.DOCUMENT_PAGES)).collect()
    rows = {r["field"]: tuple(r)[1:] for r in got}
    assert rows["vin"] == (3, 2, 0, 1, 0)
    assert rows["lot_number"] == (2, 1, 0, 0, 1)
    assert rows["model_year"] == rows["lienholder_name"] == (2, 2, 0, 0, 0)
    nothing = ingest.extraction_agreement(fetches, cells, spark.createDataFrame([], schemas.DOCUMENT_PAGES)).collect()
    assert len(nothing) == 6 and all(r["lots"] == 0 for r in nothing)
