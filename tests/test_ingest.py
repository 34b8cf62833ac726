"""Ingest operators and the ingest job on small made-up inputs and on the smallest tables."""

import datetime as dt

from support import tables_dir

from gavel import schemas
from gavel.operators import ingest
from gavel.plans import jobs
from gavel.sources.tables import TableStore

HEADERS = ["#", "YEAR", "MAKE", "PLATE#", "ST", "VEHICLE ID", "LIENHOLDER"]
RUN_TS = "2026-01-01T00:00:00+00:00"
P = "https://h.example/auction"


def test_admission(spark):
    rows = [
        (f"{P}-1.pdf", 404, "application/pdf", None, dt.datetime(2024, 1, 1)),
        (f"{P}-2.pdf", 200, "text/html", None, dt.datetime(2024, 1, 1)),
        (f"{P}-3.pdf", 200, "application/pdf; v=1", None, dt.datetime(2024, 1, 1)),
        (f"{P}-3.pdf", 200, "application/pdf; v=1", None, dt.datetime(2024, 1, 1)),
        (f"{P}-4.pdf", 200, "APPLICATION/PDF", None, dt.datetime(2024, 1, 1)),
        (f"{P}-5.pdf", 200, "application/pdf", "inline", dt.datetime(2024, 1, 1)),
        (f"{P}-6.pdf", 200, None, None, dt.datetime(2024, 1, 1)),
    ]
    fetches = spark.createDataFrame(rows, schemas.FETCHES)
    got = {r["url"]: (r["admitted"], r["filename"]) for r in ingest.admit_documents(fetches).collect()}
    assert got == {
        f"{P}-1.pdf": (False, None),
        f"{P}-2.pdf": (False, None),
        f"{P}-3.pdf": (True, "auction-3.pdf"),
        f"{P}-4.pdf": (False, None),
        f"{P}-5.pdf": (False, None),
        f"{P}-6.pdf": (False, None),
    }


def test_routes(spark):
    admitted = spark.createDataFrame([("a", True, "a"), ("b", True, "b"), ("c", True, "c"), ("d", False, None)], "url string, admitted boolean, filename string")
    cells = spark.createDataFrame(
        [("a", 0, 0, HEADERS), ("b", 0, 0, HEADERS[::-1]), ("d", 0, 0, HEADERS), ("c", 1, 0, HEADERS)],
        schemas.DOCUMENT_CELLS,
    )
    got = {r["url"]: r["route"] for r in ingest.route_extraction(admitted, cells).collect()}
    assert got == {"a": "table", "b": "text", "c": "text"}


def test_page_boundary_and_separator(spark):
    vin_a, vin_b = "1HGCM82633A004352", "1HGCM82633A004353"
    pages = spark.createDataFrame(
        [("u", 1, f"1 2003 KIA ABC1234 NY {vin_a}"), ("u", 2, f"2 2004 KIA NY {vin_b}"), ("u", 3, "")],
        schemas.DOCUMENT_PAGES,
    )
    joined = ingest.assemble_text(pages).collect()[0]["text"]
    assert joined == f"1 2003 KIA ABC1234 NY {vin_a}\n2 2004 KIA NY {vin_b}\n"
    assert ingest.parse_lot_lines(ingest.assemble_text(pages)).count() == 2
    fused = ingest.parse_lot_lines(ingest.assemble_text(pages, page_sep=""))
    assert fused.count() == 1


def test_table_lots_cells(spark):
    routes = spark.createDataFrame([("u", "table")], "url string, route string")
    cells = spark.createDataFrame(
        [
            ("u", 0, 0, HEADERS),
            ("u", 0, 1, ["1", "2019", "KIA", "", "NY", "V1", "BANK\nONE"]),
            ("u", 0, 2, ["x", "20190", "KIA", "P", "NY", "", None]),
            ("u", 1, 0, HEADERS),
            ("u", 1, 1, ["2", "2020", "KIA", "P NY", "V2", None]),
            ("u", 1, 2, [None, None, None, None, None, "V3", None]),
        ],
        schemas.DOCUMENT_CELLS,
    )
    got = sorted((r["table_no"], r["row_no"], r["lot_number"], r["model_year"], r["license_plate"], r["vin"], r["lienholder_name"]) for r in ingest.table_lots(routes, cells).collect())
    assert got == [(0, 1, 1, 2019, None, "V1", "BANK\nONE"), (1, 2, None, None, None, "V3", None)]


def test_ledger_status_priority(spark):
    vin = "1HGCM82633A004352"
    candidates = spark.createDataFrame(
        [(f"{P}-050324-ok.pdf",), (f"{P}-bronx.pdf",), (f"{P}-20240503.pdf",), (f"{P}-050324-nofetch.pdf",), (f"{P}-050324-empty.pdf",), (f"{P}-050324-novin.pdf",)],
        "url string",
    )

    def f(url):
        return (url, 200, "application/pdf", None, dt.datetime(2024, 1, 1))

    fetches = spark.createDataFrame(
        [f(f"{P}-050324-ok.pdf"), f(f"{P}-bronx.pdf"), f(f"{P}-20240503.pdf"), f(f"{P}-050324-empty.pdf"), f(f"{P}-050324-novin.pdf")],
        schemas.FETCHES,
    )
    pages = spark.createDataFrame(
        [(f"{P}-050324-ok.pdf", 1, f"1 2003 KIA NY {vin}"), (f"{P}-bronx.pdf", 1, "x"), (f"{P}-20240503.pdf", 1, "x"), (f"{P}-050324-novin.pdf", 1, "no lots")],
        schemas.DOCUMENT_PAGES,
    )
    cells = spark.createDataFrame([], schemas.DOCUMENT_CELLS)
    got = {r["url"]: r["status"] for r in ingest.build_ledger(candidates, fetches, cells, pages, RUN_TS).collect()}
    assert got == {
        f"{P}-050324-ok.pdf": "loaded_url",
        f"{P}-bronx.pdf": "missing_date",
        f"{P}-20240503.pdf": "invalid_date",
        f"{P}-050324-nofetch.pdf": "unreadable_document",
        f"{P}-050324-empty.pdf": "unreadable_document",
        f"{P}-050324-novin.pdf": "loaded_url",
    }
    lots = ingest.lots_for_candidates(candidates, fetches, cells, pages)
    assert [r["url"] for r in lots.collect()] == [f"{P}-050324-ok.pdf"]


def test_new_urls_ignores_ledger_status(spark):
    links = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "url string")
    ledger = spark.createDataFrame([("b", "loaded_url", dt.datetime(2024, 1, 1)), ("c", "HTTPError", dt.datetime(2024, 1, 1))], schemas.URL_LIST)
    assert [r["url"] for r in ingest.new_urls(links, ledger).collect()] == ["a"]


def test_ingest_job_twice_appends_nothing_more(spark, scratch):
    folder = tables_dir("sf0.01")
    store = TableStore(spark, scratch, seed_dir=folder)
    first = jobs.ingest_auctions(spark, folder, store, RUN_TS)
    lots_count, ledger_count = first.lots.count(), first.ledger.count()
    assert lots_count > 0 and ledger_count > 0
    second = jobs.ingest_auctions(spark, folder, store, RUN_TS)
    assert second.lots.count() == 0 and second.ledger.count() == 0
    assert store.read("url_list").count() == spark.read.parquet(f"{folder}/url_list.parquet").count() + ledger_count
    statuses = {r["status"] for r in first.ledger.collect()}
    assert statuses <= {"loaded_url", "unreadable_document", "missing_date", "invalid_date"}


def test_first_table_only(spark):
    routes = spark.createDataFrame([("u", "table")], "url string, route string")
    cells = spark.createDataFrame(
        [("u", 0, 0, HEADERS), ("u", 0, 1, ["1", "2019", "K", "P", "NY", "V1", None]), ("u", 1, 0, ["2", "2019", "K", "P", "NY", "V2", None])],
        schemas.DOCUMENT_CELLS,
    )
    assert sorted(r["vin"] for r in ingest.table_lots(routes, cells).collect()) == ["V1", "V2"]
    assert [r["vin"] for r in ingest.table_lots(routes, cells, first_table_only=True).collect()] == ["V1"]
