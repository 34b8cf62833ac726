"""Ingest operators: from fetched index pages and documents to staged lots and ledger rows.

The flow per run: links are read from the announcement block of each index
page, URLs the ledger has seen are dropped, each remaining document is admitted
or rejected from its fetch record, routed to its table cells or its page text,
and turned into lots; every attempted URL gets one ledger status. All steps
are joins keyed by `url`, so the whole batch is one Spark plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.functions import lots as lot_rules
from gavel.functions import urls as url_rules
from gavel.functions.time import as_utc_timestamp
from gavel.schemas import AUCTION_LIST_STAGING
from gavel.sources.markup import links_column, spread_for_python
from gavel.sources.tables import materialise

_COMPARED = ["lot_number", "model_year", "license_plate", "state", "lienholder_name"]

DEFAULT_PREFIX = "https://www.treasury-auctions.example"

LOADED = "loaded_url"
UNREADABLE = "unreadable_document"
MISSING_DATE = "missing_date"
INVALID_DATE = "invalid_date"


def extract_links(
    index_pages: DataFrame,
    prefix: str = DEFAULT_PREFIX,
    container_class: str = "abstract",
    suffix: str = ".pdf",
) -> DataFrame:
    """One row per matching link of every index page row: page_url, fetched_at, pos, href, url."""
    pages = spread_for_python(index_pages).select(
        F.col("url").alias("page_url"), "fetched_at", links_column("html", container_class, suffix).alias("_links")
    )
    return pages.select(
        "page_url", "fetched_at", F.posexplode("_links").alias("pos", "href")
    ).select(
        "page_url",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        "href",
        url_rules.absolute_url("href", prefix).alias("url"),
    )


def new_urls(links: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct linked URLs absent from the ledger, whatever status it recorded."""
    return links.select("url").distinct().join(ledger.select("url"), "url", "left_anti")


def admit_documents(fetches: DataFrame) -> DataFrame:
    """Per distinct fetched URL: whether it is a usable PDF and the name it is saved under."""
    f = fetches.dropDuplicates(["url"])
    cd = F.col("content_disposition")
    admitted = (
        (F.col("status_code") < 400)
        & F.col("content_type").isNotNull()
        & F.col("content_type").contains("application/pdf")
        & (cd.isNull() | cd.contains("filename="))
    )
    admitted = F.coalesce(admitted, F.lit(False))
    return f.select(
        "url",
        admitted.alias("admitted"),
        F.when(admitted, url_rules.document_filename(cd, F.col("url"))).alias("filename"),
    )


def route_extraction(admitted: DataFrame, cells: DataFrame, headers: list[str] = lot_rules.LOT_HEADERS) -> DataFrame:
    """'table' when row 0 of table 0 holds exactly the expected headers, else 'text'."""
    # (url, table_no, row_no) identifies a cell row, so there is one header row per url at most.
    header = cells.filter((F.col("table_no") == 0) & (F.col("row_no") == 0)).select("url", "cells")
    expected = F.array(*[F.lit(h) for h in headers])
    is_table = F.coalesce(F.col("cells") == expected, F.lit(False))
    return (
        admitted.filter("admitted")
        .select("url")
        .join(header, "url", "left")
        .select("url", F.when(is_table, F.lit("table")).otherwise(F.lit("text")).alias("route"))
    )


def assemble_text(pages: DataFrame, page_sep: str = "\n") -> DataFrame:
    """Whole text per document: page texts in page order joined by `page_sep`.

    One document's pages meet in one group, which is bounded by the size of
    that document. (url, page_no) identifies a page, so pages are not
    de-duplicated first.
    """
    ordered = F.array_sort(F.collect_list(F.struct("page_no", "text")))
    return pages.groupBy("url").agg(
        F.array_join(F.transform(ordered, lambda p: p["text"]), page_sep).alias("text")
    )


def parse_lot_lines(texts: DataFrame) -> DataFrame:
    """One lot per text line that holds a VIN, with first-match field rules."""
    lines = texts.select("url", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("line_no", "line"))
    with_vin = lines.withColumn("vin", lot_rules.extract_vin("line")).filter(F.col("vin").isNotNull())
    return with_vin.select(
        "url",
        F.col("line_no").cast("int").alias("line_no"),
        lot_rules.extract_lot_number("line").alias("lot_number"),
        lot_rules.extract_model_year("line").alias("model_year"),
        F.lit(None).cast("string").alias("make"),
        lot_rules.extract_plate("line").alias("license_plate"),
        lot_rules.extract_state("line").alias("state"),
        "vin",
        lot_rules.extract_lienholder("line", "vin").alias("lienholder_name"),
    )


def table_lots(routes: DataFrame, cells: DataFrame, first_table_only: bool = False) -> DataFrame:
    """Lots of table-route documents: seven-cell rows whose VIN cell is a value, not a header.

    Rows of every detected table count; `first_table_only` keeps only table 0.
    """
    table_urls = routes.filter(F.col("route") == "table").select("url")
    rows = cells.join(table_urls, "url", "left_semi")
    if first_table_only:
        rows = rows.filter(F.col("table_no") == 0)
    cell = [F.nullif(F.col("cells")[i], F.lit("")) for i in range(7)]
    vin_cell = F.col("cells")[5]
    keep = (F.size("cells") == 7) & vin_cell.isNotNull() & (vin_cell != "") & (vin_cell != "VEHICLE ID")
    return rows.filter(keep).select(
        "url",
        "table_no",
        "row_no",
        lot_rules.digits_to_int(cell[0]).alias("lot_number"),
        lot_rules.digits_to_int(cell[1]).alias("model_year"),
        cell[2].alias("make"),
        cell[3].alias("license_plate"),
        cell[4].alias("state"),
        cell[5].alias("vin"),
        cell[6].alias("lienholder_name"),
    )


def extraction_agreement(fetches: DataFrame, cells: DataFrame, pages: DataFrame, page_sep: str = "\n") -> DataFrame:
    """Per field, how often lots read from text agree with the table cells of the same document.

    VINs are compared as sets per document, the other fields for VINs that
    occur exactly once on either side. White space within texts does not count.
    """
    routes = route_extraction(admit_documents(fetches), cells).join(pages.select("url"), "url", "left_semi")
    urls = materialise(routes.filter(F.col("route") == "table"), "compared-documents")
    texts = assemble_text(pages.join(urls, "url", "left_semi"), page_sep)

    def comparable(field: str):
        if isinstance(AUCTION_LIST_STAGING[field].dataType, T.StringType):
            return F.nullif(F.btrim(F.regexp_replace(field, r"(?U)\s+", " ")), F.lit("")).alias(field)
        return F.col(field)

    def side(lots: DataFrame, in_table: bool) -> DataFrame:
        return lots.select("url", "vin", F.lit(in_table).alias("_table"), *[comparable(f) for f in _COMPARED])

    both = side(table_lots(urls, cells), True).unionByName(side(parse_lot_lines(texts), False))
    table, text = F.col("_table"), ~F.col("_table")
    # Where a VIN occurs once per side, the maximum is that one row's value.
    lots = both.groupBy("url", "vin").agg(
        F.count_if(table).alias("_in_table"),
        F.count_if(text).alias("_in_text"),
        *[F.max(F.when(table, F.col(f))).alias(f"{f}_table") for f in _COMPARED],
        *[F.max(F.when(text, F.col(f))).alias(f"{f}_text") for f in _COMPARED],
    )

    def counts(field: str, same, missing, extra, different):
        found = {"same": same, "missing": missing, "extra": extra, "different": different}
        return F.struct(F.lit(field).alias("field"), *[F.count_if(c).alias(n) for n, c in found.items()]).alias(field)

    def field_counts(field: str):
        once = (F.col("_in_table") == 1) & (F.col("_in_text") == 1)
        a, b = F.col(f"{field}_table"), F.col(f"{field}_text")
        return counts(
            field,
            once & a.eqNullSafe(b),
            once & a.isNotNull() & b.isNull(),
            once & a.isNull() & b.isNotNull(),
            once & a.isNotNull() & b.isNotNull() & (a != b),
        )

    in_table, in_text = F.col("_in_table") > 0, F.col("_in_text") > 0
    vin = counts("vin", in_table & in_text, ~in_text, ~in_table, F.lit(False))
    total = lots.agg(vin, *[field_counts(f) for f in _COMPARED])
    return total.select(F.inline(F.array("vin", *_COMPARED))).select(
        "field", (F.col("same") + F.col("missing") + F.col("extra") + F.col("different")).alias("lots"),
        "same", "missing", "extra", "different",
    )


def url_fields(url: str = "url") -> list:
    """Auction date, borough, location order and date status of a URL column."""
    return [
        url_rules.auction_date_from_url(url).alias("auction_date"),
        url_rules.borough_from_url(url).alias("borough"),
        url_rules.location_order_from_url(url).alias("location_order"),
        url_rules.date_status(url).alias("date_status"),
    ]


def parse_auction_urls(urls: DataFrame) -> DataFrame:
    """Auction date, borough, location order and date status read from each distinct URL."""
    return urls.select("url").distinct().select("url", *url_fields())


def _has_content(cells: DataFrame, pages: DataFrame) -> DataFrame:
    return cells.select("url").union(pages.select("url")).distinct()


def build_ledger(
    candidates: DataFrame,
    fetches: DataFrame,
    cells: DataFrame,
    pages: DataFrame,
    run_ts: str | dt.datetime,
) -> DataFrame:
    """One ledger row per candidate URL with its outcome and the run's timestamp.

    Priority: unreadable_document (not admitted, no fetch, or no cells and no
    pages), then missing_date, then invalid_date, else loaded_url, even for a
    document that yields no lot.
    """
    urls = candidates.select("url")
    fetches, cells, pages = (
        df.join(urls, "url", "left_semi") for df in (fetches, cells.select("url"), pages.select("url"))
    )
    admitted = admit_documents(fetches).filter("admitted").select("url", F.lit(True).alias("_admitted"))
    content = _has_content(cells, pages).withColumn("_content", F.lit(True))
    status = (
        F.when(F.col("_admitted").isNull() | F.col("_content").isNull(), F.lit(UNREADABLE))
        .when(F.col("_status") == "missing_date", F.lit(MISSING_DATE))
        .when(F.col("_status") == "invalid_date", F.lit(INVALID_DATE))
        .otherwise(F.lit(LOADED))
    )
    return (
        candidates.select("url")
        .join(admitted, "url", "left")
        .join(content, "url", "left")
        .withColumn("_status", url_rules.date_status("url"))
        .select(
            "url",
            status.alias("status"),
            F.lit(as_utc_timestamp(run_ts)).alias("process_time"),
        )
    )


def candidate_routes(candidates: DataFrame, fetches: DataFrame, cells: DataFrame) -> DataFrame:
    """Per admitted, dated candidate URL: its route and the fields read from the URL.

    One small row per document; lot extraction uses it three times, so it is
    written once rather than recomputed.
    """
    admitted = admit_documents(fetches.join(candidates.select("url"), "url", "left_semi"))
    routes = route_extraction(admitted, cells)
    routes = routes.select("url", "route", *url_fields()).filter(F.col("date_status") == "ok")
    return materialise(routes, "ingest-routes")


def lots_for_candidates(
    candidates: DataFrame,
    fetches: DataFrame,
    cells: DataFrame,
    pages: DataFrame,
    page_sep: str = "\n",
) -> DataFrame:
    """Staging rows for candidate URLs that are admitted, dated and readable.

    The route decides between table cells and page text; the URL supplies the
    auction date, borough and location order.
    """
    routes = candidate_routes(candidates, fetches, cells)
    meta = routes.drop("route")

    from_table = table_lots(routes, cells)
    text_urls = routes.filter(F.col("route") == "text").select("url")
    texts = assemble_text(pages.join(text_urls, "url", "left_semi"), page_sep)
    from_text = parse_lot_lines(texts)
    lots = drop_non_lot_rows(union_batches(from_table.select(*_LOT_FIELDS), from_text.select(*_LOT_FIELDS)))
    return conform_lots(attach_document_metadata(lots, meta.drop("date_status")))


_LOT_FIELDS = ["url", *lot_rules.LOT_FIELDS]


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union by column name; columns missing from a batch become null and repeats stay."""
    result = batches[0]
    for batch in batches[1:]:
        result = result.unionByName(batch, allowMissingColumns=True)
    return result


def drop_non_lot_rows(lots: DataFrame) -> DataFrame:
    """Rows without a VIN, or repeating the 'VEHICLE ID' header, are not lots."""
    return lots.filter(F.col("vin").isNotNull() & (F.col("vin") != "VEHICLE ID"))


def attach_document_metadata(lots: DataFrame, documents: DataFrame) -> DataFrame:
    """Adds each document's auction_date, borough and location_order to its lots.

    `documents` holds one row per URL, so this is a join that adaptive
    execution broadcasts when the batch of documents is small.
    """
    return lots.join(documents.select("url", "auction_date", "borough", "location_order"), "url", "inner")


def conform_lots(lots: DataFrame) -> DataFrame:
    """The eleven staging columns in table order and types."""
    return lots.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in AUCTION_LIST_STAGING.fields])
