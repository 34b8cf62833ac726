"""Declared schemas of every table the auction jobs read or write.

Inputs are the fetched index pages, fetch records, decoded document text and
table cells, decoder answers and rendered listing pages. Stored tables are the
ones the jobs append to or upsert. Reads always go through these schemas so
that a renamed or retyped column fails loudly instead of turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampType()
_DATE = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


INDEX_PAGES = _struct(("url", _S), ("fetched_at", _TS), ("html", _S))

FETCHES = _struct(
    ("url", _S),
    ("status_code", _I),
    ("content_type", _S),
    ("content_disposition", _S),
    ("fetched_at", _TS),
)

DOCUMENT_PAGES = _struct(("url", _S), ("page_no", _I), ("text", _S))

DOCUMENT_CELLS = _struct(
    ("url", _S), ("table_no", _I), ("row_no", _I), ("cells", T.ArrayType(_S, True))
)

VIN_ATTRIBUTES = _struct(("vin", _S), ("ordinal", _I), ("variable", _S), ("value", _S))

LISTING_PAGES = _struct(
    ("make", _S), ("model", _S), ("year", _S), ("scraped_at", _TS), ("html", _S)
)

URL_LIST = _struct(("url", _S), ("status", _S), ("process_time", _TS))

AUCTION_LIST_STAGING = _struct(
    ("lot_number", _I),
    ("model_year", _I),
    ("make", _S),
    ("license_plate", _S),
    ("state", _S),
    ("vin", _S),
    ("lienholder_name", _S),
    ("auction_date", _DATE),
    ("borough", _S),
    ("location_order", _I),
    ("url", _S),
)

# Attribute columns of the decoded table, in table order, each paired with the
# exact decoder variable name it holds.
DECODED_ATTRIBUTES: list[tuple[str, str]] = [
    ("make", "Make"),
    ("model", "Model"),
    ("model_year", "Model Year"),
    ("trim", "Trim"),
    ("series", "Series"),
    ("body_class", "Body Class"),
    ("drive_type", "Drive Type"),
    ("engine_number_of_cylinders", "Engine Number of Cylinders"),
    ("displacement_l", "Displacement (L)"),
    ("fuel_type_primary", "Fuel Type - Primary"),
    ("engine_configuration", "Engine Configuration"),
    ("base_price", "Base Price ($)"),
    ("transmission_style", "Transmission Style"),
    ("doors", "Doors"),
    ("vehicle_type", "Vehicle Type"),
    ("error_code", "Error Code"),
]

AUCTION_LIST_DECODED = _struct(("vin", _S), *[(c, _S) for c, _ in DECODED_ATTRIBUTES])

CAR_AGGREGATES = _struct(
    ("make", _S),
    ("model", _S),
    ("year", _S),
    ("max_price", _L),
    ("min_price", _L),
    ("median_price", _D),
    ("max_mileage", _L),
    ("min_mileage", _L),
    ("median_mileage", _D),
    ("last_updated", _TS),
)

CAR_PRICES = _struct(
    ("make", _S),
    ("model", _S),
    ("year", _S),
    ("price", _L),
    ("mileage", _L),
    ("last_updated", _TS),
)

# Price and mileage pairs over all listing pages, with the pages that show them.
PAGE_OBSERVATIONS = _struct(
    ("make", _S),
    ("model", _S),
    ("year", _S),
    ("price", _L),
    ("mileage", _L),
    ("pages", _L),
    ("last_seen", _TS),
)

SCHEMA_DRIFT_REPORT = _struct(("vin", _S), ("column", _S), ("value", _S))

TABLES: dict[str, T.StructType] = {
    "index_pages": INDEX_PAGES,
    "fetches": FETCHES,
    "document_pages": DOCUMENT_PAGES,
    "document_cells": DOCUMENT_CELLS,
    "vin_attributes": VIN_ATTRIBUTES,
    "listing_pages": LISTING_PAGES,
    "url_list": URL_LIST,
    "auction_list_staging": AUCTION_LIST_STAGING,
    "auction_list_decoded": AUCTION_LIST_DECODED,
    "car_aggregates": CAR_AGGREGATES,
    "car_prices": CAR_PRICES,
    "page_observations": PAGE_OBSERVATIONS,
    "schema_drift_report": SCHEMA_DRIFT_REPORT,
    "auction_list_decoded_rebuild": AUCTION_LIST_DECODED,
}

VEHICLE_KEY = ["make", "model", "year"]
OBSERVATION_KEY = ["make", "model", "year", "price", "mileage"]
STAGING_COLUMNS = [f.name for f in AUCTION_LIST_STAGING.fields]
DECODED_COLUMNS = [f.name for f in AUCTION_LIST_DECODED.fields]

# Upserted tables are partitioned by a hash of these columns. The price is part of
# it so that a vehicle with very many observations is spread over partitions.
HASHED: dict[str, list[str]] = {
    "car_prices": [*VEHICLE_KEY, "price"],
    "page_observations": [*VEHICLE_KEY, "price"],
    "car_aggregates": VEHICLE_KEY,
}
# Fixed for the life of a store. Choose it so that a partition holds a few million rows.
HASH_PARTITIONS = 16


def layout_of(table: str) -> dict[str, Column]:
    """Partition columns of a stored table and how they follow from its rows; empty if it has none."""
    if table in HASHED:
        return {"key_hash": F.pmod(F.xxhash64(*HASHED[table]), F.lit(HASH_PARTITIONS)).cast("int")}
    if table == "auction_list_staging":
        return {"auction_year": F.year("auction_date"), "auction_month": F.month("auction_date")}
    return {}


def month_number(year: str, month: str) -> Column:
    """Months since year 0, to compare calendar months."""
    return F.col(year) * 12 + F.col(month)
