"""Catalog of upcoming lots: which vehicles come up for auction and what they are.

Upcoming staged lots are joined to their decoded attributes, the sentinel
'Not Applicable' becomes null, and the export nests the lots of each auction
(date, borough, location) into aligned arrays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.functions.time import as_date
from gavel.operators.decode import SENTINEL

# Staging columns of the catalog, in order. The plate and the staged make are not exported.
STAGING_PART = ["lot_number", "auction_date", "state", "lienholder_name", "borough", "location_order", "vin"]

# Decoded columns of the catalog, in order, with the name each takes in the catalog.
DECODED_PART = [
    ("model_year", "model_year"),
    ("make", "make"),
    ("model", "model"),
    ("trim", "trim_level"),
    ("series", "series"),
    ("body_class", "body_class"),
    ("drive_type", "drive_type"),
    ("engine_number_of_cylinders", "cylinders"),
    ("displacement_l", "displacement"),
    ("fuel_type_primary", "fuel_type"),
    ("engine_configuration", "engine_configuration"),
    ("base_price", "base_price"),
    ("transmission_style", "transmission"),
]

CATALOG_COLUMNS = STAGING_PART + [name for _, name in DECODED_PART]
GROUP_KEY = ["auction_date", "borough", "location_order"]
RECORD_COLUMNS = [c for c in CATALOG_COLUMNS if c not in GROUP_KEY]

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("lot_number", T.IntegerType()),
        T.StructField("auction_date", T.DateType()),
        T.StructField("state", T.StringType()),
        T.StructField("lienholder_name", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("location_order", T.IntegerType()),
        T.StructField("vin", T.StringType()),
        *[T.StructField(name, T.StringType()) for _, name in DECODED_PART],
    ]
)


def null_sentinel(column: str, sentinel: str = SENTINEL):
    """Text of a decoded attribute with the sentinel turned into null."""
    return F.nullif(F.col(column).cast("string"), F.lit(sentinel))


def upcoming_lots(staging: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Staged lots whose auction is on or after `as_of` (today counts)."""
    return staging.filter(F.col("auction_date") >= F.lit(as_date(as_of)))


def upcoming_catalog(staging: DataFrame, decoded: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Upcoming lots joined to decoded rows on VIN; undecoded lots drop out and
    repeated rows on either side multiply, as an inner join does."""
    lots = upcoming_lots(staging, as_of).select(*STAGING_PART)
    attrs = decoded.select("vin", *[null_sentinel(src).alias(name) for src, name in DECODED_PART])
    return lots.join(attrs, "vin", "inner").select(*CATALOG_COLUMNS)


def order_catalog(catalog: DataFrame) -> DataFrame:
    """Auction key and lot number ascending, nulls last; remaining columns break ties."""
    first = ["auction_date", "borough", "location_order", "lot_number", "vin"]
    rest = [c for c in CATALOG_COLUMNS if c not in first]
    return catalog.orderBy(*[F.asc_nulls_last(c) for c in first + rest])


def _field(name: str):
    return lambda element: element[name]


def nest_catalog(catalog: DataFrame) -> DataFrame:
    """One row per auction: `global` struct of the key and `records`, a struct of
    aligned arrays in lot order (lot number ascending, nulls last), nulls kept.

    Lots are collected as whole structs so that a null value never shifts an
    array; a leading null flag keeps null lot numbers last after sorting.
    """
    order_fields = ["lot_number", "vin"] + [c for c in RECORD_COLUMNS if c not in ("lot_number", "vin")]
    lot = F.struct(
        F.col("lot_number").isNull().alias("_null_lot"),
        *[F.col(c) for c in order_fields],
    )
    grouped = catalog.groupBy(*GROUP_KEY).agg(F.array_sort(F.collect_list(lot)).alias("_lots"))
    records = F.struct(*[F.transform("_lots", _field(c)).alias(c) for c in RECORD_COLUMNS])
    return grouped.select(F.struct(*GROUP_KEY).alias("global"), records.alias("records"))


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("global", T.StructType([CATALOG_SCHEMA[c] for c in GROUP_KEY])),
        T.StructField(
            "records",
            T.StructType([T.StructField(c, T.ArrayType(CATALOG_SCHEMA[c].dataType)) for c in RECORD_COLUMNS]),
        ),
    ]
)


def unnest_catalog(nested: DataFrame) -> DataFrame:
    """Flat lot rows again: the auction key, the array position and each record field."""
    zipped = F.arrays_zip(*[F.col(f"records.{c}").alias(c) for c in RECORD_COLUMNS])
    exploded = nested.select(
        *[F.col(f"global.{c}").alias(c) for c in GROUP_KEY], F.posexplode(zipped).alias("pos", "_lot")
    )
    return exploded.select(
        *GROUP_KEY,
        F.col("pos").cast("int").alias("pos"),
        *[F.col(f"_lot.{c}").alias(c) for c in RECORD_COLUMNS],
    )
