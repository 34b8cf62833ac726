"""Catalog jobs over a folder of auction tables: the upcoming catalog, its nested export and read-back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators import catalog as cat
from gavel.session import new_work_dir
from gavel.sources.tables import read_input

DEFAULT_AS_OF = "2026-01-01"

# The upcoming catalog in SQL, for checking the DataFrame plan against another engine.
UPCOMING_CATALOG_SQL = """
SELECT s.lot_number, s.auction_date, s.state, s.lienholder_name, s.borough, s.location_order, s.vin,
       nullif(d.model_year, 'Not Applicable') AS model_year,
       nullif(d.make, 'Not Applicable') AS make,
       nullif(d.model, 'Not Applicable') AS model,
       nullif(d.trim, 'Not Applicable') AS trim_level,
       nullif(d.series, 'Not Applicable') AS series,
       nullif(d.body_class, 'Not Applicable') AS body_class,
       nullif(d.drive_type, 'Not Applicable') AS drive_type,
       nullif(d.engine_number_of_cylinders, 'Not Applicable') AS cylinders,
       nullif(d.displacement_l, 'Not Applicable') AS displacement,
       nullif(d.fuel_type_primary, 'Not Applicable') AS fuel_type,
       nullif(d.engine_configuration, 'Not Applicable') AS engine_configuration,
       nullif(d.base_price, 'Not Applicable') AS base_price,
       nullif(d.transmission_style, 'Not Applicable') AS transmission
FROM auction_list_staging s
JOIN auction_list_decoded d ON s.vin = d.vin
WHERE s.auction_date >= DATE '2026-01-01'
"""


def upcoming_catalog(spark: SparkSession, tables_dir: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Which vehicles are coming up for auction, and what they are."""
    staging = read_input(spark, tables_dir, "auction_list_staging")
    decoded = read_input(spark, tables_dir, "auction_list_decoded")
    return cat.upcoming_catalog(staging, decoded, as_of)


def export_catalog(catalog: DataFrame, path: str) -> DataFrame:
    """Write the nested catalog as JSON Lines, one auction per line in key order.

    Nulls are written as null and dates in ISO form. The target folder must
    not exist yet; each export goes to its own folder.
    """
    nested = cat.nest_catalog(catalog)
    ordered = nested.orderBy(*[F.asc_nulls_last(f"global.{c}") for c in cat.GROUP_KEY])
    ordered.write.mode("errorifexists").option("ignoreNullFields", False).option(
        "dateFormat", "yyyy-MM-dd"
    ).json(path)
    return read_export(catalog.sparkSession, path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported catalog back with its declared nested schema."""
    return spark.read.schema(cat.EXPORT_SCHEMA).option("dateFormat", "yyyy-MM-dd").json(path)


def unnest_catalog(spark: SparkSession, tables_dir: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Export the upcoming catalog, read the export back and flatten it to lot rows."""
    path = new_work_dir(spark, "catalog-export")
    exported = export_catalog(upcoming_catalog(spark, tables_dir, as_of), path)
    return cat.unnest_catalog(exported)
