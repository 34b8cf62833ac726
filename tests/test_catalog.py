"""Upcoming catalog, nesting into aligned arrays, and the export round trip."""

import datetime as dt

from support import tables_dir

from gavel import schemas
from gavel.operators import catalog
from gavel.plans import catalog as catalog_plan

TODAY = dt.date(2024, 5, 3)


def _staging(spark, rows):
    full = [
        (lot, 2015, None, "P", "NY", vin, lien, date, "bronx", 1, "u") for lot, vin, lien, date in rows
    ]
    return spark.createDataFrame(full, schemas.AUCTION_LIST_STAGING)


def _decoded(spark, vins):
    width = len(schemas.DECODED_ATTRIBUTES)
    return spark.createDataFrame([(v, *(["Not Applicable"] * width)) for v in vins], schemas.AUCTION_LIST_DECODED)


def test_only_todays_decoded_lot(spark):
    staging = _staging(spark, [(1, "A", None, TODAY - dt.timedelta(days=1)), (2, "A", None, TODAY), (3, "B", None, TODAY)])
    rows = catalog.upcoming_catalog(staging, _decoded(spark, ["A"]), TODAY).collect()
    assert [(r["lot_number"], r["vin"], r["make"]) for r in rows] == [(2, "A", None)]


def test_nested_arrays_stay_aligned(spark):
    staging = _staging(spark, [(10, "A", "A", TODAY), (None, "B", "B", TODAY), (2, "C", None, TODAY)])
    cat = catalog.upcoming_catalog(staging, _decoded(spark, ["A", "B", "C"]), TODAY)
    nested = catalog.nest_catalog(cat).collect()
    assert len(nested) == 1
    records = nested[0]["records"]
    assert records["lot_number"] == [2, 10, None]
    assert records["lienholder_name"] == [None, "A", "B"]
    assert records["vin"] == ["C", "A", "B"]


def test_export_round_trip_equals_catalog(spark, scratch):
    folder = tables_dir("odd")
    cat = catalog_plan.upcoming_catalog(spark, folder)
    exported = catalog_plan.export_catalog(cat, f"{scratch}/export")
    flat = catalog.unnest_catalog(exported).drop("pos")
    assert sorted(map(tuple, flat.select(*catalog.CATALOG_COLUMNS).collect()), key=repr) == sorted(
        map(tuple, cat.collect()), key=repr
    )
    lines = spark.read.text(f"{scratch}/export").collect()
    assert all('"borough":' in line["value"] for line in lines)


def test_order_catalog_sorts_nulls_last(spark):
    staging = _staging(spark, [(10, "A", None, TODAY), (None, "B", None, TODAY), (2, "C", None, TODAY + dt.timedelta(days=1))])
    cat = catalog.upcoming_catalog(staging, _decoded(spark, ["A", "B", "C"]), TODAY)
    assert [r["lot_number"] for r in catalog.order_catalog(cat).collect()] == [10, None, 2]


def test_iso_date_text(spark):
    from gavel.functions.time import iso_date

    df = spark.createDataFrame([(dt.date(2024, 5, 3),), (None,)], "d date")
    assert [r[0] for r in df.select(iso_date("d")).collect()] == ["2024-05-03", None]
