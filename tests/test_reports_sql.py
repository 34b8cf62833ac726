"""Each report equals its SQL statement run by DuckDB over the same Parquet files."""

import pytest
from support import assert_same_rows, duckdb_rows, rows_of, tables_dir

from gavel.plans import catalog, reports, runs
from gavel.plans.sql import REPORT_SQL


def _report(name):
    for module in (reports, catalog, runs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql(spark, name, scale):
    folder = tables_dir(scale)
    df = _report(name)(spark, folder)
    got = rows_of(df.toPandas(), df.columns)
    expected = rows_of(duckdb_rows(folder, REPORT_SQL[name]), df.columns)
    assert_same_rows(got, expected)


def test_upcoming_catalog_matches_sql(spark):
    folder = tables_dir("sf0.01")
    df = catalog.upcoming_catalog(spark, folder)
    got = rows_of(df.toPandas(), df.columns)
    expected = rows_of(duckdb_rows(folder, catalog.UPCOMING_CATALOG_SQL), df.columns)
    assert_same_rows(got, expected)
