"""Plan shape: filters reach the scan, no Cartesian products, Python only where HTML is parsed."""

from support import tables_dir

from gavel.plans import catalog, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_and_projection_reach_the_scan(spark):
    plan = _plan(catalog.upcoming_catalog(spark, tables_dir("sf0.001")))
    assert "GreaterThanOrEqual(auction_date,2026-01-01)" in plan
    assert "license_plate" not in plan.split("ReadSchema")[1].split("\n")[0] or "ReadSchema" not in plan


def test_reports_have_no_cartesian_product_and_no_row_udf(spark):
    folder = tables_dir("sf0.001")
    names = [
        "observation_stats", "price_at_auction", "auction_value_estimate", "price_coverage_upcoming",
        "relist_intervals", "decode_error_vins", "validate_stored_tables", "body_class_by_borough",
    ]
    for name in names:
        plan = _plan(getattr(reports, name)(spark, folder))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_python_runs_only_for_html(spark):
    plan = _plan(reports.extract_links(spark, tables_dir("sf0.001")))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_html_parsing_is_spread_over_the_cores(spark):
    from gavel.plans import reports as r

    fields = r.extract_listing_fields(spark, tables_dir("sf0.001"))
    assert fields.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_keyed_reports_never_gather_into_one_partition(spark):
    folder = tables_dir("sf0.001")
    names = [
        "observation_stats", "aggregate_drift", "depreciation_curve", "approx_price_quantiles", "price_outliers",
        "make_price_leaders", "relist_intervals", "vin_history", "price_at_auction", "mileage_price_slope",
        "auction_volume_by_month", "approx_distinct_vins_by_month",
    ]
    for name in names:
        plan = _plan(getattr(reports, name)(spark, folder))
        assert "SinglePartition" not in plan, name
