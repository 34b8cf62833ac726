"""Read-only reports over a folder of auction tables, one function per report.

Each function takes a session and the folder holding `<table>.parquet`
files, reads only the tables it needs with their declared schemas, and
returns a lazy DataFrame (a few also run a small action, such as a row count
for a share or a bounded candidate list).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import auctions, decode, identity, ingest, ledger, names, observations, pricing, quality, valuation
from gavel.sources.markup import spread_for_python
from gavel.sources.tables import read_input

DEFAULT_AS_OF = "2026-01-01"
DEFAULT_PREFIX = ingest.DEFAULT_PREFIX


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_input(spark, tables_dir, name)


# Ingest inputs -------------------------------------------------------------

def extract_links(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Auction document links in the announcement block of every fetched index page."""
    return ingest.extract_links(_t(spark, tables_dir, "index_pages"), prefix)


def new_urls(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Distinct linked document URLs the ledger has never seen."""
    links = ingest.extract_links(_t(spark, tables_dir, "index_pages"), prefix)
    return ingest.new_urls(links, _t(spark, tables_dir, "url_list"))


def admit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetched URL: usable PDF or not, and the file name it would be saved under."""
    return ingest.admit_documents(_t(spark, tables_dir, "fetches"))


def route_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per admitted document: read lots from table cells or from page text."""
    admitted = ingest.admit_documents(_t(spark, tables_dir, "fetches"))
    return ingest.route_extraction(admitted, _t(spark, tables_dir, "document_cells"))


def assemble_text(spark: SparkSession, tables_dir: str, page_sep: str = "\n") -> DataFrame:
    """Whole text of each document, pages in order."""
    return ingest.assemble_text(_t(spark, tables_dir, "document_pages"), page_sep)


def parse_lot_lines(spark: SparkSession, tables_dir: str, page_sep: str = "\n") -> DataFrame:
    """Lots read from document text, one per line holding a VIN."""
    return ingest.parse_lot_lines(ingest.assemble_text(_t(spark, tables_dir, "document_pages"), page_sep))


def table_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots read from detected table cells of table-route documents."""
    cells = _t(spark, tables_dir, "document_cells")
    routes = ingest.route_extraction(ingest.admit_documents(_t(spark, tables_dir, "fetches")), cells)
    return ingest.table_lots(routes, cells)


def extraction_agreement(spark: SparkSession, tables_dir: str, page_sep: str = "\n") -> DataFrame:
    """How well lots read from page text agree with the table cells of the same documents, per field."""
    cells, pages = _t(spark, tables_dir, "document_cells"), _t(spark, tables_dir, "document_pages")
    return ingest.extraction_agreement(_t(spark, tables_dir, "fetches"), cells, pages, page_sep)


def parse_auction_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Auction date, borough and location order of every fetched or ledgered URL."""
    urls = _t(spark, tables_dir, "fetches").select("url").union(_t(spark, tables_dir, "url_list").select("url"))
    return ingest.parse_auction_urls(urls)


def build_ledger(spark: SparkSession, tables_dir: str, run_ts: str | dt.datetime = "2026-01-01T00:00:00+00:00", prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The ledger rows one ingest run records: one status per attempted URL."""
    candidates = new_urls(spark, tables_dir, prefix)
    return ingest.build_ledger(
        candidates,
        _t(spark, tables_dir, "fetches"),
        _t(spark, tables_dir, "document_cells"),
        _t(spark, tables_dir, "document_pages"),
        run_ts,
    )


# Ledger ---------------------------------------------------------------------

def ledger_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest outcome and attempt count of every document URL."""
    return ledger.ledger_latest_status(_t(spark, tables_dir, "url_list"))


def retry_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed documents that a retry run could now load."""
    return ledger.retry_candidates(_t(spark, tables_dir, "url_list"), _t(spark, tables_dir, "fetches"))


def ledger_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly ingest outcomes by status."""
    return ledger.ledger_status_summary(_t(spark, tables_dir, "url_list"))


def trace_documents(spark: SparkSession, tables_dir: str, page_sep: str = "\n", prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Every auction document followed from its link to its decoded lots."""
    fetches, cells, pages = (_t(spark, tables_dir, name) for name in ("fetches", "document_cells", "document_pages"))
    urls = fetches.select("url").distinct()
    return ledger.trace_documents(
        extract_links(spark, tables_dir, prefix),
        fetches,
        _t(spark, tables_dir, "url_list"),
        ingest.lots_for_candidates(urls, fetches, cells, pages, page_sep),
        cells.select("url").union(pages.select("url")).distinct(),
        _t(spark, tables_dir, "auction_list_staging"),
        _t(spark, tables_dir, "auction_list_decoded"),
    )


# Decode ---------------------------------------------------------------------

def pending_vins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged VINs without a decoded row."""
    return decode.pending_vins(_t(spark, tables_dir, "auction_list_staging"), _t(spark, tables_dir, "auction_list_decoded"))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoder variables the decoded table has no column for, with each pending VIN's value."""
    attributes = _t(spark, tables_dir, "vin_attributes")
    pending = pending_vins(spark, tables_dir)
    return decode.drift_rows(pending, attributes)


def decoded_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each decoded attribute is known."""
    return quality.decoded_fill_rates(_t(spark, tables_dir, "auction_list_decoded"))


def decode_error_vins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded VINs flagged with a decoder error, with its text and lot count."""
    return quality.decode_error_vins(
        _t(spark, tables_dir, "auction_list_decoded"),
        _t(spark, tables_dir, "vin_attributes"),
        _t(spark, tables_dir, "auction_list_staging"),
    )


# Staged lots ----------------------------------------------------------------

def auction_volume_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots, distinct vehicles and distinct auctions per month and borough."""
    return auctions.auction_volume_by_month(_t(spark, tables_dir, "auction_list_staging"))


def lot_counts_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lot counts by borough, year and month with subtotals and a grand total."""
    return auctions.lot_counts_rollup(_t(spark, tables_dir, "auction_list_staging"))


def relisted_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles offered in more than one auction, with how often and over what span."""
    return auctions.relisted_vehicles(_t(spark, tables_dir, "auction_list_staging"))


def relist_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each auction appearance of a vehicle with its previous auction date and the gap in days."""
    return auctions.relist_intervals(_t(spark, tables_dir, "auction_list_staging"))


def lienholder_share_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of lots per borough that carry a lienholder."""
    return auctions.lienholder_share_by_borough(_t(spark, tables_dir, "auction_list_staging"))


def top_lienholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten lienholders with the most lots, names normalised."""
    return auctions.top_lienholders(_t(spark, tables_dir, "auction_list_staging"))


def lienholder_vin_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lienholders whose vehicles come back at later auctions, with counts."""
    return auctions.lienholder_vin_overlap(_t(spark, tables_dir, "auction_list_staging"))


def lienholder_misspellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lienholder names that are probably misspellings of each other."""
    return names.lienholder_misspellings(_t(spark, tables_dir, "auction_list_staging"))


def registration_state_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots per registration state and their share of all lots."""
    return auctions.registration_state_mix(_t(spark, tables_dir, "auction_list_staging"))


def vehicle_age_at_auction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots, mean and median vehicle age per auction year."""
    return auctions.vehicle_age_at_auction(_t(spark, tables_dir, "auction_list_staging"))


def body_class_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lot counts by borough and decoded body class."""
    return auctions.body_class_by_borough(
        _t(spark, tables_dir, "auction_list_staging"), _t(spark, tables_dir, "auction_list_decoded")
    )


def auction_value_estimate(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Expected market value of each upcoming auction from stored median prices."""
    return auctions.auction_value_estimate(
        _t(spark, tables_dir, "auction_list_staging"),
        _t(spark, tables_dir, "auction_list_decoded"),
        _t(spark, tables_dir, "car_aggregates"),
        as_of,
    )


def price_coverage_upcoming(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Per upcoming auction month, how many distinct vehicles already have fresh statistics."""
    return auctions.price_coverage_upcoming(
        _t(spark, tables_dir, "auction_list_staging"),
        _t(spark, tables_dir, "auction_list_decoded"),
        _t(spark, tables_dir, "car_aggregates"),
        as_of,
        months,
    )


def price_at_auction(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Market price of each upcoming lot from observations of the six months before its auction."""
    return auctions.price_at_auction(
        _t(spark, tables_dir, "auction_list_staging"),
        _t(spark, tables_dir, "auction_list_decoded"),
        _t(spark, tables_dir, "car_prices"),
        as_of,
        months,
    )


def duplicate_lot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows loaded more than once, with their number of copies."""
    return quality.duplicate_lot_rows(_t(spark, tables_dir, "auction_list_staging"))


def url_date_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lots whose stored date, borough or location order disagree with the URL rules."""
    return quality.url_date_audit(_t(spark, tables_dir, "auction_list_staging"))


def vin_check_digit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formedness and check digit of every staged VIN, with its lot count."""
    return quality.vin_check_digit_report(_t(spark, tables_dir, "auction_list_staging"))


def vehicle_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged VINs grouped by shared plate and state, to the transitive closure."""
    return identity.vehicle_identity_groups(_t(spark, tables_dir, "auction_list_staging"))


def validate_stored_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts per stored table and rule; reading fails on a schema mismatch."""
    return quality.validate_stored_tables(
        _t(spark, tables_dir, "auction_list_staging"),
        _t(spark, tables_dir, "url_list"),
        _t(spark, tables_dir, "auction_list_decoded"),
        _t(spark, tables_dir, "car_aggregates"),
        _t(spark, tables_dir, "car_prices"),
    )


# Prices ----------------------------------------------------------------------

def stale_vehicles(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Upcoming vehicles whose statistics are missing, undated or older than the cut-off."""
    return pricing.stale_vehicles(
        _t(spark, tables_dir, "auction_list_staging"),
        _t(spark, tables_dir, "auction_list_decoded"),
        _t(spark, tables_dir, "car_aggregates"),
        as_of,
        months,
    )


def listing_search_urls(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, base: str = "https://www.listings.example") -> DataFrame:
    """The market search address the price job would open for each stale vehicle."""
    return pricing.listing_search_urls(stale_vehicles(spark, tables_dir, as_of), base)


def extract_listing_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw price and mileage texts of every listing card of every scraped page."""
    return pricing.extract_listing_fields(spread_for_python(_t(spark, tables_dir, "listing_pages")))


def listing_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and mileage statistics of each vehicle's latest listing page."""
    latest = pricing.latest_pages(_t(spark, tables_dir, "listing_pages"))
    return pricing.sample_stats(pricing.parsed_samples(pricing.extract_listing_fields(latest)))


def pair_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional (price, mileage) pairs of each vehicle's latest listing page."""
    latest = pricing.latest_pages(_t(spark, tables_dir, "listing_pages"))
    return pricing.pair_observations(pricing.parsed_samples(pricing.extract_listing_fields(latest)))


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market statistics of every scraped page of a vehicle, with the period they were valid."""
    return pricing.price_history(_t(spark, tables_dir, "listing_pages"))


def lot_value_at_auction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every vehicle ever auctioned was worth on its auction day."""
    return valuation.lot_value_at_auction(
        _t(spark, tables_dir, "auction_list_staging"),
        _t(spark, tables_dir, "auction_list_decoded"),
        _t(spark, tables_dir, "listing_pages"),
    )


def value_between_auctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the market value of returning vehicles moved between two auctions."""
    return valuation.value_between_auctions(
        _t(spark, tables_dir, "auction_list_staging"),
        _t(spark, tables_dir, "auction_list_decoded"),
        _t(spark, tables_dir, "listing_pages"),
    )


def price_text_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often scraped price and mileage texts fail to parse, per kind."""
    return observations.price_text_audit(extract_listing_fields(spark, tables_dir))


def observation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market statistics per vehicle recomputed from all stored observations."""
    return observations.observation_stats(_t(spark, tables_dir, "car_prices"))


def aggregate_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each stored median price has drifted from the median of its observations."""
    return observations.aggregate_drift(_t(spark, tables_dir, "car_aggregates"), _t(spark, tables_dir, "car_prices"))


def depreciation_curve(spark: SparkSession, tables_dir: str, ref_year: int = 2026) -> DataFrame:
    """Observed prices by vehicle age, per make and model."""
    return observations.depreciation_curve(_t(spark, tables_dir, "car_prices"), ref_year)


def mileage_price_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares price lost per mile for each vehicle."""
    return observations.mileage_price_slope(_t(spark, tables_dir, "car_prices"))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations far outside their vehicle's interquartile range."""
    return observations.price_outliers(_t(spark, tables_dir, "car_prices"))


def best_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed offers that no other of the same vehicle beats on price and mileage."""
    return observations.best_offers(_t(spark, tables_dir, "car_prices"))


def make_price_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most expensive models of each make by median observed price."""
    return observations.make_price_leaders(_t(spark, tables_dir, "car_prices"))


def observation_freshness(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """How current the stored observations of each vehicle are."""
    return observations.observation_freshness(_t(spark, tables_dir, "car_prices"), as_of, months)


def observation_key_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vehicles holding the most observations and their share of all rows."""
    return observations.observation_key_skew(_t(spark, tables_dir, "car_prices"))


def price_band_histogram(spark: SparkSession, tables_dir: str, width: int = 5000) -> DataFrame:
    """Observed prices per make in bands of a fixed width."""
    return observations.price_band_histogram(_t(spark, tables_dir, "car_prices"), width)


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10th, 50th and 90th nearest-rank price percentiles per vehicle, skew-safe (and exact)."""
    return observations.approx_price_quantiles(_t(spark, tables_dir, "car_prices"))


def approx_top_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most observed vehicles, found with a bounded-memory frequent-items pass."""
    return observations.approx_top_vehicles(_t(spark, tables_dir, "car_prices"))


def approx_distinct_vins_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct vehicles per month and borough, with exact lot counts."""
    return auctions.approx_distinct_vins_by_month(_t(spark, tables_dir, "auction_list_staging"))


def stale_backlog_by_auction(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Per upcoming auction: lots needing fresh prices and whether pages exist for them."""
    return auctions.stale_backlog_by_auction(
        _t(spark, tables_dir, "auction_list_staging"),
        _t(spark, tables_dir, "auction_list_decoded"),
        _t(spark, tables_dir, "car_aggregates"),
        _t(spark, tables_dir, "listing_pages"),
        as_of,
        months,
    )


def vin_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every auction appearance of every staged vehicle, in date order."""
    return auctions.vin_history(_t(spark, tables_dir, "auction_list_staging"))


def document_lot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged document, gaps in its lot numbers and rows without one."""
    return quality.document_lot_gaps(_t(spark, tables_dir, "auction_list_staging"))
