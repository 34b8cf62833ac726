"""Column rules for scraped listing texts and market search addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS_ONLY = r"^[0-9]+\z"

# Fixed parts of the market search address: ZIP code and search scope.
SEARCH_ZIP = "10706"
SEARCH_SCOPE = "country"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(text: Column | str) -> Column:
    """'$12,500' -> 12500. Strip '$' at both ends, drop commas, accept digits only."""
    cleaned = F.replace(F.btrim(_col(text), F.lit("$")), F.lit(","), F.lit(""))
    return F.when(cleaned.rlike(_DIGITS_ONLY), cleaned.try_cast("long"))


def parse_mileage(text: Column | str) -> Column:
    """'45,000 mi.' -> 45000. Strip the characters ' ', 'm', 'i', '.' at both ends, then as prices."""
    cleaned = F.replace(F.btrim(_col(text), F.lit(" mi.")), F.lit(","), F.lit(""))
    return F.when(cleaned.rlike(_DIGITS_ONLY), cleaned.try_cast("long"))


def slug(text: Column | str) -> Column:
    """Remove every run of non-word characters (Unicode-aware), then lower-case."""
    return F.lower(F.regexp_replace(_col(text), r"(?U)\W+", ""))


def listing_search_url(
    make: Column | str,
    model: Column | str,
    year: Column | str,
    base: str = "https://www.listings.example",
    zip_code: str = SEARCH_ZIP,
) -> Column:
    """The market search address for one vehicle; null when make or model is null."""
    return F.concat(
        F.lit(base.rstrip("/") + "/results?make="),
        slug(make),
        F.lit("&model="),
        slug(model),
        F.lit(f"&zip={zip_code}&localization={SEARCH_SCOPE}&minyear="),
        _col(year),
        F.lit("&maxyear="),
        _col(year),
    )


def price_text_kind(text: Column | str, parser) -> Column:
    """'numeric' when the parser accepts it, 'decimal' when it holds '.' then a digit, else 'other'."""
    t = _col(text)
    return (
        F.when(parser(t).isNotNull(), F.lit("numeric"))
        .when(t.rlike(r"\.[0-9]"), F.lit("decimal"))
        .otherwise(F.lit("other"))
    )
