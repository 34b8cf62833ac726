"""Column rules that read an auction's date, borough and location from its document URL.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Borough names searched for in a document URL, in the order they are tried.
BOROUGHS = ["bronx", "brooklyn", "statenisland", "queens", "manhattan"]

# First run of six to eight digits (a longer run yields its first eight).
DATE_TOKEN = r"[0-9]{6,8}"
# Seven or eight digits read as month, day, four-digit year; alternatives are
# tried in this order with backtracking, the way a strptime-style parser does.
LONG_DATE = r"^(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])([0-9]{4})$"
# Six digits read as two-digit month, day and year.
SHORT_DATE = r"^(1[0-2]|0[1-9])(3[01]|[12][0-9]|0[1-9])([0-9]{2})$"
# A single digit with '-' or '_' directly on both sides.
LOCATION_ORDER = r"(?<=[-_])[0-9](?=[-_])"
# Two-digit years from 69 on belong to the 1900s, the rest to the 2000s.
CENTURY_PIVOT = 69


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def absolute_url(href: Column | str, prefix: str) -> Column:
    """Plain concatenation of a site prefix and a link, even an absolute one."""
    return F.concat(F.lit(prefix), _col(href))


def date_token(url: Column | str) -> Column:
    """The first run of 6-8 digits in the URL, or null."""
    return F.regexp_substr(_col(url), F.lit(DATE_TOKEN))


def auction_date_from_url(url: Column | str) -> Column:
    """The auction date encoded in the URL, null when absent or not a real date."""
    token = date_token(url)
    short = F.length(token) == 6
    month = F.regexp_extract(token, SHORT_DATE, 1)
    day = F.regexp_extract(token, SHORT_DATE, 2)
    yy = F.regexp_extract(token, SHORT_DATE, 3)
    long_month = F.regexp_extract(token, LONG_DATE, 1)
    long_day = F.regexp_extract(token, LONG_DATE, 2)
    long_year = F.regexp_extract(token, LONG_DATE, 3)
    year = F.when(
        short,
        F.when(yy == "", F.lit(None)).otherwise(
            F.when(yy.cast("int") >= CENTURY_PIVOT, F.concat(F.lit("19"), yy)).otherwise(
                F.concat(F.lit("20"), yy)
            )
        ),
    ).otherwise(F.when(long_year == "", F.lit(None)).otherwise(long_year))
    m = F.when(short, month).otherwise(long_month)
    d = F.when(short, day).otherwise(long_day)
    text = F.concat_ws("-", year, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    matched = token.rlike(SHORT_DATE) | (~short & token.rlike(LONG_DATE))
    valid_year = year.cast("int") >= 1
    return F.when(matched & valid_year, F.try_to_date(text, "yyyy-MM-dd"))


def date_status(url: Column | str) -> Column:
    """'missing_date', 'invalid_date' or 'ok' for the date rule above."""
    return (
        F.when(date_token(url).isNull(), F.lit("missing_date"))
        .when(auction_date_from_url(url).isNull(), F.lit("invalid_date"))
        .otherwise(F.lit("ok"))
    )


def borough_from_url(url: Column | str, boroughs: list[str] = BOROUGHS) -> Column:
    """The first borough name, in list order, that occurs in the URL (case-sensitive)."""
    expr = F.lit(None).cast("string")
    for name in reversed(boroughs):
        expr = F.when(_col(url).contains(name), F.lit(name)).otherwise(expr)
    return expr


def location_order_from_url(url: Column | str) -> Column:
    """The first digit framed by '-' or '_' on both sides, defaulting to 1."""
    digit = F.regexp_substr(_col(url), F.lit(LOCATION_ORDER))
    return F.coalesce(digit.cast("int"), F.lit(1))


def document_filename(content_disposition: Column | str, url: Column | str) -> Column:
    """The save name: text after the first 'filename=' (quotes kept), else the URL's last segment.

    Null when a disposition header is present but names no file.
    """
    cd = _col(content_disposition)
    at = F.instr(cd, "filename=")
    tail = cd.substr(at + F.lit(9), F.length(cd))
    return F.when(cd.isNull(), F.substring_index(_col(url), "/", -1)).when(at > 0, tail)
