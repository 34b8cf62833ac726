"""Column rules that read a lot's fields from one line of auction document text.

Each field searches the whole line on its own and takes the first match, so a
make spelled with six letters can be read as the plate and a two-letter make
as the state. These heuristics define the stored data, so they are kept as they
are; the patterns are arguments for callers that need others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seventeen characters in a row from digits and capitals other than I, O, Q.
VIN = r"(?U)[A-HJ-NPR-Z\d]{17}"
# First standalone number of one or two digits.
LOT_NUMBER = r"(?U)\b\d{1,2}\b"
# First standalone model year from 1960 to 2029.
MODEL_YEAR = r"(?U)\b(19[6-9]\d|20[0-2]\d)\b"
# First standalone token of six to eight ASCII letters or digits.
PLATE = r"(?U)\b[a-zA-Z0-9]{6,8}\b"
# First standalone pair of capitals.
STATE = r"(?U)\b[A-Z]{2}\b"

# Lot table headers in document order and the staging column each one fills.
LOT_HEADERS = ["#", "YEAR", "MAKE", "PLATE#", "ST", "VEHICLE ID", "LIENHOLDER"]
LOT_FIELDS = ["lot_number", "model_year", "make", "license_plate", "state", "vin", "lienholder_name"]

_DIGITS_ONLY = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_match(line: Column | str, pattern: str) -> Column:
    """The first match of a Java regular expression, or null."""
    return F.regexp_substr(_col(line), F.lit(pattern))


def extract_vin(line: Column | str, pattern: str = VIN) -> Column:
    """The first run of seventeen VIN characters on the line (no word boundary), or null."""
    return first_match(line, pattern)


def extract_lienholder(line: Column | str, vin: Column | str) -> Column:
    """Text after the first copy of the VIN up to a second copy, trimmed.

    Null unless it holds a letter, digit or underscore.
    """
    after = F.split_part(_col(line), _col(vin), F.lit(2))
    stripped = F.regexp_replace(after, r"(?U)^\s+|\s+$", "")
    return F.when(stripped.rlike(r"(?U)\w"), stripped)


def digits_to_int(text: Column | str) -> Column:
    """The integer value of text made only of ASCII digits; null otherwise or on overflow."""
    t = _col(text)
    return F.when(t.rlike(_DIGITS_ONLY), t.try_cast("int"))


def extract_lot_number(line: Column | str, pattern: str = LOT_NUMBER) -> Column:
    """The first standalone one- or two-digit number on the line, as int."""
    return first_match(line, pattern).try_cast("int")


def extract_model_year(line: Column | str, pattern: str = MODEL_YEAR) -> Column:
    """The first standalone year from 1960 to 2029 on the line, as int."""
    return first_match(line, pattern).try_cast("int")


def extract_plate(line: Column | str, pattern: str = PLATE) -> Column:
    """The first standalone token of six to eight ASCII letters or digits."""
    return first_match(line, pattern)


def extract_state(line: Column | str, pattern: str = STATE) -> Column:
    """The first standalone pair of capital letters."""
    return first_match(line, pattern)
