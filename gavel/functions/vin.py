"""VIN well-formedness and check digit as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WELL_FORMED = r"^[A-HJ-NPR-Z0-9]{17}\z"
# Letter values of the check-digit rule: A-H are 1-8, J-N 1-5, P 7, R 9, S-Z 2-9.
LETTERS = "ABCDEFGHJKLMNPRSTUVWXYZ"
LETTER_VALUES = "12345678123457923456789"
# Position weights of the seventeen characters; the ninth holds the check digit.
WEIGHTS = [8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_well_formed(vin: Column | str) -> Column:
    """Exactly seventeen characters, each a digit or a capital other than I, O, Q."""
    return F.coalesce(_col(vin).rlike(WELL_FORMED), F.lit(False))


def expected_check_digit(vin: Column | str) -> Column:
    """The check character ('0'-'9' or 'X') a well-formed VIN should carry at position 9."""
    values = F.translate(_col(vin), LETTERS, LETTER_VALUES)
    total = None
    for position, weight in enumerate(WEIGHTS, start=1):
        if weight == 0:
            continue
        term = F.substring(values, position, 1).cast("int") * F.lit(weight)
        total = term if total is None else total + term
    remainder = F.pmod(total, F.lit(11))
    return F.when(remainder == 10, F.lit("X")).otherwise(remainder.cast("string"))


def check_digit_ok(vin: Column | str) -> Column:
    """Null unless well formed; then whether position 9 equals the computed check digit."""
    return F.when(
        is_well_formed(vin), F.substring(_col(vin), 9, 1) == expected_check_digit(vin)
    )
