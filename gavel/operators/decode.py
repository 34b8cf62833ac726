"""Decode operators: staged VINs not yet decoded, their decoder rows shaped to the decoded table.

The decoder answers with one (variable, value) row per reported attribute.
Each target column takes the value of its variable at the lowest ordinal
(null or absent becomes the sentinel 'Not Applicable'). Variables that have no
column never widen the table; they are reported per VIN instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.schemas import AUCTION_LIST_DECODED, DECODED_ATTRIBUTES

SENTINEL = "Not Applicable"


def pending_vins(staging: DataFrame, decoded: DataFrame) -> DataFrame:
    """Distinct staged VINs with no decoded row, past auctions included."""
    return staging.select("vin").distinct().join(decoded.select("vin"), "vin", "left_anti")


def _value_at_lowest_ordinal(variable: str):
    """min_by skips rows whose ordering is null, so only this variable's rows compete;
    the chosen value is returned even when it is null."""
    return F.min_by(F.col("value"), F.when(F.col("variable") == variable, F.col("ordinal")))


def lookup_vin_attributes(vins: DataFrame, attributes: DataFrame) -> DataFrame:
    """The decoder rows of the given VINs: one join for the whole batch."""
    return attributes.join(vins.select("vin"), "vin", "left_semi")


def pivot_attributes(rows: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """One row per VIN; each (column, variable) holds the variable's value at the lowest ordinal."""
    return rows.groupBy("vin").agg(*[_value_at_lowest_ordinal(v).alias(c) for c, v in columns])


def fill_sentinel(wide: DataFrame, columns: list[str], sentinel: str = SENTINEL) -> DataFrame:
    """Null attributes become the sentinel text; empty strings stay."""
    return wide.select("vin", *[F.coalesce(F.col(c), F.lit(sentinel)).alias(c) for c in columns])


def conform_to_target(df: DataFrame, target: T.StructType) -> DataFrame:
    """Keep exactly the target's columns, in its order and types; never widen the target.

    Incoming columns the target lacks are the drift report's business.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def attributes_wide(vins: DataFrame, attributes: DataFrame, columns: list[tuple[str, str]] = DECODED_ATTRIBUTES) -> DataFrame:
    """One row per VIN with one column per (column, variable), filled with the sentinel.

    VINs without decoder rows get every column filled.
    """
    per_vin = pivot_attributes(lookup_vin_attributes(vins, attributes), columns)
    return fill_sentinel(vins.select("vin").join(per_vin, "vin", "left"), [c for c, _ in columns])


def drift_rows(vins: DataFrame, attributes: DataFrame, columns: list[tuple[str, str]] = DECODED_ATTRIBUTES) -> DataFrame:
    """(vin, column, value) for every VIN and every variable name that no target column holds.

    Values stay in long form, so any number of unknown names works. The result
    is by definition every VIN paired with every such name; a name that a VIN
    lacks gets the sentinel.
    """
    unknown = lookup_vin_attributes(vins, attributes).filter(~F.col("variable").isin([v for _, v in columns]))
    values = unknown.groupBy("vin", F.col("variable").alias("column")).agg(F.min_by("value", "ordinal").alias("value"))
    every = vins.select("vin").crossJoin(values.select("column").distinct())
    return every.join(values, ["vin", "column"], "left").select("vin", "column", F.coalesce("value", F.lit(SENTINEL)).alias("value"))


def decoded_rows(wide: DataFrame, target: T.StructType = AUCTION_LIST_DECODED) -> DataFrame:
    """The batch shaped to the decoded table."""
    return conform_to_target(wide, target)


def redecode_all(attributes: DataFrame, columns: list[tuple[str, str]] = DECODED_ATTRIBUTES) -> DataFrame:
    """Decoded rows rebuilt for every VIN that has decoder rows."""
    return decoded_rows(attributes_wide(attributes.select("vin").distinct(), attributes, columns))
