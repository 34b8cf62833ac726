"""Checks on the stored tables: repeated rows, VIN validity, URL-rule agreement,
decoded completeness, decoder errors and the invariants the jobs rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions import urls as url_rules
from gavel.functions import vin as vin_rules
from gavel.operators.decode import SENTINEL
from gavel.schemas import DECODED_COLUMNS, OBSERVATION_KEY, STAGING_COLUMNS, VEHICLE_KEY


def duplicate_lot_rows(staging: DataFrame) -> DataFrame:
    """Distinct staging rows occurring at least twice, with their number of copies."""
    return (
        staging.groupBy(*STAGING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs between two versions of a table, with both numbers.

    Rows are equal if all columns of `before` are, nulls included.
    """
    both = before.select("*", F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
        after.select(*before.columns, F.lit(0).alias("_before"), F.lit(1).alias("_after"))
    )
    counted = both.groupBy(*before.columns).agg(F.sum("_before").alias("copies_before"), F.sum("_after").alias("copies_after"))
    return counted.filter(F.col("copies_before") != F.col("copies_after"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; nulls equal nulls."""
    return df.distinct()


def url_date_audit(staging: DataFrame) -> DataFrame:
    """Stored date, borough or location order that differs from what the URL rules give today."""
    combos = staging.groupBy("url", "auction_date", "borough", "location_order").agg(
        F.count(F.lit(1)).alias("lots")
    )
    parsed = combos.select(
        "url",
        F.col("auction_date").alias("stored_auction_date"),
        url_rules.auction_date_from_url("url").alias("parsed_auction_date"),
        F.col("borough").alias("stored_borough"),
        url_rules.borough_from_url("url").alias("parsed_borough"),
        F.col("location_order").alias("stored_location_order"),
        url_rules.location_order_from_url("url").alias("parsed_location_order"),
        "lots",
    )
    differs = (
        ~F.col("stored_auction_date").eqNullSafe(F.col("parsed_auction_date"))
        | ~F.col("stored_borough").eqNullSafe(F.col("parsed_borough"))
        | ~F.col("stored_location_order").eqNullSafe(F.col("parsed_location_order"))
    )
    return parsed.filter(differs)


def vin_check_digit_report(staging: DataFrame) -> DataFrame:
    """Per distinct staged VIN: well formed, check digit correct, and lots using it."""
    counted = staging.groupBy("vin").agg(F.count(F.lit(1)).alias("lots"))
    return counted.select(
        "vin",
        vin_rules.is_well_formed("vin").alias("well_formed"),
        vin_rules.check_digit_ok("vin").alias("check_ok"),
        "lots",
    )


def decoded_fill_rates(decoded: DataFrame) -> DataFrame:
    """Per decoded attribute: rows, sentinel values, empty strings, nulls and the filled share.

    One pass computes every count as a single aggregate row, which is then
    unpivoted; the data itself is never multiplied by the number of columns.
    """
    columns = [c for c in DECODED_COLUMNS if c != "vin"]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [
            F.count_if(F.col(c) == SENTINEL).alias(f"{c}__sentinel"),
            F.count_if(F.col(c) == "").alias(f"{c}__empty"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
        ]
    one_row = decoded.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(f"{c}__sentinel").alias("sentinel"),
                    F.col(f"{c}__empty").alias("empty"),
                    F.col(f"{c}__nulls").alias("nulls"),
                )
                for c in columns
            ]
        )
    )
    flat = one_row.select("rows", per_column.alias("_c")).select(
        "_c.column", "rows", "_c.sentinel", "_c.empty", "_c.nulls"
    )
    filled = F.try_divide(F.col("rows") - F.col("sentinel") - F.col("empty") - F.col("nulls"), F.col("rows"))
    return flat.withColumn("filled_share", filled)


def decode_error_vins(decoded: DataFrame, attributes: DataFrame, staging: DataFrame) -> DataFrame:
    """Decoded VINs flagged with an error code, the decoder's error text and their lot count."""
    flagged = (
        decoded.filter(~F.col("error_code").isin("0", SENTINEL))
        .select("vin", "error_code")
        .dropDuplicates(["vin"])
    )
    texts = (
        attributes.filter(F.col("variable") == "Error Text")
        .join(flagged.select("vin"), "vin", "left_semi")
        .groupBy("vin")
        .agg(F.min_by("value", "ordinal").alias("error_text"))
    )
    lots = staging.join(flagged.select("vin"), "vin", "left_semi").groupBy("vin").agg(F.count(F.lit(1)).alias("lots"))
    return (
        flagged.join(texts, "vin", "left")
        .join(lots, "vin", "left")
        .select("vin", "error_code", "error_text", F.coalesce(F.col("lots"), F.lit(0)).cast("long").alias("lots"))
    )


def _table_checks(table: str, df: DataFrame, key: list[str], rules: dict[str, F.Column], repeated: str) -> DataFrame:
    """One pass over a table: rows are grouped by its uniqueness key (nulls equal), each
    rule counts violating rows, and `repeated` counts rows beyond the first of each key.

    Returns one (table, check, violations) row per rule plus the repeat check.
    """
    per_key = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(rule).alias(name) for name, rule in rules.items()],
    )
    totals = per_key.agg(
        F.sum(F.col("_rows") - 1).alias(repeated), *[F.sum(name).alias(name) for name in rules]
    )
    names = [repeated, *rules]
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("violations")) for n in names]))
    return totals.select(pairs.alias("_c")).select(
        F.lit(table).alias("table"),
        F.col("_c.check").alias("check"),
        F.coalesce(F.col("_c.violations"), F.lit(0)).cast("long").alias("violations"),
    )


def validate_stored_tables(
    staging: DataFrame, ledger: DataFrame, decoded: DataFrame, aggregates: DataFrame, prices: DataFrame
) -> DataFrame:
    """Violation counts of the rules the jobs rely on, one row per (table, check).

    Each table is read once: grouping by its uniqueness key counts repeats,
    and the per-row rules are counted in the same aggregation.
    """
    mileage_known = (
        F.col("min_mileage").isNotNull() & F.col("median_mileage").isNotNull() & F.col("max_mileage").isNotNull()
    )
    stat_order = (
        (F.col("min_price") > F.col("median_price"))
        | (F.col("median_price") > F.col("max_price"))
        | (mileage_known & ((F.col("min_mileage") > F.col("median_mileage")) | (F.col("median_mileage") > F.col("max_mileage"))))
    )
    checks = [
        _table_checks(
            "auction_list_staging",
            staging,
            STAGING_COLUMNS,
            {
                "vin_null": F.col("vin").isNull(),
                "vin_header": F.col("vin") == "VEHICLE ID",
                "date_null": F.col("auction_date").isNull(),
            },
            "duplicate_rows",
        ),
        _table_checks("url_list", ledger, ["url"], {}, "url_repeated"),
        _table_checks(
            "auction_list_decoded",
            decoded,
            ["vin"],
            {"attribute_null": F.greatest(*[F.col(c).isNull() for c in DECODED_COLUMNS])},
            "vin_repeated",
        ),
        _table_checks("car_aggregates", aggregates, VEHICLE_KEY, {"stat_order": stat_order}, "key_repeated"),
        _table_checks(
            "car_prices",
            prices,
            OBSERVATION_KEY,
            {"negative_value": (F.col("price") < 0) | (F.col("mileage") < 0)},
            "key_repeated",
        ),
    ]
    result = checks[0]
    for c in checks[1:]:
        result = result.unionByName(c)
    return result


def document_lot_gaps(staging: DataFrame) -> DataFrame:
    """Per staged document: lot rows, distinct lot numbers, their range, numbers missing
    inside that range, and rows without a lot number.

    Documents read from text lose lot numbers the line rules cannot read (such
    as numbers above 99); gaps and unnumbered rows point at them.
    """
    per_doc = staging.groupBy("url").agg(
        F.min("auction_date").alias("auction_date"),
        F.count(F.lit(1)).alias("lots"),
        F.countDistinct("lot_number").alias("numbers"),
        F.min("lot_number").alias("first_number"),
        F.max("lot_number").alias("last_number"),
        F.count_if(F.col("lot_number").isNull()).alias("unnumbered"),
    )
    span = F.col("last_number") - F.col("first_number") + F.lit(1)
    return per_doc.withColumn("missing_numbers", (span - F.col("numbers")).cast("long"))
