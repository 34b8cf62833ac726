"""Joins over time: the latest fact before a moment, and periods that overlap.

Both cut time into spans and work on (key, span), so the rows of one very common
key are spread over as many tasks as there are spans with rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def midnight_of(day: Column | str) -> Column:
    """00:00 UTC of a date column, whatever the session time zone is."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)


def _span(at: Column, days: int, micros_before: int = 0) -> Column:
    return F.floor((F.unix_micros(at) - micros_before) / (days * DAY_MICROS))


def latest_before(
    events: DataFrame, facts: DataFrame, keys: Sequence[str], at: str, since: str, span_days: int = 30
) -> DataFrame:
    """Each event with `latest`: the fact of the same keys with the greatest `since` at or before `at`.

    `latest` holds the fact's other columns and is null if there is no earlier
    fact. Of facts with the same time, the greatest counts. Null keys match
    nothing. Both sides are sorted together within a span of time; the last fact
    of each span is carried on to later spans, however far back it is.
    """
    fact = F.struct(*[c for c in facts.columns if c not in keys])
    event = F.struct(*[c for c in events.columns if c not in keys])
    known = facts.dropna(subset=list(keys)).select(*keys, F.col(since).alias("_at"), F.lit(0).alias("_order"), fact.alias("_fact"))
    asked = events.select(*keys, F.col(at).alias("_at"), F.lit(1).alias("_order"), event.alias("_event"))
    both = known.unionByName(asked, allowMissingColumns=True).withColumn("_span", _span(F.col("_at"), span_days))

    so_far = Window.partitionBy(*keys, "_span").orderBy("_at", "_order", "_fact").rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("_latest", F.last("_fact", ignorenulls=True).over(so_far)).filter(F.col("_event").isNotNull())
    fact_time = F.when(F.col("_fact").isNotNull(), F.struct("_at", "_fact"))
    spans = both.groupBy(*keys, "_span").agg(F.max_by("_fact", fact_time).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(*keys, "_span", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    return within.join(spans, [*keys, "_span"], "left").select(
        *keys, "_event.*", F.coalesce("_latest", "_carried").alias("latest")
    )


def overlapping(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_period: tuple[str, str],
    right_period: tuple[str, str],
    span_days: int = 90,
) -> DataFrame:
    """Pairs of rows with equal keys whose periods share more than an end point, each pair once.

    Periods are (start, end) columns; a right period without an end is still
    running. Each row is put into every span that its period touches, which
    makes overlap an equality of keys and span. A pair that shares several spans
    is kept only in the one where its overlap begins. `left` is read twice.
    """
    (left_from, left_to), (right_from, right_to) = left_period, right_period
    last = left.agg(F.max(left_to)).first()[0]
    if last is None:
        last = "1970-01-01"

    def spans(start: str, end: Column) -> Column:
        first, final = _span(F.col(start), span_days), _span(end, span_days, 1)
        return F.explode(F.when(final >= first, F.sequence(first, final)))

    # A running period is followed up to the last end on the left.
    running_to = F.least(F.coalesce(right_to, F.lit(last).cast("timestamp")), F.lit(last).cast("timestamp"))
    lefts = left.filter(F.col(left_from) < F.col(left_to)).select("*", spans(left_from, F.col(left_to)).alias("_span"))
    rights = right.select("*", spans(right_from, running_to).alias("_span"))
    begins = F.greatest(left_from, right_from)
    ends = F.coalesce(F.least(left_to, right_to), left_to)
    return (
        lefts.join(rights, [*keys, "_span"])
        .filter((begins < ends) & (F.col("_span") == _span(begins, span_days)))
        .drop("_span")
    )
