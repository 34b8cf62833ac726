"""Exact grouped statistics that stay safe when one key holds a large share of the rows.

A plain `median(price)` grouped by vehicle sends every row of a hot vehicle
through one task. Here rows are first counted per (key, value): that shuffle
is spread over all distinct values, and map-side partial aggregation shrinks
repeated values before they move. The second aggregation then sees, per key,
one row per distinct value of each column and computes exact quantiles with
`percentile(value, p, count)`, one conditional aggregate per column. Work per key is bounded by the number of
distinct values (prices and mileages are integers in a bounded range), not by
the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_F, _V, _C = "_field", "_value", "_count"


def value_histogram(df: DataFrame, keys: Sequence[str], value: Column | str) -> DataFrame:
    """Rows counted per key and value: (keys..., _value, _count)."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys, v.alias(_V)).agg(F.count(F.lit(1)).alias(_C))


def exact_distribution(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    quantiles: Sequence[float] = (0.5,),
    value_type: str = "long",
    max_of: Sequence[str] = (),
) -> DataFrame:
    """Per key, for each value column v: v_rows, v_n (non-null), v_min, v_max, v_sum,
    and v_q<i> for each requested quantile (exact, linear interpolation between
    neighbours, so 0.5 is the mean of the middle two for an even count).

    Null values are counted in v_rows only. Keys may be null; a null key is a group.
    Columns named in `max_of` are carried through and come out as their
    per-key maximum under their own name.
    """
    fields = F.array(
        *[F.struct(F.lit(i).alias(_F), F.col(v).cast(value_type).alias(_V)) for i, v in enumerate(values)]
    )
    stacked = df.select(*keys, *max_of, F.inline(fields))
    hist = stacked.groupBy(*keys, _F, _V).agg(
        F.count(F.lit(1)).alias(_C), *[F.max(m).alias(m) for m in max_of]
    )
    q = F.array(*[F.lit(float(p)) for p in quantiles])
    outputs = [F.max(m).alias(m) for m in max_of]
    for i, v in enumerate(values):
        pick = F.col(_F) == i
        value = F.when(pick, F.col(_V))
        count = F.when(pick, F.col(_C))
        quantile_values = F.percentile(value, q, count)
        outputs += [
            F.sum(count).alias(f"{v}_rows"),
            F.coalesce(F.sum(F.when(value.isNotNull(), count)), F.lit(0)).alias(f"{v}_n"),
            F.min(value).alias(f"{v}_min"),
            F.max(value).alias(f"{v}_max"),
            F.sum(value.cast("double") * count).alias(f"{v}_sum"),
            quantile_values.alias(f"_{v}_q"),
        ]
    per_key = hist.groupBy(*keys).agg(*outputs)
    for i, v in enumerate(values):
        per_key = per_key.select(
            "*", *[F.col(f"_{v}_q")[j].alias(f"{v}_q{j}") for j in range(len(quantiles))]
        ).drop(f"_{v}_q")
    return per_key


def nearest_rank_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float]
) -> DataFrame:
    """Per key: n (rows) and, for each p, the nearest-rank percentile: the smallest value
    whose cumulative count reaches ceil(p * n) (at least 1). Output columns q0, q1, ...

    Rows are counted per (key, value) first, so the window that accumulates
    counts sorts one row per distinct value of a key, never its raw rows.
    """
    hist = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias(_C))
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    cum = hist.select(
        *keys,
        value,
        F.sum(_C).over(running).alias("_cum"),
        F.sum(_C).over(whole).alias("_n"),
    )
    picks = []
    for i, p in enumerate(probabilities):
        # Decimal arithmetic: 0.1 * 30 must give rank 3, not the 4 of floating point.
        exact_p = F.lit(Decimal(str(p))).cast("decimal(20,10)")
        target = F.greatest(F.lit(1), F.ceil(F.col("_n").cast("decimal(28,0)") * exact_p))
        picks.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(f"q{i}"))
    return cum.groupBy(*keys).agg(F.max("_n").alias("n"), *picks)


def array_median(values: Column) -> Column:
    """Exact median of the non-null elements of a small array (one row's own list)."""
    present = F.array_sort(F.filter(values, lambda x: x.isNotNull()))
    n = F.size(present)
    lower = F.element_at(present, F.floor((n - 1) / 2).cast("int") + 1)
    upper = F.element_at(present, F.floor(n / 2).cast("int") + 1)
    return F.when(n > 0, (lower.cast("double") + upper.cast("double")) / 2)
