"""Ranks and exact order statistics without a single-partition window.

``RANK() OVER (ORDER BY x)`` with no partition, or with a partition that holds
a large share of the rows, moves those rows into one task. Here a value's rank
is computed as a count: 1 + the number of rows ranked before it. The distinct
values of each group are cut into ``buckets`` ranges by approximate quantiles
(a bounded sketch per group); exact counts per range give each range's offset,
and a window sorts only the values inside one range. A range holds about
1/buckets of a group's distinct values, so no task grows with the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 128


def _with_bucket(df: DataFrame, bounds: Column, value: str, n_bounds: int) -> DataFrame:
    """Add ``_bucket`` = number of the (ascending) ``bounds`` strictly below the
    value, by a binary search unrolled into one projection per step."""
    df = df.withColumn("_bucket", F.lit(0))
    step = 1
    while step * 2 <= n_bounds:
        step *= 2
    while step >= 1:
        probe = F.col("_bucket") + step
        below = (probe <= n_bounds) & (F.element_at(bounds, probe) < F.col(value))
        df = df.withColumn("_bucket", F.when(below, probe).otherwise(F.col("_bucket")))
        step //= 2
    return df


def value_positions(
    df: DataFrame, value: str, by: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Positions of each distinct non-NULL ``value`` within its ``by`` group.

    Returns ``by..., value, _n, _below, _total`` where ``_n`` counts rows with
    the value, ``_below`` counts rows of the group with a smaller value and
    ``_total`` counts the group's non-NULL rows.
    """
    by = list(by)
    v = F.col(value)
    counts = df.where(v.isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / buckets for i in range(1, buckets)]
    sketch = F.percentile_approx(value, probs, 100 * buckets)
    if by:
        bounds = counts.groupBy(*by).agg(sketch.alias("_bounds"))
        with_bucket = _with_bucket(
            counts.join(bounds, by, "inner"), F.col("_bounds"), value, len(probs)
        )
    else:
        with_bucket = _with_bucket(counts, counts.agg(sketch).scalar(), value, len(probs))
    with_bucket = with_bucket.select(*by, value, "_n", "_bucket")

    # Offsets of the ranges: at most buckets rows per group.
    per_bucket = with_bucket.groupBy(*by, "_bucket").agg(F.sum("_n").alias("_bn"))
    group_w = Window.partitionBy(*by)
    before_w = group_w.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        *by,
        "_bucket",
        F.coalesce(F.sum("_bn").over(before_w), F.lit(0)).alias("_offset"),
        F.sum("_bn").over(group_w).alias("_total"),
    )

    inside_w = (
        Window.partitionBy(*by, "_bucket")
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inside = with_bucket.withColumn(
        "_inside", F.coalesce(F.sum("_n").over(inside_w), F.lit(0))
    )
    return inside.join(per_bucket, [*by, "_bucket"], "inner").select(
        *by,
        value,
        "_n",
        (F.col("_offset") + F.col("_inside")).cast("bigint").alias("_below"),
        F.col("_total").cast("bigint").alias("_total"),
    )


def rank_descending(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    rank_col: str = "rank",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``rank_col`` = 1 + rows of the same group with a larger ``value``.

    Ties share a rank and leave gaps (SQL ``RANK``). NULL values rank after
    every non-NULL value of their group and share one rank.
    """
    by = list(by)
    # The input is read by several branches below; materialise it once so
    # its upstream plan is not recomputed for each of them.
    df = df.checkpoint()
    pos = value_positions(df, value, by, buckets)
    ranked_values = pos.select(
        *by,
        value,
        (F.col("_total") - F.col("_below") - F.col("_n") + 1).alias("_rank"),
    )
    keyed = df.join(ranked_values, [*by, value], "left")
    if by:
        totals = df.groupBy(*by).agg(F.count(value).alias("_total"))
        keyed = keyed.join(totals, by, "left")
        nonnull = F.coalesce(F.col("_total"), F.lit(0))
    else:
        nonnull = df.agg(F.count(value)).scalar()
    rank = F.when(F.col(value).isNull(), nonnull + 1).otherwise(F.col("_rank"))
    return keyed.withColumn(rank_col, rank.cast("int")).drop("_rank", "_total")


def exact_median(
    df: DataFrame, value: str, by: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Exact median of the non-NULL ``value`` per group: the middle value, or the
    mean of the two middle values when the count is even.

    Returns ``by..., median``; groups with no non-NULL value are absent.
    """
    by = list(by)
    pos = value_positions(df.checkpoint(), value, by, buckets)
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1

    def holds(k: Column) -> Column:
        return (F.col("_below") < k) & (k <= F.col("_below") + F.col("_n"))

    picked = pos.where(holds(lo) | holds(hi)).select(
        *by,
        F.when(holds(lo), F.col(value)).alias("_lo"),
        F.when(holds(hi), F.col(value)).alias("_hi"),
    )
    agg = picked.groupBy(*by).agg(F.max("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    return agg.select(*by, ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))
