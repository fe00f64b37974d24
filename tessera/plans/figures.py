"""The net revenue figures of a sales dashboard, and a check of what it shows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import TOTAL_MONEY, whole_units
from tessera.sources.orders import latest_per_order, price_list, priced, staged_orders


def net_figures(spark: SparkSession, data_dir: str, upto: dt.datetime | None = None) -> DataFrame:
    """Net revenue per month, product type and customer, as ``figure, label, value``.

    Orders count as they stood after the extract of ``upto`` (default: the last). One pass
    adds up all three, and partial sums fold a hot customer where it is read.
    """
    rows = staged_orders(spark, data_dir).where(F.col("customer_id").isNotNull())
    if upto is not None:
        rows = rows.where(F.col("extracted_at") <= F.lit(upto).cast("timestamp_ntz"))
    listed = priced(
        latest_per_order(rows).withColumn("units", whole_units("units_sold")), price_list(spark, data_dir)
    )
    labels = {
        "month": F.date_format(F.col("order_date").cast("date"), "yyyy-MM"),
        "product": F.col("product_type"),
        "customer": F.col("customer_id").cast("string"),
    }
    each = F.array(*(F.struct(F.lit(figure).alias("figure"), label.alias("label")) for figure, label in labels.items()))
    return (
        listed.select("net", F.inline(each))
        .where(F.col("label").isNotNull())
        .groupBy("figure", "label")
        .agg(F.sum("net").cast(TOTAL_MONEY).alias("value"))
    )


def wrong_figures(shown: DataFrame, actual: DataFrame) -> DataFrame:
    """The figures that differ between a dashboard and its source.

    Both hold ``figure, label, value``, one row per figure and label. ``problem`` is
    ``missing`` if only the source has it, ``obsolete`` if only the dashboard does, else
    ``different``. Two NULL values are equal.
    """
    key = ["figure", "label"]
    left = shown.select(*key, F.col("value").alias("shown"), F.lit(True).alias("is_shown"))
    right = actual.select(*key, F.col("value").alias("actual"), F.lit(True).alias("is_actual"))
    problem = (
        F.when(F.col("is_shown").isNull(), "missing")
        .when(F.col("is_actual").isNull(), "obsolete")
        .when(~F.col("shown").eqNullSafe(F.col("actual")), "different")
    )
    both = left.join(right, key, "full").select(*key, "shown", "actual", problem.alias("problem"))
    return both.where(F.col("problem").isNotNull())


def validate_dashboard(spark: SparkSession, data_dir: str, shown: DataFrame) -> DataFrame:
    """What is wrong with the figures ``shown``, given the orders as they are now."""
    return wrong_figures(shown, net_figures(spark, data_dir)).orderBy("figure", "label")
