"""Current orders, priced orders and customers, derived from the staged extracts.

Weekly extracts re-send orders, so the order table is the latest row per
order id. ``latest_per_order`` reduces the staging rows with one aggregate after one
shuffle on order id. An order's versions lie in different extracts, so partial maxima
before the shuffle would sort every row and combine next to none.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import TOTAL_MONEY, whole_units
from tessera.operators.joins import broadcast_if_small
from tessera.sources.tables import read_table

ORDER_FIELDS = ["customer_id", "product", "units_sold", "order_date"]
#: Rows of orders that one task sorts or aggregates at a time.
TASK_ROWS = 500_000


def staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_extract")


def task_count(rows: DataFrame) -> int:
    """Tasks for ``rows`` of which none gets more as the table grows.

    Spark would size them by compressed bytes, of which small, repetitive rows have few.
    Rows of a stored table are counted without reading them.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / TASK_ROWS))


def by_order(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """``rows`` with those of one order in one task: aggregates, windows and joins by order
    id, and the removal of copies, then need no other shuffle."""
    return rows.repartition(tasks or task_count(rows), "order_id")


def in_order(rows: DataFrame, tasks: int, *columns: str) -> DataFrame:
    """``rows`` sorted by ``columns`` in so many tasks."""
    return rows.repartitionByRange(tasks, *columns).sortWithinPartitions(*columns)


def latest_per_order(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """The row with the greatest ``extracted_at`` per ``order_id``, found in so many tasks.

    Rows equal in order id and extract are exact copies, so the maximum of
    the struct led by ``extracted_at`` is that row.
    """
    dealt = rows.repartition("order_id") if tasks is None else by_order(rows, tasks)
    latest = dealt.groupBy("order_id").agg(
        F.max(F.struct("extracted_at", *ORDER_FIELDS)).alias("_r")
    )
    return latest.select("order_id", *[f"_r.{c}" for c in ORDER_FIELDS], "_r.extracted_at")


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table: latest row per order, left out when its customer is NULL.

    Columns: order_id, customer_id, product, units (rounded half away from
    zero, ``decimal(18,0)``), order_date, extracted_at.
    """
    staged = staged_orders(spark, data_dir)
    latest = latest_per_order(staged, task_count(staged))
    return latest.where(F.col("customer_id").isNotNull()).select(
        "order_id",
        "customer_id",
        "product",
        whole_units("units_sold").alias("units"),
        "order_date",
        "extracted_at",
    )


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_prices")


def priced(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Orders whose product text equals a price-list product type exactly.

    Adds product_type, unit_revenue, unit_cost, gross and net (exact
    decimals). The price list is broadcast after a size check.
    """
    joined = orders.join(
        broadcast_if_small(prices), orders["product"] == prices["product_type"], "inner"
    )
    return joined.withColumns(
        {
            "gross": (F.col("units") * F.col("unit_revenue")).cast(TOTAL_MONEY),
            "net": (F.col("units") * (F.col("unit_revenue") - F.col("unit_cost"))).cast(
                TOTAL_MONEY
            ),
        }
    )


def priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`current_orders` joined to the price list, with gross and net."""
    return priced(current_orders(spark, data_dir), price_list(spark, data_dir))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer list with exact repeated rows removed (one row per id)."""
    return read_table(spark, data_dir, "customer_master").dropDuplicates(["customer_id"])

