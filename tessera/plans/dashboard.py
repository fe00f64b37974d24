"""The sales dashboard: panels computed from one state of the orders and published.

All panels are stored in one table version, so one commit shows readers the new state
of every panel and withdraws panels that are no longer offered. Any application reads
them with :func:`read_panel`; where the catalog outlives a job, also as the views
``sales_dashboard_<panel>``.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import TOTAL_MONEY, percent
from tessera.operators.tables import VersionedTable, shared_dir
from tessera.sources.orders import customers, priced_orders

TABLE = "sales_dashboard"


def _sales_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per customer id, product type and month beside the customer's
    name and place; ``known`` is NULL for ids without a customer record."""
    sums = (
        priced_orders(spark, data_dir)
        .groupBy("customer_id", "product_type", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("net").cast(TOTAL_MONEY).alias("net"))
    )
    people = customers(spark, data_dir).select(
        "customer_id", "name", "country", "state_province", F.lit(True).alias("known")
    )
    return sums.join(people, "customer_id", "left")


def _no_detail() -> F.Column:
    return F.lit(None).cast("string").alias("detail")


def _monthly_net(state: DataFrame) -> DataFrame:
    label = F.year("month").cast("string").alias("label")
    detail = F.lpad(F.month("month").cast("string"), 2, "0").alias("detail")
    return state.where(F.col("month").isNotNull()).groupBy(label, detail).agg(F.sum("net").alias("value"))


def _customer_net(state: DataFrame) -> DataFrame:
    return state.groupBy(F.col("name").alias("label"), _no_detail()).agg(F.sum("net").alias("value"))


def _product_share(state: DataFrame) -> DataFrame:
    totals = state.groupBy(F.col("product_type").alias("label"), _no_detail()).agg(F.sum("net").alias("net"))
    share = percent("net", totals.agg(F.sum("net")).scalar())
    return totals.select("label", "detail", share.alias("value"))


def _customers_by_state(state: DataFrame) -> DataFrame:
    place = [F.col("country").alias("label"), F.col("state_province").alias("detail")]
    return state.where("known").groupBy(*place).agg(F.count_distinct("customer_id").alias("value"))


PANELS = {
    "monthly_net": _monthly_net,
    "customer_net": _customer_net,
    "product_share": _product_share,
    "customers_by_state": _customers_by_state,
}


def _store(spark: SparkSession, root: str | None) -> VersionedTable:
    return VersionedTable(spark, TABLE, root or f"{shared_dir(spark)}/tessera/sales-dashboard")


def refresh(
    spark: SparkSession, data_dir: str, root: str | None = None, panels: Iterable[str] = tuple(PANELS)
) -> DataFrame:
    """Compute and publish ``panels``; returns their rows ``panel, label, detail, value``."""
    panels = list(panels)
    # Stored first: all panels show the same orders, even if new ones arrive meanwhile.
    state = _sales_state(spark, data_dir).checkpoint()
    rows = [
        PANELS[p](state).select(F.lit(p).alias("panel"), "label", "detail", F.col("value").cast("double"))
        for p in panels
    ]
    published = _store(spark, root).replace(reduce(DataFrame.unionByName, rows))
    for panel in panels:
        spark.sql(
            f"CREATE OR REPLACE VIEW {TABLE}_{panel} AS "
            f"SELECT label, detail, value FROM {TABLE} WHERE panel = '{panel}'"
        )
    for view in spark.sql(f"SHOW VIEWS LIKE '{TABLE}_*'").collect():
        if view["viewName"].removeprefix(f"{TABLE}_") not in panels:
            spark.sql(f"DROP VIEW {view['viewName']}")
    return published


def read_panel(spark: SparkSession, panel: str, root: str | None = None) -> DataFrame:
    """``label, detail, value`` of a panel as last published; no rows once withdrawn."""
    published = _store(spark, root).read()
    if published is None:
        raise LookupError("no dashboard has been published")
    return published.where(F.col("panel") == panel).drop("panel")
