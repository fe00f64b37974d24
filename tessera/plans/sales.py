"""Sales profitability: units, gross and net revenue, customers and goals.

Gross revenue is ``units * unit_revenue`` and net revenue is
``units * (unit_revenue - unit_cost)``, exact decimals; only orders whose
product text equals a price-list product count as revenue. Customers are
grouped by name, as the reports do: namesakes merge, and orders of unknown
customers fall into one NULL group.

Scale notes. One customer can hold a large share of all orders, so every
per-customer report first sums orders per ``customer_id`` (partial
aggregation folds the hot customer's rows inside each task) and only then
joins the much smaller per-customer sums to the customer list. Global ranks
and medians use :mod:`tessera.operators.ranking`, and company-wide totals
are scalar subqueries, so no report needs a single-partition window or a
cross join.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import TOTAL_MONEY, TOTAL_UNITS, UNITS, name_key, percent, whole_units
from tessera.operators.joins import broadcast_if_small
from tessera.operators.ranking import exact_median, rank_descending
from tessera.operators.tables import new_run_dir, publish_view, snapshot
from tessera.sources.orders import (
    current_orders,
    customers,
    price_list,
    priced,
    priced_orders,
    staged_orders,
)
from tessera.sources.tables import table_path

GOAL = Decimal("543420.83")
PERIOD_START = dt.datetime(2019, 1, 1)
PERIOD_END = dt.datetime(2021, 1, 1)
APPROX_ACCURACY = 10_000
MEET = "Meet or Above Goal"
BELOW = "Below Goal"


def _sum_money(c: str | F.Column) -> F.Column:
    return F.sum(c).cast(TOTAL_MONEY)


def _sum_units(c: str = "units") -> F.Column:
    return F.sum(c).cast(TOTAL_UNITS)


# --- Units -----------------------------------------------------------------


def units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product text as typed, priced or not, highest first."""
    return (
        current_orders(spark, data_dir)
        .groupBy("product")
        .agg(_sum_units().alias("total_units"))
        .orderBy(F.desc_nulls_last("total_units"), "product")
    )


def units_per_order_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current order beside its product's total units.

    A window partitioned by product would put all orders of a product (a
    handful of products share every order) into one task; instead the
    totals are aggregated, stored and joined back on the product text, NULL
    matching NULL. If they are few, they are broadcast and no order moves.
    """
    orders = current_orders(spark, data_dir)
    totals = orders.groupBy(F.col("product").alias("_product")).agg(_sum_units().alias("total_units"))
    joined = orders.join(
        broadcast_if_small(totals.checkpoint()),
        orders["product"].eqNullSafe(F.col("_product")),
        "inner",
    )
    return joined.select("order_id", "product", "total_units").orderBy(
        F.desc_nulls_last("total_units"), "order_id"
    )


def largest_daily_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest single order per product text and order timestamp, latest first."""
    return (
        current_orders(spark, data_dir)
        .groupBy("product", "order_date")
        .agg(F.max("units").cast(UNITS).alias("max_units"))
        .orderBy(F.desc_nulls_last("order_date"), "product")
    )


def daily_units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total units and orders per product type and calendar day."""
    dated = priced_orders(spark, data_dir).where(F.col("order_date").isNotNull())
    return (
        dated.groupBy("product_type", F.to_date("order_date").alias("order_day"))
        .agg(F.count(F.lit(1)).alias("orders"), _sum_units().alias("total_units"))
        .orderBy("product_type", "order_day")
    )


def order_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, minimum, maximum, average and sum of units per product type."""
    return (
        priced_orders(spark, data_dir)
        .groupBy("product_type")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("units").cast(UNITS).alias("min_units"),
            F.max("units").cast(UNITS).alias("max_units"),
            F.avg(F.col("units").cast("double")).alias("avg_units"),
            _sum_units().alias("total_units"),
        )
        .orderBy("product_type")
    )


def units_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order size per product.

    ``percentile_approx`` merges bounded per-task sketches and returns
    values that occur in the data.
    """
    sized = priced_orders(spark, data_dir).where(F.col("units").isNotNull())
    q = F.percentile_approx("units", [0.5, 0.9, 0.99], APPROX_ACCURACY)
    return (
        sized.groupBy("product_type")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "product_type",
            "orders",
            *[F.col("q")[i].cast(UNITS).alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
        )
        .orderBy("product_type")
    )


# --- Revenue per order and product -------------------------------------------

ORDER_REVENUE_COLUMNS = [
    "order_id",
    "customer_id",
    "product",
    "units",
    "order_date",
    "unit_revenue",
    "unit_cost",
    "gross",
    "net",
]


def order_revenue(
    spark: SparkSession, data_dir: str, name: str = "order_revenue"
) -> DataFrame:
    """Gross and net revenue of each priced order, stored as a session snapshot
    named ``name`` that later queries read without recomputing."""
    rows = priced_orders(spark, data_dir).select(*ORDER_REVENUE_COLUMNS)
    return snapshot(spark, rows, name, new_run_dir(spark, name))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total gross and net revenue per product type, highest net first."""
    return (
        priced_orders(spark, data_dir)
        .groupBy("product_type")
        .agg(_sum_money("gross").alias("total_gross"), _sum_money("net").alias("total_net"))
        .orderBy(F.desc_nulls_last("total_net"), "product_type")
    )


def product_net_and_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue and units per priced product type, highest net first."""
    return (
        priced_orders(spark, data_dir)
        .groupBy("product_type")
        .agg(_sum_money("net").alias("total_net"), _sum_units().alias("total_units"))
        .orderBy(F.desc_nulls_last("total_net"), "product_type")
    )


def product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product type's percentage of company gross and net revenue.

    The grand totals are scalar subqueries over the per-product sums (one row
    per price-list product), evaluated once and used as constants.
    """
    per_product = (
        priced_orders(spark, data_dir)
        .groupBy("product_type")
        .agg(_sum_money("gross").alias("gross"), _sum_money("net").alias("net"))
    )
    all_gross = per_product.agg(F.sum("gross")).scalar()
    all_net = per_product.agg(F.sum("net")).scalar()
    return per_product.select(
        "product_type",
        percent("gross", all_gross).alias("gross_pct"),
        percent("net", all_net).alias("net_pct"),
    ).orderBy("product_type")


def monthly_net_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue and units per calendar month and product type."""
    dated = priced_orders(spark, data_dir).where(F.col("order_date").isNotNull())
    return (
        dated.groupBy(
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
            "product_type",
        )
        .agg(_sum_money("net").alias("total_net"), _sum_units().alias("total_units"))
        .orderBy("year", "month", "product_type")
    )


def monthly_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company net revenue per calendar month of order date."""
    dated = priced_orders(spark, data_dir).where(F.col("order_date").isNotNull())
    return dated.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(_sum_money("net").alias("total_net"))


def monthly_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net revenue beside the same month a year earlier.

    A left join on (year - 1, month) rather than ``lag(12)``, which would be
    wrong whenever a month has no orders.
    """
    months = monthly_net(spark, data_dir)
    prior = months.select(
        (F.col("year") + 1).alias("year"), "month", F.col("total_net").alias("prior_net")
    )
    joined = months.join(prior, ["year", "month"], "left")
    change = F.col("total_net").cast("double") - F.col("prior_net").cast("double")
    return joined.select(
        "year",
        "month",
        "total_net",
        "prior_net",
        percent(change, "prior_net").alias("yoy_pct"),
    ).orderBy("year", "month")


# --- Customers ---------------------------------------------------------------


# Copies of customers go by whole row: an aggregate on the id alone would share the
# join's shuffle, and Spark then can't split the partition of a hot customer.
DETAIL = """
WITH latest AS (
    SELECT order_id, max(struct(extracted_at, customer_id, product, units_sold, order_date)) AS r
    FROM parquet.`{orders}` GROUP BY order_id
), current AS (
    SELECT order_id, r.customer_id, r.product, r.order_date,
           CAST(round(r.units_sold, 0) AS DECIMAL(18,0)) AS units
    FROM latest WHERE r.customer_id IS NOT NULL
)
SELECT order_id, units, order_date, product_type, unit_revenue, unit_cost,
       CAST(units * unit_revenue AS DECIMAL(38,4)) AS gross,
       CAST(units * (unit_revenue - unit_cost) AS DECIMAL(38,4)) AS net,
       customer_id, name, phone, address, city, state_province, zip, country, notes
FROM current
JOIN parquet.`{prices}` ON product = product_type
LEFT JOIN (SELECT DISTINCT * FROM parquet.`{customers}`) USING (customer_id)
"""


def detail_query(data_dir: str) -> str:
    """The query behind :func:`detail`."""
    return DETAIL.format(
        orders=table_path(data_dir, "order_extract"),
        prices=table_path(data_dir, "product_prices"),
        customers=table_path(data_dir, "customer_master"),
    )


def detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each priced order with its price, revenue and customer fields."""
    return spark.sql(detail_query(data_dir))


def sales_detail_view(
    spark: SparkSession, data_dir: str, name: str = "sales_detail"
) -> DataFrame:
    """Publish :func:`detail` as the reporting view ``name``.

    The order side is shuffled on customer id; adaptive execution splits the
    partition of a hot customer across tasks (skew join).
    """
    return publish_view(spark, detail_query(data_dir), name)


def _per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross and net per customer id, then the customer's name beside it."""
    per_id = (
        priced_orders(spark, data_dir)
        .groupBy("customer_id")
        .agg(_sum_money("gross").alias("gross"), _sum_money("net").alias("net"))
    )
    names = customers(spark, data_dir).select("customer_id", "name")
    return per_id.join(names, "customer_id", "left")


def _per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per customer name: namesakes merge, unknown ids form the NULL group."""
    return (
        _per_customer(spark, data_dir)
        .groupBy(F.col("name").alias("customer"))
        .agg(_sum_money("gross").alias("total_gross"), _sum_money("net").alias("total_net"))
    )


def revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross and net revenue per customer name, highest gross first."""
    return _per_name(spark, data_dir).orderBy(F.desc_nulls_last("total_gross"), "customer")


def net_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per customer name, highest first."""
    return (
        _per_name(spark, data_dir)
        .select("customer", "total_net")
        .orderBy(F.desc_nulls_last("total_net"), "customer")
    )


def customer_net_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names ranked by net revenue; ties share a rank, gaps follow,
    NULL totals rank last."""
    totals = _per_name(spark, data_dir).select("customer", "total_net")
    ranked = rank_descending(totals, "total_net", (), "net_rank")
    return ranked.select("customer", "total_net", "net_rank").orderBy("net_rank", "customer")


def _kpi(total: F.Column, goal: F.Column) -> F.Column:
    return F.when(total >= goal, F.lit(MEET)).otherwise(F.lit(BELOW))


def goal_status(spark: SparkSession, data_dir: str, goal: Decimal = GOAL) -> DataFrame:
    """Label each customer name as meeting the net revenue goal or not."""
    totals = _per_name(spark, data_dir)
    goal_col = F.lit(goal).cast(TOTAL_MONEY)
    return totals.select(
        "customer", _kpi(F.col("total_net"), goal_col).alias("kpi")
    ).orderBy(F.desc("kpi"), "customer")


def customers_meeting_goal(
    spark: SparkSession, data_dir: str, goal: Decimal = GOAL
) -> DataFrame:
    """Customer names whose net revenue reaches the goal, highest first."""
    totals = _per_name(spark, data_dir)
    return (
        totals.where(F.col("total_net") >= F.lit(goal).cast(TOTAL_MONEY))
        .select("customer", "total_net")
        .orderBy(F.desc("total_net"), "customer")
    )


def median_goal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer name against the exact median of all name totals."""
    # Stored once, for the median and for the labels.
    totals = _per_name(spark, data_dir).select("customer", "total_net").checkpoint()
    goal = exact_median(totals, "total_net").select("median").scalar()
    return totals.select(
        "customer", "total_net", _kpi(F.col("total_net"), goal).alias("kpi")
    ).orderBy(F.desc_nulls_last("total_net"), "customer")


def avg_net_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total net revenue, and that total over the number of distinct customer
    names, truncated toward zero at four decimals.

    The quotient is computed at six decimals, cut to four, then corrected by
    one step when rounding at six decimals crossed a four-decimal boundary,
    so the truncation is exact.
    """
    rows = _per_customer(spark, data_dir)
    one = rows.agg(
        _sum_money("net").alias("total_net"),
        F.count_distinct("name").alias("names"),
    )
    n = F.col("names").cast("decimal(20,0)")
    q = F.col("total_net") / n
    t = q - (q % F.lit(Decimal("0.0001")))
    step = F.lit(Decimal("0.0001"))
    over = F.col("total_net") >= 0
    exact = (
        F.when(over & (F.col("_t") * n > F.col("total_net")), F.col("_t") - step)
        .when(~over & (F.col("_t") * n < F.col("total_net")), F.col("_t") + step)
        .otherwise(F.col("_t"))
    )
    return (
        one.withColumn("_t", F.when(F.col("names") > 0, t))
        .select("total_net", exact.cast(TOTAL_MONEY).alias("avg_net"))
    )


def _top_customer_sql(view: str) -> str:
    return f"""
        SELECT customer, total_gross, total_net FROM {view}
        WHERE total_gross = (SELECT MAX(total_gross) FROM {view})
          AND total_net = (SELECT MAX(total_net) FROM {view})
    """


def top_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names first on both gross and net revenue (none or several).

    Saved as the report ``top_customers()`` over the per-name totals and run
    by name; the two maxima are scalar subqueries, not two global ranks.
    """
    _per_name(spark, data_dir).createOrReplaceTempView("customer_revenue")
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION top_customers()
        RETURNS TABLE (customer STRING, total_gross DECIMAL(38,4), total_net DECIMAL(38,4))
        RETURN {_top_customer_sql("customer_revenue")}
        """
    )
    return spark.sql("SELECT * FROM top_customers()")


def _in_period(start: dt.datetime, end: dt.datetime) -> F.Column:
    """Order dates from ``start`` to ``end``, both inclusive; NULL dates are out."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return F.col("order_date").between(lo, hi)


def customer_product_period(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = PERIOD_START,
    end: dt.datetime = PERIOD_END,
) -> DataFrame:
    """Gross and net per customer and product type for orders dated from
    ``start`` to ``end`` (both inclusive, midnight), as a typed result."""
    in_period = priced_orders(spark, data_dir).where(_in_period(start, end))
    per_id = in_period.groupBy("customer_id", "product_type").agg(
        _sum_money("gross").alias("total_gross"), _sum_money("net").alias("total_net")
    )
    names = customers(spark, data_dir).select("customer_id", F.col("name").alias("customer"))
    return per_id.join(names, "customer_id", "left").select(
        F.col("customer_id").cast("bigint"),
        F.col("customer").cast("string"),
        F.col("product_type").cast("string"),
        F.col("total_gross").cast(TOTAL_MONEY),
        F.col("total_net").cast(TOTAL_MONEY),
    )


def register_customer_period_report(spark: SparkSession, data_dir: str) -> str:
    """Register ``customer_period_revenue(customer_id BIGINT)``: revenue per
    product type of one customer within the reporting period."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW priced_order_detail AS {detail_query(data_dir)}")
    start = PERIOD_START.strftime("%Y-%m-%d %H:%M:%S")
    end = PERIOD_END.strftime("%Y-%m-%d %H:%M:%S")
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION customer_period_revenue(customer_id BIGINT)
        RETURNS TABLE (customer_id BIGINT, customer STRING, product_type STRING,
                       total_gross DECIMAL(38,4), total_net DECIMAL(38,4))
        RETURN SELECT d.customer_id, d.name, d.product_type,
                      CAST(SUM(d.gross) AS DECIMAL(38,4)), CAST(SUM(d.net) AS DECIMAL(38,4))
               FROM priced_order_detail d
               WHERE d.customer_id = customer_period_revenue.customer_id
                 AND d.order_date BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'
               GROUP BY d.customer_id, d.name, d.product_type
        """
    )
    return "customer_period_revenue"


def one_customer_period(
    spark: SparkSession, data_dir: str, customer_id: int = 10001
) -> DataFrame:
    """Run the saved report for one customer id by name."""
    f = register_customer_period_report(spark, data_dir)
    return spark.sql(
        f"SELECT * FROM {f}(customer_id => :customer_id)",
        args={"customer_id": int(customer_id)},
    )


def customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ordering customers (with a customer record) per country and state."""
    ids = priced_orders(spark, data_dir).select("customer_id").distinct()
    located = ids.join(
        customers(spark, data_dir).select("customer_id", "country", "state_province"),
        "customer_id",
        "inner",
    )
    return (
        located.groupBy("country", "state_province")
        .agg(F.count_distinct("customer_id").alias("customers"))
        .orderBy("country", "state_province")
    )


def net_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per customer country and state; unknown customers are the
    (NULL, NULL) group."""
    per_id = (
        priced_orders(spark, data_dir)
        .groupBy("customer_id")
        .agg(_sum_money("net").alias("net"))
    )
    places = customers(spark, data_dir).select("customer_id", "country", "state_province")
    return (
        per_id.join(places, "customer_id", "left")
        .groupBy("country", "state_province")
        .agg(_sum_money("net").alias("total_net"))
        .orderBy("country", "state_province")
    )


def customer_first_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last order dates and the number of current orders per customer id."""
    return (
        current_orders(spark, data_dir)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
        .orderBy("customer_id")
    )


def unknown_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders whose customer id has no customer record, per id.

    Orders are summed per id before the anti-join, so the join sees one row
    per customer instead of one per order.
    """
    per_id = (
        current_orders(spark, data_dir)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), _sum_units().alias("total_units"))
    )
    known = customers(spark, data_dir).select("customer_id")
    return per_id.join(known, "customer_id", "left_anti").orderBy("customer_id")


def unpriced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders whose product text matches no price-list entry exactly,
    per product text, with whether trimming and case folding would match."""
    prices = broadcast_if_small(price_list(spark, data_dir))
    orders = current_orders(spark, data_dir)
    unpriced = orders.join(prices, orders["product"] == prices["product_type"], "left_anti")
    per_text = unpriced.groupBy("product").agg(
        F.count(F.lit(1)).alias("orders"), _sum_units().alias("total_units")
    )
    cleaned = prices.select(F.lower("product_type").alias("_key")).distinct()
    hinted = per_text.join(
        broadcast_if_small(cleaned), F.lower(F.trim("product")) == F.col("_key"), "left"
    )
    return hinted.select(
        "product",
        "orders",
        "total_units",
        F.coalesce(F.col("_key").isNotNull(), F.lit(False)).alias("fixable"),
    ).orderBy(F.desc("orders"), "product")


def distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per month (HyperLogLog++, 1%
    relative standard deviation; sketches merge across tasks)."""
    dated = current_orders(spark, data_dir).where(F.col("order_date").isNotNull())
    return (
        dated.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", 0.01).cast("double").alias("customers_approx"))
        .orderBy("year", "month")
    )


def heavy_customers(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Customers holding at least ``min_share`` of current orders.

    Counting per customer is a hash aggregate with map-side partial counts,
    so the hot customer's orders are folded where they are read; the shares
    are exact.
    """
    per_id = current_orders(spark, data_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders")
    )
    total = per_id.agg(F.sum("orders")).scalar()
    share = F.col("orders") / total
    return (
        per_id.select("customer_id", share.cast("double").alias("share_approx"))
        .where(F.col("share_approx") >= min_share)
        .orderBy(F.desc("share_approx"), "customer_id")
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records that likely name the same business, as clusters.

    Ids are linked by equal normalised names or equal phones; clusters are the
    connected groups, labelled by their smallest id.
    """
    from tessera.operators.clusters import connected_by_keys

    people = customers(spark, data_dir)
    keys = people.select(
        "customer_id", F.concat(F.lit("n:"), name_key("name")).alias("key")
    ).unionByName(
        people.select("customer_id", F.concat(F.lit("p:"), F.col("phone")).alias("key"))
    )
    labels = connected_by_keys(people.select("customer_id"), keys, "customer_id", "key")
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes, "cluster_id", "inner")
        .select("customer_id", "cluster_id", F.col("cluster_size").cast("bigint"))
        .orderBy("customer_id")
    )


def net_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 6, history_months: int | None = None
) -> DataFrame:
    """Forecast monthly net revenue per product type for the next ``horizon``
    months.

    Per product, a least-squares line through its monthly totals, or the last
    ``history_months`` of them (``regr_slope``/``regr_intercept``, distributed
    aggregates) is extended past the last month with data, plus the average
    seasonal deviation of the same calendar month from that line. Months with
    no orders count as zero. Output: product_type, year, month, months_ahead,
    forecast_net, trend_net, seasonal_net.
    """
    dated = priced_orders(spark, data_dir).where(F.col("order_date").isNotNull())
    month_index = F.year("order_date") * 12 + F.month("order_date") - 1
    monthly = dated.groupBy("product_type", month_index.alias("m")).agg(
        F.sum(F.col("net").cast("double")).alias("net")
    )
    last_m = monthly.agg(F.max("m")).scalar()
    first_m = last_m - (history_months - 1) if history_months else monthly.agg(F.min("m")).scalar()
    # Fill months without orders with zero so gaps do not bend the line.
    products = monthly.select("product_type").distinct()
    grid = products.select(
        "product_type", F.explode(F.sequence(first_m, last_m)).alias("m")
    )
    filled = grid.join(monthly, ["product_type", "m"], "left").fillna(0.0, ["net"])
    fit = filled.groupBy("product_type").agg(
        F.regr_slope("net", "m").alias("slope"),
        F.regr_intercept("net", "m").alias("intercept"),
    )
    trend = F.col("intercept") + F.col("slope") * F.col("m")
    seasonal = (
        filled.join(fit, "product_type")
        .withColumn("resid", F.col("net") - trend)
        .groupBy("product_type", (F.col("m") % 12).alias("moy"))
        .agg(F.avg("resid").alias("seasonal_net"))
    )
    future = fit.select(
        "product_type",
        "slope",
        "intercept",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead"),
    ).withColumn("m", last_m + F.col("months_ahead"))
    out = future.withColumn("moy", F.col("m") % 12).join(
        seasonal, ["product_type", "moy"], "left"
    )
    return out.select(
        "product_type",
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        ((F.col("m") % 12) + 1).cast("int").alias("month"),
        F.col("months_ahead").cast("int"),
        (trend + F.coalesce(F.col("seasonal_net"), F.lit(0.0))).alias("forecast_net"),
        trend.alias("trend_net"),
        F.coalesce(F.col("seasonal_net"), F.lit(0.0)).alias("seasonal_net"),
    ).orderBy("product_type", "months_ahead")



def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, distinct ordering customers, how many of them also ordered in the
    previous calendar month, and their percentage of that month's customers.

    Customers are reduced to distinct (customer, month) pairs first, so the
    hot customer contributes one row per month; the previous month is an
    equi-join on the month index shifted by one.
    """
    dated = current_orders(spark, data_dir).where(F.col("order_date").isNotNull())
    month_index = F.year("order_date") * 12 + F.month("order_date") - 1
    active = dated.select("customer_id", month_index.alias("m")).distinct()
    before = active.select("customer_id", (F.col("m") + 1).alias("m"), F.lit(True).alias("_was"))
    per_month = (
        active.join(before, ["customer_id", "m"], "left")
        .groupBy("m")
        .agg(F.count(F.lit(1)).alias("customers"), F.count("_was").alias("returning_customers"))
    )
    previous = per_month.select((F.col("m") + 1).alias("m"), F.col("customers").alias("_base"))
    return per_month.join(previous, "m", "left").select(
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        ((F.col("m") % 12) + 1).cast("int").alias("month"),
        "customers",
        "returning_customers",
        percent("returning_customers", "_base").alias("retention_pct"),
    ).orderBy("year", "month")


def customer_lifetime_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue over all orders of each customer id, its first order date and
    the number of months in which it ordered."""
    per_month = (
        priced_orders(spark, data_dir)
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.min("order_date").alias("first_order"), _sum_money("net").alias("net"))
    )
    return (
        per_month.groupBy("customer_id")
        .agg(
            F.min("first_order").alias("first_order"),
            F.count("month").cast("int").alias("months_active"),
            _sum_money("net").alias("total_net"),
        )
        .orderBy("customer_id")
    )


def product_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product type's share of net revenue within its country and state.

    The window runs over the finished sums: a state has one row per product type.
    """
    per_id = (
        priced_orders(spark, data_dir)
        .groupBy("customer_id", "product_type")
        .agg(_sum_money("net").alias("net"))
    )
    places = customers(spark, data_dir).select("customer_id", "country", "state_province")
    totals = (
        per_id.join(places, "customer_id", "left")
        .groupBy("country", "state_province", "product_type")
        .agg(_sum_money("net").alias("total_net"))
    )
    state_net = F.sum("total_net").over(Window.partitionBy("country", "state_province"))
    return totals.withColumn("net_pct", percent("total_net", state_net)).orderBy(
        "country", "state_province", "product_type"
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product types that customers order on the same day, with each pair's lift.

    Equal baskets are counted before pairs are formed, so the pairs come from the
    few different sets of listed products, however many orders there are.
    """
    baskets = (
        priced_orders(spark, data_dir)
        .where(F.col("order_date").isNotNull())
        .groupBy("customer_id", F.to_date("order_date"))
        .agg(F.array_sort(F.collect_set("product_type")).alias("products"))
        .groupBy("products")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    single = baskets.select(F.explode("products").alias("product"), "n")
    single = single.groupBy("product").agg(F.sum("n").alias("baskets"))
    pairs = (
        baskets.select("products", "n", F.explode("products").alias("product_a"))
        .select("product_a", "n", F.explode("products").alias("product_b"))
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.sum("n").alias("baskets"))
    )
    for side in "ab":
        counts = single.toDF(f"product_{side}", f"baskets_{side}")
        pairs = pairs.join(counts, f"product_{side}")
    expected = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.select(
        "product_a",
        "product_b",
        "baskets",
        "baskets_a",
        "baskets_b",
        (F.col("baskets") * baskets.agg(F.sum("n")).scalar() / expected).alias("lift"),
    ).orderBy("product_a", "product_b")


def month_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's orders and net revenue as they stood after every extract.

    A version of an order adds to its month in the extract that brought it and is
    taken out again in the extract that replaced it. Running sums of these changes
    over the extracts give each state without rebuilding the order table.
    """
    staged = staged_orders(spark, data_dir)
    by_order = Window.partitionBy("order_id").orderBy("extracted_at")
    versions = (
        staged.where(F.col("customer_id").isNotNull())
        .distinct()
        .withColumn("replaced_at", F.lead("extracted_at").over(by_order))
        .withColumn("units", whole_units("units_sold"))
    )
    listed = priced(versions, price_list(spark, data_dir)).where(F.col("order_date").isNotNull())
    changes = (
        listed.select(
            F.trunc("order_date", "month").alias("month"),
            "net",
            F.explode(
                F.array(
                    F.struct(F.col("extracted_at"), F.lit(1).alias("sign")),
                    F.struct(F.col("replaced_at").alias("extracted_at"), F.lit(-1).alias("sign")),
                )
            ).alias("c"),
        )
        .where(F.col("c.extracted_at").isNotNull())
        .groupBy("month", "c.extracted_at")
        .agg(
            F.sum("c.sign").alias("orders"),
            F.sum(F.when(F.col("net").isNotNull(), F.col("c.sign"))).alias("valued"),
            _sum_money(F.col("net") * F.col("c.sign")).alias("net"),
        )
    )
    # One value per weekly extract; months without a change in an extract need a row too.
    extracts = staged.agg(F.collect_set("extracted_at")).scalar()
    every = changes.select("month").distinct().withColumn("extracted_at", F.explode(extracts))
    so_far = Window.partitionBy("month").orderBy("extracted_at")
    states = every.join(changes, ["month", "extracted_at"], "left").select(
        "extracted_at",
        F.year("month").alias("year"),
        F.month("month").alias("month"),
        F.sum("orders").over(so_far).alias("orders"),
        F.sum("valued").over(so_far).alias("valued"),
        F.sum("net").over(so_far).cast(TOTAL_MONEY).alias("net"),
    )
    return (
        states.where(F.col("orders") > 0)
        .select(
            "extracted_at",
            "year",
            "month",
            "orders",
            F.when(F.col("valued") > 0, F.col("net")).alias("total_net"),
        )
        .orderBy("extracted_at", "year", "month")
    )


def customer_segments(spark: SparkSession, data_dir: str, segments: int = 6) -> DataFrame:
    """Customers grouped by similar order count and net revenue.

    k-means over the logarithms of both, scaled to equal spread, numbers the
    segments from 1; customers without positive net revenue are segment 0.
    """
    totals = (
        priced_orders(spark, data_dir)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), _sum_money("net").alias("total_net"))
        .checkpoint()
    )
    earning = F.coalesce(F.col("total_net") > 0, F.lit(False))
    others = totals.where(~earning).withColumn("segment", F.lit(0))
    points = totals.where(earning).withColumns(
        {"x": F.log("orders"), "y": F.log(F.col("total_net").cast("double"))}
    )
    if points.isEmpty():
        return others
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=["x", "y"], outputCol="point"),
            StandardScaler(inputCol="point", outputCol="scaled"),
            KMeans(k=segments, seed=1, featuresCol="scaled", predictionCol="cluster"),
        ]
    ).fit(points)
    grouped = model.transform(points).withColumn("segment", F.col("cluster") + 1)
    return grouped.select(others.columns).unionByName(others)


def yoy_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in net revenue against the year before, split into what new, lost and
    staying customers brought.

    A customer is new in a month if it has no priced order in that month a year earlier, and lost
    if it has none now. Months without orders in either year are left out. Orders are summed
    per customer and month first, so a customer with very many orders is one row.
    """
    orders = priced_orders(spark, data_dir).where(F.col("order_date").isNotNull())
    year, month = F.year("order_date"), F.month("order_date")
    sums = orders.groupBy("customer_id", year.alias("year"), month.alias("month")).agg(
        _sum_money(F.coalesce("net", F.lit(0))).alias("net")
    )
    none = F.lit(None).cast(TOTAL_MONEY)
    both = sums.select("customer_id", "year", "month", "net", none.alias("before")).union(
        sums.select("customer_id", F.col("year") + 1, "month", none, "net")
    )
    per_customer = both.groupBy("customer_id", "year", "month").agg(
        F.max("net").alias("net"), F.max("before").alias("before")
    )
    is_new, is_lost = F.col("before").isNull(), F.col("net").isNull()

    def part(condition: F.Column) -> F.Column:
        change = F.coalesce("net", F.lit(0)) - F.coalesce("before", F.lit(0))
        return _sum_money(F.when(condition, change).otherwise(0))

    parts = per_customer.groupBy("year", "month").agg(
        part(F.lit(True)).alias("net_change"),
        part(is_new).alias("from_new"),
        part(is_lost).alias("from_lost"),
        part(~is_new & ~is_lost).alias("from_staying"),
        (F.count("net") * F.count("before") > 0).alias("comparable"),
    )
    return parts.where("comparable").drop("comparable").orderBy("year", "month")


def overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with orders on several days, whether it has been quiet for longer than it ever
    was between two of them, as of the latest extract."""
    days = (
        current_orders(spark, data_dir)
        .where(F.col("order_date").isNotNull())
        .select("customer_id", F.to_date("order_date").alias("day"))
        .distinct()
    )
    # The calendar bounds a customer's days, however many orders it places.
    earlier = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    today = staged_orders(spark, data_dir).agg(F.to_date(F.max("extracted_at"))).scalar()
    regulars = days.withColumn("gap", F.date_diff("day", earlier)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"), F.max("day").alias("last_order_day"), F.max("gap").alias("longest_gap")
    )
    quiet = regulars.where("order_days > 1").withColumn("days_quiet", F.date_diff(today, "last_order_day"))
    return quiet.withColumn("overdue", F.col("days_quiet") > F.col("longest_gap")).orderBy("customer_id")
