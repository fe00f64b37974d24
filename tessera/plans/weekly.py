"""The weekly sales refresh: new extracts into the order table, the sales view, and a log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import TOTAL_MONEY, whole_units
from tessera.operators.joins import broadcast_if_small
from tessera.operators.tables import create_table, new_run_dir
from tessera.plans.orders import CHANGE_FIELDS, UpsertedOrders, newest_rows, upsert
from tessera.sources.orders import price_list, staged_orders

LOG = (
    "extracted_at timestamp_ntz, inserted long, changed long, unchanged long, rejected long,"
    f" table_rows long, view_rows long, total_net {TOTAL_MONEY}"
)


def with_net(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """``orders`` with ``sold`` (1 if the product has a price, else 0) and ``net``."""
    priced = orders.join(prices, F.col("product") == F.col("product_type"), "left")
    net = F.col("units_sold") * (F.col("unit_revenue") - F.col("unit_cost"))
    sold = F.col("product_type").isNotNull().cast("int")
    return priced.select(*orders.columns, sold.alias("sold"), net.cast(TOTAL_MONEY).alias("net"))


def _changes(rows: DataFrame, before: DataFrame | None, prices: DataFrame) -> DataFrame:
    """Per extract in ``rows``, what it did to the table ``before`` them: numbers of rows by
    kind, and by how much the sales view's rows, known nets and total net grew."""
    rows = rows.select("order_id", *CHANGE_FIELDS, "last_extract").repartition("order_id").distinct()
    seen = rows.withColumn("new", F.lit(True))
    if before is not None:
        held = before.join(rows.select("order_id").distinct(), "order_id", "left_semi")
        seen = seen.unionByName(held.withColumn("new", F.lit(False)))
    # An order's few versions bound each window.
    versions = Window.partitionBy("order_id").orderBy("last_extract")
    now = F.struct(*CHANGE_FIELDS)
    seen = with_net(seen, prices).select(
        F.col("last_extract").alias("extracted_at"),
        "new",
        F.lag(F.lit(True)).over(versions).isNull().alias("inserts"),
        now.eqNullSafe(F.lag(now).over(versions)).alias("equal"),
        (F.col("sold") - F.coalesce(F.lag("sold").over(versions), F.lit(0))).alias("sold"),
        (F.count("net").over(versions.rowsBetween(0, 0)) - F.count("net").over(versions.rowsBetween(-1, -1))).alias("nets"),
        (F.coalesce("net", F.lit(0)) - F.coalesce(F.lag("net").over(versions), F.lit(0))).alias("net"),
    )
    return seen.where("new").groupBy("extracted_at").agg(
        F.count_if("inserts").alias("inserted"),
        F.count_if(~F.col("inserts") & ~F.col("equal")).alias("changed"),
        F.count_if(~F.col("inserts") & F.col("equal")).alias("unchanged"),
        F.sum("sold").alias("sold"),
        F.sum("nets").alias("nets"),
        F.sum("net").alias("net"),
    )


def weekly_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Take in every extract that the log below ``root`` lacks; returns the log.

    The rows go to the order table and the quarantine of :func:`tessera.plans.orders.upsert`,
    and the priced orders can be read as ``global_temp.weekly_sales``. A log row says what
    an extract inserted, changed, left unchanged or had rejected, and what the table and the
    view held after it. A run reads the order table and the new extracts, not earlier
    ones, and an extract is taken whole, once: running again adds nothing. After a stop
    between the table and the log, the next run logs what the stopped one had applied.
    """
    root = root or new_run_dir(spark, "sales_weekly_run")
    create_table(spark, "weekly_sales_log", f"{root}/log", spark.createDataFrame([], LOG).schema)
    log = spark.read.parquet(f"{root}/log")
    rows = staged_orders(spark, data_dir).join(log.select("extracted_at"), "extracted_at", "left_anti")
    first = rows.agg(F.min("extracted_at")).first()[0]
    if first is None:
        return log
    orders, prices = UpsertedOrders(spark, root), broadcast_if_small(price_list(spark, data_dir))
    before, earlier = orders.read(), F.col("last_extract") < F.lit(first).cast("timestamp_ntz")
    if before is not None and not before.where(~earlier).isEmpty():
        before = newest_rows(orders.changes.read_since().where(earlier))
    table = with_net(upsert(spark, data_dir, root, staged=rows), prices)
    table.where("sold = 1").drop("sold").createOrReplaceGlobalTempView("weekly_sales")

    good = rows.where(F.col("customer_id").isNotNull()).withColumn("units_sold", whole_units("units_sold"))
    # Copies count once. All other rows of an extract become one before they are shuffled.
    bad = F.when(F.col("customer_id").isNull(), F.struct(*rows.columns)).alias("bad")
    rejected = rows.select("extracted_at", bad).distinct().groupBy("extracted_at").agg(F.count("bad").alias("rejected"))
    steps = rejected.join(
        _changes(good.withColumnRenamed("extracted_at", "last_extract"), before, prices), "extracted_at", "left"
    ).na.fill(0)
    # The table as it now is, less what later extracts brought: one row per extract.
    last = table.agg(
        F.count(F.lit(1)).alias("rows"), F.sum("sold").alias("sold"), F.count("net").alias("nets"), F.sum("net").alias("net")
    ).first()
    later = Window.orderBy(F.desc("extracted_at")).rowsBetween(Window.unboundedPreceding, -1)

    def then(total: object, step: str) -> F.Column:
        return F.lit(total or 0) - F.coalesce(F.sum(step).over(later), F.lit(0))

    steps.select(
        "extracted_at",
        "inserted",
        "changed",
        "unchanged",
        "rejected",
        then(last["rows"], "inserted").alias("table_rows"),
        then(last["sold"], "sold").cast("long").alias("view_rows"),
        F.when(then(last["nets"], "nets") > 0, then(last["net"], "net").cast(TOTAL_MONEY)).alias("total_net"),
    ).coalesce(1).write.mode("append").parquet(f"{root}/log")
    return spark.read.parquet(f"{root}/log").orderBy("extracted_at")
