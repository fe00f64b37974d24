"""Priced orders as one CSV file per month, for people who work in spreadsheets."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import TOTAL_MONEY, whole_units
from tessera.operators.catalog import overwrite_partitions
from tessera.operators.joins import broadcast_if_small
from tessera.operators.tables import new_run_dir
from tessera.sources.orders import price_list, staged_orders

#: The property of an export table that names the last extract it shows.
UPTO = "exported_upto"
FILE_COLUMNS = {
    "order_id": "BIGINT",
    "customer_id": "BIGINT",
    "product": "STRING",
    "units": "DECIMAL(18,0)",
    "order_date": "TIMESTAMP_NTZ",
    "net": TOTAL_MONEY,
}
MONTHS = f"year int, month int, orders long, total_net {TOTAL_MONEY}, changed_at timestamp_ntz"


def create_export(spark: SparkSession, root: str) -> str:
    """An empty export table in a new folder below ``root``; returns its name.

    Each month is a partition, so its file is ``month=YYYY-MM/part-....csv``.
    """
    database = f"tessera_{uuid.uuid4().hex}"
    columns = ", ".join(f"{name} {kind}" for name, kind in FILE_COLUMNS.items())
    spark.sql(f"CREATE DATABASE {database} LOCATION '{root}/{database}'")
    spark.sql(
        f"CREATE TABLE {database}.monthly_orders ({columns}, month STRING) USING csv OPTIONS (header 'true')"
        f" PARTITIONED BY (month) TBLPROPERTIES ('{UPTO}' = '')"
    )
    return f"{database}.monthly_orders"


def _versions(spark: SparkSession, data_dir: str, upto: dt.datetime | None) -> DataFrame:
    """Every delivered version of an order: its line in the files (NULL if it is in none), the
    line that it replaced, and whether it is the order's last."""
    rows = staged_orders(spark, data_dir).where(F.col("customer_id").isNotNull())
    if upto is not None:
        rows = rows.where(F.col("extracted_at") <= F.lit(upto).cast("timestamp_ntz"))
    prices = broadcast_if_small(price_list(spark, data_dir))
    listed = (
        rows.repartition("order_id")  # serves the window below too
        .distinct()
        .join(prices, F.col("product") == F.col("product_type"), "left")
        .withColumn("units", whole_units("units_sold"))
        .withColumn("net", (F.col("units") * (F.col("unit_revenue") - F.col("unit_cost"))).cast(TOTAL_MONEY))
        .withColumn("month", F.date_format(F.col("order_date").cast("date"), "yyyy-MM"))
    )
    in_file = F.col("product_type").isNotNull() & F.col("order_date").isNotNull()
    # An order's few versions bound each window.
    by_order = Window.partitionBy("order_id").orderBy("extracted_at")
    return listed.withColumn("line", F.when(in_file, F.struct(*FILE_COLUMNS, "month"))).select(
        "extracted_at",
        "line",
        F.lag("line").over(by_order).alias("replaced"),
        F.lead("extracted_at").over(by_order).isNull().alias("last"),
    )


def _months(versions: DataFrame) -> DataFrame:
    """Per month that ever had a line: its lines now, their net and the last change."""
    changed = F.when(~F.col("line").eqNullSafe(F.col("replaced")), F.col("extracted_at")).alias("changed_at")
    now = F.struct(F.col("line.month").alias("month"), changed, F.col("last").alias("held"), F.col("line.net").alias("net"))
    before = F.struct(F.col("replaced.month").alias("month"), changed, F.lit(False).alias("held"), F.col("line.net").alias("net"))
    return (
        versions.select(F.inline(F.array(now, before)))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count_if("held").alias("orders"),
            F.sum(F.when(F.col("held"), F.col("net"))).cast(TOTAL_MONEY).alias("total_net"),
            F.max("changed_at").alias("changed_at"),
        )
    )


def monthly_export(
    spark: SparkSession, data_dir: str, table: str | None = None, upto: dt.datetime | None = None
) -> DataFrame:
    """Bring the files of an export up to date; returns one row per file that there is.

    ``table`` is one made by :func:`create_export` (default: a new one), ``upto`` the last
    extract to show (default: all). Only the months that an extract changed since the last
    export are written, each by one task as one file with a header. Files of other months
    stay as they are, and that of a month left without orders goes. Orders without a date
    or a listed price are in no file. Nets follow the price list at the time of writing:
    after a change of prices, begin a new export.
    """
    table = table or create_export(spark, new_run_dir(spark, "monthly-export"))
    versions = _versions(spark, data_dir, upto)
    months = _months(versions).collect()  # one row per calendar month
    there = {m["month"]: m for m in months if m["orders"]}
    shown = spark.sql(f"SHOW TBLPROPERTIES {table} ('{UPTO}')").first()["value"]
    since = dt.datetime.fromisoformat(shown) if shown else dt.datetime.min
    files = {row[0].removeprefix("month=") for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}

    if stale := [name for name, m in there.items() if name not in files or m["changed_at"] > since]:
        lines = versions.where("last").select("line.*").where(F.col("month").isin(stale))
        overwrite_partitions(lines.repartition("month"), table)
    if emptied := sorted(files - set(there)):
        spark.sql(f"ALTER TABLE {table} DROP " + ", ".join(f"PARTITION (month = '{name}')" for name in emptied))
    if months:
        last = max(m["changed_at"] for m in months)
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{UPTO}' = '{last.isoformat()}')")
    rows = [(*map(int, name.split("-")), m["orders"], m["total_net"], m["changed_at"]) for name, m in sorted(there.items())]
    return spark.createDataFrame(rows, MONTHS)
