"""Streaming upkeep of the order table and of monthly net revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import TOTAL_MONEY, whole_units
from tessera.operators.joins import broadcast_if_small
from tessera.operators.tables import new_run_dir
from tessera.sources.orders import ORDER_FIELDS, latest_per_order, price_list
from tessera.sources.tables import ORDER_EXTRACT
from tessera.streaming.changelog import ChangeLog, latest_by
from tessera.streaming.epidemic import CATCH_UP_BYTES, _read_stream, _run, arriving

ORDER_KEY = ["order_id"]


def _latest(log: DataFrame) -> DataFrame:
    """Per order, the logged row with the greatest ``extracted_at``.

    An older extract arriving after a newer one is logged but never wins.
    """
    return latest_per_order(log)


def stream_order_upsert(
    spark: SparkSession,
    source_dir: str,
    root: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int = 1,
    compact_every: int = 50,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the order table current from extract files arriving in ``source_dir``.

    Each micro-batch quarantines rows without a customer and logs, per order,
    its newest row of the batch. The order table is the newest logged row per
    order. The checkpoint under ``root`` records which files were consumed,
    and a replayed batch overwrites its own log folder, so a restart neither
    loses nor repeats rows.
    """
    limits = (max_files_per_trigger, max_bytes_per_trigger)
    stream = _read_stream(spark, source_dir, ORDER_EXTRACT, file_glob, *limits)
    log = ChangeLog(spark, f"{root}/orders_log", ORDER_KEY, latest_by(ORDER_KEY, "extracted_at"))
    quarantine = ChangeLog(spark, f"{root}/orders_quarantine", ORDER_KEY)

    def apply(batch: DataFrame, batch_id: int) -> None:
        quarantine.write(batch.where(F.col("customer_id").isNull()).distinct(), batch_id)
        log.write(_latest(batch.where(F.col("customer_id").isNotNull())), batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            log.compact(batch_id)

    _run(stream.writeStream.foreachBatch(apply), f"{root}/_checkpoint")
    return current_order_table(spark, root)


def current_order_table(spark: SparkSession, root: str) -> DataFrame:
    log = ChangeLog(spark, f"{root}/orders_log", ORDER_KEY).read()
    return _latest(log.drop("batch_id", "bucket")).select(
        "order_id",
        "customer_id",
        "product",
        whole_units("units_sold").alias("units_sold"),
        "order_date",
        F.col("extracted_at").alias("last_extract"),
    )


def extract_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the extracts of ``data_dir`` into a fresh root; the order table."""
    return stream_order_upsert(
        spark,
        arriving(data_dir, "order_extract"),
        new_run_dir(spark, "order_extract_stream_upsert"),
        max_bytes_per_trigger=CATCH_UP_BYTES,
    )


def _contribution(rows: DataFrame, prices: DataFrame, sign: int) -> DataFrame:
    """Monthly net of current-order rows: priced, with a customer and a date.

    ``net_rows`` counts non-NULL nets and ``rows`` counts orders, so totals
    can be retracted exactly and a month whose nets are all NULL reads NULL.
    """
    counted = rows.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    orders = counted.select(
        "order_id",
        "customer_id",
        "product",
        whole_units("units_sold").alias("units"),
        "order_date",
    )
    joined = orders.join(prices, orders["product"] == prices["product_type"], "inner")
    net = (F.col("units") * (F.col("unit_revenue") - F.col("unit_cost"))).cast(TOTAL_MONEY)
    return joined.withColumn("net", net).select(
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        (F.col("net") * sign).cast(TOTAL_MONEY).alias("net"),
        (F.col("net").isNotNull().cast("int") * sign).alias("net_rows"),
        F.lit(sign).alias("rows"),
    )


def stream_monthly_net(
    spark: SparkSession,
    source_dir: str,
    prices: DataFrame,
    root: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int = 1,
    compact_every: int = 50,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Monthly net revenue kept current as order extracts stream in.

    Each micro-batch finds the orders whose newest row it brings, reads
    their previously held rows from the order log (bucket-pruned, batches
    before this one only, so a replay sees the same state), and logs a delta
    per month: minus the old row's contribution, plus the new row's. A
    corrected order therefore counts only in its latest month with its
    latest values. The monthly figure is the sum of the logged deltas.
    """
    limits = (max_files_per_trigger, max_bytes_per_trigger)
    stream = _read_stream(spark, source_dir, ORDER_EXTRACT, file_glob, *limits)
    orders_log = ChangeLog(
        spark, f"{root}/orders_log", ORDER_KEY, latest_by(ORDER_KEY, "extracted_at")
    )
    deltas_log = ChangeLog(spark, f"{root}/deltas_log", ["year", "month"], _sum_deltas)

    small_prices = broadcast_if_small(prices)

    def apply(batch: DataFrame, batch_id: int) -> None:
        newest = _latest(batch)
        held = orders_log.read_keys(newest.select("order_id"), before_batch=batch_id)
        if held is None:
            changed, old = newest, None
        else:
            held = _latest(held.drop("batch_id", "bucket"))
            h = held.select("order_id", F.col("extracted_at").alias("_held_at"))
            changed = (
                newest.join(h, "order_id", "left")
                .where(F.col("_held_at").isNull() | (F.col("extracted_at") > F.col("_held_at")))
                .drop("_held_at")
            )
            old = held.join(changed.select("order_id"), "order_id", "left_semi")
        changed = changed.persist()
        deltas = _contribution(changed, small_prices, 1)
        if old is not None:
            deltas = deltas.unionByName(_contribution(old, small_prices, -1))
        monthly = deltas.groupBy("year", "month").agg(
            F.sum("net").cast(TOTAL_MONEY).alias("net"),
            F.sum("net_rows").alias("net_rows"),
            F.sum("rows").alias("rows"),
        )
        deltas_log.write(monthly, batch_id)
        orders_log.write(changed.select("order_id", "extracted_at", *ORDER_FIELDS), batch_id)
        changed.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            orders_log.compact(batch_id)
            deltas_log.compact(batch_id)

    _run(stream.writeStream.foreachBatch(apply), f"{root}/_checkpoint")
    return current_monthly_net(spark, root)


def _sum_deltas(log: DataFrame) -> DataFrame:
    """Merge rule of the deltas log: one summed delta per month."""
    return log.groupBy("year", "month").agg(
        F.max("batch_id").alias("batch_id"),
        F.sum("net").cast(TOTAL_MONEY).alias("net"),
        F.sum("net_rows").alias("net_rows"),
        F.sum("rows").alias("rows"),
    )


def current_monthly_net(spark: SparkSession, root: str) -> DataFrame:
    log = ChangeLog(spark, f"{root}/deltas_log", ["year", "month"]).read()
    totals = log.groupBy("year", "month").agg(
        F.sum("net").alias("net"), F.sum("net_rows").alias("net_rows"), F.sum("rows").alias("rows")
    )
    return totals.where(F.col("rows") > 0).select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.when(F.col("net_rows") > 0, F.col("net")).cast(TOTAL_MONEY).alias("total_net"),
    )


def monthly_net_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the extracts of ``data_dir`` into a fresh root; monthly net revenue."""
    return stream_monthly_net(
        spark,
        arriving(data_dir, "order_extract"),
        price_list(spark, data_dir),
        new_run_dir(spark, "sales_monthly_net_stream"),
        max_bytes_per_trigger=CATCH_UP_BYTES,
    )
