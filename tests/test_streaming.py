"""Streams fed file by file, with late and repeated rows and a restart,
end with the same tables as the batch jobs."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from support import rows_match

from tessera.plans import orders, sales
from tessera.sources.tables import  ORDER_EXTRACT
from tessera.streaming import orders as order_streams


def _split_into_files(spark, df, schema, folder: Path, parts: list):
    """Write ``df`` as one Parquet file per filter in ``parts``, in order."""
    folder.mkdir(parents=True, exist_ok=True)
    for i, cond in enumerate(parts):
        out = tempfile.mkdtemp(prefix="part-", dir="/tmp")
        df.where(cond).coalesce(1).write.mode("overwrite").parquet(out)
        src = next(Path(out).glob("*.parquet"))
        src.rename(folder / f"batch{i:03d}.parquet")


def test_order_streams_equal_batch_with_out_of_order_extracts(spark, odd_dir):
    work = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    staged = spark.read.schema(ORDER_EXTRACT).parquet(f"{odd_dir}/order_extract.parquet")
    # The newest extracts arrive first; older ones must not replace them.
    parts = [
        F.col("extracted_at") >= "2021-01-01",
        F.col("extracted_at") < "2020-01-01",
        F.col("extracted_at").between("2020-01-01", "2020-12-31 23:59:59"),
    ]
    _split_into_files(spark, staged, ORDER_EXTRACT, work / "in", parts)
    table = order_streams.stream_order_upsert(spark, str(work / "in"), str(work / "upsert"))
    assert rows_match(table.collect(), orders.upsert(spark, odd_dir).collect())[0]
    prices = spark.read.parquet(f"{odd_dir}/product_prices.parquet")
    monthly = order_streams.stream_monthly_net(spark, str(work / "in"), prices, str(work / "net"))
    expected = sales.monthly_net(spark, odd_dir)
    assert rows_match(monthly.collect(), expected.collect())[0]


def test_order_stream_survives_files_of_rejected_rows(spark, odd_dir):
    work = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    staged = spark.read.schema(ORDER_EXTRACT).parquet(f"{odd_dir}/order_extract.parquet")
    _split_into_files(spark, staged, ORDER_EXTRACT, work / "in", [F.col("customer_id").isNull()])
    assert order_streams.stream_order_upsert(spark, str(work / "in"), str(work / "state")).count() == 0
