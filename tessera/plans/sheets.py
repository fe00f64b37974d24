"""Sheets of new orders, appended to the order table by the position of their columns.

A sheet comes from a spreadsheet: its headings say nothing and its cells may be text. It
is taken whole or not at all, and checked before any of its rows reaches the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from tessera.functions import whole_units
from tessera.operators.catalog import append_rows
from tessera.operators.tables import create_table, new_run_dir, path_exists
from tessera.plans.orders import ConstraintViolation
from tessera.sources.orders import by_order, task_count

ORDERS = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("product", StringType()),
        StructField("units_sold", DecimalType(18, 0)),
        StructField("order_date", TimestampNTZType()),
    ]
)
REQUIRED = ("order_id", "customer_id")
REFUSED = "sheet long, reason string"


def _read_cells(sheets: DataFrame, schema: StructType) -> DataFrame:
    """``sheet``, the columns of ``schema`` read from the others by position, and a ``reason``
    where a value can't be read or is missing."""
    cells = [F.col(f"`{c}`").cast("string") for c in sheets.columns if c != "sheet"]
    values = [c.try_cast(f.dataType) for c, f in zip(cells, schema, strict=True)]
    reasons = [
        F.when(c.isNotNull() & v.isNull(), f"unreadable {f.name}")
        for c, v, f in zip(cells, values, schema, strict=True)
    ]
    reasons += [
        F.when(v.isNull(), f"missing {f.name}") for v, f in zip(values, schema, strict=True) if f.name in REQUIRED
    ]
    named = [v.alias(f.name) for v, f in zip(values, schema, strict=True)]
    return sheets.select("sheet", *named, F.coalesce(*reasons).alias("reason"))


def _first_come(keys: DataFrame) -> set[int]:
    """Of sheets that share an order id, those that an earlier, accepted one rules out."""
    refused: set[int] = set()
    while True:
        left = keys.where(~F.col("sheet").isin(list(refused)))
        first = left.groupBy("order_id").agg(F.min("sheet").alias("first"), F.max("sheet").alias("last"))
        late = left.join(first.where("first < last"), "order_id").where("sheet > first")
        pairs = late.select("sheet", "first").distinct().collect()  # of sheets, not of rows
        if not pairs:
            return refused
        # A sheet that isn't late itself stays, whatever happens to the others.
        waiting = {p["sheet"] for p in pairs}
        refused |= {p["sheet"] for p in pairs if p["first"] not in waiting}


def append_sheets(
    spark: SparkSession, sheets: DataFrame, root: str | None = None, name: str = "sheet_orders", schema: StructType = ORDERS
) -> tuple[DataFrame, DataFrame]:
    """Append ``sheets`` to the table ``name`` below ``root``; returns it and the refused ones.

    ``sheets`` holds the rows of one or many: a column ``sheet`` numbers them in the order
    in which they are offered, and the others are read by position. A sheet is refused
    as a whole, and listed as ``sheet, reason``, when a value doesn't fit its column's type, an
    order or customer id is missing, or an order id comes twice or is in the table, be it
    from an earlier sheet of the same call. Only rows of the table in the range of the new
    ids are compared. All accepted sheets are written by one job.
    """
    root = root or new_run_dir(spark, "order-sheets")
    path, typed = f"{root}/{name}", f"{new_run_dir(spark, 'order-sheets')}/typed"
    create_table(spark, name, path, schema)
    if len(sheets.columns) != len(schema) + 1:
        wrong = sheets.select("sheet", F.lit(f"not {len(schema)} columns").alias("reason")).distinct()
        return spark.read.parquet(path), wrong
    _read_cells(sheets, schema).write.parquet(typed)
    rows = spark.read.parquet(typed)
    tasks = task_count(rows)
    keys = by_order(rows.select("sheet", "order_id"), tasks).groupBy("sheet", "order_id").agg(F.count(F.lit(1)).alias("n"))
    low, high = rows.agg(F.min("order_id"), F.max("order_id")).first()
    held = spark.read.parquet(path).where(F.col("order_id").between(low, high)).select("order_id")
    problems = (
        rows.where("reason is not null")
        .select("sheet", "reason")
        .union(keys.where("n > 1").select("sheet", F.lit("repeated order_id")))
        .union(by_order(held, tasks).join(keys, "order_id").select("sheet", F.lit("order_id in the table")))
    )
    refused = {r["sheet"]: r["reason"] for r in problems.groupBy("sheet").agg(F.max("reason").alias("reason")).collect()}
    refused |= dict.fromkeys(_first_come(keys.where(~F.col("sheet").isin(list(refused)))), "order_id in the table")
    accepted = rows.where(~F.col("sheet").isin(list(refused)))
    accepted.select(*schema.names).write.mode("append").parquet(path)
    spark.catalog.refreshTable(name)
    return spark.read.parquet(path), spark.createDataFrame(sorted(refused.items()), REFUSED)


def append_orders(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Append ``rows`` by position to the table ``appended_orders``, which the first ones define, or
    refuse them all with :class:`~tessera.plans.orders.ConstraintViolation`."""
    path = f"{root}/appended_orders"
    schema = spark.read.parquet(path).schema if path_exists(spark, path) else rows.schema
    sheet = rows.select(F.lit(1).alias("sheet"), *(F.col(f"`{c}`").alias(f"F{n}") for n, c in enumerate(rows.columns)))
    table, refused = append_sheets(spark, sheet, root, "appended_orders", schema)
    if why := refused.first():
        raise ConstraintViolation(f"refused: {why['reason']}")
    return table


def append_file(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append an order file to the changeable table ``name`` (see ``operators.catalog``) with
    whole units, whichever of the table's columns it has."""
    append_rows(spark, name, rows.withColumn("units_sold", whole_units("units_sold")))
