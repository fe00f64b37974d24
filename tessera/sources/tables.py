"""Declared schemas of the input tables and a schema-checked reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


EPI_DAILY = _schema(
    ("code", StringType()),
    ("continent", StringType()),
    ("location", StringType()),
    ("date", TimestampNTZType()),
    ("population", DoubleType()),
    ("total_cases", DoubleType()),
    ("new_cases", DoubleType()),
    ("total_deaths", StringType()),
    ("new_deaths", StringType()),
)

EPI_VACCINATIONS = _schema(
    ("code", StringType()),
    ("continent", StringType()),
    ("location", StringType()),
    ("date", TimestampNTZType()),
    ("new_vaccinations", StringType()),
    ("total_vaccinations", StringType()),
)

ORDER_EXTRACT = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("product", StringType()),
    ("units_sold", DoubleType()),
    ("order_date", TimestampNTZType()),
    ("extracted_at", TimestampNTZType()),
)

CUSTOMER_MASTER = _schema(
    ("customer_id", LongType()),
    ("name", StringType()),
    ("phone", StringType()),
    ("address", StringType()),
    ("city", StringType()),
    ("state_province", StringType()),
    ("zip", StringType()),
    ("country", StringType()),
    ("notes", StringType()),
)

PRODUCT_PRICES = _schema(
    ("product_type", StringType()),
    ("unit_revenue", DecimalType(19, 4)),
    ("unit_cost", DecimalType(19, 4)),
)

SCHEMAS: dict[str, StructType] = {
    "epi_daily": EPI_DAILY,
    "epi_vaccinations": EPI_VACCINATIONS,
    "order_extract": ORDER_EXTRACT,
    "customer_master": CUSTOMER_MASTER,
    "product_prices": PRODUCT_PRICES,
}


class LayoutChanged(ValueError):
    """Raised when an input file's columns or types differ from the declared ones."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _layout(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def check_layout(spark: SparkSession, path: str, schema: StructType) -> None:
    """Refuse a file whose column names, order or types differ from ``schema``.

    Only the Parquet footers are read, so the check costs no data scan.
    """
    found = spark.read.parquet(path).schema
    if _layout(found) != _layout(schema):
        raise LayoutChanged(
            f"{path}: expected columns {_layout(schema)}, found {_layout(found)}"
        )


def read_declared(
    spark: SparkSession, path: str, schema: StructType, check: bool = True
) -> DataFrame:
    """Read Parquet with a declared schema, after checking the file's layout."""
    if check:
        check_layout(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
