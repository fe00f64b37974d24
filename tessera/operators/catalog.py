"""Changes to catalog tables that leave most stored rows alone.

Deleting touches only the partitions that hold doomed rows. Columns come and go
through the catalog: the name that readers use is a view over the stored table, which
says under which name each column is stored. A dropped column just leaves the view,
and one that is added under an old name is stored under a new one, so old values never
come back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.tables import create_table

#: Names the stored column of each column of a table whose layout may change.
LAYOUT = "stored_columns"


def create_partitioned(spark: SparkSession, rows: DataFrame, partition: str, root: str) -> str:
    """Store ``rows`` by ``partition`` in a new folder below ``root``; returns the table's name."""
    database = f"tessera_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{root}/{database}'")
    rows.repartition(partition).write.partitionBy(partition).saveAsTable(f"{database}.stored")
    return f"{database}.stored"


def overwrite_partitions(rows: DataFrame, table: str) -> None:
    """Replace the partitions of ``table`` that ``rows`` belong to; others stay as they are."""
    spark, setting = rows.sparkSession, "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(setting, before)


def delete_rows(spark: SparkSession, table: str, doomed: Column, partition: str) -> tuple[int, int]:
    """Delete the rows for which ``doomed`` is true; returns the rows before and after.

    ``partition`` is the table's text partition column, never null. Partitions that lose
    all rows are dropped, those that lose some are written again, others stay as they are.
    """
    rows, doomed = spark.table(table), F.coalesce(doomed, F.lit(False))
    parts = rows.groupBy(partition).agg(F.count(F.lit(1)).alias("rows"), F.count_if(doomed).alias("doomed")).collect()
    if partly := [p[partition] for p in parts if 0 < p["doomed"] < p["rows"]]:
        overwrite_partitions(rows.where(F.col(partition).isin(partly) & ~doomed), table)
    if emptied := [p[partition] for p in parts if p["doomed"] == p["rows"]]:
        spark.sql(f"ALTER TABLE {table} DROP " + ", ".join(f"PARTITION ({partition} = '{e}')" for e in emptied))
    before_rows = sum(p["rows"] for p in parts)
    return before_rows, before_rows - sum(p["doomed"] for p in parts)


def _layout(spark: SparkSession, name: str) -> dict[str, str]:
    stored = spark.sql(f"SHOW TBLPROPERTIES {name}_stored ('{LAYOUT}')").first()["value"]
    return dict(pair.split("=") for pair in stored.split(","))


def _show(spark: SparkSession, name: str, layout: dict[str, str]) -> None:
    """Let readers of ``name`` see the columns of ``layout``, in its order."""
    pairs = ",".join(f"{column}={stored}" for column, stored in layout.items())
    spark.sql(f"ALTER TABLE {name}_stored SET TBLPROPERTIES ('{LAYOUT}' = '{pairs}')")
    columns = ", ".join(f"`{stored}` AS `{column}`" for column, stored in layout.items())
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {name}_stored")


def create_changeable(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Create an empty table in ``path`` whose columns may come and go. Their names must
    be plain: letters, digits and underscores."""
    create_table(spark, f"{name}_stored", path, schema)
    _show(spark, name, {c: c for c in schema.names})


def drop_column(spark: SparkSession, name: str, column: str) -> None:
    """Drop a column of a changeable table; no file is written or read."""
    layout = _layout(spark, name)
    del layout[column]
    _show(spark, name, layout)


def add_column(spark: SparkSession, name: str, column: str, kind: str) -> None:
    """Add an empty last column to a changeable table; no file is written or read."""
    layout = _layout(spark, name)
    if column in layout:
        raise ValueError(f"{name} has a column {column}")
    taken = spark.table(f"{name}_stored").columns
    stored = next(s for s in [column, *(f"{column}_{n}" for n in range(2, len(taken) + 3))] if s not in taken)
    spark.sql(f"ALTER TABLE {name}_stored ADD COLUMNS (`{stored}` {kind})")
    _show(spark, name, {**layout, column: stored})


def append_rows(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append ``rows`` to a changeable table by column name. Columns that it has and they
    lack stay empty; rows with a column that the table lacks are refused."""
    layout = _layout(spark, name)
    if extra := set(rows.columns) - set(layout):
        raise ValueError(f"{name} has no columns {sorted(extra)}")
    source = {stored: column for column, stored in layout.items() if column in rows.columns}
    stored = spark.table(f"{name}_stored").schema
    rows.select(
        *(F.col(source[f.name]) if f.name in source else F.lit(None).cast(f.dataType).alias(f.name) for f in stored)
    ).write.insertInto(f"{name}_stored")
