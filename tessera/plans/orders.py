"""Order-table upkeep: key checks, reloads, column swaps, deletes, upserts,
history and reconciliation against the staged weekly extracts.

The order table is keyed by ``order_id`` and must hold a customer id on every
row. Every change is written as a new committed version of the table (see
:class:`tessera.operators.tables.VersionedTable`), after its checks pass, so
readers never see a partial table and a refused change leaves it intact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import TOTAL_UNITS, whole_units
from tessera.operators.catalog import create_partitioned, delete_rows
from tessera.operators.tables import VersionedTable, new_run_dir
from tessera.sources.orders import (
    ORDER_FIELDS,
    by_order,
    current_orders,
    in_order,
    latest_per_order,
    priced_orders,
    staged_orders,
    task_count,
)
from tessera.sources.tables import ORDER_EXTRACT

ORDER_TABLE_COLUMNS = ["order_id", "customer_id", "product", "units_sold", "order_date"]
CHANGE_FIELDS = ["customer_id", "product", "units_sold", "order_date"]


class ConstraintViolation(ValueError):
    """Raised when rows would break the order table's NOT NULL or key rules."""


def _distinct_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_order(staged_orders(spark, data_dir)).dropDuplicates()


def _order_table(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        "customer_id",
        "product",
        F.col("units").alias("units_sold"),
        "order_date",
    )


def key_violations(rows: DataFrame) -> DataFrame:
    """Rows of (rule, order_id, n_rows) that break NOT NULL or the primary key.

    ``customer_id_null`` counts an order's distinct rows without a customer;
    ``duplicate_key`` counts the distinct rows of an order id that has more
    than one. Both come from one hash aggregate on order id.
    """
    per_order = rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customers"),
    )
    nulls, rows_of = F.col("null_customers"), F.col("rows")
    broken = F.array_compact(
        F.array(
            F.when(nulls > 0, F.struct(F.lit("customer_id_null").alias("rule"), nulls.alias("n_rows"))),
            F.when(rows_of > 1, F.struct(F.lit("duplicate_key").alias("rule"), rows_of.alias("n_rows"))),
        )
    )
    found = per_order.where((nulls > 0) | (rows_of > 1)).select("order_id", F.explode(broken).alias("_v"))
    return found.select("_v.rule", "order_id", "_v.n_rows")


def key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations if every distinct staged row were appended to the order table."""
    return key_violations(_distinct_staged(spark, data_dir)).orderBy("rule", "order_id")


def refuse_violations(table: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` when ``table`` breaks a rule.

    Also refuses a NULL order id. The check reads at most one violating row.
    """
    bad = key_violations(by_order(table)).limit(1).collect()
    null_ids = table.where(F.col("order_id").isNull()).limit(1).count()
    if bad or null_ids:
        what = f"{bad[0]['rule']} on order {bad[0]['order_id']}" if bad else "NULL order_id"
        raise ConstraintViolation(f"refused: {what}")


def _table(spark: SparkSession, root: str | None, job: str) -> VersionedTable:
    """The order table of ``root`` (a fresh run folder when None), registered
    in the catalog as ``order_table``."""
    return VersionedTable(spark, "order_table", f"{root or new_run_dir(spark, job)}/orders")


def full_reload(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replace the whole order table with the current state of all extracts.

    Keys and required columns are checked on the written version before it
    is committed; on a violation it is never committed and the previous
    version stays current. The result does not depend on the
    table's previous contents.
    """
    fresh = _order_table(current_orders(spark, data_dir))
    return _table(spark, root, "order_full_reload").replace(fresh, check=refuse_violations)


def _refuse_two_dates(rows: DataFrame) -> None:
    """Raise when an order's latest extract holds rows that differ in their date."""
    dates = rows.groupBy("order_id", "extracted_at").agg(
        (F.count_distinct("order_date") + F.bool_or(F.col("order_date").isNull()).cast("int")).alias("n")
    )
    latest = dates.groupBy("order_id").agg(F.max_by("n", "extracted_at").alias("n"))
    if clash := latest.where("n > 1").limit(1).collect():
        raise ConstraintViolation(f"refused: two dates for order {clash[0]['order_id']}")


def date_column_swap(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replace the order table's date column by one filled from staging.

    The table holds each order's earliest staged row (orders whose earliest
    row has a customer). A new ``order_date`` column is added, filled by
    order id from the order's latest staged row, and the old date column is
    dropped; ``order_date`` ends up fifth. A source with two different dates
    for one order id in its latest extract is refused before anything is written.
    """
    tasks = task_count(staged_orders(spark, data_dir))
    rows = _distinct_staged(spark, data_dir)
    _refuse_two_dates(rows)
    earliest = rows.groupBy("order_id").agg(
        F.min(F.struct("extracted_at", *ORDER_FIELDS)).alias("_r")
    )
    table = earliest.select(
        "order_id",
        "_r.customer_id",
        "_r.product",
        whole_units("_r.units_sold").alias("units_sold"),
        F.col("_r.order_date").alias("old_date"),
    ).where(F.col("customer_id").isNotNull())
    store = _table(spark, root, "order_date_column_swap")
    store.replace(table)

    source = latest_per_order(rows, tasks).select(
        "order_id", F.col("order_date").alias("new_date")
    )
    current = by_order(store.read(), tasks)
    added = current.withColumn("order_date", F.lit(None).cast("timestamp_ntz"))
    filled = added.join(source, "order_id", "left").withColumn(
        "order_date", F.coalesce(F.col("new_date"), F.col("order_date"))
    )
    swapped = filled.drop("new_date", "old_date").select(*ORDER_TABLE_COLUMNS)
    return store.replace(swapped)


def delete_dated(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Delete every order whose date is set: ``DELETE ... WHERE order_date IS
    NOT NULL``. Rows where the predicate is NULL or false stay.

    The table is stored by order month, so months without a doomed row keep their
    files. The view ``order_delete_report`` holds the numbers of rows before and after.
    """
    month = F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit("undated"))
    orders = _order_table(current_orders(spark, data_dir)).withColumn("order_month", month)
    table = create_partitioned(spark, orders, "order_month", root or new_run_dir(spark, "order_delete_dated"))
    counts = delete_rows(spark, table, F.col("order_date").isNotNull(), "order_month")
    spark.createDataFrame([counts], "rows_before long, rows_after long").createOrReplaceTempView("order_delete_report")
    return spark.table(table).drop("order_month")


def newest_rows(changes: DataFrame) -> DataFrame:
    """Each order's row from the latest extract among ``changes``."""
    newest = changes.groupBy("order_id").agg(F.max(F.struct("last_extract", *CHANGE_FIELDS)).alias("_r"))
    return newest.select("order_id", *[f"_r.{c}" for c in CHANGE_FIELDS], "_r.last_extract")


class UpsertedOrders:
    """The order table below ``root``: one change set per extract, and from time to time
    the whole table as it stood after one of them, which reads start from."""

    def __init__(self, spark: SparkSession, root: str):
        self.changes = VersionedTable(spark, "order_changes", f"{root}/orders")
        self.whole = VersionedTable(spark, "order_table", f"{root}/orders-whole")

    def _whole_up_to(self) -> int:
        version = self.whole.current_version()
        return -1 if version is None else int(self.whole.note(version))

    def read(self) -> DataFrame | None:
        """The table, None before the first extract."""
        newer = self.changes.read_since(self._whole_up_to())
        whole = self.whole.read()
        if newer is None:
            return whole
        return newest_rows(newer if whole is None else whole.unionByName(newer))

    def apply(self, rows: DataFrame, compact_every: int) -> None:
        """Commit the rows not yet applied, each extract on its own."""
        applied = self.changes.read_since()
        if applied is not None:
            # Only the extracts that are delivered again can hold applied rows.
            first, last = rows.agg(F.min("last_extract"), F.max("last_extract")).first()
            again = F.col("last_extract").between(*(F.lit(t).cast("timestamp_ntz") for t in (first, last)))
            rows = rows.subtract(applied.select(*rows.columns).where(again))
        # Neighbouring tasks write an extract, so it gets few files and no task a large one.
        self.changes.add_each(rows.repartitionByRange("last_extract", "order_id").distinct(), "last_extract")
        latest = self.changes.current_version()
        if latest is not None and latest - self._whole_up_to() >= compact_every:
            self.whole.replace(self.read(), note=str(latest))


def upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    staged: DataFrame | None = None,
    compact_every: int = 26,
) -> DataFrame:
    """Apply the staged extracts to the order table in extract order.

    A row whose order id is in the table replaces it, others are inserted, and rows
    without a customer go to the quarantine instead. Each extract is committed as a
    change set of its own rows, with its time as the note. After ``compact_every`` of
    them the whole table is stored too, so that reading it doesn't take longer with
    every week. It can be read as ``global_temp.order_table``. Whole rows are compared
    with those already applied from the same extracts: a stopped run resumes where it
    stopped, a row that arrives later for an applied extract is still applied, and
    applying an extract twice changes nothing.
    """
    root = root or new_run_dir(spark, "order_upsert")
    rows = staged if staged is not None else staged_orders(spark, data_dir)
    quarantine = VersionedTable(spark, "order_quarantine", f"{root}/quarantine")
    reason = F.lit("customer_id_null").alias("reason")
    rejected = rows.where(F.col("customer_id").isNull()).select(*ORDER_EXTRACT.names, reason).distinct()
    earlier = quarantine.read()
    if earlier is None:
        quarantine.replace(rejected)
    elif not rejected.subtract(earlier).isEmpty():
        quarantine.replace(earlier.union(rejected).distinct())
    good = rows.where(F.col("customer_id").isNotNull()).select(
        "order_id",
        "customer_id",
        "product",
        whole_units("units_sold").alias("units_sold"),
        "order_date",
        F.col("extracted_at").alias("last_extract"),
    )
    orders = UpsertedOrders(spark, root)
    orders.apply(good, compact_every)
    table = orders.read()
    if table is None:
        if rows.isEmpty():
            raise ValueError("no extracts to apply")
        table = good
    table.createOrReplaceGlobalTempView("order_table")
    return table


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each order with validity periods (type-2 history).

    A re-sent row equal to the order's previous row as delivered (NULLs equal) is not a
    new version. Windows are partitioned by order id, whose few versions
    bound every window partition.
    """
    rows = _distinct_staged(spark, data_dir).where(F.col("customer_id").isNotNull())
    versions_of = Window.partitionBy("order_id").orderBy("extracted_at")
    same = F.lit(True)
    for c in CHANGE_FIELDS:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(versions_of))
    kept = rows.withColumn("_same", F.coalesce(same, F.lit(False))).where(~F.col("_same"))
    versions = kept.withColumn("units_sold", whole_units("units_sold")).select(
        *ORDER_TABLE_COLUMNS,
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(versions_of).alias("valid_to"),
        F.row_number().over(versions_of).cast("int").alias("version"),
    )
    return in_order(versions, task_count(staged_orders(spark, data_dir)), "order_id", "valid_from")


def extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each extract changed per order: new, changed (with the changed
    columns) or the same re-sent."""
    rows = _distinct_staged(spark, data_dir).where(F.col("customer_id").isNotNull())
    versions_of = Window.partitionBy("order_id").orderBy("extracted_at")
    first = F.lag("extracted_at").over(versions_of).isNull()
    differs = {c: ~F.col(c).eqNullSafe(F.lag(c).over(versions_of)) for c in CHANGE_FIELDS}
    flagged = rows.select(
        "order_id",
        "extracted_at",
        first.alias("_new"),
        *[d.alias(f"_d_{c}") for c, d in differs.items()],
    )
    any_diff = F.lit(False)
    for c in CHANGE_FIELDS:
        any_diff = any_diff | F.col(f"_d_{c}")
    names = F.filter(
        F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in CHANGE_FIELDS]),
        lambda x: x.isNotNull(),
    )
    change = F.when(F.col("_new"), "new").when(any_diff, "changed").otherwise("same")
    changes = flagged.select(
        "order_id",
        "extracted_at",
        change.alias("change"),
        F.when(F.col("_new") | ~any_diff, F.array().cast("array<string>"))
        .otherwise(names)
        .alias("changed_columns"),
    )
    return in_order(changes, task_count(staged_orders(spark, data_dir)), "order_id", "extracted_at")


def late_arrivals(spark: SparkSession, data_dir: str, max_days: int = 7) -> DataFrame:
    """Per extract, orders it first delivered and how many of those came more
    than ``max_days`` after their order date."""
    rows = _distinct_staged(spark, data_dir).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    first = rows.groupBy("order_id").agg(
        F.min(F.struct("extracted_at", "order_date")).alias("_r")
    )
    delay = F.timestamp_diff("MICROSECOND", F.col("_r.order_date"), F.col("_r.extracted_at"))
    limit_us = max_days * 86_400_000_000
    flagged = first.select(
        F.col("_r.extracted_at").alias("extracted_at"),
        F.when(delay > limit_us, delay).alias("late_delay"),
    )
    return (
        flagged.groupBy("extracted_at")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("late_delay").alias("late_orders"),
            F.max("late_delay").alias("_max"),
        )
        .select(
            "extracted_at",
            "orders",
            "late_orders",
            F.floor(F.col("_max") / 86_400_000_000).cast("int").alias("max_delay_days"),
        )
        .orderBy("extracted_at")
    )


def load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows and units per extract beside the order table's rows and
    units per extract, flagging each difference."""
    rows = _distinct_staged(spark, data_dir).where(F.col("customer_id").isNotNull())
    source = rows.groupBy("extracted_at").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.sum(whole_units("units_sold")).cast(TOTAL_UNITS).alias("source_units"),
    )
    table = (
        current_orders(spark, data_dir)
        .groupBy("extracted_at")
        .agg(
            F.count(F.lit(1)).alias("table_rows"),
            F.sum("units").cast(TOTAL_UNITS).alias("table_units"),
        )
    )
    both = source.join(table, "extracted_at", "full_outer")
    src_rows = F.coalesce(F.col("source_rows"), F.lit(0)).cast("bigint")
    tab_rows = F.coalesce(F.col("table_rows"), F.lit(0)).cast("bigint")
    return both.select(
        "extracted_at",
        src_rows.alias("source_rows"),
        "source_units",
        tab_rows.alias("table_rows"),
        "table_units",
        ((src_rows == tab_rows) & F.col("source_units").eqNullSafe(F.col("table_units"))).alias(
            "matches"
        ),
    ).orderBy("extracted_at")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the staging table, the order table and the reporting detail."""
    staging = staged_orders(spark, data_dir).agg(F.count(F.lit(1)).alias("n_rows"))
    orders = current_orders(spark, data_dir).agg(F.count(F.lit(1)).alias("n_rows"))
    detail = priced_orders(spark, data_dir).agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        staging.select(F.lit("staging").alias("object"), "n_rows")
        .unionByName(orders.select(F.lit("orders").alias("object"), "n_rows"))
        .unionByName(detail.select(F.lit("detail").alias("object"), "n_rows"))
    )


def table_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = dt.datetime(2020, 6, 29, 6, 0),
) -> DataFrame:
    """The order table as it stood right after the extract of ``as_of``."""
    rows = staged_orders(spark, data_dir).where(
        F.col("customer_id").isNotNull()
        & (F.col("extracted_at") <= F.lit(as_of).cast("timestamp_ntz"))
    )
    latest = latest_per_order(rows)
    return latest.select(
        *ORDER_TABLE_COLUMNS[:3],
        whole_units("units_sold").alias("units_sold"),
        "order_date",
        F.col("extracted_at").alias("last_extract"),
    ).orderBy("order_id")
