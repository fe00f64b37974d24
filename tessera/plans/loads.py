"""Typed loads of the imported files, with a quarantine for unreadable rows.

A load reads the file with its declared schema (refusing a file whose columns
or types changed), reads numbers held as text, drops exact repeats, and sets
aside every row it cannot load, with the reason, in a quarantine table. The
epidemic tables are replaced by each load, as their files hold the whole series;
order extracts are appended. Loading the same file again gives the same table.

Repeats and conflicting rows are found with one hash aggregate per key: the
smallest and largest whole row of each key are equal exactly when all its
rows are copies, so no key's rows are ever gathered together.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tessera.functions import whole_units
from tessera.functions.numbers import is_unreadable_number, text_whole_number
from tessera.operators.tables import (
    VersionedTable,
    create_table,
    first_line,
    list_children,
    new_run_dir,
)
from tessera.sources.orders import by_order
from tessera.sources.tables import (
    EPI_DAILY,
    EPI_VACCINATIONS,
    ORDER_EXTRACT,
    read_declared,
    table_path,
)

CONFLICT = "conflicting_rows"


@dataclass
class LoadResult:
    table: DataFrame
    quarantine: DataFrame
    refused: list[str] = field(default_factory=list)


def _reason(checks: list[tuple[Column, str]]) -> Column:
    """The first failing check's reason, or NULL for a loadable row."""
    out = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        out = F.when(cond, F.lit(reason)).otherwise(out)
    return out


def split_by_key(
    raw: DataFrame, key: list[str], checks: list[tuple[Column, str]]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(loadable rows, quarantined rows with ``reason``, the cached per-key
    split to unpersist once both are written) of ``raw``.

    Rows without a whole key are quarantined first. Rows of a key whose
    distinct rows differ are all quarantined as conflicting; other rows are
    quarantined by the first failing check.
    """
    no_key = F.lit(False)
    for c in key:
        no_key = no_key | F.col(c).isNull()
    missing = raw.where(no_key).dropDuplicates().withColumn("reason", F.lit("missing_key"))
    raw = raw.where(~no_key)
    whole = F.struct(*raw.columns)
    per_key = raw.groupBy(*key).agg(F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
    single = per_key.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select("_lo.*")
    conflicting_keys = per_key.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(*key)
    conflicting = (
        raw.join(conflicting_keys, key, "left_semi")
        .dropDuplicates()
        .withColumn("reason", F.lit(CONFLICT))
    )
    # Both the table and the quarantine are written from this; keep it for
    # the two writes instead of reading and aggregating the file twice.
    flagged = single.withColumn("reason", _reason(checks)).persist()
    good = flagged.where(F.col("reason").isNull()).drop("reason")
    bad = flagged.where(F.col("reason").isNotNull()).unionByName(conflicting).unionByName(missing)
    return good, bad, flagged


def _store(spark: SparkSession, root: str | None, job: str, name: str) -> VersionedTable:
    return VersionedTable(spark, name, f"{root or new_run_dir(spark, job)}/{name}")


def text_checks(cols: list[str]) -> list[tuple[Column, str]]:
    return [(is_unreadable_number(c), f"unreadable_{c}") for c in cols]


def load_cases(
    spark: SparkSession, data_dir: str, root: str | None = None, path: str | None = None
) -> LoadResult:
    """Load the daily case file into the typed table ``epi_cases``."""
    raw = read_declared(spark, path or table_path(data_dir, "epi_daily"), EPI_DAILY)
    key = ["location", "date"]
    checks = text_checks(["total_deaths", "new_deaths"])
    good, bad, cached = split_by_key(raw, key, checks)
    typed = good.withColumns(
        {c: text_whole_number(c) for c in ["total_deaths", "new_deaths"]}
    )
    table = _store(spark, root, "epi_cases_load", "epi_cases").replace(typed)
    quarantine = _store(spark, root, "epi_cases_load", "epi_cases_quarantine").replace(bad)
    cached.unpersist()
    return LoadResult(table, quarantine)


def load_vaccinations(
    spark: SparkSession, data_dir: str, root: str | None = None, path: str | None = None
) -> LoadResult:
    """Load the daily vaccination file into the typed table ``epi_vaccinations_typed``."""
    raw = read_declared(
        spark, path or table_path(data_dir, "epi_vaccinations"), EPI_VACCINATIONS
    )
    key = ["location", "date"]
    counts = ["new_vaccinations", "total_vaccinations"]
    good, bad, cached = split_by_key(raw, key, text_checks(counts))
    typed = good.withColumns({c: text_whole_number(c) for c in counts})
    job = "epi_vaccinations_load"
    table = _store(spark, root, job, "epi_vaccinations_typed").replace(typed)
    quarantine = _store(spark, root, job, "epi_vaccinations_quarantine").replace(bad)
    cached.unpersist()
    return LoadResult(table, quarantine)


def cases_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed case table written by :func:`load_cases`."""
    return load_cases(spark, data_dir).table


def vaccinations_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed vaccination table written by :func:`load_vaccinations`."""
    return load_vaccinations(spark, data_dir).table


ORDER_KEYS = ["order_id", "customer_id"]


def _append_new(spark: SparkSession, rows: DataFrame, name: str, path: str) -> DataFrame:
    """Append those of the distinct ``rows`` that the table in ``path`` lacks, creating it if need be.

    Earlier files stay as they are. Only rows of the same extracts are compared, so
    a weekly load reads one week of the table, and loading a file again adds nothing.
    """
    create_table(spark, name, path, rows.schema)
    week = F.col("extracted_at")
    weeks = [r[0] for r in rows.select(week).distinct().collect()]
    known = [F.lit(w).cast("timestamp_ntz") for w in weeks if w is not None]
    held = spark.read.schema(rows.schema).parquet(path).where(week.isin(known) | week.isNull())
    new = rows if held.isEmpty() else rows.subtract(held)
    new.write.mode("append").parquet(path)
    spark.catalog.refreshTable(name)
    return spark.read.schema(rows.schema).parquet(path)


def _append_orders(
    spark: SparkSession, rows: DataFrame, delivered: list[str], root: str, name: str
) -> LoadResult:
    """Append rows without a ``reason`` to the order table ``name``, with whole
    units, and the columns ``delivered`` of the others to its quarantine.

    The table also keeps a digest of each row as delivered: rows that differ only in
    what rounding drops are different rows, now and in later loads.
    """
    flagged = rows.persist()
    digest = F.xxhash64(F.to_json(F.struct(*delivered))).alias("delivered")
    good = flagged.where(F.col("reason").isNull()).select(
        *ORDER_KEYS, "product", whole_units("units_sold").alias("units_sold"), "order_date", "extracted_at", digest
    )
    bad = flagged.where(F.col("reason").isNotNull()).select(*delivered, "extracted_at", "reason")
    result = LoadResult(
        _append_new(spark, good, name, f"{root}/{name}").drop("delivered"),
        _append_new(spark, bad, f"{name}_quarantine", f"{root}/{name}_quarantine"),
    )
    flagged.unpersist()
    return result


def load_order_extracts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    paths: list[str] | None = None,
) -> LoadResult:
    """Append staged order extracts to the typed staging table.

    Each file is checked against the declared layout before anything is
    read. Equal rows are copies and count once; rows without an order id or
    customer id join the quarantine with the reason, where earlier loads' rows stay.
    Units are rounded half away from zero; everything else is kept as typed.
    """
    raw = None
    for p in paths or [table_path(data_dir, "order_extract")]:
        part = read_declared(spark, p, ORDER_EXTRACT)
        raw = part if raw is None else raw.unionByName(part)
    missing = [(F.col(c).isNull(), f"{c}_null") for c in ORDER_KEYS]
    flagged = by_order(raw).distinct().withColumn("reason", _reason(missing))
    columns = [c for c in ORDER_EXTRACT.names if c != "extracted_at"]
    root = root or new_run_dir(spark, "order_extract_load")
    return _append_orders(spark, flagged, columns, root, "order_staging")


def order_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed staging table written by :func:`load_order_extracts`."""
    return load_order_extracts(spark, data_dir).table


#: Columns of a weekly CSV file: header name, column and type in the table.
ORDER_CSV = [
    ("OrderID", "order_id", "bigint"),
    ("CustomerID", "customer_id", "bigint"),
    ("Product", "product", "string"),
    ("UnitsSold", "units_sold", "double"),
    ("Date", "order_date", "timestamp_ntz"),
]


def load_order_csv(spark: SparkSession, folder: str, root: str) -> LoadResult:
    """Append weekly order files in CSV to the typed table ``order_csv_staging``.

    ``folder`` holds one folder ``extracted_at=<time>`` per extract, with one or more
    CSV files. An extract with a file whose header differs is refused whole and listed
    in ``refused``. An empty cell is NULL, also when quoted. Rows with a missing id, an
    unreadable cell or too few or many cells go to the quarantine as text. Cells may
    hold line breaks, so one task reads a file: deliver a large extract in several.
    """
    names = [name for name, _, _ in ORDER_CSV]
    accepted, refused = [], []
    for extract in list_children(spark, folder):
        if not extract.startswith("extracted_at="):
            continue
        path = f"{folder}/{extract}"
        files = [f for f in list_children(spark, path) if not f.startswith(("_", "."))]
        headers = [first_line(spark, f"{path}/{f}").removeprefix("\ufeff") for f in files]
        same = all(next(csv.reader([h]), []) == names for h in headers)
        (accepted if same else refused).append(path)

    cells = StructType([StructField(n, StringType()) for n in [*names, "malformed"]])
    schema = StructType([*cells.fields, StructField("extracted_at", TimestampNTZType())])
    if accepted:
        raw = spark.read.option("basePath", folder).csv(
            accepted,
            schema=schema,
            header=True,
            multiLine=True,
            escape='"',
            columnNameOfCorruptRecord="malformed",
        )
    else:
        raw = spark.createDataFrame([], schema)
    filled = {c: F.nullif(F.col(c), F.lit("")) for c in names}
    typed = {c: F.col(n).try_cast(t) for n, c, t in ORDER_CSV}
    checks = [(F.col("malformed").isNotNull(), "malformed_row")]
    checks += [(F.col(n).isNotNull() & F.col(c).isNull(), f"unreadable_{c}") for n, c, _ in ORDER_CSV]
    checks += [(F.col(c).isNull(), f"{c}_null") for c in ORDER_KEYS]
    rows = raw.withColumns(filled).distinct().withColumns(typed).withColumn("reason", _reason(checks))
    result = _append_orders(spark, rows, cells.names, root, "order_csv_staging")
    result.refused = refused
    return result
