"""Views and reports that other applications can use, also ones started later.

A view is a query, a report a query with named, typed parameters. Their definitions are
stored together below a shared folder, so one commit replaces the whole offer: new ones
appear, changed ones take effect, and what is no longer listed is gone. An application
opens the folder and then reads them by name in SQL.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.tables import VersionedTable


class View(NamedTuple):
    """``query`` under ``name``."""

    name: str
    query: str


class Report(NamedTuple):
    """``query`` under ``name``, with ``parameters`` such as ``customer_id BIGINT``, which the
    query refers to as ``<name>.<parameter>``."""

    name: str
    query: str
    parameters: tuple[str, ...] = ()


def _store(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, "published_reports", f"{root}/published")


def publish(spark: SparkSession, offered: Iterable[View | Report], root: str) -> DataFrame:
    """Make ``offered`` all that is published below ``root``; returns the definitions.

    Each is tried in a session of its own first, so a broken one leaves the offer as it was.
    """
    rows = [
        (o.name, "report", list(o.parameters), o.query) if isinstance(o, Report) else (o.name, "view", [], o.query)
        for o in offered
    ]
    if len({name for name, *_ in rows}) < len(rows):
        raise ValueError("two views or reports have the same name")
    definitions = spark.createDataFrame(rows, "name string, kind string, parameters array<string>, query string")
    _define(spark.newSession(), definitions)
    return _store(spark, root).replace(definitions.coalesce(1))


def _define(spark: SparkSession, definitions: DataFrame) -> None:
    for d in definitions.collect():
        if d["kind"] == "view":
            spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {d['name']} AS {d['query']}")
        else:
            parameters = ", ".join(d["parameters"])
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {d['name']}({parameters}) RETURNS TABLE RETURN {d['query']}"
            )


def open_published(spark: SparkSession, root: str) -> DataFrame:
    """Let this session use what is published below ``root`` by name, and drop what it opened
    earlier and is offered no more; returns the definitions."""
    store = _store(spark, root)
    current = store.read()
    if current is None:
        raise LookupError(f"nothing has been published below {root}")
    for version in store.versions()[:-1]:
        for old in spark.read.parquet(f"{store.root}/v{version:08d}").join(current, ["name", "kind"], "left_anti").collect():
            if old["kind"] == "view":
                spark.catalog.dropTempView(old["name"])
            else:
                spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {old['name']}")
    _define(spark, current)
    return current
