"""Monthly files and the check of dashboard figures, on small made-up orders."""

from __future__ import annotations

import csv
import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from tessera.plans import exports, figures, weekly
from tessera.sources.tables import ORDER_EXTRACT, PRODUCT_PRICES

FIRST, SECOND = dt.datetime(2021, 3, 1, 6), dt.datetime(2021, 3, 8, 6)
JANUARY, FEBRUARY, MARCH = (dt.datetime(2021, m, 5) for m in (1, 2, 3))


@pytest.fixture
def orders_dir(spark, tmp_path) -> str:
    """Orders invented for the test: two extracts, the second with corrections."""
    rows = [
        (1, 10, "Bread", 2.0, JANUARY, FIRST),
        (2, 10, "Bread", 3.0, FEBRUARY, FIRST),
        (3, 11, "Cake", None, MARCH, FIRST),
        (4, 11, "cake ", 1.0, MARCH, FIRST),  # no listed product
        (5, 12, "Cake", 1.0, None, FIRST),  # in no month
        (1, 10, "Bread", 2.0, JANUARY, SECOND),  # sent again unchanged
        (2, 10, "Bread", 3.0, MARCH, SECOND),  # leaves February empty
        (3, None, "Cake", 9.0, MARCH, SECOND),  # ignored
        (6, 13, "Cake", 1.5, MARCH, SECOND),
        (6, 13, "Cake", 1.5, MARCH, SECOND),
    ]
    spark.createDataFrame(rows, ORDER_EXTRACT).write.parquet(f"{tmp_path}/order_extract.parquet")
    prices = [("Bread", Decimal("3.00"), Decimal("1.00")), ("Cake", Decimal("9.00"), Decimal("4.00"))]
    columns = "product_type string, unit_revenue decimal(10,2), unit_cost decimal(10,2)"
    listed = spark.createDataFrame(prices, columns)
    listed.select(*(listed[f.name].cast(f.dataType) for f in PRODUCT_PRICES)).write.parquet(
        f"{tmp_path}/product_prices.parquet"
    )
    return str(tmp_path)


def _files(root: Path) -> dict[str, tuple[Path, int, list[dict]]]:
    found = {}
    for path in root.rglob("month=*/*.csv"):
        month = path.parent.name.removeprefix("month=")
        assert month not in found, "a month has one file"
        with path.open() as f:
            found[month] = (path, path.stat().st_mtime_ns, list(csv.DictReader(f)))
    return found


def test_only_changed_months_are_written_again(spark, orders_dir, tmp_path):
    table = exports.create_export(spark, str(tmp_path / "out"))
    early = exports.monthly_export(spark, orders_dir, table, upto=FIRST)
    assert [tuple(r) for r in early.collect()] == [
        (2021, 1, 1, Decimal(4), FIRST),
        (2021, 2, 1, Decimal(6), FIRST),
        (2021, 3, 1, None, FIRST),
    ]
    before = _files(tmp_path / "out")
    assert sorted(before) == ["2021-01", "2021-02", "2021-03"]

    late = exports.monthly_export(spark, orders_dir, table)
    assert [tuple(r) for r in late.collect()] == [
        (2021, 1, 1, Decimal(4), FIRST),
        (2021, 3, 3, Decimal(16), SECOND),
    ]
    after = _files(tmp_path / "out")
    assert sorted(after) == ["2021-01", "2021-03"]
    assert after["2021-01"] == before["2021-01"]
    lines = {row["order_id"]: row for row in after["2021-03"][2]}
    assert sorted(lines) == ["2", "3", "6"]
    assert list(lines["6"]) == list(exports.FILE_COLUMNS)
    assert (lines["6"]["units"], Decimal(lines["6"]["net"]), lines["3"]["net"]) == ("2", Decimal(10), "")

    exports.monthly_export(spark, orders_dir, table)
    assert _files(tmp_path / "out") == after


def test_wrong_figures_of_a_dashboard_are_listed(spark, orders_dir):
    shown = figures.net_figures(spark, orders_dir, upto=FIRST)
    found = figures.validate_dashboard(spark, orders_dir, shown).collect()
    assert [tuple(r) for r in found] == [
        ("customer", "13", None, Decimal(10), "missing"),
        ("month", "2021-02", Decimal(6), None, "obsolete"),
        ("month", "2021-03", None, Decimal(16), "different"),
        ("product", "Cake", Decimal(5), Decimal(15), "different"),
    ]
    now = figures.net_figures(spark, orders_dir)
    assert figures.validate_dashboard(spark, orders_dir, now).isEmpty()


def test_versions_are_shuffled_once(spark, odd_dir):
    plan = exports._versions(spark, odd_dir, None)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_weekly_changes_shuffle_the_orders_once(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/order_extract.parquet").withColumnRenamed("extracted_at", "last_extract")
    prices = spark.read.parquet(f"{odd_dir}/product_prices.parquet").hint("broadcast")
    plan = weekly._changes(rows, None, prices)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # by order, then by extract
