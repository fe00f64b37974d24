"""Table upkeep: refused layouts and keys, versions, snapshots, views, reports."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from support import rows_match

from tessera.operators.catalog import add_column, append_rows, create_changeable, create_partitioned, delete_rows, drop_column
from tessera.operators.reports import Report, View, open_published, publish
from tessera.operators.tables import VersionedTable
from tessera.plans import dashboard, epidemic, loads, orders, sales, sheets, weekly
from tessera.sources import orders as order_sources
from tessera.sources.tables import EPI_DAILY, ORDER_EXTRACT, LayoutChanged, read_declared


@pytest.fixture()
def scratch(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    yield d


def _copy_tables(src: str, dst: str) -> str:
    for f in Path(src).glob("*.parquet"):
        shutil.copy(f, Path(dst) / f.name)
    return dst


def test_changed_layout_is_refused(spark, scratch, small_dir):
    bad = spark.read.parquet(f"{small_dir}/epi_daily.parquet").withColumnRenamed("new_deaths", "deaths")
    bad.write.parquet(f"{scratch}/epi_daily.parquet")
    with pytest.raises(LayoutChanged):
        read_declared(spark, f"{scratch}/epi_daily.parquet", EPI_DAILY)
    with pytest.raises(LayoutChanged):
        loads.load_cases(spark, scratch, root=f"{scratch}/store")


def test_case_load_quarantines_and_reloads_to_the_same_table(spark, scratch):
    # Made-up rows: a clean day, a repeated day, an unreadable number and a
    # key with two different rows.
    day = dt.datetime(2021, 3, 1)
    rows = [
        ("AAA", "Asia", "Aland", day, 10.0, 5.0, 1.0, " 3.0", "1"),
        ("AAA", "Asia", "Aland", day, 10.0, 5.0, 1.0, " 3.0", "1"),
        ("AAA", "Asia", "Aland", day + dt.timedelta(days=1), 10.0, 6.0, 1.0, "3x", "0"),
        ("BBB", None, "World", day, None, 9.0, 2.0, "", None),
        ("CCC", "Europe", "Cora", day, 5.0, 1.0, 1.0, "1", "1"),
        ("CCC", "Europe", "Cora", day, 5.0, 2.0, 1.0, "1", "1"),
        ("DDD", "Europe", "Dora", None, 5.0, 1.0, 1.0, "1", "1"),
        ("DDD", "Europe", "Dora", None, 5.0, 2.0, 1.0, "1", "1"),
    ]
    spark.createDataFrame(rows, EPI_DAILY).coalesce(1).write.parquet(f"{scratch}/epi_daily.parquet")
    first = loads.load_cases(spark, scratch, root=f"{scratch}/store")
    got = {(r["location"], r["date"]): r for r in first.table.collect()}
    assert set(got) == {("Aland", day), ("World", day)}
    assert got[("Aland", day)]["total_deaths"] == 3
    assert got[("World", day)]["total_deaths"] is None
    reasons = sorted(r["reason"] for r in first.quarantine.collect())
    assert reasons == ["conflicting_rows"] * 2 + ["missing_key"] * 2 + ["unreadable_total_deaths"]
    again = loads.load_cases(spark, scratch, root=f"{scratch}/store")
    assert rows_match(again.table.collect(), first.table.collect())[0]
    versions = VersionedTable(spark, "epi_cases", f"{scratch}/store/epi_cases").versions()
    assert versions == [0, 1]


def test_full_reload_refuses_duplicates_and_keeps_the_old_table(spark, scratch, small_dir):
    root = f"{scratch}/store"
    good = orders.full_reload(spark, small_dir, root=root)
    before = sorted(good.collect())
    table = VersionedTable(spark, "orders", f"{root}/orders")
    broken = table.read().unionByName(table.read().limit(1))
    with pytest.raises(orders.ConstraintViolation):
        orders.refuse_violations(broken)
    assert sorted(table.read().collect()) == before
    assert table.versions() == [0]


def test_key_check_finds_null_customers_and_duplicates(spark, odd_dir):
    rules = {r["rule"] for r in orders.key_check(spark, odd_dir).collect()}
    assert rules == {"customer_id_null", "duplicate_key"}


def test_append_adds_all_rows_or_none(spark, scratch):
    columns = "order_id long, customer_id long"
    assert sheets.append_orders(spark, spark.createDataFrame([(1, 7)], columns), scratch).count() == 1
    for bad in [(2, None), (None, 7), (1, 8)]:
        with pytest.raises(orders.ConstraintViolation):
            sheets.append_orders(spark, spark.createDataFrame([(3, 7), bad], columns), scratch)
    table = sheets.append_orders(spark, spark.createDataFrame([(2, 7)], columns), scratch)
    assert sorted(tuple(r) for r in table.collect()) == [(1, 7), (2, 7)]


def test_append_goes_by_position_and_reads_text(spark, scratch):
    first = spark.createDataFrame([(1, 7, "Cake", None)], "order_id long, customer_id long, product string, d timestamp_ntz")
    sheets.append_orders(spark, first, scratch)
    text = "F1 string, F2 string, F3 string, F4 string"
    table = sheets.append_orders(spark, spark.createDataFrame([("2", "7", "3", "2021-03-01 10:30:00")], text), scratch)
    assert sorted(tuple(r) for r in table.collect())[1] == (2, 7, "3", dt.datetime(2021, 3, 1, 10, 30))
    for bad in [("x", "7", "a", None), ("3", "7", "a", "March"), ("3", "", "a", None)]:
        with pytest.raises(orders.ConstraintViolation, match="unreadable"):
            sheets.append_orders(spark, spark.createDataFrame([("4", "7", "a", None), bad], text), scratch)
    assert spark.read.parquet(f"{scratch}/appended_orders").count() == 2


def test_sheets_are_taken_whole_in_order(spark, scratch):
    # Made-up sheets: 2 clashes with 1, so 3, which only clashes with 2, is fine; 5 repeats an id.
    rows = [(1, "1"), (1, "2"), (2, "2"), (2, "3"), (3, "3"), (4, "4"), (5, "5"), (5, "5"), (6, None), (7, "1")]
    text = spark.createDataFrame([(s, i, "7", "Cake", "2.5", None) for s, i in rows], "sheet long, a string, b string, c string, d string, e string")
    table, refused = sheets.append_sheets(spark, text, scratch)
    assert sorted(r["order_id"] for r in table.collect()) == [1, 2, 3, 4]
    assert {r["units_sold"] for r in table.collect()} == {3}
    assert {r["sheet"]: r["reason"] for r in refused.collect()} == {
        2: "order_id in the table", 5: "repeated order_id", 6: "missing order_id", 7: "order_id in the table"
    }
    table, refused = sheets.append_sheets(spark, text.where("sheet in (3, 5)").dropDuplicates(["a"]), scratch)
    assert (table.count(), [r["sheet"] for r in refused.collect()]) == (5, [3])
    assert sheets.append_sheets(spark, text.drop("e"), scratch)[1].count() == 7
    assert sheets.append_sheets(spark, text.where("false"), scratch)[0].count() == 5


def _files(folder):
    return {f: f.stat().st_mtime_ns for f in Path(folder).rglob("*.parquet")}


def test_delete_writes_only_months_with_doomed_rows(spark, scratch):
    rows = spark.createDataFrame([(n, f"m{n % 4}") for n in range(40)], "n int, month string")
    table = create_partitioned(spark, rows, "month", scratch)
    before = _files(scratch)
    # All of m1, half of m2, and a predicate that is NULL for m3.
    doomed = F.when(F.col("month") == "m1", True).when(F.col("month") == "m2", F.col("n") < 20).when(F.col("month") == "m3", None)
    assert delete_rows(spark, table, doomed, "month") == (40, 25)
    assert sorted(r["n"] for r in spark.table(table).collect()) == sorted(
        n for n in range(40) if n % 4 in (0, 3) or (n % 4 == 2 and n >= 20)
    )
    after = _files(scratch)
    assert {f.parent.name for f in before.items() ^ after.items() for f in [f[0]]} == {"month=m1", "month=m2"}


def test_columns_come_and_go_without_writing_rows(spark, scratch):
    name = "changeable_test"
    create_changeable(spark, name, f"{scratch}/t", StructType.fromDDL("a int, b string"))
    append_rows(spark, name, spark.createDataFrame([(1, "old")], "a int, b string"))
    files = _files(scratch)
    drop_column(spark, name, "b")
    add_column(spark, name, "b", "string")
    add_column(spark, name, "c", "int")
    assert _files(scratch) == files
    append_rows(spark, name, spark.createDataFrame([("new", 2)], "b string, a int"))
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, None, None), (2, "new", None)]
    with pytest.raises(ValueError):
        append_rows(spark, name, spark.createDataFrame([(1,)], "d int"))


def test_rows_that_differ_below_rounding_both_stay(spark, scratch):
    data = _staged(spark, scratch, (1, 7, 2.3, WEEK, 0), (1, 7, 2.4, WEEK, 0), (1, 7, 2.4, WEEK, 0))
    for _ in range(2):
        table = loads.load_order_extracts(spark, data, root=f"{scratch}/store").table
        assert [r["units_sold"] for r in table.collect()] == [2, 2]
    assert "delivered" not in table.columns


def test_date_column_swap_keeps_fifth_position(spark, small_dir):
    out = orders.date_column_swap(spark, small_dir)
    assert out.columns == ["order_id", "customer_id", "product", "units_sold", "order_date"]


def test_delete_keeps_only_undated_rows(spark, odd_dir):
    out = orders.delete_dated(spark, odd_dir)
    assert out.where(F.col("order_date").isNotNull()).count() == 0


WEEK = dt.datetime(2021, 3, 1, 6)


def _staged(spark, folder, *rows):
    """A made-up extract file: (order id, customer, units, order date, week)."""
    full = [(o, c, "Cake", u, d, WEEK + dt.timedelta(weeks=w)) for o, c, u, d, w in rows]
    path = f"{folder}/{len(list(Path(folder).iterdir()))}"
    spark.createDataFrame(full, ORDER_EXTRACT).write.parquet(f"{path}/order_extract.parquet")
    return path


def test_order_loads_keep_every_rejected_row(spark, scratch):
    first = _staged(spark, scratch, (1, 7, 1.0, WEEK, 0), (None, 7, 1.0, WEEK, 0), (None, 7, 2.0, WEEK, 0), (2, None, 1.0, WEEK, 0))
    second = _staged(spark, scratch, (1, 7, 1.0, WEEK, 1), (3, None, 1.0, WEEK, 1), (3, None, 1.0, WEEK, 1))
    root = f"{scratch}/store"
    loads.load_order_extracts(spark, first, root=root)
    for _ in range(2):
        result = loads.load_order_extracts(spark, second, root=root)
        assert (result.table.count(), result.quarantine.count()) == (2, 4)
    orders.upsert(spark, first, root=root)
    orders.upsert(spark, second, root=root)
    assert VersionedTable(spark, "order_quarantine", f"{root}/quarantine").read().count() == 2


def _csv_file(folder, week, text):
    path = Path(folder) / f"extracted_at=2021-03-{week:02d} 06%3A00%3A00"
    path.mkdir(parents=True)
    (path / "orders.csv").write_bytes(text.encode())
    return folder


def test_csv_files_are_appended_and_a_changed_header_is_refused(spark, scratch):
    # Made-up files: quoted text with commas, quotes and line breaks, a repeated row,
    # a missing customer, an unreadable number and a row with a cell too many.
    header = "OrderID,CustomerID,Product,UnitsSold,Date\n"
    first = (
        '1,7," Kek, ""süß""\r\nzwei ",2.5,2021-02-27 10:30:00\n' * 2
        + '2,,Cake,1,\n3,7,"",,\n4,7,Cake,many,\n5,7,Cake,1,,6\n'
    )
    root = f"{scratch}/tables"
    one = loads.load_order_csv(spark, _csv_file(f"{scratch}/a", 1, header + first), root)
    when = dt.datetime(2021, 3, 1, 6)
    expected = [
        (1, 7, ' Kek, "süß"\r\nzwei ', 3, dt.datetime(2021, 2, 27, 10, 30), when),
        (3, 7, None, None, None, when),
    ]
    assert sorted(tuple(r) for r in one.table.collect()) == expected
    rejected = {(r["OrderID"], r["reason"]) for r in one.quarantine.collect()}
    assert rejected == {("2", "customer_id_null"), ("4", "unreadable_units_sold"), ("5", "malformed_row")}
    files = set(Path(root, "order_csv_staging").glob("*.parquet"))

    _csv_file(f"{scratch}/b", 8, header + "1,7,Cake,1,\n9,,Cake,1,\n")
    _csv_file(f"{scratch}/b", 15, header.replace("OrderID,CustomerID", "CustomerID,OrderID") + "7,1,Cake,1,\n")
    for _ in range(2):
        two = loads.load_order_csv(spark, f"{scratch}/b", root)
        assert [Path(p).name[:23] for p in two.refused] == ["extracted_at=2021-03-15"]
        assert (two.table.count(), two.quarantine.count()) == (3, 4)
    assert files <= set(Path(root, "order_csv_staging").glob("*.parquet"))


def test_date_swap_refuses_two_dates_and_keeps_the_table(spark, scratch):
    root = f"{scratch}/store"
    good = _staged(spark, scratch, (1, 7, 1.0, WEEK, 0), (1, 7, 1.0, None, 1))
    assert [r["order_date"] for r in orders.date_column_swap(spark, good, root=root).collect()] == [None]
    versions = VersionedTable(spark, "order_table", f"{root}/orders").versions()
    for other in (None, WEEK + dt.timedelta(days=1)):
        with pytest.raises(orders.ConstraintViolation):
            orders.date_column_swap(spark, _staged(spark, scratch, (1, 7, 1.0, WEEK, 0), (1, 7, 1.0, other, 0)), root=root)
    assert VersionedTable(spark, "order_table", f"{root}/orders").versions() == versions


def test_history_compares_units_as_delivered(spark, scratch):
    data = _staged(spark, scratch, (1, 7, 1.6, WEEK, 0), (1, 7, 1.6, WEEK, 1), (1, 7, 2.0, WEEK, 2))
    assert [(int(r["units_sold"]), r["version"]) for r in orders.history(spark, data).collect()] == [(2, 1), (2, 2)]


def test_hot_customer_of_the_detail_view_is_split(spark, small_dir):
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        view = sales.detail(spark, small_dir)
        view.collect()
        assert "skew=true" in view._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_upsert_resumes_and_applying_twice_changes_nothing(spark, scratch, odd_dir):
    staged = spark.read.parquet(f"{odd_dir}/order_extract.parquet")
    extracts = sorted(r[0] for r in staged.select("extracted_at").distinct().collect())
    cut = extracts[5]
    root = f"{scratch}/store"
    # A run that stopped after the first six extracts, one commit each.
    orders.upsert(spark, odd_dir, root=root, staged=staged.where(F.col("extracted_at") <= cut))
    table = VersionedTable(spark, "orders", f"{root}/orders")
    assert len(table.versions()) == 6
    resumed = orders.upsert(spark, odd_dir, root=root, staged=staged)
    fresh = orders.upsert(spark, odd_dir)
    assert rows_match(resumed.collect(), fresh.collect())[0]
    n = len(table.versions())
    again = orders.upsert(spark, odd_dir, root=root, staged=staged)
    assert len(table.versions()) == n
    assert rows_match(again.collect(), fresh.collect())[0]


def test_upsert_applies_rows_that_arrive_later_for_an_applied_extract(spark, scratch):
    first = _staged(spark, scratch, (1, 7, 1.0, WEEK, 0), (1, 7, 2.0, WEEK, 1))
    second = _staged(spark, scratch, (1, 7, 9.0, WEEK, 0), (2, 7, 3.0, WEEK, 0), (3, None, 1.0, WEEK, 1))
    root = f"{scratch}/store"
    orders.upsert(spark, first, root=root)
    table = VersionedTable(spark, "orders", f"{root}/orders")
    assert [r.count("\n") for r in table.notes()] == [0, 0]
    for _ in range(2):
        held = orders.upsert(spark, second, root=root)
        assert sorted((r["order_id"], int(r["units_sold"])) for r in held.collect()) == [(1, 2), (2, 3)]
        assert len(table.versions()) == 3
        assert VersionedTable(spark, "order_quarantine", f"{root}/quarantine").read().count() == 1


def test_weekly_runs_log_each_extract_once(spark, scratch, odd_dir):
    """Two runs, the second after a stop that left the table ahead of the log."""
    whole = weekly.weekly_run(spark, odd_dir).collect()
    staged = spark.read.parquet(f"{odd_dir}/order_extract.parquet")
    cut = F.col("extracted_at") < F.lit(whole[9]["extracted_at"]).cast("timestamp_ntz")
    early, root = _copy_tables(odd_dir, scratch), f"{scratch}/store"
    Path(early, "order_extract.parquet").rename(Path(early, "all.parquet"))
    staged.where(cut).write.parquet(f"{early}/order_extract.parquet")
    assert weekly.weekly_run(spark, early, root).count() == 9
    orders.upsert(spark, odd_dir, root, staged=staged.where(F.col("extracted_at") < F.lit(whole[12]["extracted_at"]).cast("timestamp_ntz")))
    for _ in range(2):
        assert rows_match(weekly.weekly_run(spark, odd_dir, root).collect(), whole)[0]
    assert sum(r["inserted"] for r in whole) == whole[-1]["table_rows"] == spark.table("global_temp.order_table").count()


def test_history_rebuilds_current_table(spark, odd_dir):
    hist = orders.history(spark, odd_dir)
    current = hist.where(F.col("valid_to").isNull()).drop("valid_from", "valid_to", "version")
    upserted = orders.upsert(spark, odd_dir).drop("last_extract")
    assert rows_match(current.collect(), upserted.collect())[0]


def test_table_as_of_last_extract_equals_upsert(spark, odd_dir):
    late = orders.table_as_of(spark, odd_dir, dt.datetime(2100, 1, 1))
    assert rows_match(late.collect(), orders.upsert(spark, odd_dir).collect())[0]


def test_snapshot_is_unchanged_when_inputs_change_but_view_follows(spark, scratch, small_dir):
    data = _copy_tables(small_dir, scratch)
    snap = epidemic.coverage_snapshot(spark, data, name="coverage_test_snapshot")
    view = epidemic.vaccination_view(spark, data, name="coverage_test_view")
    snap_before = sorted(snap.collect())
    view_before = view.count()
    vacc = spark.read.parquet(f"{small_dir}/epi_vaccinations.parquet")
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    vacc.limit(10).coalesce(1).write.mode("overwrite").parquet(staging)
    part = next(Path(staging).glob("*.parquet"))
    part.replace(Path(scratch) / "epi_vaccinations.parquet")
    assert sorted(spark.table("coverage_test_snapshot").withColumn(
        "vaccinated_pct", F.lit(None)).drop("vaccinated_pct").collect()) == sorted(
        r for r in snap.drop("vaccinated_pct").collect())
    assert len(snap_before) == spark.table("coverage_test_snapshot").count()
    view_after = spark.sql("SELECT * FROM global_temp.coverage_test_view")
    assert view_after.count() <= 10 < view_before


def test_views_show_files_added_later(spark, scratch, odd_dir):
    # Each table is a folder; the second half of its rows arrives after the view is made.
    tables = ["epi_daily", "epi_vaccinations", "order_extract", "product_prices", "customer_master"]
    halves = {t: spark.read.parquet(f"{odd_dir}/{t}.parquet").randomSplit([0.5, 0.5], seed=1) for t in tables}
    for t, (first, _) in halves.items():
        first.write.parquet(f"{scratch}/{t}.parquet")
    views = [epidemic.vaccination_view, sales.sales_detail_view]
    names = [f"later_{v.__name__}" for v in views]
    before = [v(spark, scratch, name=n).count() for v, n in zip(views, names)]
    for t, (_, second) in halves.items():
        second.write.mode("append").parquet(f"{scratch}/{t}.parquet")
    after = [spark.table(f"global_temp.{n}").count() for n in names]
    assert after == [v(spark, odd_dir, name="whole").count() for v in views]
    assert all(a > b for a, b in zip(after, before))


def test_published_offer_replaces_the_last_one(spark, scratch):
    one, two = View("offer_one", "SELECT 1 AS a"), Report("offer_two", "SELECT offer_two.x + 1 AS a", ("x INT",))
    user = spark.newSession()
    with pytest.raises(LookupError):
        open_published(user, scratch)
    publish(spark, [one, Report("offer_two", "SELECT 0 AS a")], scratch)
    open_published(user, scratch)
    assert user.sql("SELECT * FROM offer_one").first()["a"] == 1
    assert user.sql("SELECT * FROM offer_two()").first()["a"] == 0
    publish(spark, [two], scratch)
    with pytest.raises(AnalysisException):
        publish(spark, [View("offer_three", "SELECT b FROM nowhere")], scratch)
    for session in (user, spark.newSession()):
        assert [d["name"] for d in open_published(session, scratch).collect()] == ["offer_two"]
        assert session.sql("SELECT * FROM offer_two(x => 4)").first()["a"] == 5
        assert not session.catalog.tableExists("offer_one")


def test_dashboard_withdraws_panels_and_keeps_names(spark, scratch, odd_dir):
    root = f"{scratch}/dashboard"
    dashboard.refresh(spark, odd_dir, root)
    net = dashboard.read_panel(spark, "monthly_net", root).collect()
    assert rows_match(spark.table("sales_dashboard_monthly_net").collect(), net)[0]
    dashboard.refresh(spark, odd_dir, root, panels=["monthly_net"])
    assert rows_match(dashboard.read_panel(spark, "monthly_net", root).collect(), net)[0]
    assert dashboard.read_panel(spark, "product_share", root).isEmpty()
    assert not spark.catalog.tableExists("sales_dashboard_product_share")


def test_customer_segments_are_tight_and_ties_stay_together(spark, odd_dir):
    rows = sales.customer_segments(spark, odd_dir).toPandas()
    assert rows["customer_id"].is_unique
    assert rows.groupby(["orders", "total_net"])["segment"].nunique().max() == 1
    earning = rows["total_net"].notna() & (rows["total_net"] > 0)
    assert ((rows["segment"] > 0) == earning).all()
    kept = rows[earning]
    for values in (np.log(kept["orders"]), np.log(kept["total_net"].astype(float))):
        within = ((values - values.groupby(kept["segment"]).transform("mean")) ** 2).sum()
        assert within <= 0.2 * ((values - values.mean()) ** 2).sum()


def test_three_forms_of_coverage_agree(spark, small_dir):
    cov = epidemic.vaccination_coverage(spark, small_dir)
    view = epidemic.vaccination_view(spark, small_dir)
    snap = epidemic.coverage_snapshot(spark, small_dir)
    keys = ["location", "date", "cumulative_vaccinations"]
    a = sorted(cov.select(*keys).collect())
    b = sorted(view.select(*keys).collect())
    c = sorted(
        (r["location"], r["date"], None if r[2] is None else int(r[2]))
        for r in snap.select(*keys).collect()
    )
    assert a == b
    assert [tuple(r) for r in a] == c


def test_saved_reports_take_named_typed_arguments(spark, small_dir):
    upper = epidemic.vaccinations_since(spark, small_dir, "EUROPE", dt.date(2021, 9, 1))
    lower = spark.sql(
        "SELECT * FROM vaccinations_since(after => DATE'2021-09-01', continent => 'europe')"
    )
    assert rows_match(upper.collect(), lower.collect())[0]
    assert all(r["date"] > dt.datetime(2021, 9, 1) for r in upper.collect())
    assert sales.one_customer_period(spark, small_dir, -1).count() == 0
    assert spark.sql("SELECT * FROM customer_period_revenue(customer_id => 10001)").count() > 0


def test_top_customer_leads_both_measures(spark, small_dir):
    top = sales.top_customer(spark, small_dir).collect()
    totals = sales.revenue_by_customer(spark, small_dir).collect()
    mg = max(r["total_gross"] for r in totals if r["total_gross"] is not None)
    mn = max(r["total_net"] for r in totals if r["total_net"] is not None)
    expected = [r for r in totals if r["total_gross"] == mg and r["total_net"] == mn]
    assert sorted(top) == sorted(expected)


def test_units_window_form_equals_group_form(spark, odd_dir):
    per_row = sales.units_per_order_row(spark, odd_dir).select("product", "total_units").distinct()
    grouped = sales.units_by_product(spark, odd_dir)
    assert rows_match(per_row.collect(), grouped.collect())[0]


def test_tasks_hold_no_more_orders_as_the_table_grows(spark, scratch, monkeypatch):
    monkeypatch.setattr(order_sources, "TASK_ROWS", 100)
    day = F.lit(dt.datetime(2021, 3, 1)).cast("timestamp_ntz")
    rows = spark.range(4000).select(
        F.col("id").alias("order_id"), F.lit(7).cast("long").alias("customer_id"), F.lit("Tea").alias("product"),
        F.lit(1.0).alias("units_sold"), day.alias("order_date"), day.alias("extracted_at"),
    )
    rows.union(rows).write.parquet(f"{scratch}/order_extract.parquet")
    sizes = orders._distinct_staged(spark, scratch).groupBy(F.spark_partition_id()).count()
    assert max(r["count"] for r in sizes.collect()) < 150
    assert orders.key_check(spark, scratch).isEmpty()
