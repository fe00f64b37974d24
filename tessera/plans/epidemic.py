"""Epidemic analyses: fatality, infection and vaccination by place and day.

"Countries" are rows with a continent; rows with a NULL continent are
aggregates (World, continents, unions, income groups) and are left out of any
sum that would otherwise count their countries twice. Cumulative ``total_*``
columns are reduced with MAX, daily ``new_*`` columns with SUM.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import (
    contains_ignore_case,
    equals_ignore_case,
    percent,
    percent_2dp,
)
from tessera.operators.ranking import rank_descending
from tessera.operators.tables import new_run_dir, publish_view, snapshot
from tessera.sources.epidemic import (
    aggregate_series,
    case_series,
    country_series,
    country_vaccinations,
    running_vaccinations,
    vaccination_series,
)
from tessera.sources.tables import read_table, table_path

APPROX_ACCURACY = 10_000


# --- Series and rates ------------------------------------------------------


def case_series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core case and death columns of every place-day, by place and date."""
    return (
        case_series(spark, data_dir, "total_cases", "new_cases", "total_deaths", "population")
        .select("location", "date", "total_cases", "new_cases", "total_deaths", "population")
        .orderBy("location", "date")
    )


def _fatality(df: DataFrame) -> DataFrame:
    return df.select(
        "location",
        "date",
        "total_deaths",
        "total_cases",
        percent_2dp("total_deaths", "total_cases").alias("death_pct"),
    )


def fatality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative deaths as a percentage of cumulative cases, every place-day."""
    rows = case_series(spark, data_dir, "total_deaths", "total_cases")
    return _fatality(rows).orderBy("location", "date")


def fatality_for_location(
    spark: SparkSession, data_dir: str, pattern: str = "america"
) -> DataFrame:
    """Fatality rate per day of places whose name contains ``pattern`` (any
    case), highest rate first."""
    rows = case_series(spark, data_dir, "total_deaths", "total_cases").where(
        contains_ignore_case("location", pattern)
    )
    return _fatality(rows).orderBy(F.desc_nulls_last("death_pct"), "location", "date")


def infection_rate(spark: SparkSession, data_dir: str, location: str = "World") -> DataFrame:
    """Cumulative cases as a percentage of population for one place (name
    compared ignoring case), highest first."""
    rows = case_series(spark, data_dir, "total_cases", "population").where(
        equals_ignore_case("location", location)
    )
    return rows.select(
        "location",
        "date",
        "total_cases",
        "population",
        percent_2dp("total_cases", "population").alias("infected_pct"),
    ).orderBy(F.desc_nulls_last("infected_pct"), "date")


def peak_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak cumulative cases and peak share infected per (place, population),
    aggregates included, highest share first. Repeated rows cannot change a
    maximum, so the raw rows are read directly."""
    raw = read_table(spark, data_dir, "epi_daily")
    peaks = raw.groupBy("location", "population").agg(F.max("total_cases").alias("peak_cases"))
    return peaks.select(
        "location",
        "population",
        "peak_cases",
        percent_2dp("peak_cases", "population").alias("infected_pct"),
    ).orderBy(F.desc_nulls_last("infected_pct"), "location")


def infection_rank_in_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked within their continent by peak share infected.

    Ties share a rank with gaps after; NULL shares rank last. The rank is a
    distributed count (see :mod:`tessera.operators.ranking`), so a continent
    holding most countries is not sorted inside one task.
    """
    series = country_series(spark, data_dir, "total_cases", "population")
    peaks = series.groupBy("continent", "location").agg(
        F.max("total_cases").alias("peak_cases"), F.max("population").alias("population")
    )
    shares = peaks.select(
        "continent", "location", percent_2dp("peak_cases", "population").alias("infected_pct")
    )
    ranked = rank_descending(shares, "infected_pct", ["continent"], "rank_in_continent")
    return ranked.select("continent", "location", "infected_pct", "rank_in_continent")


# --- Deaths ----------------------------------------------------------------


def deaths_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest cumulative death count per country, highest first."""
    return (
        country_series(spark, data_dir, "total_deaths")
        .groupBy("location")
        .agg(F.max("total_deaths").alias("death_count"))
        .orderBy(F.desc_nulls_last("death_count"), "location")
    )


def deaths_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per continent, the highest cumulative deaths of any one of its
    countries: the worst country, not a continent total."""
    return (
        country_series(spark, data_dir, "total_deaths")
        .groupBy("continent")
        .agg(F.max("total_deaths").alias("death_count"))
        .orderBy(F.desc_nulls_last("death_count"), "continent")
    )


def _aggregate_deaths(spark: SparkSession, data_dir: str, income: bool) -> DataFrame:
    is_income = contains_ignore_case("location", "income")
    rows = aggregate_series(spark, data_dir, "total_deaths").where(
        is_income if income else ~is_income
    )
    return (
        rows.groupBy("location")
        .agg(F.max("total_deaths").alias("death_count"))
        .orderBy(F.desc_nulls_last("death_count"), "location")
    )


def deaths_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest cumulative deaths of each geographic aggregate (not income groups)."""
    return _aggregate_deaths(spark, data_dir, income=False)


def deaths_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest cumulative deaths of each income-group aggregate."""
    return _aggregate_deaths(spark, data_dir, income=True)


def global_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worldwide new deaths and cases per day over countries, and their ratio."""
    daily = country_series(spark, data_dir, "new_deaths", "new_cases").groupBy("date").agg(
        F.sum("new_deaths").cast("bigint").alias("new_deaths"),
        F.sum("new_cases").alias("new_cases"),
    )
    return daily.withColumn("death_pct", percent("new_deaths", "new_cases")).orderBy("date")


def global_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worldwide new deaths and cases over all days (countries only), one row."""
    total = country_series(spark, data_dir, "new_deaths", "new_cases").agg(
        F.sum("new_deaths").cast("bigint").alias("new_deaths"),
        F.sum("new_cases").alias("new_cases"),
    )
    return total.withColumn("death_pct", percent("new_deaths", "new_cases"))


def continent_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """True continent totals of new cases and deaths per day, summed over countries."""
    return (
        country_series(spark, data_dir, "new_cases", "new_deaths")
        .groupBy("continent", "date")
        .agg(
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").cast("bigint").alias("new_deaths"),
        )
        .orderBy("continent", "date")
    )


def weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases and deaths per place and Monday-based week."""
    series = case_series(spark, data_dir, "new_cases", "new_deaths")
    day = F.to_date("date")
    week_start = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    return (
        series.groupBy("location", week_start.alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").cast("bigint").alias("new_deaths"),
        )
        .orderBy("location", "week_start")
    )


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, minimum, maximum, average and sum of daily new cases per place."""
    return (
        case_series(spark, data_dir, "new_cases")
        .groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.min("new_cases").alias("min_new"),
            F.max("new_cases").alias("max_new"),
            F.avg("new_cases").alias("avg_new"),
            F.sum("new_cases").alias("sum_new"),
        )
        .orderBy("location")
    )


def first_case_and_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place: first day with cases, first day with deaths, days between."""
    series = case_series(spark, data_dir, "total_cases", "total_deaths")
    firsts = series.groupBy("location").agg(
        F.min(F.when(F.col("total_cases") > 0, F.col("date"))).alias("first_case"),
        F.min(F.when(F.col("total_deaths") > 0, F.col("date"))).alias("first_death"),
    )
    days = F.datediff(F.to_date("first_death"), F.to_date("first_case")).cast("int")
    return firsts.withColumn("days_to_first_death", days).orderBy("location")


def country_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases, deaths, fatality and infection on each country's latest day.

    The latest row is taken with a hash aggregate over a struct led by the
    date, not a sorting window.
    """
    series = country_series(spark, data_dir, "total_cases", "total_deaths", "population")
    latest = series.groupBy("location").agg(
        F.max(
            F.struct("date", "continent", "total_cases", "total_deaths", "population")
        ).alias("r")
    )
    return latest.select(
        "location",
        F.col("r.continent").alias("continent"),
        F.col("r.date").alias("as_of"),
        F.col("r.total_cases").alias("total_cases"),
        F.col("r.total_deaths").alias("total_deaths"),
        percent_2dp("r.total_deaths", "r.total_cases").alias("death_pct"),
        percent_2dp("r.total_cases", "r.population").alias("infected_pct"),
    ).orderBy("location")


def fatality_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile, per continent, of countries'
    latest fatality percentages.

    ``percentile_approx`` keeps a bounded sketch per continent and merges
    partial sketches across tasks; it returns values of the set with a rank
    error of at most 1/10000 of the countries.
    """
    series = country_series(spark, data_dir, "total_deaths", "total_cases")
    latest = series.groupBy("continent", "location").agg(
        F.max(F.struct("date", "total_deaths", "total_cases")).alias("r")
    )
    pct = latest.select(
        "continent", percent("r.total_deaths", "r.total_cases").alias("death_pct")
    ).where(F.col("death_pct").isNotNull())
    q = F.percentile_approx("death_pct", [0.5, 0.9], APPROX_ACCURACY)
    return (
        pct.groupBy("continent")
        .agg(F.count(F.lit(1)).alias("countries"), q.alias("q"))
        .select("continent", "countries", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
        .orderBy("continent")
    )


# --- Relations between series ----------------------------------------------


def case_death_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of daily new deaths with daily new cases per country.

    Only days with both values count; NULL with fewer than two such days or
    when either series is constant.
    """
    pairs = country_series(spark, data_dir, "new_cases", "new_deaths").where(
        F.col("new_cases").isNotNull() & F.col("new_deaths").isNotNull()
    ).select("location", F.col("new_cases").alias("x"), F.col("new_deaths").cast("double").alias("y"))
    stats = pairs.groupBy("location").agg(
        F.count(F.lit(1)).alias("days"),
        F.corr("x", "y").alias("r"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
    )
    defined = (F.col("days") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return stats.select(
        "location", "days", F.when(defined, F.col("r")).alias("correlation")
    ).orderBy("location")


def deaths_from_cases_fit(
    spark: SparkSession, data_dir: str, lag_days: int = 14
) -> DataFrame:
    """Least-squares line per country: daily deaths from cases ``lag_days`` earlier.

    The lag is an equi-join of the series with itself shifted by the lag, so
    both sides are partitioned on (location, date) and no window spans a
    country's whole history.
    """
    series = country_series(spark, data_dir, "new_deaths", "new_cases")
    deaths = series.where(F.col("new_deaths").isNotNull()).select(
        "location", "date", F.col("new_deaths").cast("double").alias("y")
    )
    cases = series.where(F.col("new_cases").isNotNull()).select(
        "location",
        (F.col("date") + F.make_interval(days=F.lit(lag_days))).alias("date"),
        F.col("new_cases").alias("x"),
    )
    pairs = deaths.join(cases, ["location", "date"], "inner")
    fit = pairs.groupBy("location").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    return fit.where(F.col("pairs") >= 2).orderBy("location")


def series_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality report per place: repeats, gaps, negative corrections,
    decreasing totals and blank text numbers."""
    raw = read_table(spark, data_dir, "epi_daily")
    days = raw.groupBy("location", "date").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("new_cases").alias("new_cases"),
        F.first("total_cases").alias("total_cases"),
        F.first("total_deaths").alias("total_deaths"),
        F.first("new_deaths").alias("new_deaths"),
    )
    earlier = (
        Window.partitionBy("location")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_total = F.last("total_cases", ignorenulls=True).over(earlier)
    days = days.withColumn("decrease", F.col("total_cases") < prev_total)
    blank = (F.trim("total_deaths") == "") | (F.trim("new_deaths") == "")
    per_place = days.groupBy("location").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_days"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count_if(F.col("new_cases") < 0).alias("negative_new_cases"),
        F.count_if(F.col("decrease")).alias("total_decreases"),
        F.count_if(F.coalesce(blank, F.lit(False))).alias("blank_text"),
    )
    span = F.datediff(F.to_date("last_day"), F.to_date("first_day")) + 1
    return per_place.select(
        "location",
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("distinct_days")).cast("bigint").alias("repeated_rows"),
        (span - F.col("distinct_days")).cast("bigint").alias("missing_days"),
        F.col("negative_new_cases").cast("bigint").alias("negative_new_cases"),
        F.col("total_decreases").cast("bigint").alias("total_decreases"),
        F.col("blank_text").cast("bigint").alias("blank_text"),
    ).orderBy("location")


def aggregate_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each continent's own aggregate row beside the sum of its countries, per day.

    The aggregate side keeps NULL-continent rows whose place name is exactly
    a continent; the continent names come from the data (a handful of rows,
    broadcast by the planner on their measured size).
    """
    series = case_series(spark, data_dir, "continent", "new_cases")
    countries = (
        series.where(F.col("continent").isNotNull())
        .groupBy("continent", "date")
        .agg(F.sum("new_cases").alias("country_new_cases"))
    )
    names = series.where(F.col("continent").isNotNull()).select(
        F.col("continent").alias("location")
    ).distinct()
    aggregates = (
        series.where(F.col("continent").isNull())
        .join(names, "location", "left_semi")
        .select(
            F.col("location").alias("continent"),
            "date",
            F.col("new_cases").alias("aggregate_new_cases"),
        )
    )
    both = countries.join(aggregates, ["continent", "date"], "full_outer")
    return both.select(
        "continent",
        "date",
        "country_new_cases",
        "aggregate_new_cases",
        (F.col("aggregate_new_cases") - F.col("country_new_cases")).alias("difference"),
    ).orderBy("continent", "date")


# --- Vaccinations ----------------------------------------------------------

VACCINATION_COLUMNS = ["continent", "location", "date", "population", "new_vaccinations"]


def vaccination_preview(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` joined country rows by place (binary text order) and day.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its
    best ``n`` rows and only those are merged.
    """
    joined = country_vaccinations(spark, data_dir).select(*VACCINATION_COLUMNS)
    return joined.orderBy("location", "date").limit(n)


def cumulative_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of vaccinations per country over the joined rows."""
    joined = country_vaccinations(spark, data_dir).select(*VACCINATION_COLUMNS)
    return running_vaccinations(joined).orderBy("location", "date")


def vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running vaccinations as a percentage of population, uncapped."""
    joined = country_vaccinations(spark, data_dir).select(*VACCINATION_COLUMNS)
    running = running_vaccinations(joined)
    return running.withColumn(
        "vaccinated_pct", percent("cumulative_vaccinations", "population")
    )


def coverage_snapshot(
    spark: SparkSession, data_dir: str, name: str = "vaccination_coverage_snapshot"
) -> DataFrame:
    """Vaccination coverage stored once as a typed snapshot table.

    The three measures are ``decimal(18,0)`` (population rounded half away
    from zero). Reports read the written files, so they stay unchanged when
    the inputs change later; calling again drops and replaces the snapshot.
    """
    joined = country_vaccinations(spark, data_dir).select(*VACCINATION_COLUMNS)
    typed = running_vaccinations(joined).select(
        "continent",
        "location",
        "date",
        F.round("population", 0).cast("decimal(18,0)").alias("population"),
        F.col("new_vaccinations").cast("decimal(18,0)").alias("new_vaccinations"),
        F.col("cumulative_vaccinations").cast("decimal(18,0)").alias("cumulative_vaccinations"),
    )
    stored = snapshot(spark, typed, name, new_run_dir(spark, name))
    return stored.withColumn(
        "vaccinated_pct", percent("cumulative_vaccinations", "population")
    )


RUNNING_VACCINATIONS = r"""
WITH cases AS (
    SELECT DISTINCT continent, location, date, population
    FROM parquet.`{cases}` WHERE continent IS NOT NULL
), vaccinations AS (
    SELECT location, date,
           CASE WHEN trim(new_vaccinations) RLIKE r'^[0-9]+(\.0)?$'
                THEN try_cast(split_part(trim(new_vaccinations), '.', 1) AS BIGINT)
           END AS new_vaccinations
    FROM (SELECT DISTINCT location, date, new_vaccinations FROM parquet.`{vaccinations}`)
)
SELECT continent, location, date, population, new_vaccinations,
       sum(new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS cumulative_vaccinations
FROM cases JOIN vaccinations USING (location, date)
"""


def running_vaccinations_query(data_dir: str) -> str:
    """Running vaccinations per country, as SQL over the files in ``data_dir``."""
    return RUNNING_VACCINATIONS.format(
        cases=table_path(data_dir, "epi_daily"),
        vaccinations=table_path(data_dir, "epi_vaccinations"),
    )


def vaccination_view(
    spark: SparkSession, data_dir: str, name: str = "country_running_vaccinations"
) -> DataFrame:
    """Publish running vaccinations per country as a view named ``name``.

    Reading it recomputes from the files then present. It holds no percentage.
    """
    return publish_view(spark, running_vaccinations_query(data_dir), name)


def vaccination_vs_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage and fatality of each country on its last jointly reported day.

    The running total at the last joined day is the sum over all joined days,
    so one hash aggregate per country replaces the window.
    """
    joined = country_vaccinations(spark, data_dir)
    per_country = joined.groupBy("location").agg(
        F.max(F.struct("date", "population", "total_deaths", "total_cases")).alias("r"),
        F.sum("new_vaccinations").alias("vaccinations"),
    )
    return per_country.select(
        "location",
        F.col("r.date").alias("as_of"),
        percent("vaccinations", "r.population").alias("vaccinated_pct"),
        percent_2dp("r.total_deaths", "r.total_cases").alias("death_pct"),
    ).orderBy("location")


VACCINATIONS_SINCE_FUNCTION = "vaccinations_since"


def register_vaccinations_since(spark: SparkSession, data_dir: str) -> str:
    """Register the saved report ``vaccinations_since(continent, after)``.

    A SQL table function over the de-duplicated vaccination rows; continent
    is compared ignoring case and ``after`` is a date meaning midnight, with
    rows at that midnight excluded.
    """
    rows = read_table(spark, data_dir, "epi_vaccinations").dropDuplicates()
    rows.createOrReplaceTempView("vaccination_rows")
    f = VACCINATIONS_SINCE_FUNCTION
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {f}(continent STRING, after DATE)
        RETURNS TABLE (code STRING, continent STRING, location STRING,
                       date TIMESTAMP_NTZ, new_vaccinations STRING,
                       total_vaccinations STRING)
        RETURN SELECT v.code, v.continent, v.location, v.date,
                      v.new_vaccinations, v.total_vaccinations
               FROM vaccination_rows v
               WHERE lower(v.continent) = lower({f}.continent)
                 AND v.date > CAST({f}.after AS TIMESTAMP_NTZ)
        """
    )
    return f


def vaccinations_since(
    spark: SparkSession,
    data_dir: str,
    continent: str = "Europe",
    after: dt.date = dt.date(2021, 9, 1),
) -> DataFrame:
    """Run the saved report by name with named, typed arguments."""
    f = register_vaccinations_since(spark, data_dir)
    return spark.sql(
        f"SELECT * FROM {f}(continent => :continent, after => :after)",
        args={"continent": continent, "after": after},
    )



def deaths_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak cumulative deaths per million inhabitants, per country.

    The death-count reports rank countries by raw counts; this puts them on a
    per-population footing. NULL when the population is unknown or 0.
    """
    peaks = country_series(spark, data_dir, "total_deaths", "population").groupBy(
        "continent", "location"
    ).agg(F.max("total_deaths").alias("death_count"), F.max("population").alias("population"))
    per_million = F.try_divide(
        F.col("death_count").cast("double"),
        F.when(F.col("population") != 0, F.col("population")),
    ) * 1_000_000.0
    return peaks.select(
        "continent", "location", "death_count", "population", per_million.alias("deaths_per_million")
    ).orderBy(F.desc_nulls_last("deaths_per_million"), "location")


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week change of new cases per place (Monday-based weeks).

    Each week is joined to the same place's previous calendar week (an
    equi-join on the week shifted by seven days, so a missing week gives
    NULL instead of comparing with an older one). growth_pct is NULL when the
    previous week is absent or had no cases.
    """
    weeks = weekly_totals(spark, data_dir).select("location", "week_start", "new_cases")
    prior = weeks.select(
        "location",
        F.date_add("week_start", 7).alias("week_start"),
        F.col("new_cases").alias("prior_new_cases"),
    )
    joined = weeks.join(prior, ["location", "week_start"], "left")
    change = F.col("new_cases") - F.col("prior_new_cases")
    return joined.select(
        "location",
        "week_start",
        "new_cases",
        "prior_new_cases",
        percent(change, "prior_new_cases").alias("growth_pct"),
    ).orderBy("location", "week_start")


def waves(spark: SparkSession, data_dir: str, max_gap_days: int = 21) -> DataFrame:
    """Each country's epidemic waves and the share of their cases that died.

    A week is high when its new cases exceed the country's weekly average; high
    weeks at most ``max_gap_days`` apart form one wave. The weeks between them
    count as well: such a week has the same wave before and after it. The windows
    run over weekly sums, so a task holds one country's weeks.
    """
    day = F.to_date("date")
    weeks = (
        country_series(spark, data_dir, "new_cases", "new_deaths")
        .groupBy("location", F.date_sub(day, F.weekday(day)).alias("week"))
        .agg(F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))
    )
    place = Window.partitionBy("location")
    by_week = place.orderBy("week")
    earlier = by_week.rowsBetween(Window.unboundedPreceding, -1)
    high_week = F.when(F.col("new_cases") > F.avg("new_cases").over(place), F.col("week"))
    gap = F.datediff("high_week", F.last("high_week", ignorenulls=True).over(earlier))
    numbered = (
        weeks.withColumn("high_week", high_week)
        .withColumn("starts", F.col("high_week").isNotNull() & F.coalesce(gap > max_gap_days, F.lit(True)))
        .withColumn("wave", F.sum(F.col("starts").cast("int")).over(by_week))
        .withColumn("high_wave", F.when(F.col("high_week").isNotNull(), F.col("wave")))
    )
    following = by_week.rowsBetween(0, Window.unboundedFollowing)
    inside = numbered.withColumn(
        "next_wave", F.first("high_wave", ignorenulls=True).over(following)
    ).where(F.col("wave") == F.col("next_wave"))
    return (
        inside.groupBy("location", F.col("wave").cast("int").alias("wave"))
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").cast("bigint").alias("new_deaths"),
        )
        .withColumn("death_pct", percent("new_deaths", "new_cases"))
        .orderBy("location", "wave")
    )


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day of every country with the last values known by then.

    Reported rows and the calendar share one timeline per country, over which one
    window carries the latest values forward; only calendar days are kept.
    """
    carried = ["continent", "population", "total_cases", "total_deaths"]
    cases = country_series(spark, data_dir, *carried).withColumn("report", F.col("date"))
    days = cases.groupBy("location").agg(
        F.explode(
            F.sequence(F.min("date"), F.max("date"), F.make_dt_interval(days=F.lit(1)))
        ).alias("date")
    )
    timeline = (
        days.withColumn("in_panel", F.lit(True))
        .unionByName(cases, allowMissingColumns=True)
        .unionByName(
            vaccination_series(spark, data_dir, "total_vaccinations"), allowMissingColumns=True
        )
    )
    # The default frame takes in all rows of the same day.
    so_far = Window.partitionBy("location").orderBy("date")
    latest = {
        c: F.last(c, ignorenulls=True).over(so_far)
        for c in ["report", *carried, "total_vaccinations"]
    }
    return (
        timeline.withColumns(latest)
        .where("in_panel")
        .select(
            "location",
            "date",
            F.coalesce(F.col("report") == F.col("date"), F.lit(False)).alias("reported"),
            *carried,
            "total_vaccinations",
        )
        .orderBy("location", "date")
    )


def vaccination_pace(
    spark: SparkSession, data_dir: str, start_pct: int = 10, end_pct: int = 50
) -> DataFrame:
    """Per country, when running doses reached 10% and 50% of the population and
    the days between.

    A left join keeps countries without vaccination rows, whose dates are NULL.
    """
    vaccinations = vaccination_series(spark, data_dir, "new_vaccinations").withColumn(
        "matched", F.lit(True)
    )
    days = running_vaccinations(
        country_series(spark, data_dir, "population").join(vaccinations, ["location", "date"], "left")
    )

    def first_day(pct: int) -> F.Column:
        enough = F.col("cumulative_vaccinations") * 100 >= F.col("population") * pct
        return F.min(F.when(F.col("matched") & (F.col("population") != 0) & enough, F.col("date")))

    return (
        days.groupBy("location")
        .agg(
            first_day(start_pct).alias(f"reached_{start_pct}"),
            first_day(end_pct).alias(f"reached_{end_pct}"),
        )
        .withColumn(
            f"days_{start_pct}_to_{end_pct}",
            F.datediff(f"reached_{end_pct}", f"reached_{start_pct}"),
        )
        .orderBy("location")
    )


def vaccination_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, doses missing from the running total against the total
    officially reported on the last joined day that has one."""
    vaccinations = vaccination_series(spark, data_dir, "new_vaccinations", "total_vaccinations")
    joined = country_series(spark, data_dir, "continent").join(vaccinations, ["location", "date"])
    last = (
        running_vaccinations(joined)
        .where(F.col("total_vaccinations").isNotNull())
        .groupBy("location")
        .agg(F.max(F.struct("date", "total_vaccinations", "cumulative_vaccinations")).alias("r"))
    )
    return (
        last.select(
            "location",
            F.col("r.date").alias("as_of"),
            F.col("r.total_vaccinations").alias("reported_doses"),
            F.col("r.cumulative_vaccinations").alias("summed_doses"),
        )
        .withColumn("missing_doses", F.col("reported_doses") - F.col("summed_doses"))
        .withColumn("missing_pct", percent("missing_doses", "reported_doses"))
        .orderBy("location")
    )


def vaccination_worldwide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses given so far per day, and as a percentage of the population, for the world and each
    continent.

    All countries count with the continent and population of their latest day that has both,
    vaccinated or not, so the continents add up to the world on every day.
    """
    latest = country_series(spark, data_dir, "population").where(F.col("population").isNotNull())
    countries = latest.groupBy("location").agg(F.max(F.struct("date", "continent", "population")).alias("r"))
    countries = countries.select("location", F.col("r.continent").alias("region"), "r.population").checkpoint()
    people = {r["region"]: r["n"] for r in countries.groupBy("region").agg(F.sum("population").alias("n")).collect()}
    if not people:
        return spark.createDataFrame([], "region string, date timestamp_ntz, doses long, population double, coverage_pct double")
    people["World"] = sum(people.values())

    daily = (
        country_vaccinations(spark, data_dir)
        .select("location", "date", "new_vaccinations")
        .join(countries, "location")
        .groupBy("date", "region")
        .agg(F.sum("new_vaccinations").alias("doses"))
        .groupBy("date")
        .agg(F.collect_list(F.struct("region", "doses")).alias("given"))
    )
    # Every region has a row on every day: the few continents are a list in the query.
    region = F.explode(F.array(*(F.struct(F.lit(r).alias("region"), F.lit(n).alias("population")) for r, n in people.items())))
    rows = daily.select("date", "given", region.alias("r")).select("date", "r.*", "given")
    own = F.filter("given", lambda g: (F.col("region") == "World") | (g["region"] == F.col("region")))
    today = F.aggregate(own, F.lit(0).cast("long"), lambda total, g: total + F.coalesce(g["doses"], F.lit(0)))
    so_far = F.sum("today").over(Window.partitionBy("region").orderBy("date"))
    return rows.withColumn("today", today).select(
        "region", "date", so_far.alias("doses"), "population", percent(so_far, "population").alias("coverage_pct")
    ).orderBy("region", "date")


def cases_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cases per place without negative corrections.

    A correction is taken off the nearest earlier days that still have cases, so each place's
    sum stays the same; what no earlier day can cover stays where it was reported. A place has
    at most one row per day, so each fits into one task's memory.
    """
    days = case_series(spark, data_dir, "new_cases").withColumnRenamed("new_cases", "reported_cases")

    def correct(place: pd.DataFrame) -> pd.DataFrame:
        place = place.sort_values("date", ignore_index=True)
        cases = place["reported_cases"].tolist()
        open_days: list[int] = []  # earlier days with cases left, the nearest last
        for today, reported in enumerate(cases):
            while cases[today] < 0 and open_days:
                day = open_days[-1]
                taken = min(cases[day], -cases[today])
                cases[day] -= taken
                cases[today] += taken
                if not cases[day]:
                    open_days.pop()
            if reported > 0:
                open_days.append(today)
        return place.assign(corrected_cases=cases)

    schema = "location string, date timestamp_ntz, reported_cases double, corrected_cases double"
    return days.groupBy("location").applyInPandas(correct, schema)
