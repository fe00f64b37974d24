"""Typed, de-duplicated epidemic series.

The daily files carry exact repeated rows, numbers stored as text and aggregate
places (World, continents, income groups) beside countries. Every analysis
starts from these readers so that each place-day counts once and every text
number is read the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import text_whole_number
from tessera.sources.tables import read_table

PLACE_DAY = ["location", "date"]


TEXT_NUMBERS = {"total_deaths", "new_deaths", "new_vaccinations", "total_vaccinations"}


def _distinct_days(raw: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per place-day with the requested columns, text numbers read.

    Rows equal in place and day are exact copies, so ``distinct()`` over the
    key and only the columns a job needs removes the repeats: a hash
    aggregate keyed on those columns (no per-column buffers) that reads only
    them from Parquet.
    """
    cols = list(dict.fromkeys([*PLACE_DAY, *columns]))
    days = raw.select(*cols).distinct()
    return days.select(
        *[text_whole_number(c).alias(c) if c in TEXT_NUMBERS else F.col(c) for c in cols]
    )


CASE_COLUMNS = (
    "code",
    "continent",
    "population",
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
)


def case_series(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One row per (location, date) of the daily case file.

    ``columns`` picks the columns beside the key (all by default); deaths are
    read from text into bigint.
    """
    raw = read_table(spark, data_dir, "epi_daily")
    days = _distinct_days(raw, columns or CASE_COLUMNS)
    if not columns:
        days = days.select("code", "continent", "location", "date", *CASE_COLUMNS[2:])
    return days


def country_series(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """:func:`case_series` restricted to countries (non-NULL continent).

    The filter is on a grouping column, so Catalyst applies it below the
    de-duplication, at the scan.
    """
    return case_series(spark, data_dir, "continent", *(columns or CASE_COLUMNS)).where(
        F.col("continent").isNotNull()
    )


def aggregate_series(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """:func:`case_series` restricted to aggregate places (NULL continent)."""
    return case_series(spark, data_dir, "continent", *(columns or CASE_COLUMNS)).where(
        F.col("continent").isNull()
    )


VACCINATION_COLUMNS = ("code", "continent", "new_vaccinations", "total_vaccinations")


def vaccination_series(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One row per (location, date) of the vaccination file, counts as bigint."""
    raw = read_table(spark, data_dir, "epi_vaccinations")
    days = _distinct_days(raw, columns or VACCINATION_COLUMNS)
    if not columns:
        days = days.select("code", "continent", "location", "date", *VACCINATION_COLUMNS[2:])
    return days


def country_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country place-days present in both files, matched on exact place and day.

    Columns: continent (from the case file), location, date, population,
    new_vaccinations, total_cases, total_deaths.
    """
    cases = country_series(spark, data_dir, "population", "total_cases", "total_deaths")
    vacc = vaccination_series(spark, data_dir, "new_vaccinations")
    return cases.join(vacc, PLACE_DAY, "inner")


def running_vaccinations(joined: DataFrame) -> DataFrame:
    """Add ``cumulative_vaccinations``: the running sum per location by date.

    The window keeps the default RANGE frame; dates are unique per location
    after de-duplication. NULL until the first reported value, after which
    NULL days add nothing. A location's series (at most one row per day) is
    the unit of work, so no task holds more than one place's days.
    """
    w = Window.partitionBy("location").orderBy("date")
    return joined.withColumn(
        "cumulative_vaccinations", F.sum("new_vaccinations").over(w).cast("bigint")
    )
