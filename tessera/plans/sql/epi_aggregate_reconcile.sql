-- Each continent's aggregate row beside the sum of its countries, per day.
WITH cases AS (
    SELECT code, continent, location, date, population, total_cases, new_cases,
           CASE WHEN regexp_full_match(trim(total_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(total_deaths), '^([0-9]+)', 1) AS BIGINT) END AS total_deaths,
           CASE WHEN regexp_full_match(trim(new_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(new_deaths), '^([0-9]+)', 1) AS BIGINT) END AS new_deaths
    FROM (SELECT DISTINCT * FROM epi_daily)
),
countries AS (
    SELECT continent, date, SUM(new_cases) AS country_new_cases
    FROM cases WHERE continent IS NOT NULL GROUP BY continent, date
),
aggregates AS (
    SELECT location AS continent, date, new_cases AS aggregate_new_cases
    FROM cases
    WHERE continent IS NULL
      AND location IN (SELECT continent FROM cases WHERE continent IS NOT NULL)
)
SELECT COALESCE(c.continent, a.continent) AS continent, COALESCE(c.date, a.date) AS date,
       c.country_new_cases, a.aggregate_new_cases,
       a.aggregate_new_cases - c.country_new_cases AS difference
FROM countries c FULL OUTER JOIN aggregates a ON c.continent = a.continent AND c.date = a.date
