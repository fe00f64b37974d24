-- New deaths and cases per day summed over countries, and deaths as a percentage of cases.
WITH cases AS (
    SELECT code, continent, location, date, population, total_cases, new_cases,
           CASE WHEN regexp_full_match(trim(total_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(total_deaths), '^([0-9]+)', 1) AS BIGINT) END AS total_deaths,
           CASE WHEN regexp_full_match(trim(new_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(new_deaths), '^([0-9]+)', 1) AS BIGINT) END AS new_deaths
    FROM (SELECT DISTINCT * FROM epi_daily)
)
SELECT date, CAST(SUM(new_deaths) AS BIGINT) AS new_deaths, SUM(new_cases) AS new_cases,
       (CAST(SUM(new_deaths) AS DOUBLE) / NULLIF(CAST(SUM(new_cases) AS DOUBLE), 0) * 100) AS death_pct
FROM cases WHERE continent IS NOT NULL
GROUP BY date
