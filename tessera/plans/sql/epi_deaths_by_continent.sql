-- Highest cumulative deaths of any single country per continent.
WITH cases AS (
    SELECT code, continent, location, date, population, total_cases, new_cases,
           CASE WHEN regexp_full_match(trim(total_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(total_deaths), '^([0-9]+)', 1) AS BIGINT) END AS total_deaths,
           CASE WHEN regexp_full_match(trim(new_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(new_deaths), '^([0-9]+)', 1) AS BIGINT) END AS new_deaths
    FROM (SELECT DISTINCT * FROM epi_daily)
)
SELECT continent, MAX(total_deaths) AS death_count
FROM cases WHERE continent IS NOT NULL
GROUP BY continent
