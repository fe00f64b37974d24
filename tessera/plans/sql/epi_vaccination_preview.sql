-- First 1000 joined country rows by place and day.
WITH cases AS (
    SELECT code, continent, location, date, population, total_cases, new_cases,
           CASE WHEN regexp_full_match(trim(total_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(total_deaths), '^([0-9]+)', 1) AS BIGINT) END AS total_deaths,
           CASE WHEN regexp_full_match(trim(new_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(new_deaths), '^([0-9]+)', 1) AS BIGINT) END AS new_deaths
    FROM (SELECT DISTINCT * FROM epi_daily)
), vacc AS (
    SELECT code, continent, location, date,
           CASE WHEN regexp_full_match(trim(new_vaccinations), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(new_vaccinations), '^([0-9]+)', 1) AS BIGINT) END AS new_vaccinations
    FROM (SELECT DISTINCT * FROM epi_vaccinations)
), joined AS (
    SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations,
           c.total_cases, c.total_deaths
    FROM cases c JOIN vacc v ON c.location = v.location AND c.date = v.date
    WHERE c.continent IS NOT NULL
)
SELECT continent, location, date, population, new_vaccinations
FROM joined
ORDER BY location, date
LIMIT 1000
