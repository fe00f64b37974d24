-- Every day from a country's first to its last row, with the latest known values.
WITH cases AS (
    SELECT DISTINCT continent, location, date, population, total_cases, new_cases,
           TRY_CAST(nullif(trim(total_deaths), '') AS DOUBLE)::BIGINT AS total_deaths,
           TRY_CAST(nullif(trim(new_deaths), '') AS DOUBLE)::BIGINT AS new_deaths
    FROM epi_daily WHERE continent IS NOT NULL
), vacc AS (
    SELECT DISTINCT location, date,
           TRY_CAST(nullif(trim(new_vaccinations), '') AS DOUBLE)::BIGINT AS new_vaccinations,
           TRY_CAST(nullif(trim(total_vaccinations), '') AS DOUBLE)::BIGINT AS total_vaccinations
    FROM epi_vaccinations
), days AS (
    SELECT location, unnest(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS date
    FROM cases GROUP BY location
)
SELECT d.location, d.date,
       EXISTS (SELECT 1 FROM cases c WHERE c.location = d.location AND c.date = d.date) AS reported,
       a.continent, b.population, c.total_cases, e.total_deaths, f.total_vaccinations
FROM days d
ASOF LEFT JOIN (SELECT * FROM cases WHERE continent IS NOT NULL) a
    ON d.location = a.location AND d.date >= a.date
ASOF LEFT JOIN (SELECT * FROM cases WHERE population IS NOT NULL) b
    ON d.location = b.location AND d.date >= b.date
ASOF LEFT JOIN (SELECT * FROM cases WHERE total_cases IS NOT NULL) c
    ON d.location = c.location AND d.date >= c.date
ASOF LEFT JOIN (SELECT * FROM cases WHERE total_deaths IS NOT NULL) e
    ON d.location = e.location AND d.date >= e.date
ASOF LEFT JOIN (SELECT * FROM vacc WHERE total_vaccinations IS NOT NULL) f
    ON d.location = f.location AND d.date >= f.date
