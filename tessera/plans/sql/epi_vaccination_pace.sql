-- Days between 10% and 50% of the population vaccinated, per country.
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
), joined AS (
    SELECT c.location, c.date, c.population, v.total_vaccinations,
           SUM(v.new_vaccinations) OVER (PARTITION BY c.location ORDER BY c.date)::BIGINT AS doses
    FROM cases c JOIN vacc v ON c.location = v.location AND c.date = v.date
), reached AS (
    SELECT location,
           MIN(date) FILTER (WHERE population <> 0 AND doses * 100 >= 10 * population) AS reached_10,
           MIN(date) FILTER (WHERE population <> 0 AND doses * 100 >= 50 * population) AS reached_50
    FROM joined GROUP BY location
)
SELECT location, reached_10, reached_50,
       date_diff('day', reached_10, reached_50)::INT AS days_10_to_50
FROM (SELECT DISTINCT location FROM cases) LEFT JOIN reached USING (location)
