-- Reported doses against summed doses on the last day with a reported total.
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
)
SELECT location, date AS as_of, total_vaccinations AS reported_doses, doses AS summed_doses,
       total_vaccinations - doses AS missing_doses,
       (total_vaccinations - doses) / nullif(total_vaccinations, 0)::DOUBLE * 100 AS missing_pct
FROM joined WHERE total_vaccinations IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location ORDER BY date DESC) = 1
