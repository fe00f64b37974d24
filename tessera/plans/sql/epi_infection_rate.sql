-- Cases as a percentage of population for the place named 'World' (any case).
WITH cases AS (
    SELECT code, continent, location, date, population, total_cases, new_cases,
           CASE WHEN regexp_full_match(trim(total_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(total_deaths), '^([0-9]+)', 1) AS BIGINT) END AS total_deaths,
           CASE WHEN regexp_full_match(trim(new_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(new_deaths), '^([0-9]+)', 1) AS BIGINT) END AS new_deaths
    FROM (SELECT DISTINCT * FROM epi_daily)
)
SELECT location, date, total_cases, population, (sign((CAST(total_cases AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100)) * floor(abs((CAST(total_cases AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100)) * 100 + 0.5) / 100) AS infected_pct
FROM cases
WHERE lower(location) = 'world'
