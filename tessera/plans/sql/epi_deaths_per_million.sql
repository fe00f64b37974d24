-- Peak cumulative deaths per million inhabitants, per country.
WITH cases AS (
    SELECT code, continent, location, date, population, total_cases, new_cases,
           CASE WHEN regexp_full_match(trim(total_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(total_deaths), '^([0-9]+)', 1) AS BIGINT) END AS total_deaths,
           CASE WHEN regexp_full_match(trim(new_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(new_deaths), '^([0-9]+)', 1) AS BIGINT) END AS new_deaths
    FROM (SELECT DISTINCT * FROM epi_daily)
),
peaks AS (
    SELECT continent, location, MAX(total_deaths) AS death_count, MAX(population) AS population
    FROM cases WHERE continent IS NOT NULL GROUP BY continent, location
)
SELECT continent, location, death_count, population,
       CAST(death_count AS DOUBLE) / NULLIF(population, 0) * 1000000.0 AS deaths_per_million
FROM peaks
