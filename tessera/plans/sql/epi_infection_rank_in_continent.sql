-- Rank of each country's peak share infected within its continent (RANK, NULLs last).
WITH cases AS (
    SELECT code, continent, location, date, population, total_cases, new_cases,
           CASE WHEN regexp_full_match(trim(total_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(total_deaths), '^([0-9]+)', 1) AS BIGINT) END AS total_deaths,
           CASE WHEN regexp_full_match(trim(new_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(new_deaths), '^([0-9]+)', 1) AS BIGINT) END AS new_deaths
    FROM (SELECT DISTINCT * FROM epi_daily)
),
shares AS (
    SELECT continent, location, (sign((CAST(MAX(total_cases) AS DOUBLE) / NULLIF(CAST(MAX(population) AS DOUBLE), 0) * 100)) * floor(abs((CAST(MAX(total_cases) AS DOUBLE) / NULLIF(CAST(MAX(population) AS DOUBLE), 0) * 100)) * 100 + 0.5) / 100) AS infected_pct
    FROM cases WHERE continent IS NOT NULL
    GROUP BY continent, location
)
SELECT continent, location, infected_pct,
       CAST(RANK() OVER (PARTITION BY continent ORDER BY infected_pct DESC NULLS LAST) AS INTEGER)
           AS rank_in_continent
FROM shares
