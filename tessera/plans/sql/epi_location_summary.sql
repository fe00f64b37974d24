-- Count, min, max, average and sum of daily new cases per place.
WITH cases AS (
    SELECT code, continent, location, date, population, total_cases, new_cases,
           CASE WHEN regexp_full_match(trim(total_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(total_deaths), '^([0-9]+)', 1) AS BIGINT) END AS total_deaths,
           CASE WHEN regexp_full_match(trim(new_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(new_deaths), '^([0-9]+)', 1) AS BIGINT) END AS new_deaths
    FROM (SELECT DISTINCT * FROM epi_daily)
)
SELECT location, COUNT(*) AS days, MIN(new_cases) AS min_new, MAX(new_cases) AS max_new,
       AVG(new_cases) AS avg_new, SUM(new_cases) AS sum_new
FROM cases
GROUP BY location
