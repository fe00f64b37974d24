-- First day with cases, first day with deaths and the days between, per place.
WITH cases AS (
    SELECT code, continent, location, date, population, total_cases, new_cases,
           CASE WHEN regexp_full_match(trim(total_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(total_deaths), '^([0-9]+)', 1) AS BIGINT) END AS total_deaths,
           CASE WHEN regexp_full_match(trim(new_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(new_deaths), '^([0-9]+)', 1) AS BIGINT) END AS new_deaths
    FROM (SELECT DISTINCT * FROM epi_daily)
),
firsts AS (
    SELECT location,
           MIN(CASE WHEN total_cases > 0 THEN date END) AS first_case,
           MIN(CASE WHEN total_deaths > 0 THEN date END) AS first_death
    FROM cases GROUP BY location
)
SELECT location, first_case, first_death,
       CAST(date_diff('day', CAST(first_case AS DATE), CAST(first_death AS DATE)) AS INTEGER)
           AS days_to_first_death
FROM firsts
