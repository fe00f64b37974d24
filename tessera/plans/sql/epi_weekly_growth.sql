-- Week-over-week change of new cases per place.
WITH cases AS (
    SELECT code, continent, location, date, population, total_cases, new_cases,
           CASE WHEN regexp_full_match(trim(total_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(total_deaths), '^([0-9]+)', 1) AS BIGINT) END AS total_deaths,
           CASE WHEN regexp_full_match(trim(new_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(new_deaths), '^([0-9]+)', 1) AS BIGINT) END AS new_deaths
    FROM (SELECT DISTINCT * FROM epi_daily)
),
weeks AS (
    SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start, SUM(new_cases) AS new_cases
    FROM cases GROUP BY location, week_start
)
SELECT w.location, w.week_start, w.new_cases, p.new_cases AS prior_new_cases,
       (CAST((w.new_cases - p.new_cases) AS DOUBLE) / NULLIF(CAST(p.new_cases AS DOUBLE), 0) * 100) AS growth_pct
FROM weeks w LEFT JOIN weeks p ON p.location = w.location AND p.week_start = w.week_start - INTERVAL 7 DAY
