-- Data-quality report per place of the raw case file.
WITH days AS (
    SELECT location, date, COUNT(*) AS copies,
           ANY_VALUE(new_cases) AS new_cases, ANY_VALUE(total_cases) AS total_cases,
           ANY_VALUE(total_deaths) AS total_deaths, ANY_VALUE(new_deaths) AS new_deaths
    FROM epi_daily GROUP BY location, date
),
flagged AS (
    SELECT *,
           total_cases < LAST_VALUE(total_cases IGNORE NULLS) OVER (
               PARTITION BY location ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS decrease
    FROM days
)
SELECT location,
       CAST(SUM(copies) AS BIGINT) AS rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeated_rows,
       CAST(date_diff('day', CAST(MIN(date) AS DATE), CAST(MAX(date) AS DATE)) + 1 - COUNT(*) AS BIGINT)
           AS missing_days,
       CAST(COUNT(*) FILTER (WHERE new_cases < 0) AS BIGINT) AS negative_new_cases,
       CAST(COUNT(*) FILTER (WHERE decrease) AS BIGINT) AS total_decreases,
       CAST(COUNT(*) FILTER (WHERE trim(total_deaths) = '' OR trim(new_deaths) = '') AS BIGINT) AS blank_text
FROM flagged
GROUP BY location
