-- Typed case table: place-days whose rows are all copies and whose text numbers read.
WITH per_key AS (
    SELECT location, date, COUNT(DISTINCT (code, continent, population, total_cases, new_cases,
                                           total_deaths, new_deaths)) AS versions
    FROM epi_daily GROUP BY location, date
),
cases AS (
    SELECT code, continent, location, date, population, total_cases, new_cases,
           CASE WHEN regexp_full_match(trim(total_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(total_deaths), '^([0-9]+)', 1) AS BIGINT) END AS total_deaths,
           CASE WHEN regexp_full_match(trim(new_deaths), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(new_deaths), '^([0-9]+)', 1) AS BIGINT) END AS new_deaths
    FROM (SELECT DISTINCT * FROM epi_daily)
)
SELECT c.code, c.continent, c.location, c.date, c.population, c.total_cases, c.new_cases,
       c.total_deaths, c.new_deaths
FROM cases c JOIN per_key k ON k.location = c.location AND k.date = c.date
JOIN (SELECT DISTINCT * FROM epi_daily) r ON r.location = c.location AND r.date = c.date
WHERE k.versions = 1
  AND (r.total_deaths IS NULL OR trim(r.total_deaths) = '' OR c.total_deaths IS NOT NULL)
  AND (r.new_deaths IS NULL OR trim(r.new_deaths) = '' OR c.new_deaths IS NOT NULL)
