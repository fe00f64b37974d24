-- Doses so far and coverage per day of the world and each continent.
WITH countries AS (
    SELECT location, arg_max(continent, date) AS continent, arg_max(population, date) AS population
    FROM epi_daily WHERE continent IS NOT NULL AND population IS NOT NULL GROUP BY location
), joined AS (
    SELECT DISTINCT v.location, v.date,
           CASE WHEN regexp_full_match(trim(new_vaccinations), '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(trim(new_vaccinations), '^([0-9]+)', 1) AS BIGINT) END AS doses
    FROM epi_vaccinations v JOIN epi_daily d ON d.location = v.location AND d.date = v.date
    WHERE d.continent IS NOT NULL AND v.location IN (SELECT location FROM countries)
), members AS (
    SELECT continent AS region, location, population FROM countries
    UNION ALL SELECT 'World', location, population FROM countries
), regions AS (SELECT region, SUM(population) AS population FROM members GROUP BY region),
dates AS (SELECT DISTINCT date FROM joined),
given AS (
    SELECT m.region, j.date, SUM(COALESCE(j.doses, 0)) AS doses FROM joined j JOIN members m USING (location) GROUP BY ALL
), running AS (
    SELECT region, date, population, SUM(COALESCE(doses, 0)) OVER (PARTITION BY region ORDER BY date) AS doses
    FROM regions CROSS JOIN dates LEFT JOIN given USING (region, date)
)
SELECT region, date, doses::BIGINT AS doses, population, doses::DOUBLE / NULLIF(population, 0) * 100 AS coverage_pct
FROM running
