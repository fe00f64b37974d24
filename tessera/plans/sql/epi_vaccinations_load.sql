-- Typed vaccination table: place-days whose rows are all copies and whose text numbers read.
WITH per_key AS (
    SELECT location, date, COUNT(DISTINCT (code, continent, new_vaccinations, total_vaccinations)) AS versions
    FROM epi_vaccinations GROUP BY location, date
),
r AS (SELECT DISTINCT * FROM epi_vaccinations)
SELECT r.code, r.continent, r.location, r.date,
       CASE WHEN regexp_full_match(trim(r.new_vaccinations), '[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(trim(r.new_vaccinations), '^([0-9]+)', 1) AS BIGINT) END AS new_vaccinations,
       CASE WHEN regexp_full_match(trim(r.total_vaccinations), '[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(trim(r.total_vaccinations), '^([0-9]+)', 1) AS BIGINT) END AS total_vaccinations
FROM r JOIN per_key k ON k.location = r.location AND k.date = r.date
WHERE k.versions = 1
  AND (r.new_vaccinations IS NULL OR trim(r.new_vaccinations) = '' OR CASE WHEN regexp_full_match(trim(r.new_vaccinations), '[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(trim(r.new_vaccinations), '^([0-9]+)', 1) AS BIGINT) END IS NOT NULL)
  AND (r.total_vaccinations IS NULL OR trim(r.total_vaccinations) = '' OR CASE WHEN regexp_full_match(trim(r.total_vaccinations), '[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(trim(r.total_vaccinations), '^([0-9]+)', 1) AS BIGINT) END IS NOT NULL)
