-- Peak cases and peak share infected per (place, population), aggregates included.
SELECT location, population, MAX(total_cases) AS peak_cases,
       (sign((CAST(MAX(total_cases) AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100)) * floor(abs((CAST(MAX(total_cases) AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100)) * 100 + 0.5) / 100) AS infected_pct
FROM epi_daily
GROUP BY location, population
