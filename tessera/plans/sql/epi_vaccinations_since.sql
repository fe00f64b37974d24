-- Vaccination rows of Europe (any case) strictly after 2021-09-01 00:00, repeats once.
SELECT DISTINCT code, continent, location, date, new_vaccinations, total_vaccinations
FROM epi_vaccinations
WHERE lower(continent) = 'europe' AND date > TIMESTAMP '2021-09-01 00:00:00'
