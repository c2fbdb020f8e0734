-- Raw city spellings with their trimmed upper-case form.
-- DuckDB check query over the raw feed tables, registered as views by name.
SELECT city AS raw_city, upper(trim(city)) AS normalized, count(*) AS rows
FROM listing_feed WHERE city IS NOT NULL GROUP BY city
