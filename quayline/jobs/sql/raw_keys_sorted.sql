-- Raw listing keys with their lexical position, NULL first.
-- DuckDB check query over the raw feed tables, registered as views by name.
SELECT listing_id, rank() OVER (ORDER BY listing_id ASC NULLS FIRST) AS position, ingested_at
FROM listing_feed
