-- Raw key texts sent more than once per feed.
-- DuckDB check query over the raw feed tables, registered as views by name.
SELECT 'booking_feed' AS feed, booking_id AS key_text, count(*) AS occurrences, count(DISTINCT ingested_at) AS loads
FROM booking_feed WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1
UNION ALL
SELECT 'listing_feed', listing_id, count(*), count(DISTINCT ingested_at)
FROM listing_feed WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING count(*) > 1
UNION ALL
SELECT 'host_feed', host_id, count(*), count(DISTINCT ingested_at)
FROM host_feed WHERE host_id IS NOT NULL GROUP BY host_id HAVING count(*) > 1
