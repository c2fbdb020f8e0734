-- Raw rows without a usable key, per feed.
-- DuckDB check query over the raw feed tables, registered as views by name.
SELECT 'booking_feed' AS feed, booking_id AS raw_key, ingested_at, source_file FROM booking_feed WHERE booking_id IS NULL
UNION ALL
SELECT 'listing_feed', listing_id, ingested_at, source_file FROM listing_feed WHERE CASE WHEN regexp_full_match(trim(listing_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(listing_id) AS BIGINT) END IS NULL
UNION ALL
SELECT 'host_feed', host_id, ingested_at, source_file FROM host_feed WHERE CASE WHEN regexp_full_match(trim(host_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(host_id) AS BIGINT) END IS NULL
