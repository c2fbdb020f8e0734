-- Raw rows landed more than once with every column identical.
-- DuckDB check query over the raw feed tables, registered as views by name.
SELECT 'booking_feed' AS feed, booking_id AS key_text, ingested_at, source_file, count(*) AS copies
FROM booking_feed GROUP BY booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, ingested_at, source_file, _rescued_data HAVING count(*) > 1
UNION ALL
SELECT 'host_feed' AS feed, host_id AS key_text, ingested_at, source_file, count(*) AS copies
FROM host_feed GROUP BY host_id, host_name, host_since, is_superhost, response_rate, created_at, ingested_at, source_file, _rescued_data HAVING count(*) > 1
UNION ALL
SELECT 'listing_feed' AS feed, listing_id AS key_text, ingested_at, source_file, count(*) AS copies
FROM listing_feed GROUP BY listing_id, host_id, property_type, room_type, city, country, accommodates, bedrooms, bathrooms, price_per_night, created_at, ingested_at, source_file, _rescued_data HAVING count(*) > 1
