-- Non-NULL raw values the typed schema rejects, per feed and column.
-- DuckDB check query over the raw feed tables, registered as views by name.
SELECT 'booking_feed' AS feed, 'listing_id' AS column_name, listing_id AS raw_value, count(*) AS occurrences
FROM booking_feed WHERE listing_id IS NOT NULL AND (CASE WHEN regexp_full_match(trim(listing_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(listing_id) AS BIGINT) END) IS NULL GROUP BY listing_id
UNION ALL
SELECT 'booking_feed' AS feed, 'booking_date' AS column_name, booking_date AS raw_value, count(*) AS occurrences
FROM booking_feed WHERE booking_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(booking_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(booking_date) AS DATE) END) IS NULL GROUP BY booking_date
UNION ALL
SELECT 'booking_feed' AS feed, 'nights_booked' AS column_name, nights_booked AS raw_value, count(*) AS occurrences
FROM booking_feed WHERE nights_booked IS NOT NULL AND (CASE WHEN regexp_full_match(trim(nights_booked), '[+-]?[0-9]+') THEN TRY_CAST(trim(nights_booked) AS INTEGER) END) IS NULL GROUP BY nights_booked
UNION ALL
SELECT 'booking_feed' AS feed, 'booking_amount' AS column_name, booking_amount AS raw_value, count(*) AS occurrences
FROM booking_feed WHERE booking_amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(booking_amount), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(booking_amount) AS DOUBLE) END) IS NULL GROUP BY booking_amount
UNION ALL
SELECT 'booking_feed' AS feed, 'cleaning_fee' AS column_name, cleaning_fee AS raw_value, count(*) AS occurrences
FROM booking_feed WHERE cleaning_fee IS NOT NULL AND (CASE WHEN regexp_full_match(trim(cleaning_fee), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(cleaning_fee) AS DOUBLE) END) IS NULL GROUP BY cleaning_fee
UNION ALL
SELECT 'booking_feed' AS feed, 'service_fee' AS column_name, service_fee AS raw_value, count(*) AS occurrences
FROM booking_feed WHERE service_fee IS NOT NULL AND (CASE WHEN regexp_full_match(trim(service_fee), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(service_fee) AS DOUBLE) END) IS NULL GROUP BY service_fee
UNION ALL
SELECT 'booking_feed' AS feed, 'created_at' AS column_name, created_at AS raw_value, count(*) AS occurrences
FROM booking_feed WHERE created_at IS NOT NULL AND (CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?') THEN TRY_CAST(replace(trim(created_at), 'T', ' ') AS TIMESTAMP) END) IS NULL GROUP BY created_at
UNION ALL
SELECT 'host_feed' AS feed, 'host_id' AS column_name, host_id AS raw_value, count(*) AS occurrences
FROM host_feed WHERE host_id IS NOT NULL AND (CASE WHEN regexp_full_match(trim(host_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(host_id) AS BIGINT) END) IS NULL GROUP BY host_id
UNION ALL
SELECT 'host_feed' AS feed, 'host_since' AS column_name, host_since AS raw_value, count(*) AS occurrences
FROM host_feed WHERE host_since IS NOT NULL AND (CASE WHEN regexp_full_match(trim(host_since), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(host_since) AS DATE) END) IS NULL GROUP BY host_since
UNION ALL
SELECT 'host_feed' AS feed, 'is_superhost' AS column_name, is_superhost AS raw_value, count(*) AS occurrences
FROM host_feed WHERE is_superhost IS NOT NULL AND (CASE lower(trim(is_superhost)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END) IS NULL GROUP BY is_superhost
UNION ALL
SELECT 'host_feed' AS feed, 'response_rate' AS column_name, response_rate AS raw_value, count(*) AS occurrences
FROM host_feed WHERE response_rate IS NOT NULL AND (CASE WHEN regexp_full_match(trim(response_rate), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(response_rate) AS DOUBLE) END) IS NULL GROUP BY response_rate
UNION ALL
SELECT 'host_feed' AS feed, 'created_at' AS column_name, created_at AS raw_value, count(*) AS occurrences
FROM host_feed WHERE created_at IS NOT NULL AND (CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?') THEN TRY_CAST(replace(trim(created_at), 'T', ' ') AS TIMESTAMP) END) IS NULL GROUP BY created_at
UNION ALL
SELECT 'listing_feed' AS feed, 'listing_id' AS column_name, listing_id AS raw_value, count(*) AS occurrences
FROM listing_feed WHERE listing_id IS NOT NULL AND (CASE WHEN regexp_full_match(trim(listing_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(listing_id) AS BIGINT) END) IS NULL GROUP BY listing_id
UNION ALL
SELECT 'listing_feed' AS feed, 'host_id' AS column_name, host_id AS raw_value, count(*) AS occurrences
FROM listing_feed WHERE host_id IS NOT NULL AND (CASE WHEN regexp_full_match(trim(host_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(host_id) AS BIGINT) END) IS NULL GROUP BY host_id
UNION ALL
SELECT 'listing_feed' AS feed, 'accommodates' AS column_name, accommodates AS raw_value, count(*) AS occurrences
FROM listing_feed WHERE accommodates IS NOT NULL AND (CASE WHEN regexp_full_match(trim(accommodates), '[+-]?[0-9]+') THEN TRY_CAST(trim(accommodates) AS INTEGER) END) IS NULL GROUP BY accommodates
UNION ALL
SELECT 'listing_feed' AS feed, 'bathrooms' AS column_name, bathrooms AS raw_value, count(*) AS occurrences
FROM listing_feed WHERE bathrooms IS NOT NULL AND (CASE WHEN regexp_full_match(trim(bathrooms), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(bathrooms) AS DOUBLE) END) IS NULL GROUP BY bathrooms
UNION ALL
SELECT 'listing_feed' AS feed, 'bedrooms' AS column_name, bedrooms AS raw_value, count(*) AS occurrences
FROM listing_feed WHERE bedrooms IS NOT NULL AND (CASE WHEN regexp_full_match(trim(bedrooms), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(bedrooms) AS DOUBLE) END) IS NULL GROUP BY bedrooms
UNION ALL
SELECT 'listing_feed' AS feed, 'price_per_night' AS column_name, price_per_night AS raw_value, count(*) AS occurrences
FROM listing_feed WHERE price_per_night IS NOT NULL AND (CASE WHEN regexp_full_match(trim(price_per_night), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(price_per_night) AS DOUBLE) END) IS NULL GROUP BY price_per_night
UNION ALL
SELECT 'listing_feed' AS feed, 'created_at' AS column_name, created_at AS raw_value, count(*) AS occurrences
FROM listing_feed WHERE created_at IS NOT NULL AND (CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?') THEN TRY_CAST(replace(trim(created_at), 'T', ' ') AS TIMESTAMP) END) IS NULL GROUP BY created_at
