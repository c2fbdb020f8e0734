-- The sixteen not-NULL and unique key tests with failure counts.
-- DuckDB check query over the raw feed tables, registered as views by name.
WITH stg_bookings AS (
  SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, ingested_at, source_file FROM (
    SELECT booking_id AS booking_id,
    CASE WHEN regexp_full_match(trim(listing_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(listing_id) AS BIGINT) END AS listing_id,
    CASE WHEN regexp_full_match(trim(booking_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(booking_date) AS DATE) END AS booking_date,
    CASE WHEN regexp_full_match(trim(nights_booked), '[+-]?[0-9]+') THEN TRY_CAST(trim(nights_booked) AS INTEGER) END AS nights_booked,
    CASE WHEN regexp_full_match(trim(booking_amount), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(booking_amount) AS DOUBLE) END AS booking_amount,
    CASE WHEN regexp_full_match(trim(cleaning_fee), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(cleaning_fee) AS DOUBLE) END AS cleaning_fee,
    CASE WHEN regexp_full_match(trim(service_fee), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(service_fee) AS DOUBLE) END AS service_fee,
    booking_status AS booking_status,
    CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?') THEN TRY_CAST(replace(trim(created_at), 'T', ' ') AS TIMESTAMP) END AS created_at,
    ingested_at, source_file,
    row_number() OVER (
      PARTITION BY k, CASE WHEN k IS NULL THEN ingested_at END
      ORDER BY ingested_at DESC, CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?') THEN TRY_CAST(replace(trim(created_at), 'T', ' ') AS TIMESTAMP) END DESC NULLS LAST, booking_id DESC NULLS LAST, listing_id DESC NULLS LAST, booking_date DESC NULLS LAST, nights_booked DESC NULLS LAST, booking_amount DESC NULLS LAST, cleaning_fee DESC NULLS LAST, service_fee DESC NULLS LAST, booking_status DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
    FROM (SELECT *, booking_id AS k FROM booking_feed)
  ) WHERE rn = 1
),
stg_listings AS (
  SELECT listing_id, host_id, property_type, room_type, city, country, accommodates, bathrooms, bedrooms, price_per_night, created_at, ingested_at, source_file FROM (
    SELECT CASE WHEN regexp_full_match(trim(listing_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(listing_id) AS BIGINT) END AS listing_id,
    CASE WHEN regexp_full_match(trim(host_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(host_id) AS BIGINT) END AS host_id,
    property_type AS property_type,
    room_type AS room_type,
    city AS city,
    country AS country,
    CASE WHEN regexp_full_match(trim(accommodates), '[+-]?[0-9]+') THEN TRY_CAST(trim(accommodates) AS INTEGER) END AS accommodates,
    CASE WHEN regexp_full_match(trim(bathrooms), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(bathrooms) AS DOUBLE) END AS bathrooms,
    CASE WHEN regexp_full_match(trim(bedrooms), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(bedrooms) AS DOUBLE) END AS bedrooms,
    CASE WHEN regexp_full_match(trim(price_per_night), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(price_per_night) AS DOUBLE) END AS price_per_night,
    CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?') THEN TRY_CAST(replace(trim(created_at), 'T', ' ') AS TIMESTAMP) END AS created_at,
    ingested_at, source_file,
    row_number() OVER (
      PARTITION BY k, CASE WHEN k IS NULL THEN ingested_at END
      ORDER BY ingested_at DESC, CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?') THEN TRY_CAST(replace(trim(created_at), 'T', ' ') AS TIMESTAMP) END DESC NULLS LAST, listing_id DESC NULLS LAST, host_id DESC NULLS LAST, property_type DESC NULLS LAST, room_type DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, accommodates DESC NULLS LAST, bedrooms DESC NULLS LAST, bathrooms DESC NULLS LAST, price_per_night DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(listing_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(listing_id) AS BIGINT) END AS k FROM listing_feed)
  ) WHERE rn = 1
),
stg_hosts AS (
  SELECT host_id, host_name, host_since, is_superhost, response_rate, created_at, ingested_at, source_file FROM (
    SELECT CASE WHEN regexp_full_match(trim(host_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(host_id) AS BIGINT) END AS host_id,
    host_name AS host_name,
    CASE WHEN regexp_full_match(trim(host_since), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(host_since) AS DATE) END AS host_since,
    CASE lower(trim(is_superhost)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_superhost,
    CASE WHEN regexp_full_match(trim(response_rate), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(response_rate) AS DOUBLE) END AS response_rate,
    CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?') THEN TRY_CAST(replace(trim(created_at), 'T', ' ') AS TIMESTAMP) END AS created_at,
    ingested_at, source_file,
    row_number() OVER (
      PARTITION BY k, CASE WHEN k IS NULL THEN ingested_at END
      ORDER BY ingested_at DESC, CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?') THEN TRY_CAST(replace(trim(created_at), 'T', ' ') AS TIMESTAMP) END DESC NULLS LAST, host_id DESC NULLS LAST, host_name DESC NULLS LAST, host_since DESC NULLS LAST, is_superhost DESC NULLS LAST, response_rate DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(host_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(host_id) AS BIGINT) END AS k FROM host_feed)
  ) WHERE rn = 1
),
silver_bookings AS (
  SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee,
    round(CAST(nights_booked AS DOUBLE) * CAST(booking_amount AS DOUBLE), 2) AS total_amount,
    booking_status, created_at, ingested_at, source_file
  FROM stg_bookings
),
silver_listings AS (
  SELECT listing_id, host_id, property_type, room_type, city, country, accommodates, bathrooms, bedrooms,
    price_per_night,
    CASE WHEN price_per_night < 100 THEN 'low' WHEN price_per_night < 200 THEN 'medium' ELSE 'high' END
      AS price_per_night_tag,
    created_at, ingested_at, source_file
  FROM stg_listings
),
silver_hosts AS (
  SELECT host_id, replace(host_name, ' ', '_') AS host_name, host_since, is_superhost, response_rate,
    CASE WHEN response_rate > 95 THEN 'very_good' WHEN response_rate > 80 THEN 'good'
         WHEN response_rate > 60 THEN 'fair' ELSE 'poor' END AS response_rate_tag,
    created_at, ingested_at, source_file
  FROM stg_hosts
),
gold_fact_bookings AS (
  SELECT b.booking_id FROM silver_bookings b LEFT JOIN silver_listings l ON b.listing_id = l.listing_id
),
obt AS (
  SELECT b.booking_id FROM silver_bookings b
  LEFT JOIN silver_listings l ON b.listing_id = l.listing_id
  LEFT JOIN silver_hosts h ON l.host_id = h.host_id
)
SELECT 'not_null_stg_bookings_booking_id' AS test_name, 'stg_bookings' AS model, 'booking_id' AS column_name, count(*) FILTER (WHERE booking_id IS NULL) AS failures FROM stg_bookings
UNION ALL
SELECT 'unique_stg_bookings_booking_id', 'stg_bookings', 'booking_id', (SELECT count(*) FROM (SELECT booking_id FROM stg_bookings WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1))
UNION ALL
SELECT 'not_null_stg_listings_listing_id' AS test_name, 'stg_listings' AS model, 'listing_id' AS column_name, count(*) FILTER (WHERE listing_id IS NULL) AS failures FROM stg_listings
UNION ALL
SELECT 'unique_stg_listings_listing_id', 'stg_listings', 'listing_id', (SELECT count(*) FROM (SELECT listing_id FROM stg_listings WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING count(*) > 1))
UNION ALL
SELECT 'not_null_stg_hosts_host_id' AS test_name, 'stg_hosts' AS model, 'host_id' AS column_name, count(*) FILTER (WHERE host_id IS NULL) AS failures FROM stg_hosts
UNION ALL
SELECT 'unique_stg_hosts_host_id', 'stg_hosts', 'host_id', (SELECT count(*) FROM (SELECT host_id FROM stg_hosts WHERE host_id IS NOT NULL GROUP BY host_id HAVING count(*) > 1))
UNION ALL
SELECT 'not_null_silver_bookings_booking_id' AS test_name, 'silver_bookings' AS model, 'booking_id' AS column_name, count(*) FILTER (WHERE booking_id IS NULL) AS failures FROM silver_bookings
UNION ALL
SELECT 'unique_silver_bookings_booking_id', 'silver_bookings', 'booking_id', (SELECT count(*) FROM (SELECT booking_id FROM silver_bookings WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1))
UNION ALL
SELECT 'not_null_silver_listings_listing_id' AS test_name, 'silver_listings' AS model, 'listing_id' AS column_name, count(*) FILTER (WHERE listing_id IS NULL) AS failures FROM silver_listings
UNION ALL
SELECT 'unique_silver_listings_listing_id', 'silver_listings', 'listing_id', (SELECT count(*) FROM (SELECT listing_id FROM silver_listings WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING count(*) > 1))
UNION ALL
SELECT 'not_null_silver_hosts_host_id' AS test_name, 'silver_hosts' AS model, 'host_id' AS column_name, count(*) FILTER (WHERE host_id IS NULL) AS failures FROM silver_hosts
UNION ALL
SELECT 'unique_silver_hosts_host_id', 'silver_hosts', 'host_id', (SELECT count(*) FROM (SELECT host_id FROM silver_hosts WHERE host_id IS NOT NULL GROUP BY host_id HAVING count(*) > 1))
UNION ALL
SELECT 'not_null_gold_fact_bookings_booking_id' AS test_name, 'gold_fact_bookings' AS model, 'booking_id' AS column_name, count(*) FILTER (WHERE booking_id IS NULL) AS failures FROM gold_fact_bookings
UNION ALL
SELECT 'unique_gold_fact_bookings_booking_id', 'gold_fact_bookings', 'booking_id', (SELECT count(*) FROM (SELECT booking_id FROM gold_fact_bookings WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1))
UNION ALL
SELECT 'not_null_obt_booking_id' AS test_name, 'obt' AS model, 'booking_id' AS column_name, count(*) FILTER (WHERE booking_id IS NULL) AS failures FROM obt
UNION ALL
SELECT 'unique_obt_booking_id', 'obt', 'booking_id', (SELECT count(*) FROM (SELECT booking_id FROM obt WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1))
