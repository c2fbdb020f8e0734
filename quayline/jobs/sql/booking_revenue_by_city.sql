-- Monthly bookings, nights and total amount per city, cancelled excluded.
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
)
SELECT l.city, CAST(date_trunc('month', b.booking_date) AS DATE) AS month, count(*) AS bookings,
  CAST(sum(b.nights_booked) AS BIGINT) AS nights, round(sum(b.total_amount), 2) AS total_amount
FROM silver_bookings b LEFT JOIN silver_listings l ON b.listing_id = l.listing_id
WHERE lower(trim(b.booking_status)) IS NULL OR lower(trim(b.booking_status)) <> 'cancelled'
GROUP BY 1, 2
