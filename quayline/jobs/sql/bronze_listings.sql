-- Typed listings rows, one per feed row, nothing deduplicated.
-- DuckDB check query over the raw feed tables, registered as views by name.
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
  ingested_at, source_file
FROM listing_feed
