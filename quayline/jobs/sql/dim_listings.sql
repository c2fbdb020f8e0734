-- Listings dimension: one version per key and arrival.
-- DuckDB check query over the raw feed tables, registered as views by name.
WITH runs_listings AS (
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
      PARTITION BY k, ingested_at
      ORDER BY CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?') THEN TRY_CAST(replace(trim(created_at), 'T', ' ') AS TIMESTAMP) END DESC NULLS LAST, listing_id DESC NULLS LAST, host_id DESC NULLS LAST, property_type DESC NULLS LAST, room_type DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, accommodates DESC NULLS LAST, bedrooms DESC NULLS LAST, bathrooms DESC NULLS LAST, price_per_night DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(listing_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(listing_id) AS BIGINT) END AS k FROM listing_feed) WHERE k IS NOT NULL
  ) WHERE rn = 1
),
states AS (
  SELECT listing_id, host_id, property_type, room_type, city, country, accommodates, bathrooms, bedrooms,
    price_per_night,
    CASE WHEN price_per_night < 100 THEN 'low' WHEN price_per_night < 200 THEN 'medium' ELSE 'high' END
      AS price_per_night_tag,
    created_at, ingested_at, source_file
  FROM runs_listings
)
SELECT listing_id, host_id, property_type, room_type, city, country, accommodates, bathrooms, bedrooms, price_per_night, created_at, ingested_at, source_file, price_per_night_tag, ingested_at AS valid_from,
  lead(ingested_at) OVER (PARTITION BY listing_id ORDER BY ingested_at) AS valid_to
FROM states
