-- Problems in the host and listing histories (none when correct).
-- DuckDB check query over the raw feed tables, registered as views by name.
WITH stg_hosts AS (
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
silver_hosts AS (
  SELECT host_id, replace(host_name, ' ', '_') AS host_name, host_since, is_superhost, response_rate,
    CASE WHEN response_rate > 95 THEN 'very_good' WHEN response_rate > 80 THEN 'good'
         WHEN response_rate > 60 THEN 'fair' ELSE 'poor' END AS response_rate_tag,
    created_at, ingested_at, source_file
  FROM stg_hosts
),
silver_listings AS (
  SELECT listing_id, host_id, property_type, room_type, city, country, accommodates, bathrooms, bedrooms,
    price_per_night,
    CASE WHEN price_per_night < 100 THEN 'low' WHEN price_per_night < 200 THEN 'medium' ELSE 'high' END
      AS price_per_night_tag,
    created_at, ingested_at, source_file
  FROM stg_listings
),
runs_hosts AS (
  SELECT host_id, host_name, host_since, is_superhost, response_rate, created_at, ingested_at, source_file FROM (
    SELECT CASE WHEN regexp_full_match(trim(host_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(host_id) AS BIGINT) END AS host_id,
    host_name AS host_name,
    CASE WHEN regexp_full_match(trim(host_since), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(host_since) AS DATE) END AS host_since,
    CASE lower(trim(is_superhost)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_superhost,
    CASE WHEN regexp_full_match(trim(response_rate), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(response_rate) AS DOUBLE) END AS response_rate,
    CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?') THEN TRY_CAST(replace(trim(created_at), 'T', ' ') AS TIMESTAMP) END AS created_at,
    ingested_at, source_file,
    row_number() OVER (
      PARTITION BY k, ingested_at
      ORDER BY CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?') THEN TRY_CAST(replace(trim(created_at), 'T', ' ') AS TIMESTAMP) END DESC NULLS LAST, host_id DESC NULLS LAST, host_name DESC NULLS LAST, host_since DESC NULLS LAST, is_superhost DESC NULLS LAST, response_rate DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(host_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(host_id) AS BIGINT) END AS k FROM host_feed) WHERE k IS NOT NULL
  ) WHERE rn = 1
),
h_states AS (
  SELECT host_id, replace(host_name, ' ', '_') AS host_name, host_since, is_superhost, response_rate,
    CASE WHEN response_rate > 95 THEN 'very_good' WHEN response_rate > 80 THEN 'good'
         WHEN response_rate > 60 THEN 'fair' ELSE 'poor' END AS response_rate_tag,
    created_at, ingested_at, source_file
  FROM runs_hosts
),
h_marked AS (
  SELECT *, lag(row(host_name, is_superhost, response_rate, response_rate_tag)) OVER (PARTITION BY host_id ORDER BY ingested_at) AS prev
  FROM h_states
),
h_versions AS (
  SELECT * FROM h_marked WHERE prev IS NULL OR prev IS DISTINCT FROM row(host_name, is_superhost, response_rate, response_rate_tag)
),
h_snapshot AS (
  SELECT host_id, host_name, host_since, is_superhost, response_rate, response_rate_tag, created_at, ingested_at, source_file, ingested_at AS valid_from,
    lead(ingested_at) OVER (PARTITION BY host_id ORDER BY ingested_at) AS valid_to
  FROM h_versions
),
runs_listings AS (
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
l_states AS (
  SELECT listing_id, host_id, property_type, room_type, city, country, accommodates, bathrooms, bedrooms,
    price_per_night,
    CASE WHEN price_per_night < 100 THEN 'low' WHEN price_per_night < 200 THEN 'medium' ELSE 'high' END
      AS price_per_night_tag,
    created_at, ingested_at, source_file
  FROM runs_listings
),
l_marked AS (
  SELECT *, lag(row(price_per_night, price_per_night_tag, room_type, bedrooms, bathrooms, accommodates, city, country)) OVER (PARTITION BY listing_id ORDER BY ingested_at) AS prev
  FROM l_states
),
l_versions AS (
  SELECT * FROM l_marked WHERE prev IS NULL OR prev IS DISTINCT FROM row(price_per_night, price_per_night_tag, room_type, bedrooms, bathrooms, accommodates, city, country)
),
l_snapshot AS (
  SELECT listing_id, host_id, property_type, room_type, city, country, accommodates, bathrooms, bedrooms, price_per_night, price_per_night_tag, created_at, ingested_at, source_file, ingested_at AS valid_from,
    lead(ingested_at) OVER (PARTITION BY listing_id ORDER BY ingested_at) AS valid_to
  FROM l_versions
),
hosts_checked AS (
  SELECT host_id AS key_id, count(*) AS versions,
    count(*) FILTER (WHERE valid_to IS NULL) AS open_n,
    count(*) FILTER (WHERE prev_open OR prev_to > valid_from) AS n_overlap,
    count(*) FILTER (WHERE valid_to IS NOT NULL AND (next_from IS NULL OR valid_to < next_from)) AS n_gap,
    count(*) FILTER (WHERE valid_to IS NOT NULL AND valid_to <= valid_from) AS n_empty
  FROM (
    SELECT *, lead(valid_from) OVER w AS next_from, lag(valid_to) OVER w AS prev_to,
      lag(valid_to IS NULL) OVER w AS prev_open
    FROM h_snapshot WINDOW w AS (PARTITION BY host_id ORDER BY valid_from, valid_to NULLS LAST)
  ) GROUP BY host_id
),
hosts_stale AS (
  SELECT DISTINCT s.host_id AS key_id FROM h_snapshot s JOIN silver_hosts c ON c.host_id = s.host_id
  WHERE s.valid_to IS NULL AND row(s.host_name, s.is_superhost, s.response_rate, s.response_rate_tag)
    IS DISTINCT FROM row(c.host_name, c.is_superhost, c.response_rate, c.response_rate_tag)
),
listings_checked AS (
  SELECT listing_id AS key_id, count(*) AS versions,
    count(*) FILTER (WHERE valid_to IS NULL) AS open_n,
    count(*) FILTER (WHERE prev_open OR prev_to > valid_from) AS n_overlap,
    count(*) FILTER (WHERE valid_to IS NOT NULL AND (next_from IS NULL OR valid_to < next_from)) AS n_gap,
    count(*) FILTER (WHERE valid_to IS NOT NULL AND valid_to <= valid_from) AS n_empty
  FROM (
    SELECT *, lead(valid_from) OVER w AS next_from, lag(valid_to) OVER w AS prev_to,
      lag(valid_to IS NULL) OVER w AS prev_open
    FROM l_snapshot WINDOW w AS (PARTITION BY listing_id ORDER BY valid_from, valid_to NULLS LAST)
  ) GROUP BY listing_id
),
listings_stale AS (
  SELECT DISTINCT s.listing_id AS key_id FROM l_snapshot s JOIN silver_listings c ON c.listing_id = s.listing_id
  WHERE s.valid_to IS NULL AND row(s.price_per_night, s.price_per_night_tag, s.room_type, s.bedrooms, s.bathrooms, s.accommodates, s.city, s.country)
    IS DISTINCT FROM row(c.price_per_night, c.price_per_night_tag, c.room_type, c.bedrooms, c.bathrooms, c.accommodates, c.city, c.country)
),
problems AS (
  SELECT 'hosts_snapshot' AS snapshot, key_id, 'open_count' AS problem, versions FROM hosts_checked WHERE open_n <> 1
  UNION ALL SELECT 'hosts_snapshot', key_id, 'overlap', versions FROM hosts_checked WHERE n_overlap > 0
  UNION ALL SELECT 'hosts_snapshot', key_id, 'gap', versions FROM hosts_checked WHERE n_gap > 0
  UNION ALL SELECT 'hosts_snapshot', key_id, 'empty', versions FROM hosts_checked WHERE n_empty > 0
  UNION ALL SELECT 'hosts_snapshot', c.key_id, 'stale_open', c.versions FROM hosts_checked c JOIN hosts_stale USING (key_id)
  UNION ALL SELECT 'listings_snapshot', key_id, 'open_count', versions FROM listings_checked WHERE open_n <> 1
  UNION ALL SELECT 'listings_snapshot', key_id, 'overlap', versions FROM listings_checked WHERE n_overlap > 0
  UNION ALL SELECT 'listings_snapshot', key_id, 'gap', versions FROM listings_checked WHERE n_gap > 0
  UNION ALL SELECT 'listings_snapshot', key_id, 'empty', versions FROM listings_checked WHERE n_empty > 0
  UNION ALL SELECT 'listings_snapshot', c.key_id, 'stale_open', c.versions FROM listings_checked c JOIN listings_stale USING (key_id)
)
SELECT snapshot, key_id, problem, CAST(versions AS BIGINT) AS versions FROM problems
