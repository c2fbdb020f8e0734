-- Typed hosts rows, one per feed row, nothing deduplicated.
-- DuckDB check query over the raw feed tables, registered as views by name.
SELECT CASE WHEN regexp_full_match(trim(host_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(host_id) AS BIGINT) END AS host_id,
  host_name AS host_name,
  CASE WHEN regexp_full_match(trim(host_since), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(host_since) AS DATE) END AS host_since,
  CASE lower(trim(is_superhost)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_superhost,
  CASE WHEN regexp_full_match(trim(response_rate), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(response_rate) AS DOUBLE) END AS response_rate,
  CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?') THEN TRY_CAST(replace(trim(created_at), 'T', ' ') AS TIMESTAMP) END AS created_at,
  ingested_at, source_file
FROM host_feed
