-- Current hosts folded from the change stream (no NULL keys).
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
silver_hosts AS (
  SELECT host_id, replace(host_name, ' ', '_') AS host_name, host_since, is_superhost, response_rate,
    CASE WHEN response_rate > 95 THEN 'very_good' WHEN response_rate > 80 THEN 'good'
         WHEN response_rate > 60 THEN 'fair' ELSE 'poor' END AS response_rate_tag,
    created_at, ingested_at, source_file
  FROM stg_hosts
)
SELECT host_id, host_name, host_since, is_superhost, response_rate, created_at, ingested_at, source_file, response_rate_tag FROM silver_hosts WHERE host_id IS NOT NULL
