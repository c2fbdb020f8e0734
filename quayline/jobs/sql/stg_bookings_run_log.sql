-- Per bookings load run: rows read, keys inserted and updated, rows after.
-- DuckDB check query over the raw feed tables, registered as views by name.
WITH key_runs AS (
  SELECT booking_id, ingested_at, min(ingested_at) OVER (PARTITION BY booking_id) AS first_run
  FROM (SELECT DISTINCT booking_id, ingested_at FROM booking_feed WHERE booking_id IS NOT NULL)
),
key_stats AS (
  SELECT ingested_at, count(*) FILTER (WHERE ingested_at = first_run) AS ins,
    count(*) FILTER (WHERE ingested_at > first_run) AS upd
  FROM key_runs GROUP BY ingested_at
),
run_stats AS (
  SELECT ingested_at, count(*) AS rows_read, max(CASE WHEN booking_id IS NULL THEN 1 ELSE 0 END) AS null_rows
  FROM booking_feed GROUP BY ingested_at
),
logged AS (
  SELECT r.ingested_at, r.rows_read, coalesce(k.ins, 0) + r.null_rows AS keys_inserted,
    coalesce(k.upd, 0) AS keys_updated
  FROM run_stats r LEFT JOIN key_stats k USING (ingested_at)
)
SELECT ingested_at, rows_read, keys_inserted, keys_updated,
  sum(keys_inserted) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rows_after
FROM logged
