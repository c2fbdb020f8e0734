-- Raw bookings stamped after the mark of a staging built before 2026-07-01.
-- DuckDB check query over the raw feed tables, registered as views by name.
SELECT * FROM booking_feed
WHERE ingested_at > coalesce((SELECT max(ingested_at) FROM booking_feed
                              WHERE ingested_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
                             TIMESTAMPTZ '1900-01-01 00:00:00+00')
