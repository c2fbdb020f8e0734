-- Raw bookings whose amount parses to a number below 200.
-- DuckDB check query over the raw feed tables, registered as views by name.
SELECT booking_id, listing_id, booking_amount FROM booking_feed
WHERE CASE WHEN regexp_full_match(trim(booking_amount), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(booking_amount) AS DOUBLE) END < 200
