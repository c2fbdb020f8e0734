-- Single-night current bookings (the default flag), by ascending nights.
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
)
SELECT * FROM stg_bookings WHERE nights_booked = 1 ORDER BY nights_booked
