-- CSV arrivals whose header misses, adds or reorders expected columns.
-- DuckDB check query over the raw feed tables, registered as views by name.
WITH files AS (
  SELECT file_id, entity, path,
    string_split(regexp_replace(split_part(body, chr(10), 1), chr(13) || '$', ''), ',') AS h,
    CASE entity WHEN 'hosts' THEN ['host_id', 'host_name', 'host_since', 'is_superhost', 'response_rate', 'created_at']
                WHEN 'listings' THEN ['listing_id', 'host_id', 'property_type', 'room_type', 'city', 'country', 'accommodates', 'bedrooms', 'bathrooms', 'price_per_night', 'created_at']
                ELSE ['booking_id', 'listing_id', 'booking_date', 'nights_booked', 'booking_amount', 'cleaning_fee', 'service_fee', 'booking_status', 'created_at'] END AS exp
  FROM landing_files WHERE path LIKE '%.csv'
),
drift AS (
  SELECT file_id, entity, path,
    list_filter(exp, lambda x: NOT list_contains(h, x)) AS missing_columns,
    list_filter(h, lambda x: NOT list_contains(exp, x)) AS extra_columns,
    list_filter(h, lambda x: list_contains(exp, x)) <> list_filter(exp, lambda x: list_contains(h, x)) AS reordered
  FROM files
)
SELECT * FROM drift WHERE len(missing_columns) > 0 OR len(extra_columns) > 0 OR reordered
