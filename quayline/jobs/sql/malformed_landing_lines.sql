-- Data lines of loaded CSV files whose field count differs from the header's.
-- DuckDB check query over the raw feed tables, registered as views by name.
WITH first_arrivals AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at, file_id) AS rn
    FROM landing_files WHERE path LIKE '%.csv') WHERE rn = 1
),
lines AS (
  SELECT file_id, path, regexp_replace(unnest(string_split(body, chr(10))), chr(13) || '$', '') AS line,
    generate_subscripts(string_split(body, chr(10)), 1) AS line_no
  FROM first_arrivals
),
counted AS (
  SELECT file_id, path, line_no, line,
    1 + length(regexp_replace(regexp_replace(line, '"([^"]|"")*"', '', 'g'), '[^,]', '', 'g')) AS fields
  FROM lines
),
headers AS (SELECT file_id, fields AS header_fields FROM counted WHERE line_no = 1)
SELECT c.file_id, c.path, CAST(c.line_no AS INTEGER) AS line_no, CAST(c.fields AS INTEGER) AS fields,
  CAST(h.header_fields AS INTEGER) AS header_fields
FROM counted c JOIN headers h USING (file_id)
WHERE c.line_no > 1 AND c.line <> '' AND c.fields <> h.header_fields
