-- Numbers the occurrences of every record in both versions, without hashes.
WITH versions AS (
    SELECT file_id, lag(file_id) OVER (PARTITION BY file_name, sheet_name ORDER BY snapshot_date, file_id)
               AS previous_file_id, file_name, sheet_name
    FROM landed_status
    WHERE read_status = 'ok'
    QUALIFY previous_file_id IS NOT NULL
),
sides AS (
    SELECT *, unnest(['added', 'removed']) AS change, unnest([file_id, previous_file_id]) AS own_id FROM versions
),
compared AS (
    SELECT sides.file_id, own_id, header_slug, min(position) AS position
    FROM sides JOIN landed_headers AS headers ON headers.file_id = own_id
    GROUP BY sides.file_id, own_id, header_slug
    QUALIFY count(*) OVER (PARTITION BY sides.file_id, header_slug) = 2
),
layouts AS (SELECT file_id, own_id, list(position ORDER BY header_slug) AS positions FROM compared GROUP BY ALL),
records AS (
    SELECT sides.*, record_number, [coalesce(fields[place], '') FOR place IN coalesce(positions, [])] AS texts
    FROM sides LEFT JOIN layouts USING (file_id, own_id) JOIN landed_records AS own ON own.file_id = sides.own_id
)
SELECT file_id, previous_file_id, file_name, sheet_name, change, record_number,
       coalesce(array_to_string(texts, '|'), '') AS field_values
FROM (SELECT *, row_number() OVER (PARTITION BY file_id, change, texts ORDER BY record_number) AS nth FROM records)
QUALIFY count(*) OVER (PARTITION BY file_id, texts, nth) = 1
