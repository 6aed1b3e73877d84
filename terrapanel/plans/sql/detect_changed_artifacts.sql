WITH runs AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_snapshot
    FROM landed_files
    GROUP BY snapshot_date
    QUALIFY previous_snapshot IS NOT NULL
),
versions AS (
    SELECT DISTINCT ON (snapshot_date, file_name, sheet_name)
           snapshot_date AS landed_on, file_name, [sheet_name] AS sheet, sha256(content) AS sha256
    FROM landed_files
    ORDER BY file_id DESC
)
SELECT snapshot_date, file_name, sheet[1] AS sheet_name, previous_snapshot,
       CASE WHEN old.landed_on IS NULL THEN 'added' WHEN new.landed_on IS NULL THEN 'removed'
            WHEN old.sha256 IS NOT DISTINCT FROM new.sha256 THEN 'same' ELSE 'changed' END AS change,
       old.sha256 AS previous_sha256, new.sha256 AS content_sha256
FROM (FROM runs JOIN versions ON landed_on = snapshot_date) AS new
FULL JOIN (FROM runs JOIN versions ON landed_on = previous_snapshot) AS old
    USING (snapshot_date, previous_snapshot, file_name, sheet)
