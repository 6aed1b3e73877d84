-- Rebuilds every run from all its files, and sets it beside the run before.
WITH runs AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_run
    FROM (SELECT DISTINCT snapshot_date FROM landed_files)
),
sides AS (
    SELECT *, NULL AS previous_value FROM cells_by_run
    UNION ALL
    SELECT next_run, iso3, country, year, month, feature, source, NULL, value
    FROM cells_by_run JOIN runs USING (snapshot_date) WHERE next_run IS NOT NULL
)
SELECT * EXCLUDE (value, previous_value), max(previous_value) AS previous_value, max(value) AS value
FROM sides
GROUP BY ALL
