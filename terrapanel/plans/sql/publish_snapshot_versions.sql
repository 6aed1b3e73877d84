WITH runs AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS run, count(*) OVER () AS last_run
    FROM (SELECT DISTINCT snapshot_date FROM landed_files)
),
steps AS (
    SELECT 2 * run AS step, 'published' AS action, snapshot_date FROM runs
    UNION ALL
    SELECT 2 * run + 1, 'stopped', snapshot_date FROM runs WHERE run < last_run
    UNION ALL
    SELECT 2 * last_run + 1, 'rolled_back', snapshot_date FROM runs WHERE run = last_run - 1
)
SELECT step::INT AS step, action, snapshot_datasets.* FROM steps JOIN snapshot_datasets USING (snapshot_date)
