WITH spellings AS (SELECT month AS month_raw, count(*) AS row_count FROM conflict_events GROUP BY ALL)
SELECT month_raw,
       CASE WHEN present(month_raw) IS NULL THEN 'missing'
            WHEN month_by_number(month_raw) IS NOT NULL THEN 'number'
            WHEN read_date(month_raw) IS NOT NULL THEN 'date'
            WHEN month IS NULL THEN 'none'
            WHEN lower(trimmed(month_raw)) IN (lower(month_name), lower(month_name[1:3]), 'sept') THEN 'name'
            ELSE 'prefix' END AS rule,
       month, month_name, row_count
FROM (SELECT *, name_of_month(month) AS month_name FROM (SELECT *, read_month(month_raw) AS month FROM spellings))
