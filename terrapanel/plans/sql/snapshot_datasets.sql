SELECT source_dataset, snapshot_date, count(*) AS row_count,
       count(DISTINCT iso3) FILTER (NOT is_blank(iso3)) AS countries,
       min(country_month) AS first_month, max(country_month) AS last_month
FROM standardize_landed_rows
JOIN landed_files USING (file_id)
GROUP BY source_dataset, snapshot_date
