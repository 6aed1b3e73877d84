SELECT file_id, record_number, country_at + year_at + month_at IS NOT NULL AS has_key,
       fields[country_at] AS country_text, fields[year_at] AS year_text, fields[month_at] AS month_text,
       fields[date_at] AS date_text
FROM role_positions
JOIN landed_records USING (file_id)
