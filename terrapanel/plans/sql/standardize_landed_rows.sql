WITH texts AS (
    SELECT *, fields[year_at] AS year_text, fields[month_at] AS month_text, fields[date_at] AS date_text
    FROM field_positions
    JOIN landed_records USING (file_id)
),
dated AS (
    SELECT *, if(year_at IS NULL, year(read_date(date_text)), read_year(year_text))::INT AS year,
           if(month_at IS NULL, month(read_date(date_text)), read_month(month_text))::INT AS month
    FROM texts
)
SELECT file_id, record_number, dataset AS source_dataset, hrp_status_of(sheet_name) AS hrp_status,
       fields[country_at] AS country, fields[iso3_at] AS iso3, year, month, name_of_month(month) AS month_name,
       make_date(year, month, 1) AS country_month
FROM dated
