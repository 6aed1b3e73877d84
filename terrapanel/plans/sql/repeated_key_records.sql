SELECT file_id, unnest(numbers[2:]) AS record_number, numbers[1] AS first_record_number,
       country_text, year_text, month_text
FROM (
    SELECT file_id, country_text, year_text, month_text, list(record_number ORDER BY record_number) AS numbers
    FROM role_texts
    WHERE has_key
    GROUP BY ALL
)
