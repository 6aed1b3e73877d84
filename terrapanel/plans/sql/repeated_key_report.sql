SELECT source, iso3, year, month, count(*) AS row_count, count(*) - 1 AS duplicate_key_rows,
       count(DISTINCT stored_values) AS distinct_rows, row_count - distinct_rows AS copied_rows
FROM source_rows
GROUP BY source, iso3, year, month
HAVING count(*) > 1
