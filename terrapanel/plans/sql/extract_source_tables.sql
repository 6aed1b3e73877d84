SELECT if(source IN ('civilian_targeting', 'demonstration_events', 'political_violence'), 'conflict_events', source)
           AS table_name,
       column_name, count(*) AS row_count, count(text) AS filled_rows, count(read_number(text)) AS numeric_rows
FROM routed_fields
GROUP BY ALL
