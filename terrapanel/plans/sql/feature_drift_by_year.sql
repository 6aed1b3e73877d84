WITH years AS (
    SELECT feature, year, list(round(value, 9)) AS sample, count(*) AS size, avg(round(value, 9)) AS mean
    FROM feature_table_long
    GROUP BY ALL
)
SELECT new.feature, new.year, new.size AS cell_count, old.size AS previous_count,
       new.mean AS mean_value, old.mean AS previous_mean,
       list_max(list_transform(list_distinct(new.sample || old.sample), lambda bound: abs(
           len(list_filter(new.sample, lambda value: value <= bound)) / new.size
           - len(list_filter(old.sample, lambda value: value <= bound)) / old.size
       ))) AS ks_distance
FROM years AS new
JOIN years AS old ON old.feature = new.feature AND old.year = new.year - 1
