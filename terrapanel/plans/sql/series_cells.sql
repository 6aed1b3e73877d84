SELECT *, json_array(iso3, country) AS place, year * 12 + month AS month_index FROM feature_table_long
