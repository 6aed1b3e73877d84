SELECT locationcode AS raw_code, NOT is_blank(locationcode) AS has_code, present(locationcode) AS iso3,
       present(location) AS country, read_year(year) AS year, NULL::INT AS month,
       'whs_' || feature_label(indicatorcode) AS indicator, feature_label(disaggregation) AS subgroup,
       present(numericvalue) AS value_text, read_number(numericvalue) AS value,
       to_json(health_statistics) AS stored_values
FROM health_statistics
