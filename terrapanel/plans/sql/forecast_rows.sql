SELECT isoab AS raw_code, NOT is_blank(isoab) AS has_code, present(isoab) AS iso3, present(name) AS country,
       valid_year(year) AS year, CASE WHEN month BETWEEN 1 AND 12 THEN month END AS month, country_id, month_id,
       finite(main_mean) AS views_main_mean, finite(main_dich) AS views_main_dich,
       finite(main_mean_ln) AS views_main_mean_ln, to_json(conflict_forecasts) AS stored_values
FROM conflict_forecasts
