SELECT iso3 AS raw_code, NOT is_blank(iso3) AS has_code, present(iso3) AS iso3, present(countryname) AS country,
       valid_year(gnayear) AS year, NULL::INT AS month, 'inform_' || feature_label(indicatorid) AS feature,
       finite(indicatorscore) AS value, to_json(risk_indicators) AS stored_values
FROM risk_indicators
