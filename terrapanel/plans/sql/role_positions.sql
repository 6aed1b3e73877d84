-- The candidate's rank decides; less than one is taken off for the position, so that the last header wins ties.
SELECT file_id, list(trimmed(header) ORDER BY position) AS headers,
       arg_min(position, list_position(
           ['iso3', 'iso_code', 'country_code', 'country', 'country_name', 'location'], name) - lead) AS country_at,
       arg_min(position, list_position(
           ['year', 'observation_year', 'reference_year', 'target_year'], name) - lead) AS year_at,
       arg_min(position, list_position(
           ['month', 'month_number', 'observation_month', 'reference_month', 'target_month'], name) - lead) AS month_at,
       arg_min(position, list_position(
           ['date', 'event_date', 'observation_date', 'reference_date', 'target_date', 'forecast_target_month'], name
       ) - lead) AS date_at
FROM (SELECT *, lower(trimmed(header)) AS name, 1 - 1 / position AS lead FROM landed_headers)
GROUP BY file_id
