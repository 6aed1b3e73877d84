WITH keyed AS (SELECT source, fields, json_array(iso3, country, year, month) AS panel_key FROM cleaned_rows),
panel AS (
    SELECT DISTINCT iso3, country, year, month, json_array(iso3, country, year, month) AS panel_key FROM cleaned_rows
)
SELECT iso3, country, year, month,
       civilian.fields['events']::BIGINT AS civilian_targeting_events,
       civilian.fields['fatalities']::BIGINT AS civilian_targeting_fatalities,
       demonstration.fields['events']::BIGINT AS demonstration_events_events,
       alerts.fields['gdacs_event_count']::BIGINT AS gdacs_event_count,
       alerts.fields['gdacs_max_severity_value'] AS gdacs_max_severity_value,
       alerts.fields['gdacs_mean_severity_value'] AS gdacs_mean_severity_value,
       coalesce(cardinality(indicators.fields) - 1, 0)::INT AS inform_risk_filled,
       indicators.fields['annual_carried_monthly'] = 1 AS inform_risk_annual_carried_monthly,
       violence.fields['events']::BIGINT AS political_violence_events,
       violence.fields['fatalities']::BIGINT AS political_violence_fatalities,
       forecasts.fields['views_main_mean'] AS views_conflict_forecasts_views_main_mean,
       forecasts.fields['views_main_dich'] AS views_conflict_forecasts_views_main_dich,
       forecasts.fields['views_main_mean_ln'] AS views_conflict_forecasts_views_main_mean_ln,
       epidemic.fields['covid_new_cases'] AS who_covid_covid_new_cases,
       epidemic.fields['covid_new_deaths'] AS who_covid_covid_new_deaths,
       epidemic.fields['covid_cumulative_cases'] AS who_covid_covid_cumulative_cases,
       epidemic.fields['covid_cumulative_deaths'] AS who_covid_covid_cumulative_deaths,
       coalesce(cardinality(health.fields) - 1, 0)::INT AS whs2026_filled,
       health.fields['annual_carried_monthly'] = 1 AS whs2026_annual_carried_monthly,
       scores.fields['wri_w'] AS worldriskindex_wri_w, scores.fields['wri_e'] AS worldriskindex_wri_e,
       scores.fields['wri_v'] AS worldriskindex_wri_v, scores.fields['wri_s'] AS worldriskindex_wri_s,
       scores.fields['wri_c'] AS worldriskindex_wri_c, scores.fields['wri_a'] AS worldriskindex_wri_a,
       scores.fields['wri_e_01'] AS worldriskindex_wri_e_01, scores.fields['wri_e_02'] AS worldriskindex_wri_e_02,
       scores.fields['wri_s_01'] AS worldriskindex_wri_s_01, scores.fields['wri_s_02'] AS worldriskindex_wri_s_02,
       scores.fields['wri_c_01'] AS worldriskindex_wri_c_01, scores.fields['wri_a_01'] AS worldriskindex_wri_a_01,
       scores.fields['annual_carried_monthly'] = 1 AS worldriskindex_annual_carried_monthly
FROM panel
LEFT JOIN (FROM keyed WHERE source = 'civilian_targeting') AS civilian USING (panel_key)
LEFT JOIN (FROM keyed WHERE source = 'demonstration_events') AS demonstration USING (panel_key)
LEFT JOIN (FROM keyed WHERE source = 'disaster_alerts') AS alerts USING (panel_key)
LEFT JOIN (FROM keyed WHERE source = 'risk_indicators') AS indicators USING (panel_key)
LEFT JOIN (FROM keyed WHERE source = 'political_violence') AS violence USING (panel_key)
LEFT JOIN (FROM keyed WHERE source = 'conflict_forecasts') AS forecasts USING (panel_key)
LEFT JOIN (FROM keyed WHERE source = 'epidemic_daily') AS epidemic USING (panel_key)
LEFT JOIN (FROM keyed WHERE source = 'health_statistics') AS health USING (panel_key)
LEFT JOIN (FROM keyed WHERE source = 'risk_index') AS scores USING (panel_key)
