SELECT iso3, country, year, month,
       count(id) FILTER (kind = 'EQ') AS gdacs_eq_count, count(id) FILTER (kind = 'FL') AS gdacs_fl_count,
       count(id) FILTER (kind = 'TC') AS gdacs_tc_count, count(id) FILTER (kind = 'WF') AS gdacs_wf_count,
       count(id) FILTER (kind = 'DR') AS gdacs_dr_count, count(id) FILTER (kind = 'VO') AS gdacs_vo_count,
       count(id) - count(id) FILTER (kind IN ('EQ', 'FL', 'TC', 'WF', 'DR', 'VO')) AS gdacs_other_count
FROM (SELECT *, upper(trimmed(event_type)) AS kind FROM alert_rows WHERE has_code)
GROUP BY ALL
