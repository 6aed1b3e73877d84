SELECT id, post, if(has_code, alert.iso3, place.iso3) AS iso3,
       if(has_code OR post_key IS NULL, alert.country, place.country) AS country, mission, region, year, month,
       CASE WHEN has_code THEN 'source' WHEN post_key IS NOT NULL THEN 'post' ELSE 'none' END AS resolved_by
FROM alert_rows AS alert
LEFT JOIN dedupe_post_lookup AS place ON post_key = lower(trimmed(post))
