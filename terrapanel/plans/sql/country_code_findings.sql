WITH known AS (SELECT iso3 FROM post_lookup WHERE NOT is_blank(iso3))
SELECT source, iso3, if(regexp_full_match(iso3, '[A-Z]{3,}'), 'unknown', 'format') AS finding, row_count,
       CASE WHEN upper(trimmed(iso3)) IN (FROM known) THEN upper(trimmed(iso3)) END AS suggested_iso3
FROM (SELECT source, iso3, count(*) AS row_count FROM source_rows WHERE has_code GROUP BY ALL)
WHERE finding = 'format' OR iso3 NOT IN (FROM known)
