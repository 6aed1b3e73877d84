WITH named AS (
    SELECT *, CASE WHEN NOT is_blank(country) THEN lower(trimmed(country)) END AS name_key FROM source_rows
),
votes AS (SELECT name_key, upper(trimmed(iso3)) AS code, count(*) AS times FROM named WHERE has_code GROUP BY ALL)
SELECT source, name_key, rejected_rows, count(code)::INT AS candidates,
       first(code ORDER BY times DESC, code) AS suggested_iso3, max(times) / sum(times) AS vote_share
FROM (SELECT source, name_key, count(*) AS rejected_rows FROM named WHERE NOT has_code GROUP BY ALL)
LEFT JOIN votes USING (name_key)
GROUP BY ALL
