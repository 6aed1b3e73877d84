WITH names AS (
    SELECT iso3 AS code, country AS name
    FROM post_lookup
    WHERE NOT is_blank(country)
    GROUP BY iso3, country
    QUALIFY row_number() OVER (PARTITION BY iso3 ORDER BY count(*) DESC, country) = 1
)
SELECT code AS iso3, year, month, feature, coalesce(name, code) AS country, source,
       CASE kind WHEN 'sum' THEN coalesce(sum(value), 0) WHEN 'max' THEN max(value) ELSE avg(value) END AS value
FROM (SELECT *, upper(trimmed(iso3)) AS code FROM raw_measurements)
LEFT JOIN names USING (code)
WHERE NOT is_blank(code) AND year IS NOT NULL AND month IS NOT NULL AND (kind = 'sum' OR value IS NOT NULL)
GROUP BY code, name, year, month, feature, source, kind
