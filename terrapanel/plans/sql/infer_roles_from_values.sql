WITH domains AS (
    SELECT DISTINCT preference, domain, lower(trimmed(text)) AS value
    FROM (
        SELECT unnest(range(5)) AS preference, unnest(['iso3', 'country', 'post', 'mission', 'region']) AS domain,
               unnest([iso3, country, post, mission, region]) AS text
        FROM post_lookup
    )
    WHERE NOT is_blank(text)
),
held AS (
    SELECT DISTINCT file_id, position, lower(trimmed(text)) AS value
    FROM landed_fields WHERE record_number > 0 AND NOT is_blank(text)
),
best AS (
    SELECT file_id, position, domain, count(*) AS contained
    FROM held JOIN domains USING (value)
    GROUP BY file_id, position, domain, preference
    QUALIFY row_number() OVER (PARTITION BY file_id, position ORDER BY count(*) DESC, preference) = 1
),
described AS (
    SELECT file_id, position, trimmed(header) AS column_name, coalesce(size, 0) AS distinct_values, domain,
           coalesce(contained, 0) AS matched_values, coalesce(contained, 0) / size AS share
    FROM landed_headers
    LEFT JOIN (SELECT file_id, position, count(*) AS size FROM held GROUP BY ALL) USING (file_id, position)
    LEFT JOIN best USING (file_id, position)
)
SELECT *, 2 * matched_values > distinct_values
          AND row_number() OVER (PARTITION BY file_id, domain ORDER BY share DESC, matched_values DESC, position) = 1
              AS chosen
FROM described
