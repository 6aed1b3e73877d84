WITH lists AS (
    SELECT source_id, lower(expected_filename) AS wanted,
           json_extract(if(json_valid(catalog_response), catalog_response, NULL), '$.result.resources[*]') AS entries
    FROM source_registry
    WHERE coalesce(direct_url, '') = ''
),
resources AS (
    SELECT source_id, wanted, place, entry ->> 'id' AS id, entry ->> 'name' AS name, entry ->> 'url' AS url,
           entry ->> 'format' AS format
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM lists)
),
choices AS (
    SELECT *, CASE WHEN wanted <> '' AND (contains(lower(name), wanted) OR contains(lower(url), wanted)) THEN 'name'
                   WHEN lower(format) IN ('xlsx', 'csv') OR url ILIKE '%.xlsx' OR url ILIKE '%.csv' THEN 'format'
              END AS reason
    FROM resources
    WHERE reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY reason <> 'name', place) = 1
)
SELECT source_id, if(direct_url <> '', 'direct', coalesce(reason, 'none')) AS chosen_by,
       coalesce(nullif(direct_url, ''), url) AS url, id AS resource_id, name AS resource_name
FROM source_registry
LEFT JOIN choices USING (source_id)
