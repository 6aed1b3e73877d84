WITH RECURSIVE links AS (
    SELECT DISTINCT upper(trimmed(iso3)) AS code, lower(trimmed(country)) AS name
    FROM (SELECT iso3, country FROM flat_rows UNION SELECT iso3, country FROM conflict_rows)
    WHERE NOT is_blank(iso3) AND NOT is_blank(country)
),
reachable (code, other) AS (
    SELECT code, code FROM links
    UNION
    SELECT reachable.code, onward.code
    FROM reachable
    JOIN links AS here ON here.code = reachable.other
    JOIN links AS onward ON onward.name = here.name
),
members AS (
    SELECT DISTINCT unnest(['code', 'name']) AS kind, unnest([code, name]) AS label, territory
    FROM links
    JOIN (SELECT code, min(other) AS territory FROM reachable GROUP BY code) USING (code)
)
SELECT *, count(*) FILTER (kind = 'code') OVER (PARTITION BY territory) AS code_count,
       count(*) FILTER (kind = 'name') OVER (PARTITION BY territory) AS name_count
FROM members
