WITH regions AS (
    SELECT iso3, region
    FROM post_lookup
    WHERE NOT is_blank(region)
    GROUP BY iso3, region
    QUALIFY row_number() OVER (PARTITION BY iso3 ORDER BY count(*) DESC, region) = 1
),
located AS (
    SELECT *, unnest([1, 2, 3, 4]) AS depth
    FROM conflict_rows
    LEFT JOIN regions USING (iso3)
    WHERE has_code AND year IS NOT NULL
)
SELECT workbook, year, ['world', 'region', 'country', 'province'][depth] AS level,
       if(depth >= 2, coalesce(region, 'unknown'), NULL) AS region, if(depth >= 3, iso3, NULL) AS iso3,
       if(depth = 4, admin1_pcode, NULL) AS admin1_pcode, coalesce(sum(events), 0)::BIGINT AS events,
       coalesce(sum(fatalities), 0)::BIGINT AS fatalities, count(*) AS row_count
FROM located
GROUP BY ALL
