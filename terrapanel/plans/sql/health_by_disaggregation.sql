SELECT iso3, country, year, if(subgroups > 1, indicator || '__' || subgroup, indicator) AS feature,
       avg(value) AS value, count(*) AS row_count
FROM (
    SELECT *, count(DISTINCT subgroup) OVER (PARTITION BY indicator) AS subgroups
    FROM health_rows
    WHERE has_code AND country IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL
)
GROUP BY ALL
