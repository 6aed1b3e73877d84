SELECT iso3, country, year, month, feature, value, count(*) OVER peers AS peer_count,
       CASE WHEN min(value) OVER peers < max(value) OVER peers
            THEN round((value - avg(value) OVER peers) / stddev_pop(value) OVER peers, 9) END AS z_score,
       (rank() OVER (peers ORDER BY value) - 1 + count(*) OVER (PARTITION BY feature, year, month, value) / 2)
           / count(*) OVER peers AS percentile
FROM (SELECT * REPLACE (round(value, 9) AS value) FROM feature_table_long)
WINDOW peers AS (PARTITION BY feature, year, month)
