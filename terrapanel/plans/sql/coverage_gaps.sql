WITH silent AS (
    SELECT source, iso3, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month_start
    FROM country_temporal_coverage
    EXCEPT
    SELECT * FROM observed_months
),
runs AS (
    SELECT *, month_start - to_months((row_number() OVER (PARTITION BY source, iso3 ORDER BY month_start))::INT) AS run
    FROM silent
)
SELECT source, iso3, min(month_start) AS gap_start, max(month_start) AS gap_end, count(*)::INT AS gap_months
FROM runs
GROUP BY source, iso3, run
