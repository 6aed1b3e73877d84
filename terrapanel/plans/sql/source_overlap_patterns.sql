SELECT year, sources, source_count, count(*) AS key_count, count(DISTINCT iso3) AS countries,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS key_share
FROM (
    SELECT iso3, year, string_agg(DISTINCT source, '|' ORDER BY source) AS sources,
           count(DISTINCT source)::INT AS source_count
    FROM cleaned_rows
    GROUP BY iso3, country, year, month
)
GROUP BY year, sources, source_count
